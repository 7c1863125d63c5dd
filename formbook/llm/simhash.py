"""SimHash fingerprinting and all-pairs search within a Hamming radius.

Similar texts get fingerprints that differ in few bits (Charikar, 2002). The search uses the
permuted block tables of Manku, Jain and Das Sarma (2007) and has no false negatives.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import ColumnOrName, as_column, zero_if_null
from formbook.llm.batches import map_texts
from formbook.llm.components import find_component_roots, with_component_id
from formbook.llm.shingles import SHINGLE_WORDS, extract_shingles
from formbook.llm.workspace import stored, workspace
from formbook.operators.groups import build_lookup_table

FINGERPRINT_BITS = 64

# Lookup table from each byte value to the signs of its eight bits: +1 if set, -1 otherwise.
_BIT_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    * 2.0
    - 1
)


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    shingles = extract_shingles(texts, width)
    weights = np.frexp(shingles.occurrences)[1].astype(float)
    # Pre-aggregate weights by text and byte value to avoid one pass over the shingles per bit.
    row_offsets = shingles.rows * 256
    bit_scores = [
        np.bincount(row_offsets + byte_values, weights, 256 * len(texts)).reshape(
            -1, 256
        )
        @ _BIT_SIGNS
        for byte_values in shingles.hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    bits = np.packbits(np.hstack(bit_scores) > 0, axis=1, bitorder="little")
    return pa.array(bits.view("<i8").ravel())


def simhash(text: ColumnOrName, width: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text.

    Features are shingles of ``width`` words, weighted by 1 + floor(log2(occurrences)) so that a
    frequently repeated line doesn't dominate. Tied bits are 0, so null or blank text has
    fingerprint 0. Memory use is proportional to text length.
    """
    return map_texts(text, partial(_compute_fingerprints, width=width), "long")


def hamming_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(as_column(left).bitwiseXOR(as_column(right)))


def hamming_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def _table_masks(radius: int, leading_blocks: int) -> Column:
    """Return one bit mask per permuted table, selecting that table's leading blocks."""
    num_blocks = radius + leading_blocks
    if radius < 0 or leading_blocks < 1 or num_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"{FINGERPRINT_BITS} bits can't be cut into {radius} + {leading_blocks} blocks"
        )
    block_masks = [
        2 ** (FINGERPRINT_BITS * (n + 1) // num_blocks)
        - 2 ** (FINGERPRINT_BITS * n // num_blocks)
        for n in range(num_blocks)
    ]
    masks = np.array(
        [sum(leading) for leading in combinations(block_masks, leading_blocks)],
        np.uint64,
    )
    return F.array(
        *(F.lit(mask).cast("long") for mask in masks.view(np.int64).tolist())
    )


def find_near_fingerprint_pairs(
    df: DataFrame, radius: int = 3, leading_blocks: int = 3, tile_size: int = 256
) -> DataFrame:
    """Find all pairs of distinct ``fingerprint`` values within a Hamming distance of ``radius``.

    Returns one row per pair with ``fingerprint``, the larger value ``other`` and their
    ``distance``. Nulls and duplicates are ignored, so the number of pairs per fingerprint is
    bounded by the size of its Hamming ball.

    Fingerprints are split into ``radius + leading_blocks`` blocks. A matching pair agrees on at
    least ``leading_blocks`` of them, and there is one table per combination. The defaults give 20
    tables with keys of about 32 bits. Buckets with more than ``tile_size`` members are split into
    tiles to spread the comparisons across tasks.
    """
    masks = _table_masks(radius, leading_blocks)
    bucket_keys = ["mask", "key"]
    fingerprints = df.select(F.col("fingerprint").cast("long")).dropna().distinct()
    entries = fingerprints.withColumn("mask", F.explode(masks))
    entries = entries.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    candidate_buckets = build_lookup_table(
        entries, bucket_keys, size=F.count("*")
    ).filter("size > 1")
    with workspace(df.sparkSession) as store:
        members = store(entries.join(candidate_buckets, bucket_keys))
        num_tiles = F.ceil(F.col("size") / tile_size)
        tile_id = F.pmod(F.xxhash64("fingerprint"), num_tiles)
        all_tile_ids = F.explode(F.sequence(F.lit(0), num_tiles - 1))
        left = members.select(
            *bucket_keys,
            "fingerprint",
            tile_id.alias("left"),
            all_tile_ids.alias("right"),
        )
        right = left.toDF(*bucket_keys, "other", "right", "left")
        pairs = left.join(right, [*bucket_keys, "left", "right"]).filter(
            "fingerprint < other"
        )
        pairs = pairs.withColumn("distance", hamming_distance("fingerprint", "other"))

        differing_bits = F.col("fingerprint").bitwiseXOR(F.col("other"))
        first_matching_mask = F.get(
            F.filter(masks, lambda mask: differing_bits.bitwiseAND(mask) == 0), 0
        )
        near_pairs = pairs.filter(
            (F.col("distance") <= radius) & (F.col("mask") == first_matching_mask)
        )
        return stored(near_pairs.select("fingerprint", "other", "distance"))


def with_fingerprint_clusters(df: DataFrame, radius: int = 3) -> DataFrame:
    """Group rows with ``doc_id`` and ``fingerprint`` into near-duplicate clusters.

    Adds or replaces ``n_links`` (the number of other rows within ``radius`` bits, including
    identical fingerprints and duplicate rows) and ``component_id`` (the smallest non-null ID in the
    row's connected component, including its own). Null fingerprints match nothing, other columns
    are preserved, and empty input returns an empty result. ``df`` is read twice, so materialize it
    if it is expensive to compute.
    """
    with workspace(df.sparkSession) as store:
        keyed = df.select("doc_id", F.col("fingerprint").cast("long").alias("node"))
        nodes = store(
            build_lookup_table(
                keyed, ["node"], first_id=F.min("doc_id"), copies=F.count("*")
            )
        )
        pairs = find_near_fingerprint_pairs(
            nodes.withColumnRenamed("node", "fingerprint"), radius
        )
        edges = pairs.select("fingerprint", F.col("other").alias("node"))
        symmetric_edges = edges.union(edges.select("node", "fingerprint")).join(
            nodes, "node"
        )
        neighbor_counts = (
            symmetric_edges.groupBy("fingerprint")
            .agg(F.sum("copies"))
            .toDF("node", "nearby")
        )
        clusters = with_component_id(nodes, find_component_roots(edges, store)).join(
            neighbor_counts, "node", "left"
        )
        n_links = (F.col("copies") - 1 + zero_if_null("nearby")).alias("n_links")
        clusters = stored(clusters.select("node", n_links, "component_id"))

    base_df = df.drop("n_links", "component_id")
    return base_df.join(
        clusters, base_df["fingerprint"] == clusters["node"], "left"
    ).select(
        base_df["*"],
        zero_if_null("n_links").alias("n_links"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
