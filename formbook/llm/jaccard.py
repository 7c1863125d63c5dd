"""Exact Jaccard similarity self-join on document shingle sets, using parity sketches.

Matching sets differ in at most ``slack`` sketch blocks, so by the pigeonhole principle any
``slack + 1`` blocks of one include a block of the other. The join uses this in five phases:

1. Count all blocks. A document with more than ``slack`` unique blocks has no match, which prunes
   most of a corpus. Among the rest, identical sets are deduplicated into one node.
2. Assign each node to the buckets of its ``slack + 1`` rarest blocks. Matching nodes share a
   bucket.
3. Verify each bucket's members against a pivot member. This connects a group of near-duplicates
   in time linear in its size.
4. An oversized bucket that still holds several components is usually caused by a shared passage.
   Split such buckets by shingle frequency, so that a shared passage alone produces no candidate
   pairs.
5. For buckets that still hold several components, verify all cross-component pairs in tiles.

A pair is skipped only if it cannot match or is already connected through other matches.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.batches import (
    Batches,
    map_batches,
    map_groups,
    lengths_to_offsets,
    slice_by_weight,
    slice_by_bytes,
)
from formbook.llm.components import (
    EDGE_SCHEMA,
    to_star_edges,
    relabel_with_roots,
    find_component_roots,
)
from formbook.llm.lone_keys import UNCOUNTED_KIND, KeyBatch, count_singleton_keys
from formbook.llm.shingles import SHINGLE_WORDS, extract_shingles
from formbook.llm.sketches import assign_size_bands
from formbook.llm.workspace import Store, stored, materialize_with_ids, workspace
from formbook.operators.groups import build_lookup_table, with_group_aggregates

# Tile capacity is measured in sets; this many shingles count as one additional set.
_SHINGLES_PER_SET = 512
_SHINGLES_PER_BATCH = 2**18
# Typical for prose. Texts of one-letter words exceed the estimate by at most this factor.
_TEXT_BYTES_PER_BLOCK = 7
_MATRIX_COLUMNS = 4096
_ANCHOR_STEPS = 2
_MIXED_COMPONENTS = -1
# A bucket is oversized, and a component is large, if it exceeds this fraction of a tile.
_TILE_FRACTION = 1 / 8


def find_jaccard_components(
    docs: DataFrame, percent: int = 80, width: int = SHINGLE_WORDS, tile_size: int = 384
) -> DataFrame:
    """Cluster similar documents and return each row's ``doc_id``, ``n_shingles``, ``component_id``.

    ``docs`` needs ``doc_id`` and ``text``. Two documents match when the Jaccard similarity of their
    ``width``-word shingle sets is at least ``percent``. ``component_id`` is the smallest non-null
    ID in the connected component, including the row's own. Shingles are compared by 64-bit hash.

    A null or blank text has no shingles and matches nothing. Texts are never truncated and take
    eight bytes per shingle. Every row is a separate document, even with a null or duplicate ID.
    Other columns are ignored, and empty input gives empty output. ``tile_size`` is roughly the
    number of sets on each side of one task's comparison; it does not affect the result.
    """
    with workspace(docs.sparkSession) as store:
        shingled, nodes = _cluster_documents(docs, percent, width, tile_size, store)
        components = with_group_aggregates(
            nodes, ["component"], smallest=F.min("first.doc_id")
        )
        result = shingled.join(
            components.select("digest", "smallest"), "digest", "left"
        )
        component_id = F.coalesce("smallest", "doc_id").alias("component_id")
        return stored(result.select("doc_id", "n_shingles", component_id))


def without_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = SHINGLE_WORDS, tile_size: int = 384
) -> DataFrame:
    """Keep the full row with the smallest ID in each component of :func:`find_jaccard_components`.

    Null IDs sort last and ties are broken by text hash, so a row with a null or duplicate ID is
    kept if it has no near-duplicate. Null and blank texts are kept too. Rows with the same ID and
    text are deduplicated to the one whose JSON sorts last. Empty input gives empty output.
    """
    with workspace(docs.sparkSession) as store:
        shingled, nodes = _cluster_documents(docs, percent, width, tile_size, store)
        min_keys = nodes.groupBy("component").agg(F.min("first")).drop("component")
        keys_to_keep = stored(
            shingled.filter("digest IS NULL").select("identity").union(min_keys)
        )
    key = _document_key(F.xxhash64(F.col("text").cast("string")))
    key = key.cast(keys_to_keep.schema["identity"].dataType)
    tiebreaker = F.to_json(F.struct(docs.drop("text")["*"]))
    keyed = docs.select(
        key.alias("identity"), F.struct("*").alias("row"), tiebreaker.alias("rest")
    )
    # Duplicates are merged map-side before the only shuffle of the texts. The join reuses that
    # shuffle as long as the join keys have identical types, including field nullability.
    deduplicated = keyed.groupBy("identity").agg(F.max_by("row", "rest").alias("row"))
    return deduplicated.join(keys_to_keep.distinct(), "identity").select("row.*")


def _document_key(text_hash: Column) -> Column:
    """Build the composite key that identifies a document. It sorts by ID, with nulls last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), text_hash.alias("text")
    )


def _cluster_documents(
    docs: DataFrame, percent: int, width: int, tile_size: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the shingled documents and their graph nodes, which join on ``digest``.

    Each document has ``doc_id``, ``n_shingles`` and ``identity``; its digest is null if it cannot
    have a match. Each node has its ``component`` and its documents' smallest identity as ``first``.
    """
    if not 50 <= percent <= 100:
        raise ValueError(
            f"the similarity must be from 50 to 100 percent, not {percent}"
        )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with_counts = texts.join(
        store(_count_unique_blocks(texts, percent, width)), "doc_id", "left"
    )
    with_counts = with_counts.withColumn("text_hash", F.xxhash64("text"))
    schema = "doc_id long, text_hash long, n_shingles long, digest binary, shingles array<long>"
    shingled = map_batches(
        with_counts, partial(_build_shingle_sets, percent=percent, width=width), schema
    )
    shingled = materialize_with_ids(shingled, "node", store)
    shingled = shingled.withColumn("identity", _document_key(F.col("text_hash")))
    nodes = store(
        build_lookup_table(
            shingled, ["digest"], node=F.min("node"), first=F.min("identity")
        )
    )
    sets = shingled.filter("digest IS NOT NULL").join(nodes, "node", "left_semi")
    sets = store(sets.select("node", "n_shingles", "shingles"))

    buckets = store(_bucket_by_rarest_blocks(sets, percent))
    is_oversized = F.col("crowd") > _TILE_FRACTION * tile_size
    roots = find_component_roots(
        _links_to_pivots(buckets, sets, is_oversized, percent), store
    )
    buckets = relabel_with_roots(
        buckets.withColumn("component", F.col("node")), "component", roots
    )
    buckets = store(_filter_multi_component_buckets(buckets))
    if not buckets.filter(is_oversized).isEmpty():
        rebucketed = _rebucket_by_rarest_shingles(
            buckets.filter(is_oversized), sets, percent, store
        )
        buckets = buckets.filter(~is_oversized).unionByName(
            store(_filter_multi_component_buckets(rebucketed))
        )
    tiles = _tile_pairs(buckets, sets, tile_size, store)
    edges = map_groups(
        tiles, ["pair"], partial(_verify_tiles, percent=percent), EDGE_SCHEMA
    )

    nodes = relabel_with_roots(
        nodes.withColumn("component", F.col("node")), "component", roots
    )
    return shingled, relabel_with_roots(
        nodes, "component", find_component_roots(store(edges), store)
    )


def _count_unique_blocks(texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Return lower bounds on unique blocks in the ``own`` and ``upper`` sketches per ``doc_id``."""

    def emit_block_keys(batches: Batches) -> Iterator[KeyBatch]:
        for docs in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        ):
            hashes, rows, _ = extract_shingles(docs["text"], width)
            ids = docs["doc_id"].fill_null(0).to_numpy()
            is_null_id = docs["doc_id"].is_null().to_numpy(zero_copy_only=False)
            for band in assign_size_bands(
                np.bincount(rows, minlength=len(docs)), percent
            ):
                keys, key_rows = band.blocks(hashes, rows)
                kinds = np.where(is_null_id, UNCOUNTED_KIND, band.upper).astype(
                    np.uint8
                )
                yield KeyBatch(keys, ids[key_rows], kinds[key_rows])

    n_docs, n_bytes = texts.agg(F.count("text"), F.sum(F.octet_length("text"))).first()
    n_blocks = n_docs + (n_bytes or 0) // _TEXT_BYTES_PER_BLOCK
    counts = count_singleton_keys(
        texts, emit_block_keys, ["own", "upper"], n_blocks
    ).toDF("doc_id", "own", "upper")
    # Rows with a duplicate ID have their counts combined, so those rows bypass the prefilter.
    return counts.join(
        texts.groupBy("doc_id").count().filter("count = 1"), "doc_id", "left_semi"
    )


def _build_shingle_sets(batches: Batches, percent: int, width: int) -> Batches:
    """Yield each document's shingle count, plus its set and digest if it may have a match."""
    for docs in (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
    ):
        hashes, rows, _ = extract_shingles(docs["text"], width)
        sizes = np.bincount(rows, minlength=len(docs))
        may_match = np.zeros(len(docs), bool)
        for band, n_unique in zip(
            assign_size_bands(sizes, percent), (docs["own"], docs["upper"])
        ):
            may_match |= band.attends & (n_unique.fill_null(0).to_numpy() <= band.slack)
        shingles, offsets = hashes[may_match[rows]].view(np.int64), lengths_to_offsets(
            sizes * may_match
        )
        digests = [
            blake2b(shingle_set, digest_size=16).digest() if len(shingle_set) else None
            for shingle_set in np.split(shingles, offsets[1:])[:-1]
        ]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "text_hash": docs["text_hash"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": pa.ListArray.from_arrays(offsets, shingles),
            }
        )


def _bucket_by_rarest_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Bucket each node by its ``slack + 1`` rarest blocks, omitting blocks that are not shared.

    Each row has the bucket's ``key`` and member count (``crowd``), the ``node``, its ``size``, and
    its ``reach``: the size of the largest set that the node must find through this bucket.
    """

    def emit_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_by_weight(
                batch["n_shingles"].to_numpy(), _SHINGLES_PER_BATCH
            ):
                nodes, sizes, shingles = batch[chunk].columns
                hashes = shingles.flatten().to_numpy().view(np.uint64)
                rows = np.repeat(np.arange(len(nodes)), sizes.to_numpy())
                for band in assign_size_bands(sizes.to_numpy(), percent):
                    keys, key_rows = band.blocks(hashes, rows)
                    n_skip = (
                        np.bincount(key_rows, minlength=len(nodes)) - band.slack - 1
                    )
                    upper = pa.repeat(band.upper, len(keys))
                    columns = [
                        keys,
                        nodes.take(key_rows),
                        sizes.take(key_rows),
                        upper,
                        n_skip[key_rows],
                    ]
                    yield pa.record_batch(
                        columns, ["key", "node", "size", "upper", "spare"]
                    )

    blocks = map_batches(
        sets, emit_blocks, "key long, node long, size long, upper boolean, spare long"
    )
    shared = build_lookup_table(blocks, ["key"], crowd=F.count("*")).filter("crowd > 1")
    by_frequency_desc = Window.partitionBy("node", "upper").orderBy(
        F.desc("crowd"), "key"
    )
    ranked = blocks.join(shared, "key").withColumn(
        "rank", F.row_number().over(by_frequency_desc)
    )
    max_match_size = F.expr(f"size * 100 DIV {percent}").alias("reach")
    return ranked.filter("rank > spare").select(
        "key", "crowd", "node", "size", max_match_size
    )


def _links_to_pivots(
    buckets: DataFrame, sets: DataFrame, is_oversized: Column, percent: int
) -> DataFrame:
    """Return the verified edges between each bucket's first node and its other members.

    An oversized bucket also uses its smallest set as a pivot, as it is closest to the shared
    passage.
    """
    smallest = F.min_by("node", F.when(is_oversized, F.col("size")))
    pivots = {"first": F.min("node"), "smallest": smallest}
    pivot = F.explode(F.array(*pivots)).alias("pivot")
    pairs = with_group_aggregates(buckets, ["key"], **pivots).select("node", pivot)
    pairs = pairs.filter("node != pivot").distinct().join(sets, "node")
    pairs = pairs.join(sets.toDF("pivot", "pivot_size", "pivot_shingles"), "pivot")
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    is_match = (
        overlap * (100 + percent)
        >= (F.col("n_shingles") + F.col("pivot_size")) * percent
    )
    return pairs.filter(is_match).select("node", "pivot")


def _filter_multi_component_buckets(buckets: DataFrame) -> DataFrame:
    """Keep rows in multi-component buckets whose size allows a match within the bucket."""
    bucket_stats = build_lookup_table(
        buckets,
        ["key"],
        is_divided=F.min("component") != F.max("component"),
        least_size=F.min("size"),
        most_reach=F.max("reach"),
    )
    candidates = buckets.join(bucket_stats.filter("is_divided"), "key")
    return candidates.filter("least_size <= reach AND size <= most_reach").select(
        buckets.columns
    )


def _rebucket_by_rarest_shingles(
    crowded: DataFrame, sets: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Reassign the members of oversized buckets to buckets keyed by their rarest shingles.

    The intersection of two sets holds at most their rarest common shingle and the more frequent
    shingles of either. Rarer shingles on both sides count as mismatches, which lowers ``reach``.
    """
    members = crowded.select("node", "component").distinct().join(sets, "node")
    size = F.col("n_shingles").alias("size")
    postings = store(members).select(
        "node", "component", size, F.explode("shingles").alias("key")
    )
    spans_components = F.min("component") != F.max("component")
    stats = build_lookup_table(
        postings, ["key"], crowd=F.count("*"), is_divided=spans_components
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(F.desc("crowd"), "key")
    ranked = postings.join(stats.filter("is_divided"), "key")
    ranked = ranked.withColumn(
        "overlap", F.row_number().over(by_frequency_desc).cast("long")
    )
    max_match_size = F.expr(f"overlap * {100 + percent} DIV {percent} - size").alias(
        "reach"
    )
    candidates = ranked.filter(F.col("overlap") * 100 >= F.col("size") * percent)
    return store(
        candidates.select("key", "crowd", "node", "size", max_match_size, "component")
    )


def _reaches_own_size() -> Column:
    """Check whether a bucket row is a probe row: one that can match sets of its own size.

    This always holds for the smaller set of a matching pair.
    """
    return F.col("reach") >= F.col("size")


def _anchors(buckets: DataFrame) -> DataFrame:
    """Assign each node an ``anchor``: the largest bucket where it or a nearby node has a probe row.

    Nodes without probe rows are grouped separately, by their smallest bucket.
    """
    # A single packed long aggregates without a sort. Buckets whose labels collide share a group.
    label = F.shiftleft(
        F.least("crowd", F.lit(2**31 - 1)), 32
    ) + F.shiftrightunsigned("key", 32)
    probes = buckets.filter(_reaches_own_size())
    max_anchor = F.max("anchor")
    propagated = probes.withColumn("anchor", label)
    for _ in range(_ANCHOR_STEPS):
        # A node has no more buckets than shingles and blocks, which bounds the window partition.
        by_node = propagated.withColumn(
            "anchor", max_anchor.over(Window.partitionBy("node"))
        )
        propagated = probes.join(
            build_lookup_table(by_node, ["key"], anchor=max_anchor), "key"
        )
    labelled = propagated.unionByName(
        buckets.filter(~_reaches_own_size()).withColumn("anchor", -label)
    )
    return labelled.groupBy("node", "component", "size").agg(max_anchor.alias("anchor"))


def _tile_pairs(
    buckets: DataFrame, sets: DataFrame, tile_size: int, store: Store
) -> DataFrame:
    """Replicate each set for every ``pair`` of tiles in which it must be compared.

    Nodes with the same anchor form a group (``party``). A large component among them forms its own
    group, which needs no self-comparison. Each group is split into tiles. Two groups are paired if,
    in some bucket, one has a probe row and each one's ``reach`` covers the other's smallest set.
    They are paired once however many such buckets they share, so the choice of anchors affects only
    the amount of work.
    """
    members = store(_anchors(buckets))
    groups = with_group_aggregates(members, ["anchor", "component"], kin=F.count("*"))
    group_component = F.when(
        F.col("kin") > _TILE_FRACTION * tile_size, F.col("component")
    ).otherwise(_MIXED_COMPONENTS)
    groups = groups.withColumn(
        "party", F.struct("anchor", group_component.alias("only"))
    )
    n_tiles = F.sum(_SHINGLES_PER_SET + F.col("size")) / (_SHINGLES_PER_SET * tile_size)
    members = store(
        with_group_aggregates(groups, ["party"], tiles=F.ceil(n_tiles)).drop("size")
    )

    left = (
        buckets.drop("component").join(members, "node").groupBy("key", "party", "tiles")
    )
    left = left.agg(
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.max(_reaches_own_size()).alias("hosts"),
    )
    right = left.drop("hosts").toDF(
        "key", "other", "other_tiles", "other_size", "other_reach"
    )
    candidates = left.filter("hosts").join(right, "key")
    same_component = (F.col("party.only") == F.col("other.only")) & (
        F.col("party.only") != _MIXED_COMPONENTS
    )
    candidates = candidates.filter(
        "other_size <= reach AND size <= other_reach"
    ).filter(~same_component)
    other = F.struct(F.col("other").alias("party"), F.col("other_tiles").alias("tiles"))
    sides = F.struct("party", "tiles"), other
    pairs = candidates.select(
        F.least(*sides).alias("a"), F.greatest(*sides).alias("b")
    ).distinct()
    for side in ("a", "b"):
        pairs = pairs.withColumn(
            "tile", F.explode(F.sequence(F.lit(1), f"{side}.tiles"))
        )
        pairs = pairs.withColumn(side, F.struct(f"{side}.party", "tile"))
    pairs = pairs.filter("a <= b").select(
        F.array_distinct(F.array("a", "b")).alias("pair")
    )

    tiled = members.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles") + 1)
    tiled = tiled.join(sets.drop("n_shingles"), "node")
    pair_tiles = pairs.select("pair", F.inline("pair"))
    return pair_tiles.join(tiled, ["party", "tile"]).select(
        "pair", "component", "shingles"
    )


def _verify_tiles(sets: pa.Table, percent: int) -> pa.Table:
    """Compare all pairs of sets and return star edges with the same connectivity as the matches."""
    components = sets["component"].to_numpy()
    shingles = sets["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    _, shingle_ids, counts = np.unique(
        shingles.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    chunks, columns = np.divmod(
        (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]], _MATRIX_COLUMNS
    )

    overlap = np.zeros((len(sizes), len(sizes)))
    for chunk in np.unique(chunks):
        in_chunk = chunks == chunk
        incidence = np.zeros((len(sizes), columns[in_chunk].max() + 1), np.float32)
        incidence[rows[in_chunk], columns[in_chunk]] = 1
        overlap += incidence @ incidence.T
    is_match = overlap * (100 + percent) >= (sizes[:, None] + sizes) * percent
    left, right = np.nonzero(is_match & (components[:, None] < components))
    return to_star_edges(components[left], components[right])
