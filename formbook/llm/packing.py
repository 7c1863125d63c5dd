"""Bin packing of tokenized documents into as few fixed-length training sequences as possible.

Documents are split only if they exceed the sequence length (Ding et al., 2024). Groups of pieces
are packed in parallel with best-fit decreasing. Each group emits its nearly full bins. Underfull
bins become the items of the next round, which merges several groups. An underfull bin is emitted
only once no open item fits in its remaining capacity.
"""

from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Sequence
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.batches import (
    Batches,
    to_binary_array,
    expand_counts,
    map_batches,
    map_groups,
    lengths_to_offsets,
)
from formbook.llm.running import with_prefix_sums
from formbook.llm.tokenizing import Vocabulary
from formbook.llm.workspace import stored, materialize_with_ids

SEQUENCE_TOKENS = 1024

_PLACEMENT_SCHEMA = (
    "item long, length long, bin long, offset long, load long, is_first boolean"
)


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Tokenize ``text`` and split it into pieces of ``capacity`` tokens; the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``token_ids`` (little-endian uint32) and the columns named in ``carry``. Null or
    empty text yields only the end token. Memory use is proportional to text length. Every row is
    treated as a document, even if its ID is null or duplicated. Other columns are ignored, and
    empty input returns an empty result.
    """

    def split_documents(batches: Batches) -> Batches:
        for doc_keys, token_ids, token_counts in vocabulary.encode(batches):
            row_indices, piece_indices = expand_counts(-(-token_counts // capacity))
            ends = (
                (token_counts[row_indices] - 1) % capacity
                + 1
                + piece_indices * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": doc_keys.take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "token_ids": to_binary_array(
                        token_ids, lengths_to_offsets(lengths)
                    ),
                }
            )

    # Wrap the carry columns in a struct with the ID so they pass through the tokenizer.
    doc_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), *carry).alias(
        "doc_id"
    )
    texts = docs.select(doc_key, F.col("text").cast("string"))
    piece_schema = "piece int, start long, length long, token_ids binary"
    pieces = map_batches(
        texts,
        split_documents,
        f"{texts.select('doc_id').schema.toDDL()}, {piece_schema}",
    )
    carry_columns = [F.col("doc_id")[name].alias(name) for name in carry]
    return pieces.select("doc_id.doc_id", *pieces.columns[1:], *carry_columns)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_size: int = 32_768,
    fan_in: int = 8,
    fill_threshold: float = 0.995,
    order: Sequence[str] = (),
) -> DataFrame:
    """Pack rows into sequences by ``length``, adding or replacing ``sequence_id`` and ``offset``.

    Rows in a sequence are contiguous from offset 0 and total at most ``capacity``. No two sequences
    with a fill ratio below ``fill_threshold`` could be merged. Duplicate rows are packed
    individually, and rows of equal length in input order. A row whose length is null, negative or
    above ``capacity`` gets nulls, and empty input returns an empty result. Only lengths go through
    the packing rounds; other columns are joined back once.

    If ``order`` lists sort columns, each group is a contiguous range of that ordering and a
    sequence's ID is the rank of its longest row, so ascending IDs follow the sort order.

    Each task packs about ``group_size`` items, and up to ``fan_in`` groups are merged per round.
    """
    if not 2 <= fan_in <= group_size:
        raise ValueError("fan_in must be from 2 to group_size")
    content = F.struct(pieces.drop("sequence_id", "offset")["*"]).alias("content")
    items = materialize_with_ids(
        pieces.select(F.col("length").cast("long"), content), "item"
    )
    valid_items = items.filter(F.col("length").between(0, capacity))
    num_groups = max(1, ceil(valid_items.count() / group_size))
    if order:
        sort_key = F.struct(*(F.col("content")[name] for name in order)).alias("place")
        lengths = valid_items.select("item", "length", sort_key)
        ranked = with_prefix_sums(lengths, ["place", "item"], bin=F.lit(1))
        grouped = ranked.withColumn("group", F.expr(f"bin DIV {group_size}"))
    else:
        grouped = _assign_bin_groups(
            valid_items.withColumn("bin", F.col("item")), num_groups, 0
        )
    grouped = grouped.selectExpr("group", "item", "length", "bin", "0L AS offset")

    emitted = []
    merge = partial(_merge_bins, capacity=capacity)
    while True:
        placements = stored(map_groups(grouped, ["group"], merge, _PLACEMENT_SCHEMA))
        max_open_load, num_open_bins = (
            _get_open_bin_stats(placements, capacity, fill_threshold)
            if num_groups > 1
            else (-1, 0)
        )
        emitted.append(placements.filter(F.col("load") > max_open_load))
        if not num_open_bins:
            break
        num_groups = max(ceil(num_groups / fan_in), ceil(num_open_bins / group_size))
        grouped = _assign_bin_groups(
            placements.filter(F.col("load") <= max_open_load), num_groups, len(emitted)
        )

    packed = items.join(reduce(DataFrame.union, emitted), "item", "left")
    return packed.select("content.*", F.col("bin").alias("sequence_id"), "offset")


def _assign_bin_groups(
    placements: DataFrame, num_groups: int, round_index: int
) -> DataFrame:
    return placements.withColumn(
        "group", F.pmod(F.xxhash64("bin", F.lit(round_index)), F.lit(num_groups))
    )


def _get_open_bin_stats(
    placements: DataFrame, capacity: int, fill_threshold: float
) -> tuple[int, int]:
    """Return the maximum load and count of mergeable underfull bins, or (-1, 0) if none remain."""
    underfull = placements.filter(
        F.col("is_first") & (F.col("load") < fill_threshold * capacity)
    )
    counts_by_load = dict(underfull.groupBy("load").count().collect())
    max_gap = capacity - min(counts_by_load, default=0)
    mergeable_loads = [load for load in counts_by_load if load <= max_gap]
    num_open_bins = sum(counts_by_load[load] for load in mergeable_loads)
    return (max(mergeable_loads), num_open_bins) if num_open_bins > 1 else (-1, 0)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, ready for a data loader.

    Returns ``token_ids`` along with the pieces' ``doc_ids`` and ``offsets``, which are used to
    build an attention mask. The number of pieces per group is bounded by the sequence length.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _pack_best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Run best-fit decreasing and return each item's bin ID and offset in that bin.

    A bin's ID is the index of the first item placed in it.
    """
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    gaps, bins_by_gap = [], defaultdict(deque)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id = item
        gap = capacity
        gap_index = bisect_left(gaps, size)
        if gap_index < len(gaps):
            gap = gaps[gap_index]
            bin_id = bins_by_gap[gap].popleft()
            if not bins_by_gap[gap]:
                del gaps[gap_index]
        bin_ids[item], offsets[item] = bin_id, capacity - gap
        if not bins_by_gap[gap - size]:
            insort(gaps, gap - size)
        bins_by_gap[gap - size].append(bin_id)
    return bin_ids, offsets


def _merge_bins(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack one group's bins as items and return each piece's new bin, offset and bin ``load``."""
    bins, bin_indices = np.unique(pieces["bin"].to_numpy(), return_inverse=True)
    sizes = np.bincount(bin_indices, pieces["length"].to_numpy()).astype(np.int64)
    target_bins, offsets = _pack_best_fit(sizes, capacity)
    loads = np.bincount(target_bins, sizes).astype(np.int64)
    new_bin_indices = target_bins[bin_indices]
    is_first = np.zeros(len(pieces), bool)
    is_first[np.unique(new_bin_indices, return_index=True)[1]] = True
    return pa.table(
        {
            "item": pieces["item"],
            "length": pieces["length"],
            "bin": bins[new_bin_indices],
            "offset": offsets[bin_indices] + pieces["offset"].to_numpy(),
            "load": loads[new_bin_indices],
            "is_first": is_first,
        }
    )
