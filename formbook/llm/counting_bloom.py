"""A counting Bloom filter that rules out most unique values as duplicates (Fan et al., 2000).

Each row increments a few counters selected by its hash. A value with any counter still at 1 is
unique; all others are duplicate candidates. Counters saturate at 2, so a block of 64 fits in two
bitmasks: counters incremented at least ``once``, and counters incremented at least ``twice``.

All of a value's counters are in one block, so the filter is a regular DataFrame that scales with
the data: each partition builds a sketch, sketches merge by block, and a lookup is one equi-join.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.batches import Batches, map_batches

# Gives a false positive rate of about 0.5%.
COUNTERS_PER_ROW = 16

_COUNTERS_PER_VALUE = 4
_BLOCK_BITS = 6
_SKETCH_SCHEMA = "block long, once long, twice long"


def find_duplicate_candidates(
    df: DataFrame, hash_col: str, counters_per_row: float = COUNTERS_PER_ROW
) -> DataFrame:
    """Return the distinct rows whose 64-bit hash in ``hash_col`` may occur more than once.

    There are no false negatives. ``df`` is scanned three times, so it should be materialized.
    """
    num_blocks = 1 + int(df.count() * counters_per_row) // 2**_BLOCK_BITS
    block = F.pmod(hash_col, F.lit(num_blocks))
    mask = _counter_bitmask(hash_col)
    sketch = merge_sketches(df.select(block, mask, F.lit(0).cast("long")))
    saturated = sketch.filter("twice != 0")
    # Deduplicate before the join so heavily repeated rows don't create a hot key.
    all_saturated = (block == saturated["block"]) & (
        mask.bitwiseAND(saturated["twice"]) == mask
    )
    return df.distinct().join(saturated, all_saturated, "left_semi")


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketch rows of ``block``, ``once`` and ``twice`` into one row per block."""
    partial = map_batches(
        sketches.toDF("block", "once", "twice"), _merge_batches, _SKETCH_SCHEMA
    )
    return map_batches(
        partial.repartition("block").sortWithinPartitions("block"),
        _merge_batches,
        _SKETCH_SCHEMA,
    )


def _counter_bitmask(hash_col: str) -> Column:
    """Return a bitmask of the value's counters within its block."""
    rehashed = F.xxhash64(hash_col)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(rehashed, _BLOCK_BITS * n)
        .bitwiseAND(2**_BLOCK_BITS - 1)
        .cast("int")
        for n in range(_COUNTERS_PER_VALUE)
    )
    bits = (F.call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _merge_batches(batches: Batches) -> Batches:
    """Merge each batch by block. If the input is sorted by block, each block is emitted once."""
    pending = []
    for batch in filter(len, batches):
        merged = _merge_sorted_batch(
            pa.Table.from_batches([*pending, batch]).sort_by("block")
        )
        yield merged[:-1]
        pending = [merged[-1:]]
    yield from pending


def _merge_sorted_batch(sorted_table: pa.Table) -> pa.RecordBatch:
    blocks, once, twice = (column.to_numpy().copy() for column in sorted_table.columns)
    # Invariant: row i holds the sum of up to ``width`` rows in its block, starting at i.
    width = 1
    while len(idx := np.flatnonzero(blocks[:-width] == blocks[width:])):
        twice[idx] |= twice[idx + width] | (once[idx] & once[idx + width])
        once[idx] |= once[idx + width]
        width *= 2
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    return pa.record_batch(
        [blocks[starts], once[starts], twice[starts]], schema=sorted_table.schema
    )
