"""Count singleton keys (hashed keys that occur exactly once) per owner.

Spark's per-row overhead far exceeds the size of a key, so keys are shuffled as packed binary
arrays. Each task buffers a bounded batch of keys, deduplicates it, and emits one row per shard of
the key space. The counts are shuffled by owner in the same way. The number of shards scales with
the input to keep each one small, and a hot key is sent to its shard only once per batch.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formbook.llm.batches import Batches, to_binary_array, map_batches, map_groups
from formbook.llm.shingles import mix64

KEYS_PER_BATCH = 2**20
# Keys of this kind count for no owner, but still prevent matching keys from being singletons.
UNCOUNTED_KIND = 3

# Within a shard, a key is identified by a 32-bit tag whose lowest two bits encode its kind.
_KIND_BITS = 2


class KeyBatch(NamedTuple):
    """Uniformly distributed 64-bit keys, each with its owner ID and kind index."""

    keys: np.ndarray
    owners: np.ndarray
    kinds: np.ndarray


def count_singleton_keys(
    df: DataFrame,
    extract_keys: Callable[[Batches], Iterator[KeyBatch]],
    kinds: Sequence[str],
    expected_keys: int,
    batch_size: int = KEYS_PER_BATCH,
) -> DataFrame:
    """Return each ``owner`` of singleton keys, with a count column for each of ``kinds``.

    Counts are lower bounds: about one key in a thousand is missed because of a tag collision.
    ``expected_keys`` determines the number of shards, and may be off by a small factor.
    """
    if len(kinds) > UNCOUNTED_KIND:
        raise ValueError(f"keys are of at most {UNCOUNTED_KIND} kinds")
    shards = 1 + expected_keys // batch_size

    def shard_batches(batches: Batches) -> Batches:
        return (
            _shard_keys(batch, shards)
            for batch in _rebatch_keys(extract_keys(batches), batch_size)
        )

    keys = map_batches(df, shard_batches, "shard long, tags binary, owners binary")
    count_shard = partial(_count_shard_singletons, kinds=len(kinds), shards=shards)
    counts = map_groups(
        keys, ["shard"], count_shard, "shard long, owners binary, counts binary"
    )
    schema = ", ".join(f"{name} long" for name in ("owner", *kinds))
    return map_groups(
        counts, ["shard"], partial(_sum_counts_by_owner, kinds=kinds), schema
    )


def _rebatch_keys(
    key_batches: Iterable[KeyBatch], batch_size: int
) -> Iterator[KeyBatch]:
    buffer, num_keys = [], 0
    for batch in key_batches:
        buffer.append(batch)
        num_keys += len(batch.keys)
        if num_keys >= batch_size:
            yield KeyBatch(*map(np.concatenate, zip(*buffer)))
            buffer, num_keys = [], 0
    if num_keys:
        yield KeyBatch(*map(np.concatenate, zip(*buffer)))


def _shard_keys(batch: KeyBatch, shards: int) -> pa.RecordBatch:
    keys = batch.keys.view(np.uint64)
    kinds = batch.kinds.astype(np.uint32)
    indices, frequencies = _unique_with_counts(keys)
    kinds[indices[frequencies > 1]] = UNCOUNTED_KIND
    # Restore input order so each owner's keys are contiguous and the owner IDs compress well.
    indices.sort()
    keys = keys[indices]
    tags = keys.astype(np.uint32) << _KIND_BITS | kinds[indices]
    return _serialize_by_shard(
        (keys >> 32) % shards, tags=tags, owners=batch.owners[indices]
    )


def _count_shard_singletons(parcels: pa.Table, kinds: int, shards: int) -> pa.Table:
    tags = _deserialize_array(parcels["tags"], np.uint32)
    indices, frequencies = _unique_with_counts(tags >> _KIND_BITS)
    singleton_indices = indices[
        (frequencies == 1) & (tags[indices] & UNCOUNTED_KIND != UNCOUNTED_KIND)
    ]
    owners, owner_indices = np.unique(
        _deserialize_array(parcels["owners"], np.int64)[singleton_indices],
        return_inverse=True,
    )
    bin_indices = owner_indices * kinds + (tags[singleton_indices] & UNCOUNTED_KIND)
    counts = np.bincount(bin_indices, minlength=len(owners) * kinds).astype(np.uint32)
    counts = counts.view(f"V{kinds * counts.itemsize}")
    return pa.table(
        _serialize_by_shard(mix64(owners) % shards, owners=owners, counts=counts)
    )


def _sum_counts_by_owner(parcels: pa.Table, kinds: Sequence[str]) -> pa.Table:
    owners, owner_indices = np.unique(
        _deserialize_array(parcels["owners"], np.int64), return_inverse=True
    )
    counts = _deserialize_array(parcels["counts"], np.uint32).reshape(-1, len(kinds))
    totals = (
        np.bincount(owner_indices, kind_counts).astype(np.int64)
        for kind_counts in counts.T
    )
    return pa.table([owners, *totals], ["owner", *kinds])


def _unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, and that value's count."""
    order = np.argsort(values)
    sorted_values = values[order]
    starts = np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    )
    return order[starts], np.diff(starts, append=len(values))


def _serialize_by_shard(shard_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per shard, with that shard's values of each column packed as bytes."""
    shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    order = np.argsort(shard_ids, kind="stable")
    sorted_ids = shard_ids[order].astype(np.int64)
    offsets = np.append(np.flatnonzero(np.diff(sorted_ids, prepend=-1)), len(order))
    packed = {
        name: to_binary_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": sorted_ids[offsets[:-1]], **packed})


def _deserialize_array(parcels: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(parcels.to_pylist()), dtype)
