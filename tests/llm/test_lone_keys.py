"""Test counts of singleton keys (keys that occur exactly once) against an in-memory reference."""

from collections import Counter

import numpy as np
import pytest

from formbook.llm import lone_keys
from formbook.llm.lone_keys import UNCOUNTED_KIND, KeyBatch, count_singleton_keys
from tests.llm.corpora import to_multiset


def collect_key_counts(spark, rows: list[tuple], keys_per_batch: int) -> Counter:
    def to_key_batches(batches):
        return (
            KeyBatch(*(column.to_numpy() for column in batch.columns))
            for batch in batches
        )

    keys_df = spark.createDataFrame(rows, "key long, owner long, kind int")
    return to_multiset(
        count_singleton_keys(
            keys_df, to_key_batches, ["a", "b"], len(rows), keys_per_batch
        )
    )


@pytest.mark.parametrize("keys_at_once", [7, 10_000])
def test_singleton_counts_match_reference(spark, scattered, rng, keys_at_once):
    keys = [rng.getrandbits(64) - 2**63 for _ in range(1500)]
    owners = [-(2**63), *range(40), 2**63 - 1]
    sampled_keys = [*rng.choices(keys, k=2000), *[keys[0]] * 1000]
    rows = [
        (key, rng.choice(owners), rng.choice([0, 1, UNCOUNTED_KIND]))
        for key in sampled_keys
    ]
    key_counts = Counter(sampled_keys)
    singleton_counts = Counter(
        (owner, kind) for key, owner, kind in rows if key_counts[key] == 1
    )
    expected = [
        (owner, singleton_counts[owner, 0], singleton_counts[owner, 1])
        for owner in owners
        if singleton_counts[owner, 0] or singleton_counts[owner, 1]
    ]
    assert collect_key_counts(spark, rows, keys_at_once) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(5, 1, 0), (5, 2, 1)]])
def test_returns_no_rows_without_singleton_keys(spark, rows):
    assert not collect_key_counts(spark, rows, 10)


def test_sharding_emits_one_row_per_shard_and_deduplicates_hot_keys(rng):
    keys = np.array([*(rng.getrandbits(63) for _ in range(5000)), *[17] * 5000])
    batch = KeyBatch(keys, np.arange(len(keys)), np.zeros(len(keys), np.uint8))
    shard_rows = lone_keys._shard_keys(batch, shards=8)
    assert len(shard_rows) == 8
    assert len(lone_keys._deserialize_array(shard_rows["tags"], np.uint32)) == 5001
