"""Detect hot keys and route their rows to a skew-safe code path.

A race has a dozen runners and a horse a few dozen starts, so a window over either is cheap: one
shuffle with small partitions. But a placeholder ID or a heavily duplicated row can make up a third
of a table. Operators therefore check for skew first and distribute only the hot keys' rows across
many tasks. Both paths return the same rows; the check only affects how the work is partitioned.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.storage.scratch import materialize

# A key is hot when it exceeds a quarter of an average task's rows and has more rows than any real
# race or career. This session setting overrides both thresholds with a fixed row count.
HOT_KEY_ROWS_SETTING = "spark.formbook.crowdedKeyRows"
_HOT_KEY_TASK_FRACTION = 0.25
_MIN_HOT_KEY_ROWS = 5_000

# Keys are counted by hash bucket, so the check shuffles and collects a bounded number of counts.
_NUM_BUCKETS = 2**16
_HOT_BUCKETS_METADATA_KEY = "crowded_buckets"
_ROW_COUNT_METADATA_KEY = "checked_rows"

# Maximum number of rows that a task should sort or group at once.
TASK_ROWS = 300_000
# Minimum number of rows that justifies a separate task.
_MIN_TASK_ROWS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def _hash_bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_NUM_BUCKETS))


def _get_hot_key_threshold(spark: SparkSession, total_rows: int) -> float:
    configured = spark.conf.get(HOT_KEY_ROWS_SETTING, None)
    rows_per_task = total_rows / int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        int(configured)
        if configured
        else max(rows_per_task * _HOT_KEY_TASK_FRACTION, _MIN_HOT_KEY_ROWS)
    )


def _measure_skew(rows: DataFrame, keys: Sequence[str]) -> list[dict]:
    """Return the row count and hot hash buckets for each key column.

    A bucket is hot when its size exceeds the hot key threshold plus twice the average bucket size.
    """
    buckets = rows.select(
        F.posexplode(F.array(*map(_hash_bucket, keys))).alias("key", "bucket")
    )
    counts = buckets.groupBy("key", "bucket").count().toArrow().to_pandas()
    total_rows = counts["count"].sum() // len(keys)
    threshold = _get_hot_key_threshold(rows.sparkSession, total_rows) + 2 * (
        total_rows // _NUM_BUCKETS
    )
    hot_counts = counts[counts["count"] > threshold]
    hot_buckets_per_key = (
        sorted(hot_counts.bucket[hot_counts.key == i]) for i in range(len(keys))
    )
    return [
        {
            _HOT_BUCKETS_METADATA_KEY: hot_buckets,
            _ROW_COUNT_METADATA_KEY: int(total_rows),
        }
        for hot_buckets in hot_buckets_per_key
    ]


def _noted(rows: DataFrame, metadata_by_key: Mapping[str, dict]) -> DataFrame:
    annotated_columns = {
        key: F.col(key).alias(key, metadata=rows.schema[key].metadata | metadata)
        for key, metadata in metadata_by_key.items()
    }
    return rows.select(*(annotated_columns.get(name, name) for name in rows.columns))


def with_skew_metadata(rows: DataFrame, *keys: str) -> DataFrame:
    """Measure skew for all unchecked key columns in one pass and record it as column metadata.

    The metadata is preserved through filters, joins and materialization, so downstream operators
    don't have to repeat the check.
    """
    unchecked_keys = [
        key
        for key in keys
        if _HOT_BUCKETS_METADATA_KEY not in rows.schema[key].metadata
    ]
    return (
        _noted(rows, dict(zip(unchecked_keys, _measure_skew(rows, unchecked_keys))))
        if unchecked_keys
        else rows
    )


def _get_hot_buckets(rows: DataFrame, key: str) -> list[int]:
    return with_skew_metadata(rows, key).schema[key].metadata[_HOT_BUCKETS_METADATA_KEY]


def has_hot_keys(rows: DataFrame, key: str) -> bool:
    """Return whether the key column contains any hot keys."""
    return bool(_get_hot_buckets(rows, key))


def repartition_bounded(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by a key with skew metadata, targeting at most ``TASK_ROWS`` rows per partition.

    Spark sizes partitions by compressed bytes, which puts millions of narrow rows in each. Every
    sort and aggregate that shares the shuffle then buffers all of them at the same time.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(get_recorded_row_count(rows, key) / (TASK_ROWS * cores))
    return (
        rows.repartition(num_waves * cores, key)
        if num_waves > 1
        else rows.repartition(key)
    )


def get_recorded_row_count(rows: DataFrame, key: str) -> int:
    """Return the row count recorded by the key column's skew check, or 0 if it is unchecked."""
    return rows.schema[key].metadata.get(_ROW_COUNT_METADATA_KEY, 0)


def bounded_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that targets at most ``TASK_ROWS`` rows per partition.

    Intended for shuffles that Spark can't resize.
    """
    cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(row_count / (TASK_ROWS * cores))
    # Use at least two partitions, because a join would reshuffle a single one.
    return (
        num_waves * cores
        if num_waves > 1
        else max(2, min(cores, row_count // _MIN_TASK_ROWS))
    )


def is_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate for the rows that :func:`route_by_skew` would treat as hot."""
    return _hash_bucket(key).isin(_get_hot_buckets(rows, key))


def route_by_skew(
    rows: DataFrame, key: str, ordinary: Transform, crowded: Transform
) -> DataFrame:
    """Apply ``crowded`` to rows with hot keys and ``ordinary`` to the rest, then union the results.

    The input to ``crowded`` is materialized, so it can be read more than once.
    """
    hot_buckets = _get_hot_buckets(rows, key)
    if not hot_buckets:
        return ordinary(_noted(rows, {key: {_HOT_BUCKETS_METADATA_KEY: []}}))
    is_hot = _hash_bucket(key).isin(hot_buckets)
    hot_rows = materialize(rows.where(is_hot).hint("rebalance"))
    combined = ordinary(
        _noted(rows.where(~is_hot), {key: {_HOT_BUCKETS_METADATA_KEY: []}})
    ).unionByName(crowded(hot_rows))
    return _noted(combined, {key: {_HOT_BUCKETS_METADATA_KEY: hot_buckets}})
