"""Aggregate events over a fixed lookback period for each probe row, without a range join.

Time is bucketed into blocks as long as the period, so a probe's lookback covers a prefix of its own
block and a suffix of the previous one. Running aggregates from both ends of each block cover every
probe, whereas a range join would produce a row per matching probe and event.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.columns import all_not_null, alias_columns, zero_if_null

_EVENT_AGGREGATES = {"event_count": F.sum, "first_event": F.min, "last_event": F.max}


def with_events_before(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    period: timedelta,
    probe_time: str,
    event_time: str,
    event: Column,
) -> DataFrame:
    """Add ``event_count``, ``first_event`` and ``last_event`` to probe rows, which must be distinct.

    The aggregates cover events with matching keys from ``period`` before the probe time up to that
    time, both inclusive. First and last are the minimum and maximum ``event``. Null keys never
    match.
    """
    period_micros = period // timedelta(microseconds=1)

    def build_block_columns(
        time_col: str, blocks_back: Column | int
    ) -> dict[str, Column]:
        offset = F.pmod(F.unix_micros(time_col), F.lit(period_micros))
        return {
            "_block": F.unix_micros(time_col) - offset - blocks_back * period_micros,
            "_offset": offset,
        }

    events_by_time = (
        events.filter(all_not_null(*keys))
        .groupBy(*keys, *alias_columns(build_block_columns(event_time, 0)))
        .agg(
            F.count("*").alias("event_count"),
            F.min(event).alias("first_event"),
            F.max(event).alias("last_event"),
        )
    )
    exploded_probes = probes.withColumn(
        "_back", F.explode(F.lit([0, 1]).cast("array<long>"))
    )
    timeline = exploded_probes.withColumns(
        build_block_columns(probe_time, F.col("_back"))
    ).unionByName(events_by_time, True)

    block_window = Window.partitionBy(*keys, "_block")
    prefix_window = block_window.orderBy("_offset")
    suffix_window = block_window.orderBy(F.desc("_offset"))
    partial_aggs = {
        name: F.when(F.col("_back") == 0, agg_fn(name).over(prefix_window)).otherwise(
            agg_fn(name).over(suffix_window)
        )
        for name, agg_fn in _EVENT_AGGREGATES.items()
    }
    return (
        timeline.withColumns(partial_aggs)
        .filter(F.col("_back").isNotNull())
        .groupBy(*probes.columns)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in _EVENT_AGGREGATES.items()))
        .withColumn("event_count", zero_if_null("event_count"))
    )
