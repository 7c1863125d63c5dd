"""Streaming jobs over live win odds."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.keys import race_id, race_year_partition_value
from formbook.functions.parsing import from_tenths, parse_positive_int
from formbook.operators.intervals import with_events_before
from formbook.schemas import DELETE, HORSE, RACE_KEY, SCHEMAS, START_KEY
from formbook.streaming.job import StreamingJob, deduplicate_stream
from formbook.streaming.sinks import BatchTable, KeyedTable

PERIOD = "5 minutes"
MAX_DELAY = timedelta(minutes=10)
DRIFT_PERIOD = timedelta(hours=2)

_RUNNER = ("race_id", "umaban")
_KEYED_RUNNER = (*_RUNNER, *RACE_KEY)


def _odds() -> Column:
    return from_tenths(parse_positive_int("tansho_odds"))


def _quote() -> Column:
    """Wrap a tick's odds in a struct that sorts by quote time, then tick ID."""
    return F.struct("quoted_at", "tick_id", "odds")


class OddsWindows(StreamingJob):
    """Aggregate each runner's open, close, low and high odds over five-minute tumbling windows.

    Lateness is based on a tick's ``quoted_at`` and ``received_at`` rather than a watermark, so the
    result does not depend on how ticks are batched or replayed.
    """

    name = "odds_windows"
    sources = ("odds_ticks",)

    @cached_property
    def set_aside(self) -> BatchTable:
        """Quarantine table of rejected ticks, with a ``reason`` of ``unreadable`` or ``late``."""
        return BatchTable(self.spark, f"{self.folder}/set_aside", F.col("reason"))

    @cached_property
    def _periods(self) -> BatchTable:
        return BatchTable(
            self.spark,
            f"{self.folder}/periods",
            race_year_partition_value(),
            self._combine,
        )

    @staticmethod
    def _combine(partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy(*_RUNNER, "window_start").agg(
            F.min("open").alias("open"),
            F.max("close").alias("close"),
            F.min("low_odds").alias("low_odds"),
            F.max("high_odds").alias("high_odds"),
            F.sum("tick_count").alias("tick_count"),
        )

    def changes(self, ticks: DataFrame) -> DataFrame:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("quoted_at")
        is_late = delay_micros > MAX_DELAY // timedelta(microseconds=1)
        reason = F.when(_odds().isNull(), "unreadable").when(is_late, "late")
        return deduplicate_stream(ticks, "tick_id").withColumns(
            {"odds": _odds(), "reason": reason}
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        rejected_ticks = batch_df.filter(F.col("reason").isNotNull())
        self.set_aside.add(
            rejected_ticks.select(*SCHEMAS["odds_ticks"].names, "reason"), batch_id
        )
        partial_aggregates = batch_df.filter(F.col("reason").isNull()).select(
            race_id().alias("race_id"),
            "umaban",
            F.window("quoted_at", PERIOD)["start"].alias("window_start"),
            *(_quote().alias(name) for name in ("open", "close")),
            *(F.col("odds").alias(name) for name in ("low_odds", "high_odds")),
            F.lit(1).alias("tick_count"),
        )
        self._periods.add(self._combine(partial_aggregates), batch_id)

    def table(self) -> DataFrame:
        return self._periods.read().select(
            *_RUNNER,
            "window_start",
            F.col("open.odds").alias("open_odds"),
            F.col("close.odds").alias("close_odds"),
            "low_odds",
            "high_odds",
            "tick_count",
        )


class OddsDrift(StreamingJob):
    """Join each reported finish to its earlier quotes; ``drift`` below 1 means the odds shortened.

    A stream-stream outer join would require a watermark and drop very late rows. Instead, both
    streams are stored and the join is recomputed for every race in the micro-batch.
    """

    name = "odds_drift"
    sources = ("result_updates", "odds_ticks")

    @cached_property
    def _feed(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/feed", race_year_partition_value()
        )

    @cached_property
    def _matches(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/matches",
            ["update_id"],
            race_year_partition_value(),
        )

    def changes(self, updates: DataFrame, ticks: DataFrame) -> DataFrame:
        parsed_columns = {"race_id": race_id(), "odds": _odds()}
        finishes = (
            updates.withColumns(
                {**parsed_columns, "finish": parse_positive_int("kakutei_chakujun")}
            )
            .filter((F.col("change_kind") != DELETE) & F.col("finish").isNotNull())
            .select(*_KEYED_RUNNER, "odds", "update_id", "issued_at", HORSE, "finish")
        )
        quotes = ticks.withColumns(parsed_columns).select(
            *_KEYED_RUNNER, "odds", "tick_id", "quoted_at"
        )
        feed = finishes.unionByName(
            quotes.dropna(subset="odds"), allowMissingColumns=True
        )
        return deduplicate_stream(feed, "update_id", "tick_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._feed.add(batch_df, batch_id)
        feed = self._feed.matching(batch_df, ["race_id"])
        is_tick = F.col("tick_id").isNotNull()
        joined_df = with_events_before(
            probes=feed.filter(~is_tick).drop("tick_id", "quoted_at"),
            events=feed.filter(is_tick),
            keys=_KEYED_RUNNER,
            period=DRIFT_PERIOD,
            probe_time="issued_at",
            event_time="quoted_at",
            event=_quote(),
        )
        drift_df = joined_df.select(
            "update_id",
            *START_KEY,
            "finish",
            F.col("odds").alias("final_odds"),
            F.col("event_count").alias("tick_count"),
            F.col("first_event.odds").alias("first_odds"),
            F.col("last_event.odds").alias("last_odds"),
            (F.col("odds") / F.col("first_event.odds")).alias("drift"),
        )
        self._matches.upsert(drift_df, batch_id)

    def table(self) -> DataFrame:
        return self._matches.rows()


def stream_odds_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update and return the five-minute window aggregates of live odds."""
    return OddsWindows(spark, data_dir, output_dir).run(every)


def stream_odds_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update and return the table of results joined to their earlier odds."""
    return OddsDrift(spark, data_dir, output_dir).run(every)
