"""Streaming jobs over the change feed, in which a later message replaces or deletes a start."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.dataset import RacingData
from formbook.features.changes import message_struct
from formbook.features.starts import label_races, parse_result_numbers
from formbook.functions import keys, pace, returns
from formbook.functions.columns import all_of, alias_columns
from formbook.functions.parsing import from_tenths
from formbook.schemas import DELETE, HORSE, JOCKEY, START_KEY, YEAR
from formbook.streaming.job import StreamingJob, deduplicate_stream
from formbook.streaming.sinks import BatchTable, KeyedTable


def _parse_updates(updates: DataFrame, *value_cols: str) -> DataFrame:
    parsed_df = updates.withColumns(
        {"race_id": keys.race_id(), **parse_result_numbers()}
    )
    return parsed_df.select(
        *START_KEY, message_struct(*value_cols).alias("message"), "update_id"
    )


def _latest_per_start(messages: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the latest message per start. Update mode emits only the starts in each batch.

    A delete stays in the state as a tombstone, so an older message can't restore its start.
    """
    latest = messages.groupBy(*START_KEY).agg(
        F.max("message").alias("latest"), *alias_columns(extra_aggs)
    )
    return latest.select(*START_KEY, "latest.*", *extra_aggs)


def _not_deleted() -> Column:
    return F.col("change_kind") != DELETE


class _ChangeFeedJob(StreamingJob):
    sources = ("result_updates",)
    output_mode = "update"

    @cached_property
    def _starts(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/starts",
            START_KEY,
            keys.race_year_partition_value(),
        )


class CurrentResults(_ChangeFeedJob):
    """Maintains each start's current entry or result, and its count of distinct messages."""

    name = "live_results"
    _VALUES = (JOCKEY, "finish", "odds", "popularity")

    def changes(self, updates: DataFrame) -> DataFrame:
        messages = deduplicate_stream(
            _parse_updates(updates, *self._VALUES), "update_id"
        )
        return _latest_per_start(messages, version_count=F.count("*"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._starts.upsert(batch_df, batch_id, stands=_not_deleted())

    def table(self) -> DataFrame:
        return self._starts.read().select(
            *START_KEY, "update_id", "issued_at", *self._VALUES, "version_count"
        )


class JockeyRoi(_ChangeFeedJob):
    """Maintains ROI per jockey and season. A correction retracts its start's prior contribution."""

    name = "live_jockey_roi"

    @cached_property
    def _seasons(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/seasons", merge=self._add_up)

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in returns.bet_totals())
        is_all_zero = all_of(F.col(name) == 0 for name in returns.bet_totals())
        return totals.groupBy(YEAR, JOCKEY).agg(*sums).filter(~is_all_zero)

    @staticmethod
    def _totals(rides: DataFrame, sign: int) -> DataFrame:
        signed_totals = {
            name: total * sign for name, total in returns.bet_totals().items()
        }
        return rides.groupBy(YEAR, JOCKEY).agg(*alias_columns(signed_totals))

    def changes(self, updates: DataFrame) -> DataFrame:
        return _latest_per_start(
            _parse_updates(updates, YEAR, JOCKEY, "finish", "odds")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid_ride = _not_deleted() & keys.is_known(JOCKEY) & (F.col("odds") > 0)
        deltas = self._totals(batch_df.filter(is_valid_ride), 1)
        if self._starts.stored.exists:
            previous_rides = self._starts.matching(batch_df, START_KEY)
            deltas = self._totals(previous_rides, -1).union(deltas)
        # Write the totals first: the deltas are computed against the rides before this batch.
        self._seasons.add(deltas, batch_id)
        self._starts.upsert(batch_df, batch_id, stands=is_valid_ride)

    def table(self) -> DataFrame:
        return self._seasons.read().select(
            YEAR,
            JOCKEY,
            F.col("race_count").alias("ride_count"),
            "win_count",
            from_tenths("win_tenths").alias("win_odds_sum"),
            returns.roi().alias("roi"),
        )


class RacePace(_ChangeFeedJob):
    """Classifies each race's pace from the finishes reported so far, updating on every change."""

    name = "live_race_pace"

    @cached_property
    def _races(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/races",
            ["race_id"],
            keys.race_year_partition_value(),
        )

    @cached_property
    def _fields(self) -> DataFrame:
        races = RacingData(self.spark, self.data_dir).races
        return label_races(races).select("race_id", "field_size")

    def changes(self, updates: DataFrame) -> DataFrame:
        return _latest_per_start(_parse_updates(updates, "finish", "corner1"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._starts.upsert(
            batch_df, batch_id, stands=_not_deleted() & (F.col("finish") >= 1)
        )
        affected_races = batch_df.select("race_id").distinct()
        # An affected race with no remaining finishes still needs a row so the upsert deletes it.
        pace_inputs = (
            self._starts.matching(batch_df, ["race_id"])
            .unionByName(
                self._fields.join(affected_races, "race_id", "left_semi"), True
            )
            .unionByName(affected_races, True)
        )
        pace_stats = pace_inputs.groupBy("race_id").agg(
            F.count(HORSE).alias("reported_count"),
            F.min("field_size").alias("field_size"),
            F.count_if(pace.ran_in_front()).alias("lead_horse_count"),
            F.avg(pace.leader_finish()).alias("lead_horse_avg_rank"),
        )
        classified_df = pace_stats.withColumn(
            "pace_type", pace.pace_type("lead_horse_avg_rank", "field_size")
        )
        self._races.upsert(classified_df, batch_id, stands=F.col("reported_count") > 0)

    def table(self) -> DataFrame:
        return self._races.rows()


def stream_current_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update and return the live table of current entries and results."""
    return CurrentResults(spark, data_dir, output_dir).run(every)


def stream_jockey_roi(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update and return the live table of jockey ROI per season."""
    return JockeyRoi(spark, data_dir, output_dir).run(every)


def stream_race_pace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update and return the live table of race paces."""
    return RacePace(spark, data_dir, output_dir).run(every)
