"""Streaming win predictions based on live odds."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions import returns
from formbook.functions.keys import race_id, race_year_partition_value
from formbook.functions.parsing import from_tenths, parse_positive_int
from formbook.jobs.models import WinModelRun
from formbook.models import win
from formbook.operators.groups import split_by_key_bitmap
from formbook.periods import DEFAULT_TRAIN_THROUGH
from formbook.schemas import START_KEY
from formbook.storage.scratch import materialize
from formbook.streaming.job import StreamingJob
from formbook.streaming.sinks import BatchTable, KeyedTable

_RUNNER = ["race_id", "horse_number"]


class LivePredictions(StreamingJob):
    """Score every quoted runner with the win model, using its latest quote as the odds.

    A new quote changes the probabilities for the whole race, so every race in a batch is rescored.
    Tracking the latest quote needs no streaming state, because duplicate and out-of-order ticks
    never change the maximum.
    """

    name = "live_predictions"
    sources = ("odds_ticks",)

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        train_through: date = DEFAULT_TRAIN_THROUGH,
    ):
        super().__init__(spark, data_dir, output_dir)
        model_run = WinModelRun(spark, data_dir, output_dir)
        self._model = model_run.stored_or_trained(train_through)
        scoring_features = model_run.features.filter(
            F.col("race_date") > self._model.train_through
        )
        self._runners = scoring_features.drop("odds")
        # With a persistent output directory the features come from a join, which is worth
        # materializing even for a single batch.
        self._reads_by_race = output_dir is not None
        self._quotes = BatchTable(
            spark, f"{self.folder}/quotes", race_year_partition_value(), self._latest
        )
        self._scored = KeyedTable(
            spark, f"{self.folder}/forecasts", START_KEY, race_year_partition_value()
        )

    @cached_property
    def _runners_by_race(self) -> DataFrame:
        """A copy range-partitioned by race for file skipping. Pays off from the second batch."""
        return materialize(self._runners.repartitionByRange("race_id"))

    @staticmethod
    def _latest(quotes: DataFrame) -> DataFrame:
        return quotes.groupBy(_RUNNER).agg(F.max("quote").alias("quote"))

    def changes(self, ticks: DataFrame) -> DataFrame:
        odds = from_tenths(parse_positive_int("tansho_odds"))
        quotes = ticks.filter(odds.isNotNull()).select(
            race_id().alias("race_id"),
            parse_positive_int("umaban").alias("horse_number"),
            F.struct("quoted_at", "tick_id", odds.alias("odds")).alias("quote"),
        )
        return quotes.dropna()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._quotes.add(self._latest(batch_df), batch_id)
        min_race_id, max_race_id = batch_df.agg(
            F.min("race_id"), F.max("race_id")
        ).first()
        quotes = self._quotes.matching(batch_df, ["race_id"]).select(
            *_RUNNER, "quote.*"
        )
        runners = self._runners_by_race if self._reads_by_race else self._runners
        self._reads_by_race = True
        candidates, _ = split_by_key_bitmap(
            runners.filter(F.col("race_id").between(min_race_id, max_race_id)),
            batch_df,
            ["race_id"],
        )
        quoted_runners = candidates.join(quotes, _RUNNER)
        predictions = win.with_win_probability(
            self._model, win.win_examples(quoted_runners)
        ).select(
            *START_KEY,
            "quoted_at",
            F.col("odds").alias("live_odds"),
            "market_chance",
            "win_probability",
            returns.expected_return().alias("expected_return"),
            (returns.expected_return() >= returns.TARGET_ROI).alias("is_value"),
        )
        self._scored.upsert(predictions, batch_id)

    def table(self) -> DataFrame:
        return self._scored.rows()


def stream_live_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Rescore races with newly arrived odds and return the predictions."""
    return LivePredictions(spark, data_dir, output_dir).run(every)
