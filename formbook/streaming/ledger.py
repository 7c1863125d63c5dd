"""A streaming ledger of value bets, updated from live odds and the results change feed."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.betting.ledger import (
    SEASON,
    SEASON_TOTAL_COLUMNS,
    compute_season_standings,
    aggregate_season_totals,
    settle_bets,
)
from formbook.features.changes import message_struct
from formbook.functions.columns import all_of
from formbook.functions.keys import race_id, race_year_partition_value
from formbook.functions.parsing import from_tenths, parse_int, parse_positive_int
from formbook.schemas import START_KEY
from formbook.storage.scratch import briefly_materialized
from formbook.streaming.predictions import LivePredictions
from formbook.streaming.sinks import BatchTable, KeyedTable


class BetLedger(LivePredictions):
    """Track each quoted runner's bet, resettling it when its race gets a new quote or message.

    The two feeds are unioned into one stream, so they share a checkpoint and batch ID. Each side's
    latest row is stored in a table rather than in streaming state, so the two can arrive in either
    order and with any delay.
    """

    name = "bet_ledger"
    sources = ("odds_ticks", "result_updates")

    @cached_property
    def _messages(self) -> BatchTable:
        path = f"{self.folder}/messages"
        return BatchTable(
            self.spark, path, race_year_partition_value(), _latest_messages
        )

    @cached_property
    def _bets(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/bets", START_KEY, race_year_partition_value()
        )

    @cached_property
    def _seasons(self) -> BatchTable:
        return _season_table(self.spark, self.folder)

    def changes(self, ticks: DataFrame, updates: DataFrame) -> DataFrame:
        result_columns = {
            "race_id": race_id(),
            "finish": parse_int("kakutei_chakujun"),
            "odds": from_tenths(parse_positive_int("tansho_odds")),
        }
        parsed_updates = updates.withColumns(result_columns)
        messages = parsed_updates.select(
            *START_KEY, message_struct("finish", "odds").alias("message")
        )
        return super().changes(ticks).unionByName(messages, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df.dropna(subset="quote"), batch_id)
        self._messages.add(
            _latest_messages(batch_df.dropna(subset="message")), batch_id
        )
        latest_results = self._messages.matching(batch_df, ["race_id"]).select(
            *START_KEY, "message.*"
        )
        settled_bets = settle_bets(
            self._scored.matching(batch_df, ["race_id"]), latest_results
        )
        with briefly_materialized(self.spark, settled_bets) as bets:
            season_deltas = aggregate_season_totals(bets)
            if self._bets.stored.exists:
                previous_bets = self._bets.matching(batch_df, ["race_id"])
                season_deltas = season_deltas.union(
                    aggregate_season_totals(previous_bets, -1)
                )
            # Write the totals first: the deltas are relative to the bets stored before this batch.
            self._seasons.add(season_deltas, batch_id)
            self._bets.upsert(bets, batch_id)

    def table(self) -> DataFrame:
        return self._bets.rows()


def _latest_messages(messages: DataFrame) -> DataFrame:
    return messages.groupBy(*START_KEY).agg(F.max("message").alias("message"))


def _season_table(spark: SparkSession, folder: str) -> BatchTable:
    def merge_totals(partial_totals: DataFrame) -> DataFrame:
        totals = partial_totals.groupBy(SEASON).agg(
            *(F.sum(name).alias(name) for name in SEASON_TOTAL_COLUMNS)
        )
        return totals.filter(~all_of(F.col(name) == 0 for name in SEASON_TOTAL_COLUMNS))

    return BatchTable(spark, f"{folder}/seasons", merge=merge_totals)


def stream_bet_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the value bet ledger from new odds and results and return it."""
    return BetLedger(spark, data_dir, output_dir).run(every)


def bet_ledger_seasons(spark: SparkSession, output_dir: str) -> DataFrame:
    """Summarize a stored ledger by race year: stakes, returns and whether the target was met."""
    totals = _season_table(spark, f"{output_dir}/{BetLedger.name}").read()
    return compute_season_standings(totals).orderBy(SEASON)
