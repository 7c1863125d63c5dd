"""Incrementally load race days into the start feature table without rereading history."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.dataset import RacingData
from formbook.features.cleaning import clean_starts
from formbook.features.table import LookBack, start_feature_table
from formbook.functions.keys import race_date, race_year_partition_value
from formbook.operators.history import (
    History,
    with_career_history,
    with_history_by_start,
)
from formbook.periods import parse_race_day
from formbook.schemas import YEAR
from formbook.session import run_concurrently
from formbook.storage.scratch import materialize
from formbook.storage.tables import StoredTable


class IncrementalFeatureTable:
    """A start feature table that is updated incrementally from stored running totals.

    Each load first writes the state for the next one (per-key totals and each horse's recent form)
    alongside the previous state. Its rows are committed last, together with the list of applied
    loads, so an interrupted load can be retried from the same state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        year_partition = race_year_partition_value()
        self.table = StoredTable(
            spark, f"{folder}/start_features", year_partition, few_files=False
        )

    @property
    def loads(self) -> list[date]:
        """The end date of each applied load."""
        return list(map(date.fromisoformat, self.table.notes.get("loads", [])))

    def apply_load(
        self, through: date, races: DataFrame, results: DataFrame, pedigree: DataFrame
    ) -> DataFrame:
        """Append features for days after the last load, up to ``through``; return the full table.

        A previously applied load is skipped. Any other load that ends before the last applied
        load raises ``ValueError``.
        """
        if through in self.loads:
            return self.table.read()
        if self._covers(through):
            raise ValueError(f"the features already run through {self.loads[-1]}")

        load_dates = [day.isoformat() for day in (*self.loads, through)]
        features = self._new_features(through, races, results, pedigree, final=True)
        self.table.append(
            features.withColumn("load_number", F.lit(len(load_dates))), loads=load_dates
        )
        return self.table.read()

    def features_on(
        self, day: date, races: DataFrame, results: DataFrame, pedigree: DataFrame
    ) -> DataFrame:
        """Return one day's features. Days after the last load are computed but not stored."""
        if self._covers(day):
            features = self.table.read([f"{day.year:04d}"]).drop("load_number")
        else:
            features = self._new_features(day, races, results, pedigree, final=False)
        return features.filter(F.col("race_date") == day)

    def _covers(self, day: date) -> bool:
        return any(day <= through for through in self.loads)

    def _new_features(
        self,
        through: date,
        races: DataFrame,
        results: DataFrame,
        pedigree: DataFrame,
        final: bool,
    ) -> DataFrame:
        # The year predicates are pushed down to the scan; the date predicates alone wouldn't be.
        is_new = (F.col(YEAR) <= f"{through.year:04d}") & (race_date() <= through)
        if last_load_date := max(self.loads, default=None):
            is_new &= (F.col(YEAR) >= f"{last_load_date.year:04d}") & (
                race_date() > last_load_date
            )

        def add_career_history(
            outcomes_df: DataFrame, *histories: History
        ) -> DataFrame:
            # Materialize here so that per-race outcomes are computed once for all histories.
            return self._look_back(
                with_career_history, final, materialize(outcomes_df), *histories
            )

        return start_feature_table(
            clean_starts(races.filter(is_new), results.filter(is_new)),
            pedigree,
            careers_from=add_career_history,
            records_from=partial(self._look_back, with_history_by_start, final),
        )

    def _look_back(
        self,
        add_batch_history: LookBack,
        final: bool,
        rows: DataFrame,
        *histories: History,
    ) -> DataFrame:
        """Add history from this load and earlier ones. If ``final``, write the updated state."""
        load_count = len(self.loads)

        def load_and_update_state(history: History) -> DataFrame | None:
            folder = f"{self._folder}/state/{'-'.join(history.keys)}"
            state_table = StoredTable(self._spark, folder, F.lit(str(load_count + 1)))
            prior_state = state_table.read([str(load_count)]) if load_count else None
            if final:
                state_table.replace(
                    history.closing(rows, prior_state),
                    set(state_table.parts) - {str(load_count)},
                )
            return prior_state

        history_df = add_batch_history(rows, *histories)
        for history, prior_state in zip(
            histories, run_concurrently(self._spark, load_and_update_state, histories)
        ):
            history_df = (
                history_df
                if prior_state is None
                else history.continued(history_df, prior_state)
            )
        return history_df


def refresh_start_features(
    spark: SparkSession, data_dir: str, output_dir: str, race_day: str
) -> DataFrame:
    """Append features for a race day, and any days missed before it, to ``feature_ledger``.

    Only load a day once its results are final: loaded days are never reprocessed or updated.
    """
    data = RacingData(spark, data_dir)
    feature_table = IncrementalFeatureTable(spark, f"{output_dir}/feature_ledger")
    return feature_table.apply_load(
        parse_race_day(race_day), data.races, data.results, data.pedigree
    )
