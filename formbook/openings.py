"""Incremental computation of start features, without reprocessing earlier seasons.

A start's features depend on earlier seasons only through running totals per horse, sire, jockey
and pace pattern. These totals are snapshotted at the start of a season. As long as earlier seasons
are unchanged, a new race card or a correction only recomputes its own season and later ones. When
a new season starts, the snapshot is rolled forward.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.features.cleaning import with_parentage
from formbook.features.table import LookBack, with_race_outcomes, start_feature_table
from formbook.functions.keys import race_year_partition_value
from formbook.operators.history import History, with_career_history, with_history
from formbook.schemas import START_KEY
from formbook.session import run_concurrently
from formbook.storage.scratch import briefly_materialized
from formbook.storage.tables import StoredTable


@dataclass(frozen=True)
class SeasonSnapshot:
    """A snapshot of the running totals from earlier seasons.

    Attributes:
        folder: The directory where the totals are stored.
        stamp: The expected fingerprint of the source data. While the stored totals match it,
            ``earlier_starts`` and ``earlier_features`` are not read.
        seasons: Maps each still-valid fingerprint to the last season it covers. Totals with one of
            these fingerprints only need to be updated with the subsequent seasons.
    """

    folder: str
    stamp: str
    earlier_starts: DataFrame
    earlier_features: DataFrame
    pedigree: DataFrame
    seasons: Mapping[str, str] = field(default_factory=dict)

    def features(self, starts: DataFrame) -> DataFrame:
        """Compute features for all clean starts after the snapshot, matching a full recompute."""
        return start_feature_table(
            starts,
            self.pedigree,
            careers_from=partial(
                self._look_back, with_career_history, self._earlier_runs
            ),
            records_from=partial(self._look_back, with_history, self._earlier_bets),
        )

    def _earlier_runs(self, season_filter: Column) -> DataFrame:
        return with_race_outcomes(self.earlier_starts.filter(season_filter))

    def _earlier_bets(self, season_filter: Column) -> DataFrame:
        patterns = self.earlier_features.filter(season_filter).select(
            *START_KEY, "prev_pattern"
        )
        bets = self.earlier_starts.filter(season_filter).join(patterns, list(START_KEY))
        return with_parentage(bets, self.pedigree)

    def _look_back(
        self,
        add_history: LookBack,
        load_earlier_rows: Callable[[Column], DataFrame],
        df: DataFrame,
        *histories: History,
    ) -> DataFrame:
        spark = df.sparkSession
        snapshots = [
            StoredTable(spark, f"{self.folder}/{'-'.join(spec.keys)}")
            for spec in histories
        ]
        if stale_indices := [
            i
            for i, table in enumerate(snapshots)
            if table.notes.get("built_from") != self.stamp
        ]:
            # After an interrupted run, the snapshot tables may end at different seasons.
            last_seasons = {
                i: self.seasons.get(snapshots[i].notes.get("built_from"), "")
                for i in stale_indices
            }
            with briefly_materialized(
                spark, load_earlier_rows(_is_after_season(min(last_seasons.values())))
            ) as earlier_df:

                def refresh_snapshot(i: int) -> None:
                    previous_totals = snapshots[i].read() if last_seasons[i] else None
                    updated_totals = histories[i].closing(
                        earlier_df.filter(_is_after_season(last_seasons[i])),
                        previous_totals,
                    )
                    snapshots[i].replace(updated_totals, built_from=self.stamp)

                run_concurrently(spark, refresh_snapshot, stale_indices)

        result_df = add_history(df, *histories)
        for history, snapshot in zip(histories, snapshots):
            result_df = history.continued(result_df, snapshot.read())
        return result_df


def _is_after_season(season: str) -> Column:
    """Return a predicate matching starts after ``season``, or all starts if ``season`` is empty."""
    return race_year_partition_value() > season if season else F.lit(True)
