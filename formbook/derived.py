"""Per-start tables that are materialized by one job and read by downstream jobs."""

from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.betting.market import with_market_probability
from formbook.dataset import LABEL_COLUMNS, RacingData, find_stale_partitions
from formbook.features.catalog import feature_catalog
from formbook.features.cleaning import clean_starts, rejected_results
from formbook.features.table import start_feature_table
from formbook.functions.keys import race_year_partition_value
from formbook.openings import SeasonSnapshot
from formbook.periods import YearRange
from formbook.schemas import START_KEY
from formbook.seasons import SeasonFingerprints
from formbook.storage.scratch import create_scratch_folder
from formbook.storage.tables import StoredTable

# The input extracts of each table.
_INPUTS = {
    "clean_starts": ("races", "results"),
    "rejected_results": ("races", "results"),
    "start_feature_table": ("races", "results", "pedigree"),
    "feature_catalog": ("races", "results", "pedigree", "payouts"),
}


class DerivedTables:
    """The derived tables in ``output_dir``, each built only if it is missing or its input changed.

    Without an ``output_dir``, tables are written to a scratch folder scoped to the application.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        years: YearRange | None = None,
    ):
        self.spark = spark
        self.data = RacingData(spark, data_dir, years)
        self.folder = output_dir or create_scratch_folder(spark)
        self._lasting = output_dir is not None

    def stamp(self, name: str, through: int | None = None) -> str:
        """Return the expected input fingerprint of the table, or of its rows ``through`` a year."""
        if through and name == "start_feature_table" and self._seasons:
            return self._seasons.through(through)
        return (
            self.data.stamp(*_INPUTS[name], through=through)
            if self._lasting
            else self.folder
        )

    @cached_property
    def _seasons(self) -> SeasonFingerprints | None:
        """Season fingerprints; None unless the tables are persistent and their input is stored by year."""
        if not self._lasting or self.data.part_stamps("races", "results") is None:
            return None
        return SeasonFingerprints(self.spark, self.data, f"{self.folder}/season_sires")

    def clean_starts(self) -> DataFrame:
        """Return one typed row per race and known horse, rebuilding only years whose input changed."""
        name, data = "clean_starts", self.data
        table = self._by_year(name)
        if not self._is_current(name):
            fingerprint = self.stamp(name)
            partition_fingerprints = data.part_stamps(*_INPUTS[name])
            stale_partitions = find_stale_partitions(table, partition_fingerprints)
            df = clean_starts(
                data.in_parts("races", stale_partitions),
                data.in_parts("results", stale_partitions),
            )
            table.replace(
                df,
                stale_partitions,
                built_from=fingerprint,
                parts_built_from=partition_fingerprints,
            )
        return table.read()

    def rejected_results(self) -> DataFrame:
        """Return the result rows rejected during cleaning, partitioned by reason."""
        data, reason = self.data, F.col("reason")
        return self._current(
            "rejected_results",
            lambda: rejected_results(data.races, data.results),
            reason,
        )

    def start_features(self) -> DataFrame:
        """Return each start's core pre-race features, rebuilding from the first changed year onward."""
        name = "start_feature_table"
        table = self._by_year(name)
        if not self._is_current(name):
            fingerprint = self.stamp(name)
            partition_fingerprints = self._seasons and self._seasons.cumulative()
            df, stale_partitions = self._stale_features(table, partition_fingerprints)
            table.replace(
                df,
                stale_partitions,
                built_from=fingerprint,
                parts_built_from=partition_fingerprints,
            )
        return table.read()

    def _stale_features(
        self, table: StoredTable, partition_fingerprints: dict[str, str] | None
    ) -> tuple[DataFrame, list[str] | None]:
        """Return recomputed feature rows and the partitions to overwrite (None for the whole table)."""
        pedigree = self.data.pedigree
        stale_partitions = find_stale_partitions(table, partition_fingerprints)
        if stale_partitions == []:
            return table.read([]), []
        valid_partitions = (
            []
            if stale_partitions is None
            else sorted(set(table.parts) - set(stale_partitions))
        )
        use_stored_starts = valid_partitions or self._is_current("clean_starts")
        starts = self.clean_starts() if use_stored_starts else self.data.clean_starts
        if not valid_partitions:
            return start_feature_table(starts, pedigree), None
        starts_table = StoredTable(self.spark, f"{self.folder}/clean_starts")
        history_dfs = starts_table.read(valid_partitions), table.read(valid_partitions)
        folder = f"{self.folder}/opening_totals"
        seasons = {
            partition_fingerprints[partition]: partition
            for partition in valid_partitions
        }
        snapshot = SeasonSnapshot(
            folder,
            partition_fingerprints[valid_partitions[-1]],
            *history_dfs,
            pedigree,
            seasons,
        )
        return snapshot.features(starts_table.read(stale_partitions)), stale_partitions

    def catalog(self) -> DataFrame:
        """Return all pre-race features for each start."""
        return self._current(
            "feature_catalog",
            lambda: feature_catalog(
                self.clean_starts(), self.data.pedigree, self.data.payouts
            ),
        )

    def labels(self) -> DataFrame:
        """Return each start's key and the label columns used to settle bets."""
        return self.clean_starts().select(*START_KEY, *LABEL_COLUMNS)

    def labelled_features(self) -> DataFrame:
        """Return start features with labels; features are stored only if a later job could read them."""
        if not self._lasting:
            return self.data.labelled_features
        labels = self.labels()
        return self.start_features().join(labels, list(START_KEY))

    def priced_features(self, omit: Collection[str] = ()) -> DataFrame:
        """Return :meth:`labelled_features` plus ``market_chance``, computed while the rows are narrow."""
        passthrough_columns = (*LABEL_COLUMNS, "market_chance")
        if not self._lasting:
            starts = with_market_probability(self.data.clean_starts)
            return start_feature_table(
                starts, self.data.pedigree, passthrough_columns, omit=omit
            )
        labels = with_market_probability(self.clean_starts()).select(
            *START_KEY, *passthrough_columns
        )
        return self.start_features().join(labels, list(START_KEY)).drop(*omit)

    def _by_year(self, name: str) -> StoredTable:
        """Return a year-partitioned table for already shuffled rows, which need no repartition on write."""
        return StoredTable(
            self.spark,
            f"{self.folder}/{name}",
            race_year_partition_value(),
            few_files=False,
        )

    def _is_current(self, name: str) -> bool:
        table = StoredTable(self.spark, f"{self.folder}/{name}")
        return table.exists and table.notes.get("built_from") == self.stamp(name)

    def _current(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_column: Column | None = None,
    ) -> DataFrame:
        folder = f"{self.folder}/{name}"
        table = (
            self._by_year(name)
            if partition_column is None
            else StoredTable(self.spark, folder, partition_column)
        )
        if not self._is_current(name):
            fingerprint = self.stamp(name)
            table.replace(build(), built_from=fingerprint)
        return table.read()
