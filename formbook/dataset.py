"""Shared input datasets for the named queries and jobs."""

from collections.abc import Collection
from functools import cache, cached_property, partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from formbook.features.cleaning import clean_starts
from formbook.features.starts import build_typed_starts, build_typed_starts_for_windows
from formbook.features.table import start_feature_table
from formbook.functions.keys import OTHER_YEARS, year_partition_value
from formbook.periods import YearRange
from formbook.schemas import YEAR
from formbook.sources.extracts import DATED_EXTRACTS, extract
from formbook.sources.parquet import read_table, table_stamp
from formbook.sources.stored import StoredExtract, StoredResults, get_year_partitions
from formbook.storage.tables import StoredTable, find_changed_partitions

# Columns used to settle a bet on a start, and therefore excluded from its features.
LABEL_COLUMNS = ("finish", "horse_number", "bracket")


class RacingData:
    """Lazy access to a data folder's extracts and the tables derived from them.

    The folder holds the raw tables or the output of an extraction job. All years are included
    unless a range is given. If corrections have been merged into a copy of this exact version of
    the results, that copy is read instead, unless ``corrected`` is False.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        years: YearRange | None = None,
        corrected: bool = True,
    ):
        self._stored = cache(partial(StoredExtract, spark, data_dir))
        self._raw = cache(partial(read_table, spark, data_dir))
        self._raw_stamp = cache(partial(table_stamp, spark, data_dir))
        self._merged = (
            StoredResults(spark, f"{data_dir}/current_results") if corrected else None
        )
        self._years = years

    def extract(self, name: str, years: YearRange | None) -> DataFrame:
        """Read the named extract for the given year range."""
        stored = self._stored(name)
        df = (
            stored.read(years)
            if stored.table.exists
            else extract(name, self._raw(name), years)
        )
        return self._merged.read(years) if self._is_corrected(name) else df

    def in_parts(self, name: str, partitions: Collection[str] | None) -> DataFrame:
        """Read the given year partitions of a dated extract, or all partitions if None."""
        df = self.extract(name, self._years)
        if partitions is None:
            return df
        # Parquet can skip other years' files only when filtering directly on the year column.
        return df.filter(
            (year_partition_value() if OTHER_YEARS in partitions else df[YEAR]).isin(
                list(partitions)
            )
        )

    def stamp(self, *names: str, through: int | None = None) -> str:
        """Return a fingerprint for detecting possible changes to the named extracts or year range.

        Years in the range that are later than ``through`` are ignored.
        """
        years = self._years
        if years and through:
            years = YearRange(years.first, max(years.first, min(years.last, through)))
        return compute_fingerprint(
            [str(years), *(self._state(name, years) for name in names)]
        )

    def part_stamps(self, *names: str) -> dict[str, str] | None:
        """Return a fingerprint per year partition of the dated extracts; None unless all are stored."""
        sources = [
            (self._merged if self._is_corrected(name) else self._stored(name))
            for name in names
        ]
        if not all(source.table.exists for source in sources):
            return None
        partitions = get_year_partitions(self._years) or {
            partition for source in sources for partition in source.table.parts
        }
        return {
            partition: compute_fingerprint(
                [
                    str(self._years),
                    *(source.table.folders([partition]) for source in sources),
                ]
            )
            for partition in partitions
        }

    @property
    def plain_results_stamp(self) -> str:
        """Fingerprint of the uncorrected results, which a corrected copy must have been built from."""
        return compute_fingerprint(self._plain_state("results", None))

    def _is_corrected(self, name: str) -> bool:
        if name != "results" or not (self._merged and self._merged.table.exists):
            return False
        return self._merged.table.notes.get("built_from") == self.plain_results_stamp

    def _state(self, name: str, years: YearRange | None) -> list[str]:
        if self._is_corrected(name):
            return self._merged.table.folders(get_year_partitions(years))
        return self._plain_state(name, years if name in DATED_EXTRACTS else None)

    def _plain_state(self, name: str, years: YearRange | None) -> list[str]:
        table = self._stored(name).table
        return (
            table.folders(get_year_partitions(years))
            if table.exists
            else [self._raw_stamp(name)]
        )

    @cached_property
    def races(self) -> DataFrame:
        """Race conditions."""
        return self.extract("races", self._years)

    @cached_property
    def results(self) -> DataFrame:
        """Raw result columns for each start."""
        return self.extract("results", self._years)

    @cached_property
    def payouts(self) -> DataFrame:
        """Raw payout slots for each race."""
        return self.extract("payouts", self._years)

    @cached_property
    def pedigree(self) -> DataFrame:
        """Pedigree records for each horse."""
        return self.extract("pedigree", self._years)

    @cached_property
    def starts(self) -> DataFrame:
        """Results joined to their races, typed and labelled, but not deduplicated."""
        return build_typed_starts(self.races, self.results)

    @cached_property
    def starts_for_windows(self) -> DataFrame:
        """The same rows as :attr:`starts`, checked for skewed race and horse keys."""
        return build_typed_starts_for_windows(self.races, self.results)

    @cached_property
    def clean_starts(self) -> DataFrame:
        """One typed row per race and known horse."""
        return clean_starts(self.races, self.results)

    @cached_property
    def labelled_features(self) -> DataFrame:
        """The feature table with the label columns used to settle bets."""
        return start_feature_table(self.clean_starts, self.pedigree, LABEL_COLUMNS)


def find_stale_partitions(
    table: StoredTable, fingerprints: dict[str, str] | None
) -> list[str] | None:
    """Return the partitions whose input has changed, or None if a full rebuild is needed."""
    stored_fingerprints = table.notes.get("parts_built_from")
    return (
        None
        if None in (stored_fingerprints, fingerprints)
        else find_changed_partitions(stored_fingerprints, fingerprints)
    )


def compute_fingerprint(state: list) -> str:
    """Return the SHA-256 digest of a list of fingerprints, folders and settings."""
    return sha256(repr(state).encode()).hexdigest()
