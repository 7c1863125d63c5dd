"""Extracts that have been copied from their source into stored tables."""

from collections.abc import Callable, Collection, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.features import changes
from formbook.functions.columns import all_of
from formbook.functions.keys import OTHER_YEARS, year_partition_value
from formbook.periods import YearRange
from formbook.schemas import SCHEMAS, YEAR
from formbook.sources.digests import compute_partition_digests
from formbook.sources.extracts import DATED_EXTRACTS, extract_results, filter_by_years
from formbook.storage.scratch import materialize
from formbook.storage.tables import BulkTable

# Returns the rows of one extract for a year range.
Source = Callable[[YearRange], DataFrame]


def get_year_partitions(years: YearRange | None) -> list[str] | None:
    """List a year range's partitions, plus the one for malformed years, which may sort into it."""
    return [*map(str, years), OTHER_YEARS] if years else None


class StoredExtract:
    """An extract stored in ``<folder>/<name>`` that tracks which years have been extracted.

    It also records each year's digest when available, so that source changes can be detected
    without scanning the stored rows.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._dated = name in DATED_EXTRACTS
        self.table = BulkTable(
            spark, f"{folder}/{name}", year_partition_value() if self._dated else None
        )

    def _noted(self, *note_keys: str) -> list[YearRange]:
        return [
            YearRange.parse(text)
            for key in note_keys
            for text in self.table.notes.get(key, [])
        ]

    @property
    def _finished(self) -> list[YearRange]:
        return self._noted("finished_years")

    @property
    def _held(self) -> list[YearRange]:
        return self._noted("finished_years", "loaded_years")

    def is_finished(self, years: YearRange) -> bool:
        """Return whether these years have been fully extracted from the source."""
        return any(span.covers(years) for span in YearRange.joined(self._finished))

    def digests(self, df: DataFrame) -> dict[str, str]:
        """Compute per-partition digests of ``df`` using this table's partitioning."""
        return compute_partition_digests(df, self.table.part)

    def store(
        self,
        source: Source,
        years: YearRange,
        force: bool = False,
        digests: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the range's unfinished years from the source, or all of them if ``force``.

        An undated extract is replaced in full. ``digests`` are the source's digests, if known.
        """
        finished = list(map(str, YearRange.joined([*self._finished, years])))
        if not self._dated:
            self.table.replace(
                source(years), finished_years=finished, digests=digests or {}
            )
            return

        # Adjacent ranges merge into one, so include malformed years that sort between them.
        first = years.first - any(span.last == years.first - 1 for span in self._held)
        last = years.last + any(span.first == years.last + 1 for span in self._held)
        within_bounds = (F.col(YEAR) > str(first)) & (F.col(YEAR) < str(last))
        skipped = [] if force else self._finished
        predicate = (years.condition() | within_bounds) & all_of(
            ~span.condition() for span in skipped
        )

        df = source(YearRange(first, last)).filter(predicate)
        if OTHER_YEARS in self.table.parts:
            df = df.unionByName(
                self.table.read([OTHER_YEARS]).filter(~predicate.eqNullSafe(True))
            )
        parts = set(get_year_partitions(years)) - {
            str(year) for span in skipped for year in span
        }
        updated_digests = self._digests_after(parts, digests or {})
        self.table.replace(df, parts, finished_years=finished, digests=updated_digests)

    def sync(
        self, source: Source, years: YearRange, digests: Mapping[str, str]
    ) -> None:
        """Atomically replace a finished range's partitions whose digests differ from the source's.

        Years that are no longer in the source are removed. Only changed years are fetched.
        """
        parts = (
            get_year_partitions(years)
            if self._dated
            else [*{*self.table.parts, *digests}]
        )
        stored_digests = dict(self.table.notes.get("digests", {}))
        if unhashed := [
            part
            for part in parts
            if part in self.table.parts and part not in stored_digests
        ]:
            stored_digests |= self.digests(
                filter_by_years(self.table.read(unhashed), self._range(years))
            )
        changed = [
            part for part in parts if stored_digests.get(part) != digests.get(part)
        ]
        updated_digests = self._digests_after(parts, digests)
        if changed or updated_digests != self.table.notes.get("digests"):
            self.table.replace(
                self._rows_of(changed, source, years), changed, digests=updated_digests
            )

    def _range(self, years: YearRange) -> YearRange | None:
        return years if self._dated else None

    def _digests_after(
        self, parts: Collection[str], digests: Mapping[str, str]
    ) -> dict[str, str]:
        """Return the digests to record after overwriting these partitions from the source."""
        existing = self.table.notes.get("digests", {})
        # Which malformed years are included depends on the range, so their digest is never cached.
        new = {
            part: digests[part]
            for part in parts
            if part in digests and part != OTHER_YEARS
        }
        return {
            part: digest for part, digest in existing.items() if part not in parts
        } | new

    def _rows_of(
        self, parts: Collection[str], source: Source, years: YearRange
    ) -> DataFrame:
        if parts and not self._dated:
            return source(years)
        valid_years = (YearRange.parse(part) for part in parts if part != OTHER_YEARS)
        ranges, retained_df = YearRange.joined(valid_years), self.table.read([])
        if OTHER_YEARS in parts:
            out_of_range = ~years.condition().eqNullSafe(True)
            ranges, retained_df = [years], self.table.read([OTHER_YEARS]).filter(
                out_of_range
            )
        source_dfs = (
            source(span).filter(year_partition_value().isin(*parts)) for span in ranges
        )
        return reduce(DataFrame.unionByName, source_dfs, retained_df)

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with a full export, assumed to cover its first through last year."""
        parts = (part for part in self.table.parts_of(df) if part != OTHER_YEARS)
        years = [part for part in parts if not part.startswith("0")]
        loaded = [f"{years[0]}-{years[-1]}"] if years else []
        self.table.replace(df, finished_years=[], loaded_years=loaded, digests={})

    def read(self, years: YearRange | None) -> DataFrame:
        """Read a year range, which must be fully stored, or all rows if no range applies."""
        if not (years and self._dated):
            return self.table.read()
        if not any(span.covers(years) for span in YearRange.joined(self._held)):
            raise FileNotFoundError(f"{self.table.folder} doesn't hold all of {years}")
        return self.held_of(years)

    def held_of(
        self, years: YearRange, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the available rows of a year range, optionally limited to the given partitions."""
        parts_in_range = get_year_partitions(self._range(years)) or self.table.parts
        selected_parts = [
            part for part in parts_in_range if parts is None or part in parts
        ]
        return filter_by_years(self.table.read(selected_parts), self._range(years))


class StoredResults:
    """A copy of the results, partitioned by year, that change messages are merged into.

    Each changed start keeps its message header, and a deleted start remains as a tombstone, so a
    late-arriving message can't overwrite a newer one from an earlier merge.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BulkTable(spark, folder, year_partition_value())

    def load(
        self, results: DataFrame, parts: Collection[str] | None = None, **notes: Any
    ) -> None:
        """Reload the whole table, or only the given partitions, from a full export.

        Previously merged messages are reapplied.
        """
        schema = SCHEMAS["result_updates"]
        header = {
            name: F.lit(None).cast(schema[name].dataType)
            for name in changes.MESSAGE_HEADER
        }
        df = extract_results(results, years=None).withColumns(header)
        if self.table.exists:
            df = changes.upsert_messages(
                df, self.table.read(parts).dropna(subset="update_id")
            )
        self.table.replace(df, parts, **notes)

    def merge(self, updates: DataFrame) -> None:
        """Upsert the messages, rewriting only years with a message newer than the stored row.

        Replaying the whole feed is therefore idempotent and cheap.
        """
        merged = self.table.read(self.table.parts_of(updates)).filter(
            F.col("update_id").isNotNull()
        )
        pending = changes.get_latest_messages(updates)
        if not merged.isEmpty():
            headers = merged.select(
                *changes.RAW_START_KEY, changes.message_struct().alias("merged")
            )
            is_newer = F.col("merged").isNull() | (
                changes.message_struct() > F.col("merged")
            )
            pending = (
                pending.join(headers, changes.RAW_START_KEY, "left")
                .filter(is_newer)
                .drop("merged")
            )
        pending = materialize(pending)
        years = self.table.parts_of(pending)
        if years:
            self.table.replace(
                changes.upsert_messages(self.table.read(years), pending), years
            )

    def read(self, years: YearRange | None = None) -> DataFrame:
        """Read the current results for a year range or for all years, excluding tombstones."""
        return changes.drop_deleted_rows(
            filter_by_years(self.table.read(get_year_partitions(years)), years)
        )
