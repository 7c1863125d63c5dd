"""Versioned file-based tables with atomic commits.

A write puts its files in a new folder and then commits a version: a small manifest that lists the
folders making up the table. A job that fails midway therefore leaves the previous version
readable, and no file is ever overwritten or deleted.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from formbook.storage.files import Folder, VersionLog
from formbook.storage.scratch import releasing_shuffles

# A task that exceeds this open file limit falls back to sorting its remaining rows by partition.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 24

_bulk_writes: Counter[int] = Counter()
_bulk_writes_lock = Lock()


class StoredTable:
    """A table in ``folder`` whose partitions can be read and replaced independently.

    ``part`` is the partition expression, usually the year. With ``few_files``, the default for
    partitioned tables, a write adds a rebalance shuffle to size its files. Otherwise each task
    writes one file per partition, which suits wide rows already evenly distributed by a shuffle.
    A write's keyword arguments are committed as metadata (``notes``), so jobs can track progress.

    An instance sees a snapshot as of its creation, plus its own writes. Concurrency is optimistic:
    if another job commits in between, the next write fails instead of overwriting that change.
    """

    file_format = "parquet"
    compression: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        part: Column | None = None,
        few_files: bool | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.part = F.lit("all") if part is None else part
        self._few_files = part is not None if few_files is None else few_files
        self._versions = VersionLog(spark, folder)
        self._current = self._versions.latest()

    @property
    def exists(self) -> bool:
        """Whether a version has been committed."""
        return self._current is not None

    @property
    def notes(self) -> dict[str, Any]:
        """The latest value of every metadata key committed so far."""
        return self._current["notes"] if self._current else {}

    @property
    def parts(self) -> dict[str, list[str]]:
        """The data folders of each partition, relative to the table root."""
        return self._current["parts"] if self._current else {}

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted distinct partition values of the rows."""
        return sorted(part for (part,) in rows.select(self.part).distinct().collect())

    def folders(self, parts: Collection[str] | None = None) -> list[str]:
        """List the folders of the table or the given partitions. They change when the data does."""
        selected_parts = self.parts if parts is None else parts
        return [name for part in selected_parts for name in self.parts.get(part, [])]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions."""
        return self._rows(self.folders(parts))

    def replace(
        self, rows: DataFrame, parts: Collection[str] | None = None, **notes: Any
    ) -> None:
        """Atomically overwrite the whole table or only the given partitions."""
        retained_parts = (
            () if parts is None else (part for part in self.parts if part not in parts)
        )
        self._publish(rows, {part: self.parts[part] for part in retained_parts}, notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Atomically append the rows to the table."""
        self._publish(rows, self.parts, notes)

    def merge_recent(
        self, merge: Callable[[DataFrame], DataFrame], max_folders: int
    ) -> None:
        """Compact a partition's newest same-level folders into one if they exceed ``max_folders``.

        The compacted folder moves up a level and is not rewritten until that level also exceeds
        the limit. Each row is therefore rewritten a logarithmic number of times.
        """
        for level in count():
            to_compact = {
                part: recent
                for part, names in self.parts.items()
                if len(
                    recent := [name for name in names if _parse_level(name) <= level]
                )
                > max_folders
            }
            if not to_compact:
                return
            rows = self._rows(name for recent in to_compact.values() for name in recent)
            older = {
                part: self.parts[part][: -len(recent)]
                for part, recent in to_compact.items()
            }
            self._publish(merge(rows), self.parts | older, {}, level + 1)

    def superseded_folders(self) -> list[str]:
        """List the data folders this version doesn't reference, for a retention job to expire."""
        in_use = set(self.folders())
        write_ids = Folder(self.spark, f"{self.folder}/data").names()
        written = (
            name
            for write_id in write_ids
            for name in self._written(f"data/{write_id}").values()
        )
        return [f"{self.folder}/{name}" for name in written if name not in in_use]

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        if self._current is None:
            raise FileNotFoundError(f"no table has been published in {self.folder}")
        schema = StructType.fromJson(self._current["schema"])
        paths = [f"{self.folder}/{name}" for name in folders]
        if not paths:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_cols)
        return self.spark.read.load(paths, self.file_format, schema)

    def _written(self, write_dir: str) -> dict[str, str]:
        names = Folder(self.spark, f"{self.folder}/{write_dir}").names()
        return {name.removeprefix("part="): f"{write_dir}/{name}" for name in names}

    def _publish(
        self,
        rows: DataFrame,
        retained: dict[str, list[str]],
        notes: dict[str, Any],
        level: int = 0,
    ) -> None:
        write_dir = f"data/{uuid.uuid4().hex}-{level}"
        output_df = rows.withColumn("part", self.part)
        if self._few_files:
            output_df = output_df.hint("rebalance", "part")
        options = {"compression": self.compression} if self.compression else {}
        writer = output_df.write.partitionBy("part").options(**options)
        with releasing_shuffles(self.spark):
            writer.save(f"{self.folder}/{write_dir}", self.file_format)
        parts = {part: list(names) for part, names in retained.items() if names}
        for part, name in self._written(write_dir).items():
            parts.setdefault(part, []).append(name)
        # Drop column metadata so that one job's key skew hints don't mislead a later job.
        schema = StructType(
            [StructField(field.name, field.dataType) for field in rows.schema]
        )
        manifest = {
            "schema": schema.jsonValue(),
            "parts": parts,
            "notes": self.notes | notes,
        }
        self._current = self._versions.publish(manifest, after=self._current)


class BulkTable(StoredTable):
    """A :class:`StoredTable` that writes rows without shuffling or sorting them.

    Each task keeps one file open per partition. That suits rows which are many times larger in a
    shuffle or a sort than in Parquet, such as a source's string codes.
    """

    def __init__(self, spark: SparkSession, folder: str, part: Column | None = None):
        super().__init__(spark, folder, part, few_files=False)

    def _publish(
        self,
        rows: DataFrame,
        retained: dict[str, list[str]],
        notes: dict[str, Any],
        level: int = 0,
    ) -> None:
        with _allow_concurrent_writers(rows.sparkSession):
            super()._publish(rows, retained, notes, level)


@contextmanager
def _allow_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Apply ``_MAX_OPEN_FILES`` until the session's last bulk write ends, unless a limit is set."""
    session_id = spark._jsparkSession.hashCode()
    with _bulk_writes_lock:
        manages_setting = (
            session_id in _bulk_writes
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if manages_setting:
            spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            _bulk_writes[session_id] += 1
    try:
        yield
    finally:
        if manages_setting:
            with _bulk_writes_lock:
                _bulk_writes[session_id] -= 1
                if not _bulk_writes[session_id]:
                    del _bulk_writes[session_id]
                    spark.conf.unset(_OPEN_FILES_SETTING)


class JsonLinesTable(StoredTable):
    """A :class:`StoredTable` whose files hold one JSON document per line."""

    file_format = "json"


class GzippedJsonLinesTable(JsonLinesTable):
    """A :class:`JsonLinesTable` written as ``.json.gz``. Both classes read plain and gzip files."""

    compression = "gzip"


def find_changed_partitions(
    before: Mapping[str, Any], after: Mapping[str, Any]
) -> list[str]:
    """Return the partitions that were added, removed or changed between two mappings."""
    return sorted(
        part for part in {*before, *after} if before.get(part) != after.get(part)
    )


def _parse_level(folder: str) -> int:
    return int(folder.split("/")[1].partition("-")[2] or 0)


def publish(rows: DataFrame, folder: str, part: Column | None = None) -> DataFrame:
    """Create or overwrite the table in ``folder`` with the rows, and read them back."""
    table = StoredTable(rows.sparkSession, folder, part)
    table.replace(rows)
    return table.read()
