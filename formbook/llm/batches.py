"""Helpers for running NumPy and Arrow code on record batches in Spark tasks."""

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.columns import ColumnOrName, as_column
from formbook.storage.files import Folder
from formbook.storage.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Batches are processed in slices so that task memory doesn't depend on Spark's batch size. Every
# row, even an empty one, adds a fixed overhead because some outputs have a fixed size per row.
SLICE_BYTES = 2**20
_ROW_BYTES = 256

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = "formbook-library.zip"


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable in tasks, whether or not the executors have it installed."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark))
    folder.create(_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{folder.uri}/{_ARCHIVE}")


def _release_memory() -> None:
    """Return freed memory to the OS so idle Python workers don't hold it while the JVM needs it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the record batches of each partition."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    _ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow table. The caller must bound the group size."""

    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    _ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column using an Arrow UDF."""

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[part]) for part in slice_by_bytes(texts, slice_bytes)]
            )
        _release_memory()

    _ship_library(SparkSession.active())
    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it for each filter on its output.
    udf = F.arrow_udf(process_slices, return_type).asNondeterministic()
    return udf(as_column(text).cast("string"))


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark folder URI to a PyArrow file system and path for use in tasks."""
    # Hadoop and PyArrow have different names for the S3 scheme.
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices of about ``target_bytes`` each, without splitting any text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, target_bytes
    )


def slice_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Return contiguous slices, each weighing under ``target_weight`` excluding its last item."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(weights)[:-1] // target_weight)) + 1
    )
    bounds = [0, *split_points.tolist(), len(weights)]
    return list(map(slice, bounds, bounds[1:]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-group counts into each item's group index and its position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(counts)[group_ids]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets, treating nulls as empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at the given element offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
