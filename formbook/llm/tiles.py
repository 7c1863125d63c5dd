"""Vector tiles that tasks read directly from the cluster's shared storage.

Pairing tiles through a shuffle would copy each tile once per partner. Instead, a tile is written
once and only file names are shuffled. Every task attempt writes to unique file names, and only
names recorded in a materialized table are ever read, so a lost executor cannot corrupt the result.
The folder must be on a file system that both Spark and PyArrow can reach from the executors.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from formbook.llm.batches import Batches, resolve_file_system, map_batches
from formbook.storage.files import TemporaryFolder
from formbook.storage.scratch import create_scratch_folder

TILE_ROWS = 4096

_TILE_VALUES = 2**21
# Limits a task to a few minutes of work, which bounds the cost of a retry.
_MAX_PARTNERS_PER_TASK = 4096

# Takes a tile's index row and a page of another index, and returns a mask of tiles to pair it with.
TilePairPredicate = Callable[[dict, pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class TileStore:
    """A folder of Arrow batches."""

    uri: str

    def write(self, tile: pa.RecordBatch) -> str:
        """Write the batch and return its generated file name."""
        fs, path = resolve_file_system(self.uri)
        name = uuid.uuid4().hex
        with fs.open_output_stream(f"{path}/{name}") as stream:
            with pa.ipc.new_stream(stream, tile.schema) as writer:
                writer.write_batch(tile)
        return name

    def read(self, name: str) -> pa.RecordBatch:
        """Read the batch stored under ``name``."""
        fs, path = resolve_file_system(self.uri)
        with fs.open_input_stream(f"{path}/{name}") as stream:
            return pa.ipc.open_stream(stream).read_next_batch()

    def meetings(
        self,
        left: DataFrame,
        right: DataFrame,
        predicate: TilePairPredicate | None = None,
    ) -> DataFrame:
        """Pair each ``file`` in ``left`` with its ``partners`` in ``right``, split into tasks.

        Both inputs are materialized indexes with one row per tile, holding its ``file`` and vector
        ``length``. Tiles of equal vector length are paired unless ``predicate`` rejects them; other
        pairs are never materialized. A tile with too many partners for one task gets several rows.
        """

        def write_pages(batches: Batches) -> Batches:
            for page in batches:
                yield pa.record_batch(
                    {"name": [self.write(page)], "tiles": [len(page)]}
                )

        # Each index page lists thousands of tiles, so few names are collected to the driver.
        page_sizes = dict(
            map_batches(right, write_pages, "name string, tiles long").collect()
        )
        max_pairs = max(1, left.count() * sum(page_sizes.values()))
        partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunk_size = min(ceil(max_pairs / (2 * partitions)), _MAX_PARTNERS_PER_TASK)

        def find_partners(tile: dict, index: list[pa.RecordBatch]) -> Iterator[str]:
            for page in index:
                same_length = page["length"].to_numpy() == tile["length"]
                mask = same_length & predicate(tile, page) if predicate else same_length
                yield from page["file"].filter(mask).to_pylist()

        def list_partners(batches: Batches) -> Batches:
            index = [self.read(name) for name in sorted(page_sizes)]
            for tile in (tile for batch in batches for tile in batch.to_pylist()):
                names = list(find_partners(tile, index))
                if chunks := [
                    names[i : i + chunk_size] for i in range(0, len(names), chunk_size)
                ]:
                    files = [tile["file"]] * len(chunks)
                    yield pa.record_batch({"file": files, "partners": chunks})

        tile_pairs = map_batches(
            left, list_partners, "file string, partners array<string>"
        )
        return tile_pairs.repartition(ceil(max_pairs / chunk_size))


@contextmanager
def tile_store(spark: SparkSession) -> Iterator[TileStore]:
    """Create a temporary store that is deleted when the ``with`` block exits."""
    folder = TemporaryFolder(spark, create_scratch_folder(spark))
    try:
        yield TileStore(folder.uri)
    finally:
        folder.remove()


def vector_length(tile: pa.RecordBatch) -> int:
    """Return the length of a tile's vectors."""
    return len(tile["vector"][0])


def split_into_tiles(batches: Batches, tile_rows: int = TILE_ROWS) -> Batches:
    """Group consecutive rows of equal ``vector`` length into tiles; long vectors get fewer rows."""

    def split_by_length(batch: pa.RecordBatch) -> Batches:
        changes = np.diff(
            pc.list_value_length(batch["vector"]).to_numpy(), prepend=-1, append=-1
        )
        return (
            batch[start:stop]
            for start, stop in pairwise(np.flatnonzero(changes).tolist())
        )

    chunks = (chunk for batch in batches for chunk in split_by_length(batch))
    for length, group in groupby(chunks, vector_length):
        tile_size, remainder = min(tile_rows, 1 + _TILE_VALUES // (length + 1)), []
        for chunk in group:
            rows = pa.concat_batches([*remainder, chunk])
            full_tiles_end = len(rows) - len(rows) % tile_size
            yield from (
                rows[i : i + tile_size] for i in range(0, full_tiles_end, tile_size)
            )
            remainder = [rows[full_tiles_end:]]
        yield from filter(len, remainder)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert one or more equal-length lists to matrix rows. Null elements become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array. The inverse of :func:`as_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pairwise_dot_products(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute dot products of ``left[i]`` and ``right[j]`` by whichever method uses less memory."""
    if len(i) * left.shape[1] > len(left) * len(right):
        return (left @ right.T).take(i * len(right) + j)
    return np.einsum("pd,pd->p", left[i], right[j])
