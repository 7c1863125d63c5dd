"""Compute the top principal axes of unit vectors, separately for each vector dimension in a table.

Subspace iteration multiplies a small basis by the vectors' second-moment matrix and then
re-orthonormalizes it (Halko, Martinsson and Tropp, 2011). The full d-by-d matrix is never
materialized, so vectors can have any dimension. Every iteration uses all vectors, with no sampling.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.batches import Batches, map_batches, map_groups
from formbook.llm.tiles import (
    TileStore,
    as_lists,
    as_matrix,
    split_into_tiles,
    vector_length,
)

_MAX_AXES = 128
_NUM_ITERATIONS = 3


@dataclass(frozen=True)
class PrincipalAxes:
    """Principal axes saved in a tile store. ``files`` maps each vector dimension to its file."""

    store: TileStore
    files: Mapping[int, str]

    def of_length(self, length: int) -> np.ndarray:
        """Return the axes as columns, most significant first, or random axes if not yet fitted."""
        if length in self.files:
            return as_matrix(self.store.read(self.files[length])["axes"])
        num_axes = min(length, max(length // 2, 8), _MAX_AXES)
        return np.random.default_rng(length).normal(size=(length, num_axes))


def rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Return equal-length vectors as matrix rows, scaled by powers of two to avoid overflow."""
    values = as_matrix(vectors).astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return equal-length, non-zero vectors as L2-normalized matrix rows."""
    values = rescale_vectors(vectors)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def fit_principal_axes(df: DataFrame, store: TileStore) -> PrincipalAxes:
    """Fit principal axes to a materialized DataFrame of finite, non-zero ``vector`` values."""
    sorted_df = df.select("vector").sortWithinPartitions(F.size("vector"))
    axes = PrincipalAxes(store, {})
    for _ in range(_NUM_ITERATIONS):
        multiply = partial(_multiply_by_moment_matrix, axes=axes)
        cells = map_batches(sorted_df, multiply, "length long, cell long, value double")
        totals = cells.groupBy("length", "cell").agg(F.sum("value").alias("value"))
        orthonormalize = partial(_store_orthonormal_basis, store=store)
        files = map_groups(
            totals, ["length"], orthonormalize, "length long, file string"
        )
        axes = PrincipalAxes(store, dict(files.collect()))
    return axes


def _multiply_by_moment_matrix(batches: Batches, axes: PrincipalAxes) -> Batches:
    for length, tiles in groupby(split_into_tiles(batches), vector_length):
        basis, blocks = axes.of_length(length), (
            normalize_vectors(tile["vector"]) for tile in tiles
        )
        product = sum(block.T @ (block @ basis) for block in blocks).ravel()
        columns = [np.full(len(product), length), np.arange(len(product)), product]
        yield pa.record_batch(columns, ["length", "cell", "value"])


def _store_orthonormal_basis(cells: pa.Table, store: TileStore) -> pa.Table:
    length = cells["length"][0].as_py()
    product = cells.sort_by("cell")["value"].to_numpy().reshape(length, -1)
    axes = np.linalg.svd(product, full_matrices=False)[0]
    file = store.write(pa.record_batch({"axes": as_lists(axes)}))
    return pa.table({"length": [length], "file": [file]})
