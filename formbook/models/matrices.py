"""Utilities that pack numeric rows into matrices for iterative model fitting.

Spark serializes rows for Python one value at a time. Packing pays that cost once, and every later
pass transfers a whole batch as a single binary value.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MATRIX_COLUMN = "_matrix"

# Pickle this module's helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_matrices(df: DataFrame) -> DataFrame:
    """Pack each Arrow batch into a single row that :func:`unpack_matrices` can read."""
    num_cols = len(df.columns)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_values = batch.column(0).flatten()
            values = arrow_values.to_numpy(zero_copy_only=False, writable=True)
            # NaN encodes null from here on, so map actual NaNs to infinity to keep them invalid.
            values[
                np.isnan(values)
                & arrow_values.is_valid().to_numpy(zero_copy_only=False)
            ] = np.inf
            matrix = values.reshape(-1, num_cols).T
            yield pa.record_batch(
                {_MATRIX_COLUMN: [matrix.tobytes()], "width": [num_cols]}
            )

    row_array = F.array(*(F.col(name).cast("double") for name in df.columns))
    packed_df = df.select(row_array.alias("row")).mapInArrow(
        pack_batches, f"{_MATRIX_COLUMN} binary, width long"
    )
    return packed_df.withMetadata(_MATRIX_COLUMN, {"columns": df.columns})


def is_packed(df: DataFrame) -> bool:
    """Return whether the DataFrame was produced by :func:`pack_matrices`."""
    return _MATRIX_COLUMN in df.columns


def packed_columns(packed_df: DataFrame) -> list[str]:
    """Return the names of the packed columns, in order."""
    return packed_df.schema[_MATRIX_COLUMN].metadata["columns"]


def unpack_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Deserialize matrices on an executor, with one row per packed column and NaN for null."""
    for batch in batches:
        for matrix, num_cols in zip(*batch.columns):
            yield np.frombuffer(matrix.as_buffer()).reshape(num_cols.as_py(), -1)


def compute_packed_moments(
    packed_df: DataFrame,
) -> tuple[int, dict[str, tuple[float, float]]]:
    """Return the row count and each column's mean and standard deviation (both 0 if all null)."""
    column_names = packed_columns(packed_df)
    empty_stats = np.zeros((4, len(column_names)))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = empty_stats
        for matrix in unpack_matrices(batches):
            stats = _merged(stats, _compute_column_stats(matrix))
        yield pa.record_batch({"summary": [stats.tobytes()]})

    total_stats = empty_stats
    for row in packed_df.mapInArrow(summarize_partition, "summary binary").collect():
        total_stats = _merged(
            total_stats, np.frombuffer(row.summary).reshape(total_stats.shape)
        )
    row_counts, non_null_counts, means, sum_squares = total_stats
    stddevs = np.sqrt(sum_squares / non_null_counts.clip(1))
    return int(row_counts[0]), dict(
        zip(column_names, zip(means.tolist(), stddevs.tolist()))
    )


def _compute_column_stats(matrix: np.ndarray) -> np.ndarray:
    """Return each column's row count, non-null count, mean and sum of squared deviations."""
    is_not_null = ~np.isnan(matrix)
    non_null_counts = is_not_null.sum(axis=1)
    # Shift each column by one of its own values so rounding can't give a constant column variance.
    shifts = np.where(
        non_null_counts > 0, np.fmax.reduce(matrix, axis=1, initial=-np.inf), 0.0
    )
    shifted_values = np.where(is_not_null, matrix - shifts[:, None], 0.0)
    shifted_means = shifted_values.sum(axis=1) / non_null_counts.clip(1)
    deviations = (shifted_values - shifted_means[:, None]) * is_not_null
    row_counts = np.full(len(matrix), matrix.shape[1])
    return np.array(
        [
            row_counts,
            non_null_counts,
            shifts + shifted_means,
            np.square(deviations).sum(axis=1),
        ]
    )


def _merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    row_counts, non_null_counts, _, sum_squares = left + right
    (_, left_counts, left_means, _), (_, right_counts, right_means, _) = left, right
    deltas = right_means - left_means
    right_weights = right_counts / non_null_counts.clip(1)
    between_sum_squares = deltas**2 * right_weights * left_counts
    return np.array(
        [
            row_counts,
            non_null_counts,
            left_means + deltas * right_weights,
            sum_squares + between_sum_squares,
        ]
    )
