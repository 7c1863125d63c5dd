"""Logistic regression with a baseline offset, vectorized over Arrow batches.

MLlib supports an offset only in generalized linear regression, which allocates several objects per
row on every pass. Here each task multiplies whole Arrow batches and returns one small matrix. The
initialization, updates, regularization, convergence criterion and resulting model match MLlib's.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame

from formbook.models.matrices import (
    is_packed,
    pack_matrices,
    packed_columns,
    unpack_matrices,
)

_MODEL_CLASS = "org.apache.spark.ml.regression.GeneralizedLinearRegressionModel"
_PROBABILITY_EPSILON = 1e-16


class BatchedLogisticRegression(GeneralizedLinearRegression):
    """Fits ``label`` with ``baseline`` as the offset and the other columns, in order, as inputs.

    Also accepts the output of :func:`pack_matrices`, with those two columns first. Inputs listed in
    ``scales`` are standardized by the given mean and standard deviation, with nulls imputed to the
    mean. The fitted model expects the standardized inputs in a single ``features`` vector.
    """

    def __init__(
        self, reg_param: float, scales: Mapping[str, Sequence[float]] | None = None
    ):
        super().__init__(family="binomial", offsetCol="baseline", regParam=reg_param)
        self._scales = dict(scales or {})

    def _fit(self, dataset: DataFrame) -> GeneralizedLinearRegressionModel:
        if not is_packed(dataset):
            input_cols = dataset.drop("label", "baseline").columns
            dataset = pack_matrices(dataset.select("label", "baseline", *input_cols))
        weights = _run_irls_step(dataset, self._scales, None, self.getRegParam())
        for _ in range(self.getMaxIter()):
            prev_weights = weights
            weights = _run_irls_step(dataset, self._scales, weights, self.getRegParam())
            if np.abs(weights - prev_weights).max() < self.getTol():
                break
        model_args = DenseVector(weights[:-1].tolist()), float(weights[-1])
        model = self._create_model(
            self._new_java_obj(_MODEL_CLASS, self.uid, *model_args)
        )
        return self._copyValues(model)


def _run_irls_step(
    packed_df: DataFrame,
    scales: Mapping[str, Sequence[float]],
    weights: np.ndarray | None,
    reg_param: float,
) -> np.ndarray:
    """Run one iteratively reweighted least squares step; return the coefficients and intercept."""
    input_cols = packed_columns(packed_df)[2:]
    num_weights = len(input_cols) + 1

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_weights, num_weights + 1))
        for label, baseline, *inputs in unpack_matrices(batches):
            design_matrix = np.array([*inputs, np.ones(len(label))])
            for name, values in zip(input_cols, design_matrix):
                if name in scales:
                    mean, scale = scales[name]
                    values[:] = np.where(np.isnan(values), 0.0, (values - mean) / scale)
            if weights is None:
                scale = 1.0
                weighted_response = np.log((label + 0.5) / (1.5 - label)) - baseline
            else:
                linear_term = weights @ design_matrix
                probability = np.exp(-np.logaddexp(0, -linear_term - baseline))
                probability = probability.clip(
                    _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON
                )
                scale = probability * (1 - probability)
                weighted_response = scale * linear_term + label - probability
            sums += np.column_stack(
                [
                    (design_matrix * scale) @ design_matrix.T,
                    design_matrix @ weighted_response,
                ]
            )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    totals = np.zeros((num_weights, num_weights + 1))
    for row in packed_df.mapInArrow(
        accumulate_normal_equations, "sums binary"
    ).collect():
        totals += np.frombuffer(row.sums).reshape(totals.shape)
    if not np.isfinite(totals).all():
        raise ValueError("labels, baselines and inputs must be finite numbers")
    gram_matrix, rhs = totals[:, :-1], totals[:, -1]
    # Scale the L2 penalty by the total sample weight. The intercept is not regularized.
    ridge = np.diag([reg_param * gram_matrix[-1, -1]] * (num_weights - 1) + [0.0])
    return np.linalg.lstsq(gram_matrix + ridge, rhs, rcond=None)[0]
