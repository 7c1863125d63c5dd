"""Tests for packing training rows into matrices and fitting logistic regression on them."""

from datetime import date

import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from formbook.models.fitting import FittedModel, ModelSpec
from formbook.models.matrices import pack_matrices, compute_packed_moments

DAY = date(2020, 6, 1)
INPUTS = ["telling", "gappy", "far_from_zero", "constant", "absent"]
RECIPE = ModelSpec("logistic", {"prior_rows": 20})


@pytest.fixture
def rows(spark, configure):
    """Return a DataFrame with ten Arrow batches across two partitions, plus an empty partition."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    row_id = F.col("id")
    label = (row_id % 4 == 0).cast("double")
    columns = {
        "race_date": F.lit(DAY),
        "label": label,
        "baseline": row_id % 7 / 5 - 2,
        "telling": label + F.hash("id") / 2**31,
        "gappy": F.when((row_id > 90) & (row_id % 3 > 0), row_id % 17),
        "far_from_zero": 1e6 + row_id % 11 / 10,
        "constant": F.when(row_id > 50, 0.1),
        "absent": F.lit(None).cast("double"),
    }
    return spark.range(600, numPartitions=3).filter(row_id < 400).withColumns(columns)


def test_packed_moments_match_spark_aggregates(rows):
    row_count, moments = compute_packed_moments(pack_matrices(rows.select(INPUTS)))
    expected = rows.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in INPUTS[:3])
    ).first()
    assert row_count == 400
    for name, expected_moments in zip(INPUTS, expected):
        assert moments[name] == pytest.approx(expected_moments, rel=1e-8)
    assert (moments["constant"], moments["absent"]) == ((0.1, 0.0), (0.0, 0.0))


def test_fit_on_packed_batches_matches_fit_on_scaled_rows(rows, monkeypatch):
    original_fit, input_counts = Estimator.fit, []

    def spy_fit(estimator, examples):
        input_counts.append(examples.count())
        return original_fit(estimator, examples)

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    actual = FittedModel.fit(rows, INPUTS, RECIPE, DAY)
    assert input_counts == [10]
    scaled_columns = {
        name: (F.col(name) - mean) / stddev
        for name, (mean, stddev) in actual.scales.items()
    }
    scaled_df = (
        rows.withColumns(scaled_columns)
        .select("label", "baseline", *INPUTS)
        .fillna(0.0)
    )
    expected = RECIPE.estimator(400).fit(scaled_df)
    assert list(actual.predictor.coefficients) == pytest.approx(
        list(expected.coefficients), 1e-9
    )
    assert actual.predictor.intercept == pytest.approx(expected.intercept, 1e-9)


def test_nan_input_is_rejected_rather_than_treated_as_null(rows):
    nan_df = rows.withColumn(
        "gappy", F.when(F.col("id") == 9, float("nan")).otherwise(rows.gappy)
    )
    with pytest.raises(ValueError, match="finite"):
        FittedModel.fit(nan_df, INPUTS, RECIPE, DAY)
