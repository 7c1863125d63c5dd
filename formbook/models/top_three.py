"""Top-three finish probabilities, using only form features available before betting opens."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import flag
from formbook.functions.returns import in_top_three
from formbook.models.fitting import FittedModel, ModelSpec, clamp, log_odds
from formbook.models.inputs import form_inputs
from formbook.operators.crowding import (
    repartition_bounded,
    has_hot_keys,
    with_skew_metadata,
)
from formbook.operators.groups import with_small_group_aggregates
from formbook.schemas import START_KEY

MODEL_SPEC = ModelSpec("logistic", {"prior_rows": 1000})


def build_top_three_examples(features: DataFrame) -> DataFrame:
    """Build one example per start from features and finishes, centring inputs on the race mean."""
    inputs = form_inputs()
    features = with_skew_metadata(features, "race_id")
    if not has_hot_keys(features, "race_id"):
        # Shuffle before deriving the inputs, because log-transformed values compress poorly.
        features = repartition_bounded(features, "race_id")
    race_stats_df = with_small_group_aggregates(
        features.withColumns(inputs),
        "race_id",
        entries=F.count("*"),
        **{f"field_{name}": F.avg(name) for name in inputs},
    ).withColumn("base_probability", F.least(3 / F.col("entries"), F.lit(1.0)))
    return race_stats_df.select(
        *START_KEY,
        "race_date",
        "base_probability",
        flag(in_top_three()).cast("double").alias("label"),
        # Cap the baseline: even in a field of three, a horse can be scratched or fail to finish.
        log_odds(clamp(F.col("base_probability"), 0.0, 0.9)).alias("baseline"),
        *((F.col(name) - F.col(f"field_{name}")).alias(name) for name in inputs),
    )


def fit_top_three_model(examples: DataFrame, train_through: date) -> FittedModel:
    """Fit on :func:`build_top_three_examples` rows dated up to ``train_through``."""
    return FittedModel.fit(examples, list(form_inputs()), MODEL_SPEC, train_through)


def predict_top_three(model: FittedModel, examples: DataFrame) -> DataFrame:
    """Return the outcome, field-size baseline and prediction for starts after the training cutoff."""
    holdout_df = examples.filter(F.col("race_date") > model.train_through)
    return model.predict(
        holdout_df, "top3_probability", untrained=F.col("base_probability")
    ).select(
        *START_KEY,
        F.col("label").cast("int").alias("top3"),
        "base_probability",
        "top3_probability",
    )
