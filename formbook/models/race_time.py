"""Race time prediction for each runner, using only pre-race information.

The target is the logarithm of seconds per metre, so effects on the race time are multiplicative.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions import labels
from formbook.functions.columns import all_not_null, flag, alias_columns
from formbook.models.fitting import FittedModel, ModelSpec, clamp
from formbook.schemas import START_KEY

MODEL_SPEC = ModelSpec("linear", {"prior_rows": 1})
MILE_METRES = 1600
# Outlier threshold: a log pace further than this from the median implies a bad distance or time.
PLAUSIBLE_SPREAD = 0.3


def time_inputs() -> dict[str, Column]:
    """Return inputs for distance and going per surface, course, odds, field size and age."""
    log_distance = F.log(F.col("distance") / MILE_METRES)
    inputs = {"log_trip": log_distance, "log_trip_squared": log_distance * log_distance}
    for surface_index, surface in enumerate(
        (labels.TURF, labels.DIRT, labels.OTHER_SURFACE)
    ):
        name, is_surface = f"surface_{surface_index}", F.col("track_type") == surface
        inputs[name] = flag(is_surface)
        inputs[f"{name}_log_trip"] = flag(is_surface) * log_distance
        for going_index, going in enumerate(labels.WET_GOINGS):
            is_surface_and_going = is_surface & (F.col("track_condition") == going)
            inputs[f"{name}_wet_{going_index}"] = flag(is_surface_and_going)
    for code, course in labels.COURSES.items():
        inputs[f"course_{code}"] = flag(F.col("course_name") == course)
    inputs["log_odds"] = F.log("odds")
    inputs["log_field_size"] = F.log("field_size")
    inputs["log_age"] = F.log("age")
    return {name: expr.cast("double") for name, expr in inputs.items()}


def build_time_examples(starts: DataFrame) -> DataFrame:
    """Build training and scoring examples from clean starts with a time and a valid distance."""
    return starts.filter(all_not_null("race_seconds", "distance_category")).select(
        *START_KEY,
        "race_date",
        "race_seconds",
        "distance",
        F.log(F.col("race_seconds") / F.col("distance")).alias("label"),
        F.lit(0.0).alias("baseline"),
        *alias_columns(time_inputs()),
    )


def fit_time_model(examples: DataFrame, train_through: date) -> FittedModel:
    """Fit on :func:`build_time_examples` rows dated up to ``train_through``, excluding outliers."""
    train_df = examples.filter(F.col("race_date") <= train_through)
    (median,) = train_df.agg(F.percentile_approx("label", 0.5)).first()
    # The approximate median varies slightly with partitioning; round it to keep the filter stable.
    is_inlier = F.abs(F.col("label") - round(median or 0.0, 1)) <= PLAUSIBLE_SPREAD
    return FittedModel.fit(
        train_df.filter(is_inlier), list(time_inputs()), MODEL_SPEC, train_through
    )


def predict_race_times(model: FittedModel, examples: DataFrame) -> DataFrame:
    """Return actual and predicted seconds for each start after the training cutoff.

    The prediction is null if the model is untrained.
    """
    holdout_df = examples.filter(F.col("race_date") > model.train_through)
    predicted_seconds = F.col("distance") * F.exp(clamp(F.col("log_pace"), -30.0, 30.0))
    return model.predict(holdout_df, "log_pace", untrained=F.lit(None)).select(
        *START_KEY, "race_seconds", predicted_seconds.alias("predicted_seconds")
    )
