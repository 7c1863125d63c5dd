"""Measure feature drift relative to the model's training period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.columns import zero_if_null, snap_to_zero
from formbook.storage.scratch import materialize

NUMERIC_FEATURES = (
    "odds",
    "sire_roi",
    "jockey_roi",
    "jockey_avg_win_odds",
    "horse_roi",
    "wet_aptitude",
    "pace_score",
    "last_closing_rank",
    "career_starts",
    "days_since_last",
    "last_finish",
    "avg_finish_5",
)

# This quantile count and accuracy approximate the empirical CDF to within 0.00035.
_QUANTILES = 2000
_ACCURACY = 10_000


def feature_drift(
    features: DataFrame,
    train_through: date,
    feature_names: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Compare each feature's yearly counts and mean after ``train_through`` with the baseline.

    ``max_gap`` is the Kolmogorov-Smirnov distance from the training data, to within 0.001. Each
    distribution is reduced map-side to a quantile sketch, so no task sorts a feature's values.
    """
    year = F.when(F.col("race_date") > train_through, F.year("race_date")).alias(
        "race_year"
    )
    wide_features = features.select(
        year, *(F.col(name).cast("double") for name in feature_names)
    )
    keys = ["feature_name", "race_year"]
    probabilities = F.expr(
        f"array({','.join(f'{(n + 0.5) / _QUANTILES}D' for n in range(_QUANTILES))})"
    )
    period_stats = (
        wide_features.unpivot("race_year", list(feature_names), "feature_name", "value")
        .groupBy(keys)
        .agg(
            F.count("value").alias("count"),
            F.count_if(F.isnull("value")).alias("nulls"),
            snap_to_zero(F.avg("value")).alias("mean"),
            F.percentile_approx(F.round("value", 6), probabilities, _ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    period_stats = materialize(
        period_stats.select(*keys, F.struct(*period_stats.columns[2:]).alias("year"))
    )
    baseline = period_stats.filter("race_year IS NULL").select(
        "feature_name", F.col("year").alias("base")
    )
    comparison = period_stats.filter("race_year IS NOT NULL").join(
        baseline, "feature_name", "left"
    )

    pooled_quantiles = comparison.select(
        *keys, F.posexplode(F.concat("base.quantiles", "year.quantiles"))
    )
    cdf_step = F.when(F.col("pos") < _QUANTILES, 1).otherwise(-1)
    cdf_diffs = pooled_quantiles.withColumn(
        "lead", F.sum(cdf_step).over(Window.partitionBy(keys).orderBy("col"))
    )
    ks_distances = cdf_diffs.groupBy(keys).agg(
        (F.max(F.abs("lead")) / _QUANTILES).alias("max_gap")
    )
    count_fields = (
        (period, name) for period in ("base", "year") for name in ("count", "nulls")
    )
    return comparison.join(ks_distances, keys, "left").select(
        *keys,
        *(
            zero_if_null(f"{period}.{name}").alias(f"{period}_{name}")
            for period, name in count_fields
        ),
        F.col("base.mean").alias("base_mean"),
        F.col("year.mean").alias("year_mean"),
        "max_gap",
    )
