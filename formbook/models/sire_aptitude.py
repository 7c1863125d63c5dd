"""Estimated top-three rates per sire and race conditions, including sparse combinations.

The estimate uses hierarchical shrinkage. It starts from the overall rate and is updated with the
sire's rate, then the sire's rates by surface, going and distance, and finally the rate for the
exact combination (the cell). Each update is weighted by its number of starts.
"""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.features.cleaning import with_parentage
from formbook.functions import labels
from formbook.functions.columns import all_of, all_not_null, zero_if_null
from formbook.functions.returns import in_top_three
from formbook.models.fitting import log_odds, clamp_probability
from formbook.periods import DEFAULT_TRAIN_THROUGH
from formbook.storage.scratch import materialize_with_metrics

CONDITIONS = {
    "track_type": (labels.TURF, labels.DIRT),
    "track_condition": (labels.FIRM, *labels.WET_GOINGS),
    "distance_category": tuple(labels.DISTANCE_BANDS),
}

# Prior strength per level: the number of starts at which the data and the prior have equal weight.
# The values are high because a sire's starts come from few horses and are strongly correlated.
SIRE_PRIOR_STARTS = 400
CONDITION_PRIOR_STARTS = 400
CELL_PRIOR_STARTS = 800


def sire_aptitude(
    starts: DataFrame, pedigree: DataFrame, train_through: date = DEFAULT_TRAIN_THROUGH
) -> DataFrame:
    """Estimate a rate per sire and set of conditions from clean starts up to ``train_through``."""
    has_valid_conditions = all_of(
        F.col(name).isin(*values) for name, values in CONDITIONS.items()
    )
    train_df = with_parentage(starts, pedigree).filter(
        has_valid_conditions
        & all_not_null("odds", "sire_id")
        & (F.col("race_date") <= train_through)
    )
    observed_counts, metrics = materialize_with_metrics(
        train_df.groupBy("sire_id", *CONDITIONS).agg(
            F.count("*").alias("race_count"),
            F.count_if(in_top_three()).alias("top3_count"),
        ),
        rate=(zero_if_null(F.sum("top3_count")) + 1)
        / (zero_if_null(F.sum("race_count")) + 2),
    )

    grid = [
        F.struct(*(F.lit(value).alias(name) for name, value in zip(CONDITIONS, values)))
        for values in product(*CONDITIONS.values())
    ]
    sire_grid = (
        observed_counts.select("sire_id")
        .distinct()
        .select("sire_id", F.inline(F.array(*grid)))
    )
    cell_counts = sire_grid.join(
        observed_counts, ["sire_id", *CONDITIONS], "left"
    ).fillna(0)

    def smooth_rate(prior: Column, prior_starts: int, *partition_cols: str) -> Column:
        window = Window.partitionBy("sire_id", *partition_cols)
        top3_count = F.sum("top3_count").over(window)
        race_count = F.sum("race_count").over(window)
        return (top3_count + prior * prior_starts) / (race_count + prior_starts)

    sire_rate = F.col("sire_rate")
    condition_rates = {
        f"{name}_rate": smooth_rate(sire_rate, CONDITION_PRIOR_STARTS, name)
        for name in CONDITIONS
    }
    log_odds_shift = sum(
        log_odds(F.col(name)) - log_odds(sire_rate) for name in condition_rates
    )
    cell_prior = 1 / (1 + F.exp(-log_odds(sire_rate) - log_odds_shift))
    return (
        cell_counts.withColumn(
            "sire_rate", smooth_rate(F.lit(metrics["rate"]), SIRE_PRIOR_STARTS)
        )
        .withColumns(condition_rates)
        .withColumn("rate", smooth_rate(cell_prior, CELL_PRIOR_STARTS, *CONDITIONS))
        .select(
            *cell_counts.columns,
            clamp_probability(F.col("rate")).alias("estimated_rate"),
        )
    )
