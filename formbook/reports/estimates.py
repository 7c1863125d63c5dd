"""Sketch-based approximate aggregates and ROI confidence intervals."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.features.cleaning import payout_lines
from formbook.features.returns import GROUND_CONDITIONS, MIN_SIRE_STARTS, SIRE_GROUP
from formbook.features.starts import join_pedigree
from formbook.functions import returns
from formbook.functions.columns import all_not_null
from formbook.functions.keys import is_known
from formbook.functions.labels import ALL
from formbook.operators.groups import with_group_aggregates
from formbook.periods import YearRange
from formbook.schemas import HORSE, JOCKEY, TRAINER, YEAR, require_columns

# 2**14 buckets give a HyperLogLog (HLL) sketch of at most 16 KB with a standard error of 0.8%.
SKETCH_PRECISION = 14
PAYOUT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def horse_sketches(results: DataFrame) -> DataFrame:
    """Build a ride count and a mergeable HLL sketch of known horses per known jockey and year."""
    require_columns(results, (YEAR, HORSE, JOCKEY), "results")
    rides = results.where(is_known(JOCKEY) & is_known(HORSE) & F.col(YEAR).isNotNull())
    return rides.groupBy(JOCKEY, YEAR).agg(
        F.count("*").alias("ride_count"),
        F.hll_sketch_agg(HORSE, SKETCH_PRECISION).alias("horses"),
    )


def distinct_horses_by_year(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct horses per jockey from :func:`horse_sketches`."""
    cumulative_sketch = F.hll_union_agg("horses").over(
        Window.partitionBy(JOCKEY).orderBy(YEAR)
    )
    return sketches.select(
        JOCKEY,
        YEAR,
        "ride_count",
        F.hll_sketch_estimate("horses").alias("horses_in_year"),
        F.hll_sketch_estimate(cumulative_sketch).alias("horses_to_date"),
    )


def distinct_horses_between(sketches: DataFrame, years: YearRange) -> DataFrame:
    """Sum rides and estimate distinct horses per jockey in ``years`` from :func:`horse_sketches`."""
    return (
        sketches.where(years.condition())
        .groupBy(JOCKEY)
        .agg(
            F.sum("ride_count").alias("ride_count"),
            F.hll_sketch_estimate(F.hll_union_agg("horses")).alias("horses"),
        )
    )


def payout_quantiles(payouts: DataFrame) -> DataFrame:
    """Compute approximate payout quantiles and the maximum per bet type, by year and overall."""
    unpivoted = payout_lines(payouts).withColumn(
        "payout_year", F.substring("race_id", 1, 4)
    )
    grouping_sets = [["bet_type", "payout_year"], ["bet_type"]]
    quantiles = F.percentile_approx(
        "amount", list(PAYOUT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    summary = unpivoted.groupingSets(grouping_sets, "bet_type", "payout_year").agg(
        F.count("*").alias("payout_count"),
        F.max("amount").alias("max_amount"),
        quantiles.alias("quantiles"),
    )
    return summary.select(
        "bet_type",
        F.coalesce("payout_year", F.lit(ALL)).alias("payout_year"),
        "payout_count",
        "max_amount",
        *(F.col("quantiles")[i].alias(name) for i, name in enumerate(PAYOUT_QUANTILES)),
    )


def frequent_partnerships(results: DataFrame, min_percent: int = 5) -> DataFrame:
    """Find the jockeys who ride at least ``min_percent`` percent of a trainer's starts.

    Map-side aggregation reduces the results to a much smaller table of pair counts, so a sketch
    offers no benefit and ``estimated_rides`` is exact.
    """
    require_columns(results, (TRAINER, JOCKEY), "results")
    valid_rides = results.where(is_known(TRAINER) & is_known(JOCKEY))
    pair_counts = valid_rides.groupBy(TRAINER, JOCKEY).agg(
        F.count("*").alias("estimated_rides")
    )
    return (
        with_group_aggregates(
            pair_counts, [TRAINER], trainer_starts=F.sum("estimated_rides")
        )
        .where(returns.percent("estimated_rides", "trainer_starts") >= min_percent)
        .select(TRAINER, JOCKEY, "trainer_starts", "estimated_rides")
    )


def sire_roi_intervals(
    starts: DataFrame,
    pedigree: DataFrame,
    min_races: int = MIN_SIRE_STARTS,
    confidence_level: float = 0.9,
    num_resamples: int = 2000,
) -> DataFrame:
    """Compute each sire group's ROI, standard error and bootstrap confidence interval.

    Each group is reduced to a payout frequency table. Multinomial sampling from it is equivalent
    to resampling the starts, at a cost that depends only on the number of distinct payouts.
    """
    payout = returns.win_payout().alias("paid")
    horse_payout_counts = starts.groupBy(HORSE, *GROUND_CONDITIONS, payout).count()
    sire_payout_counts = (
        join_pedigree(horse_payout_counts, pedigree)
        .where(all_not_null(*SIRE_GROUP))
        .groupBy(*SIRE_GROUP, "paid")
        .agg(F.sum("count").alias("times"))
    )
    sire_stats = sire_payout_counts.groupBy(*SIRE_GROUP).agg(
        F.sum("times").alias("race_count"),
        (F.sum(F.col("paid") * F.col("times")) / F.sum("times")).alias("roi"),
        (F.sum(F.pow("paid", 2) * F.col("times")) / F.sum("times")).alias(
            "mean_square"
        ),
        F.sort_array(F.collect_list(F.struct("paid", "times"))).alias("outcomes"),
    )
    variance = F.greatest(F.col("mean_square") - F.pow("roi", 2), F.lit(0.0))
    bounds = _bootstrap_interval(
        F.col("outcomes"), F.xxhash64(*SIRE_GROUP), confidence_level, num_resamples
    )
    return sire_stats.where(F.col("race_count") >= min_races).select(
        *SIRE_GROUP,
        "race_count",
        "roi",
        F.sqrt(variance / F.col("race_count")).alias("std_error"),
        bounds[0].alias("roi_low"),
        bounds[1].alias("roi_high"),
    )


def _bootstrap_interval(
    payout_counts: Column, seed: Column, confidence_level: float, num_resamples: int
) -> Column:
    quantile_levels = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    def compute_bounds(
        payouts: np.ndarray, counts: np.ndarray, group_seed: int
    ) -> np.ndarray:
        sample_size = counts.sum()
        rng = np.random.default_rng(abs(group_seed))
        resampled_counts = rng.multinomial(
            sample_size, counts / sample_size, num_resamples
        )
        return np.quantile(resampled_counts @ payouts / sample_size, quantile_levels)

    @F.pandas_udf("array<double>")
    def compute_bounds_udf(
        payouts: pd.Series, counts: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        return pd.Series(
            list(map(compute_bounds, payouts, counts, seeds)), dtype=object
        )

    return compute_bounds_udf(payout_counts["paid"], payout_counts["times"], seed)
