"""Sire reports for breeders and bettors, built from cleaned starts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.features.cleaning import with_parentage
from formbook.features.returns import MIN_SIRE_STARTS
from formbook.functions import returns
from formbook.functions.columns import alias_columns
from formbook.operators.groups import (
    rank_from_counts,
    with_group_aggregates,
    with_rank_counts,
)
from formbook.schemas import HORSE
from formbook.storage.scratch import materialize

LEADING_RANKS = 10


def _aggregate_offspring(
    starts: DataFrame,
    pedigree: DataFrame,
    dimensions: Sequence[str],
    pedigree_keys: Sequence[str],
) -> DataFrame:
    """Sum bets and count horses per group, pre-aggregating by horse to avoid a distinct count."""
    horse_totals = starts.groupBy(HORSE, *dimensions).agg(
        *alias_columns(returns.bet_totals())
    )
    offspring = with_parentage(horse_totals, pedigree).filter(
        F.col("sire_id").isNotNull()
    )
    totals = offspring.groupBy(*pedigree_keys, *dimensions).agg(
        F.count("*").alias("horse_count"),
        *(F.sum(name).alias(name) for name in returns.bet_totals()),
    )
    return materialize(totals.withColumn("roi", returns.roi()))


def sire_cross_roi(
    starts: DataFrame, pedigree: DataFrame, min_races: int = MIN_SIRE_STARTS
) -> DataFrame:
    """Compute ROI by sire, broodmare sire and surface, with the sire's ROI as a baseline."""
    cross_keys = ["sire_id", "broodmare_sire_id"]
    totals = with_group_aggregates(
        _aggregate_offspring(starts, pedigree, ["track_type"], cross_keys),
        ["sire_id", "track_type"],
        sire_roi=returns.roi(F.sum("win_tenths"), F.sum("race_count")),
    )
    is_eligible = F.col("broodmare_sire_id").isNotNull() & (
        F.col("race_count") >= min_races
    )
    return totals.filter(is_eligible).select(
        *cross_keys,
        "track_type",
        "horse_count",
        "race_count",
        "win_count",
        "roi",
        "sire_roi",
    )


def leading_sires(
    starts: DataFrame, pedigree: DataFrame, max_rank: int = LEADING_RANKS
) -> DataFrame:
    """Return the top sires by wins per year and surface, including ties, with prior-year rank."""
    group_keys = ["race_year", "track_type"]
    starts_with_year = starts.withColumn("race_year", F.year("race_date"))
    totals = _aggregate_offspring(starts_with_year, pedigree, group_keys, ["sire_id"])
    rank_counts = with_rank_counts(
        totals.withColumn("order", -F.col("win_count")), group_keys, "order"
    )
    ranked = rank_counts.withColumn("sire_rank", rank_from_counts())
    prior_year_ranks = ranked.select(
        (F.col("race_year") + 1).alias("race_year"),
        "track_type",
        "sire_id",
        F.col("sire_rank").alias("previous_rank"),
    )
    top_sires = ranked.filter(
        (F.col("win_count") > 0) & (F.col("sire_rank") <= max_rank)
    )
    return top_sires.join(prior_year_ranks, [*group_keys, "sire_id"], "left").select(
        *group_keys,
        "sire_id",
        "sire_rank",
        "previous_rank",
        "horse_count",
        "race_count",
        "win_count",
        "roi",
    )
