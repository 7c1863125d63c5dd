"""Win-bet ROI by sire, jockey, trainer and horse, computed from typed starts.

These tables aggregate every input race and are meant for historical analysis. Using them as model
inputs would cause target leakage; see :mod:`formbook.features.prerace` for point-in-time versions.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.features.starts import join_pedigree
from formbook.functions import returns
from formbook.functions.columns import all_not_null, alias_columns, zero_if_null
from formbook.functions.labels import ALL
from formbook.functions.parsing import from_tenths
from formbook.schemas import HORSE, JOCKEY, JOCKEY_NAME, TRAINER, TRAINER_NAME

COURSE_CONDITIONS = ("course_name", "track_type", "distance_category")
GROUND_CONDITIONS = ("track_type", "track_condition")
SIRE_GROUP = ("sire_id", "sire_name", *GROUND_CONDITIONS)
BROODMARE_SIRE_GROUP = ("broodmare_sire_id", "broodmare_sire_name", *GROUND_CONDITIONS)
JOCKEY_GROUP = (JOCKEY, JOCKEY_NAME, *COURSE_CONDITIONS)
TRAINER_GROUP = (TRAINER, TRAINER_NAME, *COURSE_CONDITIONS)
HORSE_GROUP = (HORSE, "bamei", *COURSE_CONDITIONS)

# Minimum number of starts required to report ROI.
MIN_SIRE_STARTS = 20
MIN_JOCKEY_RIDES = 10
MIN_TRAINER_STARTS = 10
MIN_HORSE_STARTS = 3

WinOddsScope = Literal["group", "global"]


def bet_stat_aggregates() -> dict[str, Column]:
    """Return the additive aggregates from which :func:`roi_measures` are derived."""
    return {
        **returns.bet_totals(),
        "popularity_sum": F.sum("popularity"),
        "popularity_count": F.count("popularity"),
    }


def compute_bet_stats(
    starts: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Aggregate win-bet totals per group, assuming one bet per start. Null keys are excluded."""
    return (
        starts.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(*alias_columns(bet_stat_aggregates() | extra_aggs))
    )


def merge_bet_stats(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate :func:`compute_bet_stats` rows from finer groups or separate loads by key."""
    sums = (F.sum(name).alias(name) for name in bet_stat_aggregates())
    return stats.filter(all_not_null(*keys)).groupBy(*keys).agg(*sums)


def roi_measures() -> dict[str, Column]:
    """Return the output measures derived from a :func:`compute_bet_stats` row."""
    return {
        "race_count": F.col("race_count"),
        "win_count": F.col("win_count"),
        "win_odds_sum": from_tenths("win_tenths"),
        "avg_popularity": F.try_divide("popularity_sum", "popularity_count"),
        "win_rate": returns.percent("win_count", "race_count"),
        "roi": returns.roi(),
        "avg_win_odds": returns.mean_win_odds(),
    }


def filter_by_min_support(stats: DataFrame, min_starts: int) -> DataFrame:
    """Keep groups with at least ``min_starts`` starts."""
    return stats.filter(F.col("race_count") >= min_starts)


def build_roi_table(
    stats: DataFrame, keys: Sequence[str], min_starts: int
) -> DataFrame:
    """Return unsorted ROI measures for groups with at least ``min_starts`` starts."""
    return filter_by_min_support(stats, min_starts).select(
        *keys, *alias_columns(roi_measures())
    )


def sort_by_roi_desc(roi_table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by descending ROI, breaking ties by ``keys``."""
    return roi_table.orderBy(F.desc("roi"), *keys)


def apply_odds_scope(
    stats: DataFrame, starts: DataFrame, scope: WinOddsScope
) -> DataFrame:
    """Return ``stats`` unchanged for ``group`` scope, or with overall win odds for ``global``.

    The ``global`` scope reproduces the legacy tables, which gave every group the summed odds of all
    winners in ``starts`` instead of its own.
    """
    if scope == "group":
        return stats
    if scope != "global":
        raise ValueError(f"win_odds_scope is 'group' or 'global', not {scope!r}")
    global_win_tenths = starts.agg(zero_if_null(F.sum(returns.win_tenths())))
    return stats.withColumn("win_tenths", global_win_tenths.scalar())


def compute_sire_stats(
    starts: DataFrame, pedigree: DataFrame, relative: str = "sire"
) -> DataFrame:
    """Aggregate :func:`compute_bet_stats` by sire (or other relative), surface and going.

    Starts are pre-aggregated per horse before the pedigree join, so the join shuffles only a few
    rows per horse even when horse IDs are skewed.
    """
    horse_stats = compute_bet_stats(starts, [HORSE, *GROUND_CONDITIONS])
    group_keys = (f"{relative}_id", f"{relative}_name", *GROUND_CONDITIONS)
    return merge_bet_stats(join_pedigree(horse_stats, pedigree, relative), group_keys)


def sire_track_roi(
    starts: DataFrame,
    pedigree: DataFrame,
    min_races: int = MIN_SIRE_STARTS,
    win_odds_scope: WinOddsScope = "group",
) -> DataFrame:
    """Compute the ROI of each sire's offspring by surface and going, highest first."""
    starts_with_sire = join_pedigree(starts, pedigree)
    stats = apply_odds_scope(
        compute_sire_stats(starts, pedigree), starts_with_sire, win_odds_scope
    )
    return sort_by_roi_desc(build_roi_table(stats, SIRE_GROUP, min_races), SIRE_GROUP)


def broodmare_sire_track_roi(
    starts: DataFrame, pedigree: DataFrame, min_races: int = MIN_SIRE_STARTS
) -> DataFrame:
    """Compute ROI by broodmare sire (the dam's sire), surface and going, highest first."""
    stats = compute_sire_stats(starts, pedigree, "broodmare_sire")
    roi_table = build_roi_table(stats, BROODMARE_SIRE_GROUP, min_races)
    return sort_by_roi_desc(roi_table, BROODMARE_SIRE_GROUP)


def jockey_course_odds(
    starts: DataFrame,
    min_rides: int = MIN_JOCKEY_RIDES,
    win_odds_scope: WinOddsScope = "group",
) -> DataFrame:
    """Compute jockey ROI and mean win odds by course, surface and distance, highest ROI first."""
    stats = apply_odds_scope(
        compute_bet_stats(starts, JOCKEY_GROUP), starts, win_odds_scope
    )
    roi_table = build_roi_table(stats, JOCKEY_GROUP, min_rides)
    return sort_by_roi_desc(
        roi_table.withColumnRenamed("race_count", "ride_count"), JOCKEY_GROUP
    )


def trainer_course_roi(
    starts: DataFrame, min_races: int = MIN_TRAINER_STARTS
) -> DataFrame:
    """Compute trainer ROI by course, surface and distance, highest first."""
    roi_table = build_roi_table(
        compute_bet_stats(starts, TRAINER_GROUP), TRAINER_GROUP, min_races
    )
    return sort_by_roi_desc(roi_table, TRAINER_GROUP)


def horse_course_roi(
    starts: DataFrame,
    min_races: int = MIN_HORSE_STARTS,
    win_odds_scope: WinOddsScope = "group",
) -> DataFrame:
    """Compute horse ROI and repeater level by course, surface and distance, highest ROI first."""
    stats = apply_odds_scope(
        compute_bet_stats(starts, HORSE_GROUP), starts, win_odds_scope
    )
    roi_table = build_roi_table(stats, HORSE_GROUP, min_races)
    roi_with_level = roi_table.withColumn("repeater_level", returns.repeater_level())
    return sort_by_roi_desc(roi_with_level, HORSE_GROUP)


def horse_popularity_gap(
    starts: DataFrame, min_races: int = MIN_HORSE_STARTS
) -> DataFrame:
    """Compute ROI and the mean of betting rank minus finish, per horse and course conditions."""
    has_valid_ranks = (F.col("finish") >= 1) & (F.col("popularity") >= 1)
    gap = F.when(has_valid_ranks, F.col("popularity").cast("long") - F.col("finish"))
    stats = compute_bet_stats(
        starts,
        HORSE_GROUP,
        ranked_count=F.count(gap),
        avg_gap=F.avg(gap),
        beat_count=F.count_if(gap > 0),
    )
    return filter_by_min_support(stats, min_races).select(
        *HORSE_GROUP,
        "race_count",
        returns.roi().alias("roi"),
        "ranked_count",
        "avg_gap",
        returns.percent("beat_count", "ranked_count").alias("beat_rate"),
    )


def legacy_jockey_comparison(
    starts: DataFrame, min_rides: int = MIN_JOCKEY_RIDES
) -> DataFrame:
    """Return the jockey table in the legacy global scope, with the correct ROI as ``group_roi``."""
    stats = filter_by_min_support(compute_bet_stats(starts, JOCKEY_GROUP), min_rides)
    legacy_stats = apply_odds_scope(
        stats.withColumn("group_roi", returns.roi()), starts, "global"
    )
    return legacy_stats.withColumns(roi_measures()).select(
        *JOCKEY_GROUP,
        F.col("race_count").alias("ride_count"),
        "win_count",
        "win_odds_sum",
        "roi",
        "avg_win_odds",
        "group_roi",
    )


def jockey_roi_rollup(starts: DataFrame) -> DataFrame:
    """Roll up ROI by jockey, course, surface and distance. ``detail_level`` 0 is the grand total.

    Coarser levels provide a fallback when the finest group has too few rides to be reliable.
    """
    keys = (JOCKEY, *COURSE_CONDITIONS)
    rollup_stats = (
        compute_bet_stats(starts, keys)
        .rollup(*keys)
        .agg(
            (len(keys) - F.bit_count(F.grouping_id())).alias("detail_level"),
            *(F.sum(name).alias(name) for name in returns.bet_totals()),
        )
    )
    return rollup_stats.select(
        "detail_level",
        *(F.coalesce(key, F.lit(ALL)).alias(key) for key in keys),
        "race_count",
        "win_count",
        returns.roi().alias("roi"),
    )
