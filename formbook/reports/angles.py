"""Betting angles: conditions under which win rate or ROI has been higher than expected.

All reports take cleaned starts as input.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.features import form
from formbook.features.cleaning import with_parentage
from formbook.features.prerace import BET_COLUMNS, with_closing_rank
from formbook.features.returns import COURSE_CONDITIONS
from formbook.functions import returns
from formbook.functions.columns import all_of, all_not_null, flag, alias_columns
from formbook.functions.pace import grade_performance
from formbook.operators.groups import with_small_group_aggregates
from formbook.operators.history import History, with_career_history
from formbook.periods import DEFAULT_TRAIN_THROUGH
from formbook.schemas import HORSE, JOCKEY

CONTESTED_LEAD_THRESHOLD = 4
DAYS_PER_MONTH = 30
MAX_LAYOFF_MONTHS = 6
WEIGHT_CHANGE_THRESHOLD = 10

_RUNNER_CONDITIONS = ("sire_id", JOCKEY)
_RACE_CONDITIONS = ("course_name", "track_type", "track_condition", "distance_category")
ANGLE_CONDITIONS = (*_RUNNER_CONDITIONS, *_RACE_CONDITIONS)


def draw_bias(starts: DataFrame) -> DataFrame:
    """Compute wins and ROI by course, surface, distance and starting bracket.

    ``impact`` is actual wins divided by expected wins under equal chances; 1 means no draw bias.
    """
    group_keys = ("course_name", "track_type", "distance", "bracket")
    runners = starts.select("race_id", *group_keys, "finish", "odds").dropna(
        subset="odds"
    )
    totals = (
        with_small_group_aggregates(runners, "race_id", runners=F.count("*"))
        .filter(all_not_null(*group_keys))
        .groupBy(*group_keys)
        .agg(
            *alias_columns(returns.bet_totals()),
            F.sum(1 / F.col("runners")).alias("expected_wins"),
        )
    )
    return totals.select(
        *group_keys,
        "race_count",
        "win_count",
        "expected_wins",
        (F.col("win_count") / F.col("expected_wins")).alias("impact"),
        returns.roi().alias("roi"),
    )


def front_runner_bias(starts: DataFrame) -> DataFrame:
    """Compute habitual front-runners' wins and ROI by course and front-runner count per race.

    Running styles use only earlier race days, so unlike the actual race pace, these groups are
    known at betting time. ``front_runners`` is capped at 4.
    """
    runs = starts.select(*BET_COLUMNS, "corner1", *COURSE_CONDITIONS)
    front_runners = with_career_history(runs, form.style_history()).filter(
        form.is_habitual_front_runner(form.front_run_share())
        & F.col("odds").isNotNull()
    )
    race_totals = front_runners.groupBy("race_id", *COURSE_CONDITIONS).agg(
        *alias_columns(returns.bet_totals())
    )
    front_runner_count = (
        F.least("race_count", F.lit(CONTESTED_LEAD_THRESHOLD))
        .cast("int")
        .alias("front_runners")
    )
    return (
        race_totals.filter(all_not_null(*COURSE_CONDITIONS))
        .groupBy(*COURSE_CONDITIONS, front_runner_count)
        .agg(*(F.sum(name).alias(name) for name in returns.bet_totals()))
        .withColumn("roi", returns.roi())
        .drop("win_tenths")
    )


def layoff_weight_roi(starts: DataFrame) -> DataFrame:
    """Compute ROI by layoff length in months and body weight trend since the previous start."""
    runs = starts.select(*BET_COLUMNS, "body_weight")
    runs_with_history = with_career_history(
        runs, History([HORSE], last=["body_weight"])
    )
    layoff_months = F.floor(
        F.datediff("race_date", "last.race_date") / DAYS_PER_MONTH
    ).cast("int")
    weight_change = F.col("body_weight") - F.col("last.body_weight")
    trend = (
        F.when(weight_change.isNull(), "unknown")
        .when(weight_change >= WEIGHT_CHANGE_THRESHOLD, "up")
        .when(weight_change <= -WEIGHT_CHANGE_THRESHOLD, "down")
        .otherwise("steady")
    )
    group_keys = {
        "rest_months": F.least(layoff_months, F.lit(MAX_LAYOFF_MONTHS)),
        "weight_trend": trend,
    }
    return (
        runs_with_history.filter(F.col("last").isNotNull())
        .groupBy(*alias_columns(group_keys))
        .agg(*alias_columns(returns.bet_totals()))
        .select(*group_keys, "race_count", "win_count", returns.roi().alias("roi"))
    )


def closing_rank_next_start(starts: DataFrame) -> DataFrame:
    """Compute results and ROI by the previous start's closing rank and performance."""
    runs = with_closing_rank(starts.select(*BET_COLUMNS, "closing_seconds"))
    history_spec = History([HORSE], last=["closing_rank", "finish"])
    group_keys = {
        "prev_closing_rank": F.col("last.closing_rank"),
        "prev_performance": grade_performance("last.finish"),
    }
    return (
        with_career_history(runs, history_spec)
        .filter(F.col("last.closing_rank").isNotNull())
        .groupBy(*alias_columns(group_keys))
        .agg(
            *alias_columns(returns.bet_totals()),
            F.count_if(returns.in_top_three()).alias("top3_count"),
        )
        .select(
            *group_keys,
            "race_count",
            "win_count",
            "top3_count",
            returns.roi().alias("roi"),
        )
    )


def roi_angle_search(
    starts: DataFrame,
    pedigree: DataFrame,
    train_through: date = DEFAULT_TRAIN_THROUGH,
    max_conditions: int = 3,
    min_races: int = 20,
) -> DataFrame:
    """Find all combinations of up to ``max_conditions`` conditions that met the target ROI.

    Testing this many combinations yields false positives; ``later_roi`` validates each on the
    holdout period after ``train_through``. A null condition is a wildcard that matches any start.
    """
    in_sample = flag(F.col("race_date") <= train_through)
    measures = {
        "past_count": in_sample,
        "past_tenths": in_sample * returns.win_tenths(),
        "later_count": 1 - in_sample,
        "later_tenths": (1 - in_sample) * returns.win_tenths(),
    }
    runners = with_parentage(starts.filter(F.col("odds").isNotNull()), pedigree)
    bets = runners.select(
        *ANGLE_CONDITIONS, F.lit(0).alias("fixed"), *alias_columns(measures)
    )
    # Aggregate the sire and jockey grouping sets first, to one row per group and race conditions.
    # Most groups are below minimum support and can be pruned, as more conditions cannot add starts.
    runner_totals = _aggregate_grouping_sets(
        bets, _RUNNER_CONDITIONS, max_conditions, list(measures)
    )
    support = F.sum("past_count").over(Window.partitionBy(*_RUNNER_CONDITIONS))
    frequent_groups = runner_totals.withColumn("support", support).filter(
        F.col("support") >= min_races
    )
    angles = _aggregate_grouping_sets(
        frequent_groups, _RACE_CONDITIONS, max_conditions, list(measures)
    )

    in_sample_roi = returns.roi("past_tenths", "past_count")
    is_candidate = (F.col("fixed") > 0) & (F.col("past_count") >= min_races)
    return angles.filter(is_candidate & (in_sample_roi >= returns.TARGET_ROI)).select(
        F.array_join(F.array(*ANGLE_CONDITIONS), "|", "").alias("angle_id"),
        *ANGLE_CONDITIONS,
        "past_count",
        in_sample_roi.alias("past_roi"),
        "later_count",
        returns.roi("later_tenths", "later_count").alias("later_roi"),
    )


def _aggregate_grouping_sets(
    df: DataFrame,
    dimensions: Sequence[str],
    max_conditions: int,
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` per allowed grouping set of ``dimensions``, nulling excluded dimensions."""
    inclusion_flags = {
        name: F.getbit("choice", F.lit(bit)) == 1 for bit, name in enumerate(dimensions)
    }
    included_not_null = all_of(
        ~included | F.col(name).isNotNull()
        for name, included in inclusion_flags.items()
    )
    return (
        df.withColumn("choice", F.explode(F.lit(list(range(2 ** len(dimensions))))))
        .withColumn("fixed", F.col("fixed") + F.bit_count("choice"))
        .filter((F.col("fixed") <= max_conditions) & included_not_null)
        .withColumns(
            {
                name: F.when(included, F.col(name))
                for name, included in inclusion_flags.items()
            }
        )
        .groupBy(*ANGLE_CONDITIONS, "fixed")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
