"""Pace advantage features and their relationship to a horse's next start.

A horse that loses because the pace didn't suit its running style is often underrated next time. A
start's style, pace and advantage are derived from its result; only the ``prev_*`` columns are known
before the race. History is limited to the typed starts passed in, so a horse's first start in a
year range has no previous start.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.features.returns import (
    WinOddsScope,
    compute_bet_stats,
    apply_odds_scope,
    roi_measures,
)
from formbook.functions import pace, returns
from formbook.operators.groups import with_small_group_aggregates
from formbook.operators.sequences import with_previous_row
from formbook.schemas import HORSE, require_columns

RUN_COLUMNS = (
    HORSE,
    "bamei",
    "race_id",
    "race_date",
    "running_style",
    "pace_type",
    "pace_advantage",
)
PACE_COLUMNS = (*RUN_COLUMNS, "prev_pace_advantage", "prev_performance", "prev_pattern")
OUTCOME_COLUMNS = ("finish", "odds", "popularity")

# Chronological order of a horse's starts. Columns after race_id are tiebreakers for duplicates.
CAREER_ORDER = (
    "race_date",
    "race_id",
    "finish",
    "running_style",
    "bamei",
    "odds",
    "popularity",
)


def race_pace_profile(starts: DataFrame) -> DataFrame:
    """Return each race's pace type and the count and mean finish of front-runners and closers."""
    starts_with_style = starts.withColumn("running_style", pace.running_style())
    is_closer = F.col("running_style") == pace.CLOSER
    profile = starts_with_style.groupBy("race_id").agg(
        F.min("race_date").alias("race_date"),
        F.min("field_size").alias("field_size"),
        F.count_if(pace.ran_in_front()).alias("lead_horse_count"),
        F.avg(pace.leader_finish()).alias("lead_horse_avg_rank"),
        F.count_if(is_closer).alias("closing_horse_count"),
        F.avg(F.when(is_closer, F.col("finish"))).alias("closing_horse_avg_rank"),
    )
    return profile.withColumn(
        "pace_type", pace.pace_type("lead_horse_avg_rank", "field_size")
    )


def build_pace_starts(starts: DataFrame) -> DataFrame:
    """Return each start with its running style, race pace, pace advantage and outcome."""
    starts_with_race_stats = with_small_group_aggregates(
        starts,
        "race_id",
        leader_finish=F.avg(pace.leader_finish()),
        smallest_field=F.min("field_size"),
    )
    return (
        starts_with_race_stats.withColumn(
            "pace_type", pace.pace_type("leader_finish", "smallest_field")
        )
        .withColumn("running_style", pace.running_style())
        .withColumn("pace_advantage", pace.pace_advantage("running_style", "pace_type"))
        .select(*RUN_COLUMNS, *OUTCOME_COLUMNS)
    )


def with_previous_start(pace_starts: DataFrame, sort: bool = False) -> DataFrame:
    """Add the pace advantage, finish, performance and pattern of each horse's preceding row."""
    lagged = with_previous_row(
        pace_starts, HORSE, CAREER_ORDER, ["pace_advantage", "finish"], sort
    )
    prev_columns = {
        "prev_pace_advantage": F.col("previous.pace_advantage"),
        "prev_finish_pos": F.col("previous.finish"),
        "prev_performance": pace.grade_performance("previous.finish"),
    }
    pattern = pace.pace_pattern("prev_pace_advantage", "prev_performance")
    return (
        lagged.withColumns(prev_columns)
        .withColumn("prev_pattern", pattern)
        .drop("previous")
    )


def pace_disadvantage(
    starts: DataFrame,
    with_outcomes: bool = False,
    require_previous: bool = False,
    sort: bool = True,
) -> DataFrame:
    """Return one row per start with pace features for the horse's current and previous races.

    Args:
        with_outcomes: Include finish, odds and popularity, which :func:`pace_pattern_scores`
            requires.
        require_previous: Exclude starts that have no previous start.
        sort: Order the rows by horse and date. Disable if the output is only aggregated.
    """
    pace_rows = with_previous_start(build_pace_starts(starts), sort)
    if require_previous:
        pace_rows = pace_rows.filter(F.col("prev_pace_advantage").isNotNull())
    return pace_rows.select(*PACE_COLUMNS, *(OUTCOME_COLUMNS if with_outcomes else ()))


def pattern_stats(pace_rows: DataFrame) -> DataFrame:
    """Aggregate bet totals by ``prev_pattern``.

    Also counts top-three finishes and finishes better than the horse's betting rank.
    """
    require_columns(
        pace_rows, (HORSE, "race_id", "prev_pattern", *OUTCOME_COLUMNS), "pace rows"
    )
    return compute_bet_stats(
        pace_rows,
        ["prev_pattern"],
        top3_count=F.count_if(returns.in_top_three()),
        over_popularity_count=F.count_if(returns.beat_popularity()),
    )


def score_patterns(stats: DataFrame) -> DataFrame:
    """Compute rates, ROI and score for each row of :func:`pattern_stats`."""
    beat_rate = returns.percent("over_popularity_count", "race_count")
    return stats.withColumns(roi_measures()).select(
        "prev_pattern",
        "race_count",
        "win_count",
        "top3_count",
        "over_popularity_count",
        "win_odds_sum",
        "avg_popularity",
        "win_rate",
        returns.percent("top3_count", "race_count").alias("top3_rate"),
        beat_rate.alias("over_popularity_rate"),
        "roi",
        returns.pattern_score(F.col("roi"), beat_rate).alias("score"),
    )


def pace_pattern_scores(
    pace_rows: DataFrame, win_odds_scope: WinOddsScope = "group"
) -> DataFrame:
    """Score next-start performance and ROI per pattern. ``pace_rows`` must include outcomes."""
    stats = apply_odds_scope(pattern_stats(pace_rows), pace_rows, win_odds_scope)
    return score_patterns(stats).orderBy("prev_pattern")
