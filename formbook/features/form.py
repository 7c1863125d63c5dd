"""Horse form features for each start, computed from clean starts on earlier days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import array_mean, alias_columns, zero_if_null
from formbook.functions.pace import ran_in_front
from formbook.functions.returns import won
from formbook.operators.history import History, with_career_history
from formbook.schemas import HORSE, JOCKEY, START_KEY

_LAST_START_COLUMNS = ("finish", "distance", "body_weight", JOCKEY)


def form_history() -> History:
    """Return the history spec required by :func:`form_measures`."""
    return History(
        [HORSE],
        totals={"career_starts": F.count("*"), "career_wins": F.count_if(won())},
        last=_LAST_START_COLUMNS,
        # Store a null finish as 0 so that the start still counts toward the lookback window.
        recent={"recent_finishes": zero_if_null("finish")},
    )


def form_measures() -> dict[str, Column]:
    """Return career totals, changes since the last start and the mean of the last five finishes."""
    return {
        "career_starts": F.col("career_starts"),
        "career_wins": F.col("career_wins"),
        "days_since_last": F.datediff("race_date", "last.race_date"),
        "last_finish": F.col("last.finish"),
        "distance_change": F.col("distance") - F.col("last.distance"),
        "weight_change": F.col("body_weight") - F.col("last.body_weight"),
        "jockey_changed": F.col(JOCKEY) != F.col("last")[JOCKEY],
        "avg_finish_5": array_mean(F.array_remove("recent_finishes", 0)),
    }


def horse_recent_form(starts: DataFrame) -> DataFrame:
    """Compute :func:`form_measures` for each start."""
    form_inputs = starts.select(*START_KEY, "race_date", *_LAST_START_COLUMNS)
    return with_career_history(form_inputs, form_history()).select(
        *START_KEY, *alias_columns(form_measures())
    )


def style_history() -> History:
    """Return the history spec required by :func:`front_run_share`."""
    return History([HORSE], recent={"recent_leads": ran_in_front().cast("int")})


def front_run_share() -> Column:
    """Return the fraction of recent starts in which the horse led early.

    Uses the last five starts with a first-corner position. Null if there are none.
    """
    return array_mean("recent_leads")


def is_habitual_front_runner(share: Column) -> Column:
    """Return whether :func:`front_run_share` is at least 0.5, or null if the style is unknown."""
    return share >= 0.5


def expected_race_pace(starts: DataFrame) -> DataFrame:
    """Count the habitual front-runners in each race.

    A high count suggests a fast pace, while a lone front-runner can control the pace.
    """
    history_df = with_career_history(
        starts.select(*START_KEY, "race_date", "corner1"), style_history()
    )
    flagged_starts = history_df.withColumn(
        "leads", is_habitual_front_runner(front_run_share())
    )
    race_stats = flagged_starts.groupBy("race_id").agg(
        F.count("*").alias("start_count"),
        F.count("leads").alias("known_count"),
        F.count_if("leads").alias("front_count"),
        F.min(F.when(F.col("leads"), F.col(HORSE))).alias("front_runner"),
    )
    return race_stats.select(
        "race_id",
        "start_count",
        "known_count",
        "front_count",
        F.try_divide("front_count", "known_count").alias("front_share"),
        F.when(F.col("front_count") == 1, F.col("front_runner")).alias(
            "lone_front_runner"
        ),
    )
