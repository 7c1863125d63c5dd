"""Speed figures: race times normalized across courses, distances and days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import all_not_null
from formbook.functions.returns import won
from formbook.operators.groups import exact_medians
from formbook.schemas import COURSE, START_KEY
from formbook.storage.scratch import materialize

_COURSE_DISTANCE_KEY = [COURSE, "track_type", "distance"]
_TRACK_DAY_KEY = ["race_date", COURSE, "track_type"]


def speed_figures(starts: DataFrame) -> DataFrame:
    """Compute a speed figure per timed clean start. A typical winner scores 100; higher is faster.

    ``standard_seconds`` is the median winning time for the course, surface and distance.
    ``day_variant`` is the median ratio of winning time to standard time for the track and day. Both
    use post-race data, so the figures are not pre-race features.
    """
    timed_starts = materialize(
        starts.filter(all_not_null("race_seconds", "distance")).select(
            *START_KEY, "race_date", *_COURSE_DISTANCE_KEY, "finish", "race_seconds"
        )
    )
    standard_times = exact_medians(
        timed_starts.filter(won()),
        _COURSE_DISTANCE_KEY,
        "race_seconds",
        "standard_seconds",
    )
    starts_with_standard = timed_starts.join(
        standard_times, _COURSE_DISTANCE_KEY, "left"
    )
    time_ratio = F.col("race_seconds") / F.col("standard_seconds")
    winners = starts_with_standard.filter(won()).withColumn("slowness", time_ratio)
    day_variants = exact_medians(winners, _TRACK_DAY_KEY, "slowness", "day_variant")
    figure = (
        100 * F.col("standard_seconds") * F.col("day_variant") / F.col("race_seconds")
    )
    return starts_with_standard.join(day_variants, _TRACK_DAY_KEY, "left").select(
        *START_KEY,
        "race_seconds",
        "standard_seconds",
        "day_variant",
        figure.alias("speed_figure")
    )
