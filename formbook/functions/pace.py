"""Column expressions for running style, race pace and pace advantage.

Pace is inferred from the early leaders' finishing positions rather than from race times: it is
classified as slow if they finish well, and fast if they finish poorly.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.columns import ColumnOrName, as_column
from formbook.functions.labels import bucketize

# Running styles: front-runner, closer, and held up at the back.
FRONT_RUNNER = "先行"
CLOSER = "差し"
HELD_UP = "追込"
# Race pace.
SLOW, FAST = "スロー", "ハイ"
# Pace advantage: the effect of the race pace on a horse.
HELPED = "有利"
HINDERED = "不利"
NEUTRAL = "中立"
# Performance grades, each with its inclusive upper bound on finishing position.
GOOD_RUN = "好走"
ORDINARY_RUN = "凡走"
WELL_BEATEN = "大敗"
PERFORMANCES = {GOOD_RUN: 3, ORDINARY_RUN: 5, WELL_BEATEN: math.inf}
UNKNOWN = "不明"

# Pattern labels for the tracked (pace advantage, performance) pairs.
PATTERNS = {
    (HINDERED, WELL_BEATEN): "展開不利→大敗",
    (HINDERED, ORDINARY_RUN): "展開不利→凡走",
    (HINDERED, GOOD_RUN): "展開不利→好走",
    (HELPED, WELL_BEATEN): "展開有利→大敗",
    (HELPED, GOOD_RUN): "展開有利→好走",
}

# A front-runner is in the top three at the first corner; a closer passes more than a fifth of
# the field after the last corner.
FRONT_POSITIONS = 3
CLOSER_UP_RATE = 0.2


def position_gain_rate() -> Column:
    """Return positions gained from ``corner4`` to ``finish`` as a fraction of ``field_size``."""
    return F.try_divide(F.col("corner4").cast("long") - F.col("finish"), "field_size")


def ran_in_front() -> Column:
    """Check whether the horse was an early leader, based on ``corner1``."""
    return F.col("corner1") <= FRONT_POSITIONS


def running_style() -> Column:
    """Classify the horse's running style in this race from its corner positions and finish."""
    gain_rate = position_gain_rate()
    return (
        F.when(ran_in_front(), FRONT_RUNNER)
        .when(F.col("corner1").isNull() | gain_rate.isNull(), UNKNOWN)
        .when(gain_rate > CLOSER_UP_RATE, CLOSER)
        .otherwise(HELD_UP)
    )


def leader_finish() -> Column:
    """Return the finishing position for early leaders, or null for other runners."""
    return F.when(ran_in_front(), F.col("finish"))


def pace_type(mean_leader_finish: ColumnOrName, field_size: ColumnOrName) -> Column:
    """Classify the pace as slow if the early leaders' mean finish is in the top half, else fast."""
    is_slow = as_column(mean_leader_finish) * 2 < as_column(field_size)
    return F.when(is_slow, SLOW).when(~is_slow, FAST).otherwise(UNKNOWN)


def pace_advantage(style: ColumnOrName, pace: ColumnOrName) -> Column:
    """Classify whether the pace helped or hindered a running style. Held-up horses are neutral."""
    style, pace = as_column(style), as_column(pace)
    preferred_pace = F.when(style == FRONT_RUNNER, SLOW).when(style == CLOSER, FAST)
    is_preferred = F.when(pace != UNKNOWN, pace == preferred_pace)
    return F.when(is_preferred, HELPED).when(~is_preferred, HINDERED).otherwise(NEUTRAL)


def grade_performance(finish: ColumnOrName) -> Column:
    """Grade a finishing position as a good run, an ordinary run or well beaten."""
    return F.coalesce(bucketize(finish, PERFORMANCES), F.lit(UNKNOWN))


def pace_pattern(advantage: ColumnOrName, performance: ColumnOrName) -> Column:
    """Map pace advantage and performance to a pattern label; untracked pairs are neutral."""
    advantage, performance = as_column(advantage), as_column(performance)
    pattern_cases = (
        F.when((advantage == effect) & (performance == grade), pattern)
        for (effect, grade), pattern in PATTERNS.items()
    )
    return F.coalesce(*pattern_cases, F.lit(NEUTRAL))
