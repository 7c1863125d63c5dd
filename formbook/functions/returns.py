"""Column expressions for start outcomes and betting returns.

The expressions read the typed columns ``finish``, ``odds`` and ``popularity``. Payouts are summed
as integer tenths and divided once, so results don't depend on partitioning, equal returns tie
exactly, and threshold comparisons have no rounding error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.columns import (
    ColumnOrName,
    as_column,
    flag,
    zero_if_null,
    snap_to_zero,
)
from formbook.functions.labels import bucketize
from formbook.functions.parsing import to_tenths

# Payouts are quoted for this stake, so it is also the break-even return.
STAKE = 100
# The long-run return that a betting strategy must reach.
TARGET_ROI = 110

# Repeater grades, each with its inclusive upper bound on win percentage.
REPEATER_LEVELS = {
    "WEAK_REPEATER": 10,
    "AVERAGE_REPEATER": 15,
    "GOOD_REPEATER": 25,
    "STRONG_REPEATER": 100,
}

# A pace pattern scores one point per 20 of ROI above break-even, and one point per 10 percentage
# points of beat rate above 50%. Beat rate is how often its horses outperform their betting rank.
ROI_PER_POINT = 20
PAR_BEAT_RATE = 50
BEAT_RATE_PER_POINT = 10


def won() -> Column:
    """Check whether the horse finished first, including dead heats."""
    return F.col("finish") == 1


def in_top_three() -> Column:
    """Check whether the finishing position is at most 3."""
    return F.col("finish") <= 3


def beat_popularity() -> Column:
    """Check whether the horse finished ahead of its betting rank."""
    return F.col("finish") < F.col("popularity")


def outcome_flags() -> dict[str, Column]:
    """Return the three outcomes as 0/1 indicator columns; null inputs yield 0."""
    return {
        "win": flag(won()),
        "top3": flag(in_top_three()),
        "over_popularity": flag(beat_popularity()),
    }


def win_tenths() -> Column:
    """Return the payout of a win bet of 1, in tenths; 0 for a loss or missing odds."""
    return zero_if_null(F.when(won(), to_tenths("odds")))


def win_payout() -> Column:
    """Return the payout of a win bet of 100."""
    return win_tenths() * 10


def bet_totals() -> dict[str, Column]:
    """Return additive aggregates for a win bet on every start in a group."""
    return {
        "race_count": F.count("*"),
        "win_count": F.count_if(won()),
        "win_tenths": F.sum(win_tenths()),
    }


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(as_column(part) * 100, total)


def roi(
    payout_tenths: ColumnOrName = "win_tenths", bet_count: ColumnOrName = "race_count"
) -> Column:
    """Compute the return per 100 staked, or null if there are no bets."""
    return F.try_divide(as_column(payout_tenths) * 10, bet_count)


def mean_win_odds(
    payout_tenths: ColumnOrName = "win_tenths", win_count: ColumnOrName = "win_count"
) -> Column:
    """Compute the winners' mean odds, or 0 if there are no wins."""
    return zero_if_null(F.try_divide(payout_tenths, as_column(win_count) * 10))


def expected_return() -> Column:
    """Compute the expected return of a win bet of 100, given ``win_probability``."""
    return STAKE * F.col("win_probability") * F.col("odds")


def repeater_level(win_rate: ColumnOrName = "win_rate") -> Column:
    """Bucket a horse's win rate under the same conditions into a repeater grade."""
    return bucketize(win_rate, REPEATER_LEVELS)


def pattern_score(pattern_roi: Column, beat_rate: Column) -> Column:
    """Score a pattern: positive if the market underrates it, negative if it overrates it."""
    return_points = (pattern_roi - STAKE) / ROI_PER_POINT
    rank_points = (beat_rate - PAR_BEAT_RATE) / BEAT_RATE_PER_POINT
    return snap_to_zero(return_points + rank_points)
