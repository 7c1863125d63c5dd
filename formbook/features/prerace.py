"""Point-in-time pre-race features, safe for backtests and models.

Every function takes clean starts. A start's features never depend on outcomes from its own race day
or later.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.features.aptitude import ground_totals, wet_aptitude
from formbook.features.cleaning import with_parentage
from formbook.features.returns import (
    COURSE_CONDITIONS,
    GROUND_CONDITIONS,
    MIN_HORSE_STARTS,
    MIN_JOCKEY_RIDES,
    MIN_SIRE_STARTS,
)
from formbook.functions import pace, returns
from formbook.operators.groups import (
    rank_from_counts,
    with_small_group_rank_counts,
    with_small_group_aggregates,
)
from formbook.operators.history import History, with_career_history, with_history
from formbook.schemas import HORSE, JOCKEY, START_KEY, TRAINER
from formbook.storage.scratch import materialize

# Columns required to settle a win bet on a start.
BET_COLUMNS = (*START_KEY, "race_date", "finish", "odds")
FORM_SPANS = (30, 365)


@dataclass(frozen=True)
class BetRecord:
    """Cumulative win-bet statistics over prior starts with the same ``keys`` as the current one.

    Attach :meth:`history` with ``with_history``; the other members read the attached columns.
    """

    name: str
    keys: Sequence[str]
    min_starts: int

    def history(self, **extra_totals: Column) -> History:
        """Return the history spec for this record's running totals and any ``extra_totals``."""
        totals = {
            f"{self.name}_{metric}": expr
            for metric, expr in returns.bet_totals().items()
        }
        return History(self.keys, totals | extra_totals)

    @property
    def starts(self) -> Column:
        """The number of prior starts."""
        return F.col(f"{self.name}_race_count")

    @property
    def wins(self) -> Column:
        """The number of prior wins."""
        return F.col(f"{self.name}_win_count")

    @property
    def roi(self) -> Column:
        """The ROI over prior starts, or null below ``min_starts``."""
        return self.if_supported(returns.roi(f"{self.name}_win_tenths", self.starts))

    @property
    def win_rate(self) -> Column:
        """The win percentage over prior starts, or null below ``min_starts``."""
        return self.if_supported(returns.percent(self.wins, self.starts))

    @property
    def mean_win_odds(self) -> Column:
        """The mean odds of prior winners, or null below ``min_starts``."""
        return self.if_supported(
            returns.mean_win_odds(f"{self.name}_win_tenths", self.wins)
        )

    def if_supported(self, value: Column) -> Column:
        """Return ``value`` if there are at least ``min_starts`` prior starts, otherwise null."""
        return F.when(self.starts >= self.min_starts, value)


SIRE_RECORD = BetRecord("sire", ("sire_id", *GROUND_CONDITIONS), MIN_SIRE_STARTS)
JOCKEY_RECORD = BetRecord("jockey", (JOCKEY, *COURSE_CONDITIONS), MIN_JOCKEY_RIDES)
HORSE_RECORD = BetRecord("horse", (HORSE, *COURSE_CONDITIONS), MIN_HORSE_STARTS)
PATTERN_RECORD = BetRecord("pattern", ("prev_pattern",), 1)


def sire_roi_before_race(starts: DataFrame, pedigree: DataFrame) -> DataFrame:
    """Return each start with the prior record of its sire's offspring on that surface and going."""
    starts_with_sire = materialize(
        with_parentage(starts, pedigree).select(*BET_COLUMNS, *SIRE_RECORD.keys)
    )
    return with_history(starts_with_sire, SIRE_RECORD.history()).select(
        *START_KEY,
        "sire_id",
        SIRE_RECORD.starts.alias("prior_count"),
        SIRE_RECORD.wins.alias("prior_wins"),
        SIRE_RECORD.roi.alias("prior_roi"),
    )


def jockey_roi_before_race(starts: DataFrame) -> DataFrame:
    """Return each start with its jockey's prior record on that course, surface and distance band."""
    rides = materialize(starts.select(*BET_COLUMNS, *JOCKEY_RECORD.keys))
    return with_history(rides, JOCKEY_RECORD.history()).select(
        *START_KEY,
        JOCKEY,
        JOCKEY_RECORD.starts.alias("prior_count"),
        JOCKEY_RECORD.wins.alias("prior_wins"),
        JOCKEY_RECORD.roi.alias("prior_roi"),
        JOCKEY_RECORD.mean_win_odds.alias("prior_avg_win_odds"),
    )


def horse_roi_before_race(starts: DataFrame) -> DataFrame:
    """Return each start with the horse's prior record and wet-ground aptitude.

    The record covers starts on the same course, surface and distance band.
    """
    horse_starts = starts.select(*BET_COLUMNS, *COURSE_CONDITIONS, "track_condition")
    histories = (HORSE_RECORD.history(), History([HORSE], ground_totals()))
    return with_career_history(horse_starts, *histories).select(
        *START_KEY,
        HORSE_RECORD.starts.alias("prior_count"),
        HORSE_RECORD.roi.alias("prior_roi"),
        returns.repeater_level(HORSE_RECORD.win_rate).alias("repeater_level"),
        wet_aptitude().alias("prior_aptitude"),
    )


def with_pace_advantage(starts: DataFrame) -> DataFrame:
    """Add each start's pace advantage in its own race. This is an outcome, not a feature."""
    return (
        with_small_group_aggregates(
            starts, "race_id", leader_finish=F.avg(pace.leader_finish())
        )
        .withColumn("pace_type", pace.pace_type("leader_finish", "field_size"))
        .withColumn("running_style", pace.running_style())
        .withColumn("pace_advantage", pace.pace_advantage("running_style", "pace_type"))
    )


def with_closing_rank(starts: DataFrame) -> DataFrame:
    """Add each start's rank by closing time in its own race. This is an outcome, not a feature."""
    ranked = with_small_group_rank_counts(starts, "race_id", "closing_seconds")
    return ranked.select(*starts.columns, rank_from_counts().alias("closing_rank"))


def last_pace_history() -> History:
    """Return the history spec for :func:`last_pattern`. Apply :func:`with_pace_advantage` first."""
    return History([HORSE], last=["pace_advantage", "finish"])


def last_pattern() -> Column:
    """Return the pace pattern of the horse's last start, or neutral if there is none."""
    return pace.pace_pattern(
        "last.pace_advantage", pace.grade_performance("last.finish")
    )


def pattern_history() -> History:
    """Return the history spec required by :func:`prior_pattern_score`.

    The key has low cardinality: there are only six patterns.
    """
    beat_count = F.count_if(returns.beat_popularity())
    return replace(PATTERN_RECORD.history(pattern_beat_count=beat_count), few_keys=True)


def prior_pattern_score() -> Column:
    """Return the score of the start's ``prev_pattern`` over the prior starts of all horses."""
    beat_rate = returns.percent("pattern_beat_count", PATTERN_RECORD.starts)
    return returns.pattern_score(PATTERN_RECORD.roi, beat_rate)


def pace_score_before_race(starts: DataFrame) -> DataFrame:
    """Return each start with the horse's last pace pattern and that pattern's prior score."""
    pace_inputs = starts.select(
        *BET_COLUMNS, "popularity", "corner1", "corner4", "field_size"
    )
    history_df = with_career_history(
        with_pace_advantage(pace_inputs), last_pace_history()
    )
    starts_with_pattern = materialize(
        history_df.select(
            *BET_COLUMNS, "popularity", last_pattern().alias("prev_pattern")
        )
    )
    return with_history(starts_with_pattern, pattern_history()).select(
        *START_KEY,
        "prev_pattern",
        PATTERN_RECORD.starts.alias("prior_count"),
        prior_pattern_score().alias("prior_score"),
    )


def jockey_trainer_rolling_form(
    starts: DataFrame, lookback_days: Sequence[int] = FORM_SPANS
) -> DataFrame:
    """Compute rolling starts, wins and ROI per jockey or trainer and day with a runner.

    Each lookback window excludes the current day.
    """
    roles = F.create_map(F.lit("jockey"), JOCKEY, F.lit("trainer"), TRAINER)
    person_key = ("person_role", "person_code")
    person_starts = starts.select(
        "race_date", "finish", "odds", F.explode(roles).alias(*person_key)
    )
    measures = []
    for days in lookback_days:
        measures += [
            F.col(f"race_count_{days}").alias(f"starts_{days}"),
            F.col(f"win_count_{days}").alias(f"wins_{days}"),
            returns.roi(f"win_tenths_{days}", f"race_count_{days}").alias(
                f"roi_{days}"
            ),
        ]
    rolling_totals = History(person_key, returns.bet_totals(), lookback_days).by_day(
        person_starts
    )
    return rolling_totals.select(*person_key, "race_date", *measures)
