"""Build the feature table: core features and recent form, with one row per start."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.features import prerace
from formbook.features.aptitude import ground_totals, wet_aptitude
from formbook.features.cleaning import with_parentage
from formbook.features.form import form_history, form_measures
from formbook.features.prerace import HORSE_RECORD, JOCKEY_RECORD, SIRE_RECORD
from formbook.functions.columns import alias_columns
from formbook.operators.crowding import with_skew_metadata
from formbook.operators.history import (
    History,
    materialize_with_start_numbers,
    with_career_history,
    with_history_by_start,
)
from formbook.schemas import HORSE, START_KEY

FEATURE_TABLE_COLUMNS = (
    *START_KEY,
    "race_date",
    "track_type",
    "track_condition",
    "distance",
    "field_size",
    "odds",
    "sire_roi",
    "jockey_roi",
    "jockey_avg_win_odds",
    "horse_roi",
    "wet_aptitude",
    "prev_pattern",
    "pace_score",
    "last_closing_rank",
    "career_starts",
    "days_since_last",
    "last_finish",
    "avg_finish_5",
)

# A function that adds the columns of the given histories to a DataFrame, like ``with_history``.
LookBack = Callable[..., DataFrame]


def with_race_outcomes(starts: DataFrame) -> DataFrame:
    """Add each start's pace advantage and closing rank within its race."""
    starts = with_skew_metadata(starts, *START_KEY)
    return prerace.with_closing_rank(prerace.with_pace_advantage(starts))


def with_career_features(
    starts: DataFrame,
    extra_history: History = History([HORSE]),
    look_back: LookBack = with_career_history,
    **extra_features: Column,
) -> DataFrame:
    """Add features computed from each horse's previous starts, plus any ``extra_features``."""
    horse_history = History([HORSE], ground_totals(), last=["closing_rank"])
    career_history = (
        horse_history | form_history() | prerace.last_pace_history() | extra_history
    )
    features = {
        **form_measures(),
        "horse_roi": HORSE_RECORD.roi,
        "wet_aptitude": wet_aptitude(),
        "prev_pattern": prerace.last_pattern(),
        "last_closing_rank": F.col("last.closing_rank"),
        **extra_features,
    }
    history_df = look_back(
        with_race_outcomes(starts), career_history, HORSE_RECORD.history()
    )
    return history_df.select(*starts.columns, *alias_columns(features))


def with_record_features(
    career_df: DataFrame,
    *extra_histories: History,
    look_back: LookBack = with_history_by_start,
    **extra_features: Column,
) -> DataFrame:
    """Add features computed from historical betting returns by sire, jockey and pace pattern.

    The input must already include the career features and the sire.
    """
    histories = (
        prerace.pattern_history(),
        SIRE_RECORD.history(),
        JOCKEY_RECORD.history(),
    )
    features = {
        "sire_roi": SIRE_RECORD.roi,
        "jockey_roi": JOCKEY_RECORD.roi,
        "jockey_avg_win_odds": JOCKEY_RECORD.mean_win_odds,
        "pace_score": prerace.prior_pattern_score(),
        **extra_features,
    }
    history_df = look_back(
        materialize_with_start_numbers(career_df), *histories, *extra_histories
    )
    return history_df.select(*career_df.columns, *alias_columns(features))


def start_feature_table(
    starts: DataFrame,
    pedigree: DataFrame,
    keep: Sequence[str] = (),
    careers_from: LookBack = with_career_history,
    records_from: LookBack = with_history_by_start,
    omit: Collection[str] = (),
) -> DataFrame:
    """Build one feature row per clean start, using only data available before the race.

    Missing features are null. ``keep`` appends columns from ``starts``, such as the finish as the
    label for a model or backtest. Columns in ``omit`` are dropped, so they aren't carried through
    materialized steps. History comes from ``starts``, unless the lookback functions supply more.
    """
    output_columns = [
        name for name in (*FEATURE_TABLE_COLUMNS, *keep) if name not in omit
    ]
    career_df = with_parentage(
        with_career_features(starts, look_back=careers_from), pedigree
    )
    record_inputs = (*SIRE_RECORD.keys, *JOCKEY_RECORD.keys, "finish", "popularity")
    required_columns = {
        *output_columns,
        *record_inputs,
        "race_date",
        "odds",
        "prev_pattern",
    }
    pruned_df = career_df.drop(*set(career_df.columns) - required_columns)
    features = with_record_features(pruned_df, look_back=records_from)
    return features.select(output_columns)
