"""The full catalog of point-in-time betting return features, using history before each race day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.betting.settlement import with_place_return
from formbook.features import form, table
from formbook.features.cleaning import PARENTAGE_COLUMNS, with_parentage
from formbook.features.prerace import (
    FORM_SPANS,
    HORSE_RECORD,
    JOCKEY_RECORD,
    SIRE_RECORD,
    BetRecord,
)
from formbook.features.returns import (
    MIN_HORSE_STARTS,
    MIN_JOCKEY_RIDES,
    MIN_SIRE_STARTS,
    MIN_TRAINER_STARTS,
)
from formbook.functions import returns
from formbook.operators.crowding import with_skew_metadata
from formbook.operators.groups import with_small_group_aggregates
from formbook.operators.history import START_NUMBER, History, with_history_by_start
from formbook.schemas import HORSE, JOCKEY, START_KEY, TRAINER

CAREER_RECORD = BetRecord("lifetime", (HORSE,), MIN_HORSE_STARTS)
JOCKEY_OVERALL_RECORD = BetRecord("jockey_overall", (JOCKEY,), MIN_JOCKEY_RIDES)
TRAINER_OVERALL_RECORD = BetRecord("trainer", (TRAINER,), MIN_TRAINER_STARTS)

# Each of these records produces two features: <name>_roi and <name>_win_rate.
PLAIN_RECORDS = (
    BetRecord(
        "sire_distance", ("sire_id", "track_type", "distance_category"), MIN_SIRE_STARTS
    ),
    BetRecord("broodmare_sire", ("broodmare_sire_id", "track_type"), MIN_SIRE_STARTS),
    BetRecord("partnership", (TRAINER, JOCKEY), MIN_JOCKEY_RIDES),
    BetRecord(
        "draw", ("course_name", "track_type", "distance", "bracket"), MIN_SIRE_STARTS
    ),
    BetRecord("betting_rank", ("course_name", "popularity"), MIN_SIRE_STARTS),
)

# Race card and betting market columns, passed through alongside the derived features.
RACE_CARD_COLUMNS = (
    "race_date",
    "course_name",
    "track_type",
    "track_condition",
    "distance",
    "field_size",
    "bracket",
    "age",
    "body_weight",
    "odds",
    "popularity",
)


def feature_catalog(
    starts: DataFrame, pedigree: DataFrame, payouts: DataFrame
) -> DataFrame:
    """Build one row per clean start with all horse, pedigree, jockey, trainer, draw and field features.

    A feature is null when its history is too short. Outcomes on or after a start's race day never
    leak into its row. ``starts`` is scanned several times, so it should be a materialized table.
    """
    settled = with_place_return(with_skew_metadata(starts, *START_KEY), payouts)
    careers = table.with_career_features(settled, _horse_history(), **_horse_features())
    histories = [
        *(
            _person_history(record)
            for record in (JOCKEY_OVERALL_RECORD, TRAINER_OVERALL_RECORD)
        ),
        *(record.history() for record in PLAIN_RECORDS),
    ]
    features = table.with_record_features(
        with_parentage(careers, pedigree),
        *histories,
        look_back=_with_history_and_field_totals,
        **_field_features(),
        **_record_features(),
    )
    input_columns = {*settled.columns, *PARENTAGE_COLUMNS}
    ordered_columns = dict.fromkeys(
        [*careers.columns, *_field_features(), *features.columns]
    )
    derived_columns = [name for name in ordered_columns if name not in input_columns]
    return features.select(*START_KEY, *RACE_CARD_COLUMNS, *derived_columns)


def _place_totals(record: BetRecord) -> dict[str, Column]:
    place_return = F.when(F.col("odds").isNotNull(), F.col("place_return"))
    return {
        f"{record.name}_place_bets": F.count(place_return),
        f"{record.name}_place_paid": F.sum(place_return),
    }


def _place_roi(record: BetRecord) -> Column:
    bet_count = F.col(f"{record.name}_place_bets")
    return F.when(
        bet_count >= record.min_starts,
        F.try_divide(f"{record.name}_place_paid", bet_count),
    )


def _horse_history() -> History:
    popularity_gap = F.col("popularity") - F.col("finish")
    totals = CAREER_RECORD.history(
        **_place_totals(CAREER_RECORD),
        top3_count=F.count_if(returns.in_top_three()),
        gap_sum=F.sum(popularity_gap),
        gap_count=F.count(popularity_gap),
    )
    last_start = History([HORSE], last=["odds", "popularity", "track_type"])
    return form.style_history() | totals | last_start


def _horse_features() -> dict[str, Column]:
    return {
        "repeater_level": returns.repeater_level(HORSE_RECORD.win_rate),
        "career_roi": CAREER_RECORD.roi,
        "career_win_rate": CAREER_RECORD.win_rate,
        "career_top3_rate": CAREER_RECORD.if_supported(
            returns.percent("top3_count", CAREER_RECORD.starts)
        ),
        "career_place_roi": _place_roi(CAREER_RECORD),
        "career_popularity_gap": F.try_divide("gap_sum", "gap_count"),
        "last_odds": F.col("last.odds"),
        "last_popularity_gap": F.col("last.popularity") - F.col("last.finish"),
        "surface_changed": F.col("track_type") != F.col("last.track_type"),
        "front_run_share": form.front_run_share(),
    }


def _person_history(record: BetRecord) -> History:
    return record.history(**_place_totals(record)) | History(
        record.keys, spans=FORM_SPANS
    )


def _record_features() -> dict[str, Column]:
    features = {
        "sire_win_rate": SIRE_RECORD.win_rate,
        "jockey_win_rate": JOCKEY_RECORD.win_rate,
    }
    for record in (*PLAIN_RECORDS, JOCKEY_OVERALL_RECORD, TRAINER_OVERALL_RECORD):
        features[f"{record.name}_roi"] = record.roi
        features[f"{record.name}_win_rate"] = record.win_rate
    for person in (JOCKEY_OVERALL_RECORD, TRAINER_OVERALL_RECORD):
        features[f"{person.name}_place_roi"] = _place_roi(person)
        for days in FORM_SPANS:
            features[f"{person.name}_roi_{days}"] = returns.roi(
                f"{person.name}_win_tenths_{days}", f"{person.name}_race_count_{days}"
            )
    return features


def _is_front_runner() -> Column:
    return form.is_habitual_front_runner(F.col("front_run_share"))


def _with_history_and_field_totals(
    careers: DataFrame, *histories: History
) -> DataFrame:
    """Add histories and per-race totals to the numbered starts, sharing one shuffle for both."""
    totals = {
        "front_count": F.count_if(_is_front_runner()),
        "styled_count": F.count(_is_front_runner()),
        "market_total": F.sum(1 / F.col("odds")),
    }
    runners = careers.select(START_NUMBER, "race_id", "front_run_share", "odds")
    field_totals = with_small_group_aggregates(runners, "race_id", **totals).select(
        START_NUMBER, *totals
    )
    return with_history_by_start(careers, *histories, also=[field_totals])


def _field_features() -> dict[str, Column]:
    return {
        "field_front_share": F.try_divide("front_count", "styled_count"),
        "lone_front_runner": _is_front_runner() & (F.col("front_count") == 1),
        "market_chance": 1 / F.col("odds") / F.col("market_total"),
    }
