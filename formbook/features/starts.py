"""Starts: results joined to their races, typed and labelled.

The inputs are extracts. Nothing is validated or merged here, so repeated rows multiply and zero is
an ordinary position; :mod:`formbook.features.cleaning` is the strict counterpart.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions import keys, labels
from formbook.functions.columns import all_of, all_not_null, alias_columns
from formbook.functions.pace import position_gain_rate
from formbook.functions.parsing import from_tenths, parse_int
from formbook.functions.returns import outcome_flags
from formbook.operators.crowding import has_hot_keys, with_skew_metadata
from formbook.operators.groups import build_lookup_table
from formbook.schemas import (
    HORSE,
    JOCKEY,
    JOCKEY_NAME,
    MONTH_DAY,
    RACE_KEY,
    START_KEY,
    TRAINER,
    TRAINER_NAME,
    YEAR,
    require_columns,
)

RACE_INPUT_COLUMNS = (*RACE_KEY, "kyori", "track_code", "baba_jotai", "shusso_tosu")
_RUNNER_TEXT_COLUMNS = (
    *RACE_KEY,
    HORSE,
    "bamei",
    JOCKEY,
    JOCKEY_NAME,
    TRAINER,
    TRAINER_NAME,
)
_RUNNER_NUMERIC_COLUMNS = (
    "kakutei_chakujun",
    "tansho_odds",
    "tansho_ninkijun",
    "corner_01_tsuka_juni",
    "corner_04_tsuka_juni",
)


def parse_result_numbers() -> dict[str, Column]:
    """The finish, odds, betting rank and corner positions of a raw result row."""
    return {
        "finish": parse_int("kakutei_chakujun"),
        "odds": from_tenths(parse_int("tansho_odds")),
        "popularity": parse_int("tansho_ninkijun"),
        "corner1": parse_int("corner_01_tsuka_juni"),
        "corner4": parse_int("corner_04_tsuka_juni"),
    }


def _with_valid_race_id(rows: DataFrame) -> DataFrame:
    """The rows that have a whole race key, with its ``race_id``."""
    if "race_id" in rows.columns:
        return rows
    return rows.filter(all_not_null(*RACE_KEY)).withColumn("race_id", keys.race_id())


def label_races(races: DataFrame) -> DataFrame:
    """Each keyed race row's key, ID, date, condition labels and field size."""
    require_columns(races, RACE_INPUT_COLUMNS, "races")
    return (
        _with_valid_race_id(races)
        .select(
            *RACE_KEY,
            "race_id",
            keys.race_date().alias("race_date"),
            labels.course_name().alias("course_name"),
            labels.track_type().alias("track_type"),
            labels.track_condition().alias("track_condition"),
            parse_int("kyori").alias("distance"),
            parse_int("shusso_tosu").alias("field_size"),
        )
        .withColumn("distance_category", labels.distance_category())
    )


def parse_results(results: DataFrame) -> DataFrame:
    """Each keyed result row's race key and ID, horse, jockey and :func:`result_numbers`."""
    require_columns(results, _RUNNER_TEXT_COLUMNS + _RUNNER_NUMERIC_COLUMNS, "results")
    return _with_valid_race_id(results).select(
        "race_id", *_RUNNER_TEXT_COLUMNS, *alias_columns(parse_result_numbers())
    )


def join_results_races(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every pairing of a result and a race row with the same key. A null matches nothing.

    Two keys are equal if their IDs are and their parts are equally long. The lengths are compared
    by difference to keep them out of the join key. That leaves the rows partitioned by ``race_id``,
    so work per race needs no new shuffle.
    """
    results = _with_valid_race_id(results)
    races = _with_valid_race_id(races)
    lengths = {f"{name}_length": F.octet_length(name) for name in RACE_KEY[:-1]}
    same_parts = all_of(length - F.col(name) == 0 for name, length in lengths.items())
    joined = results.join(races.withColumns(lengths).drop(*RACE_KEY), "race_id")
    return joined.filter(same_parts).drop(*lengths)


def build_typed_starts(races: DataFrame, results: DataFrame) -> DataFrame:
    """The table that the return, pace and aptitude features all read."""
    return join_results_races(parse_results(results), label_races(races))


def build_typed_starts_for_windows(races: DataFrame, results: DataFrame) -> DataFrame:
    """:func:`typed_starts` with crowded races and horses noted, for the pace features.

    The results alone show which those are, unless a much-repeated race row multiplies its starts.
    """
    races = label_races(races)
    results = parse_results(results)
    if not has_hot_keys(races, "race_id"):
        return join_results_races(with_skew_metadata(results, *START_KEY), races)
    return with_skew_metadata(join_results_races(results, races), *START_KEY)


def join_pedigree(
    rows: DataFrame, pedigree: DataFrame, relative: str = "sire"
) -> DataFrame:
    """Add the relative's ID and name, once per pedigree row of the horse; nulls without one."""
    columns = (HORSE, f"{relative}_id", f"{relative}_name")
    require_columns(pedigree, columns, "pedigree")
    return rows.join(pedigree.select(*columns), HORSE, "left")


def distinct_horses(starts: DataFrame) -> DataFrame:
    """The non-null IDs of the horses that started."""
    return build_lookup_table(starts, [HORSE])


def pedigree_for_runners(pedigree: DataFrame, starts: DataFrame) -> DataFrame:
    """The pedigree rows of the horses that started, each as often as it is stored."""
    return pedigree.join(distinct_horses(starts), HORSE, "left_semi")


def race_starts(starts: DataFrame, pedigree: DataFrame) -> DataFrame:
    """Starts for ad-hoc analysis: IDs, sire, race conditions, outcome and outcome flags."""
    return join_pedigree(starts, pedigree).select(
        keys.horse_race_id().alias("horse_race_id"),
        "race_id",
        "race_date",
        HORSE,
        JOCKEY,
        "sire_id",
        "sire_name",
        "course_name",
        "track_type",
        "track_condition",
        "distance_category",
        "field_size",
        "finish",
        "odds",
        "popularity",
        position_gain_rate().alias("up_rate"),
        *alias_columns(outcome_flags()),
    )


def runners_of_day(results: DataFrame, day: date) -> DataFrame:
    """The horse IDs entered on one day, as a list for ``extract_pedigree``."""
    on_day = (F.col(YEAR) == f"{day:%Y}") & (F.col(MONTH_DAY) == f"{day:%m%d}")
    return results.filter(on_day).select(HORSE)
