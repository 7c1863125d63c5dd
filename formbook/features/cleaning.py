"""Validated, typed tables with one row per key, used by pre-race features, bets and models.

Duplicate keys are resolved by taking the minimum valid value of each column. This makes the result
independent of input order, removes exact duplicates, and lets a result override a stale entry,
whose zeros are parsed as null.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.features.starts import RACE_INPUT_COLUMNS
from formbook.functions import keys, labels
from formbook.functions.columns import all_of, all_not_null, alias_columns
from formbook.functions.parsing import clock_seconds, from_tenths, parse_positive_int
from formbook.operators.crowding import (
    repartition_bounded,
    has_hot_keys,
    with_skew_metadata,
)
from formbook.operators.groups import build_lookup_table, disable_broadcast
from formbook.schemas import (
    COURSE,
    HORSE,
    JOCKEY,
    MONTH_DAY,
    PAYOUT_AMOUNTS,
    PAYOUT_SLOTS,
    RACE_KEY,
    START_KEY,
    TRAINER,
    YEAR,
    require_columns,
)
from formbook.storage.scratch import materialize

PARENTAGE_COLUMNS = ("sire_id", "dam_id", "broodmare_sire_id")

_KEY_WIDTHS = {YEAR: 4, MONTH_DAY: 4, COURSE: 2}

# Maps each numeric column of a clean start to its raw source column.
_NUMBER_SOURCES = {
    "bracket": "wakuban",
    "horse_number": "umaban",
    "age": "barei",
    "body_weight": "bataiju",
    "odds": "tansho_odds",
    "popularity": "tansho_ninkijun",
    "finish": "kakutei_chakujun",
    "corner1": "corner_01_tsuka_juni",
    "corner4": "corner_04_tsuka_juni",
    "race_seconds": "soha_time",
    "closing_seconds": "kohan_3f",
}
_UNIT_CONVERTERS = {
    "odds": from_tenths,
    "race_seconds": clock_seconds,
    "closing_seconds": from_tenths,
}


def _has_standard_widths() -> Column:
    # Fixed widths for year, day and course ensure that a race ID maps to exactly one race key.
    widths_match = all_of(
        F.length(name) == width for name, width in _KEY_WIDTHS.items()
    )
    return all_not_null(*RACE_KEY) & widths_match


def _has_valid_key() -> Column:
    return _has_standard_widths() & keys.race_date().isNotNull()


def _min_aggregates(names: Collection[str]) -> dict[str, Column]:
    return {name: F.min(name) for name in names}


def clean_races(races: DataFrame) -> DataFrame:
    """Return one typed row per race with a valid key."""
    require_columns(races, RACE_INPUT_COLUMNS, "races")
    columns = {
        "race_date": keys.race_date(),
        COURSE: F.col(COURSE),
        "course_name": labels.course_name(),
        "track_type": labels.track_type(),
        "track_condition": F.nullif(
            labels.track_condition(), F.lit(labels.GOING_UNSET)
        ),
        "distance": F.col("distance"),
        "distance_category": labels.distance_category(),
        "field_size": parse_positive_int("shusso_tosu"),
    }
    valid_races = races.filter(_has_valid_key()).withColumn(
        "distance", parse_positive_int("kyori")
    )
    typed_races = valid_races.select(
        keys.race_id().alias("race_id"), *alias_columns(columns)
    )
    return build_lookup_table(typed_races, ["race_id"], **_min_aggregates(columns))


def clean_starts(races: DataFrame, results: DataFrame) -> DataFrame:
    """Return one typed row per race and known horse.

    Zeros and unknown jockeys or trainers become null. Horses that were scratched or didn't finish
    are kept with a null finish. See :func:`rejected_results` for the result rows that are dropped.
    """
    raw_columns = (*RACE_KEY, HORSE, JOCKEY, TRAINER, *_NUMBER_SOURCES.values())
    require_columns(results, raw_columns, "results")
    columns = {
        id_column: keys.known_id_or_null(id_column) for id_column in (JOCKEY, TRAINER)
    }
    columns |= {
        name: parse_positive_int(source) for name, source in _NUMBER_SOURCES.items()
    }
    # No date validation is needed here: a result with an invalid date matches no clean race.
    runners = (
        results.filter(_has_standard_widths() & keys.is_known(HORSE))
        .select(keys.race_id().alias("race_id"), HORSE, *alias_columns(columns))
        .withColumns(
            {name: convert(name) for name, convert in _UNIT_CONVERTERS.items()}
        )
    )
    runners = with_skew_metadata(runners, *START_KEY)
    if not has_hot_keys(runners, "race_id"):
        # Without skew, deduplication, the join and any per-race window share one shuffle. With
        # skew, duplicates are combined map-side and the join gets its own shuffle, whose skewed
        # partitions Spark can split.
        runners = repartition_bounded(runners, "race_id")
    deduplicated = runners.groupBy(*START_KEY).agg(
        *alias_columns(_min_aggregates(columns))
    )
    race_conditions = disable_broadcast(clean_races(races))
    race_columns = [name for name in race_conditions.columns if name != "race_id"]
    return deduplicated.join(race_conditions, "race_id").select(
        *START_KEY, *race_columns, *columns
    )


def rejected_results(races: DataFrame, results: DataFrame) -> DataFrame:
    """Return the raw result rows that fail validation, each with its first rejection ``reason``."""
    # Find missing races using only their IDs. There are normally so few that joining them back
    # doesn't shuffle the result rows.
    result_race_ids = (
        results.select(keys.race_id().alias("race_id")).dropna().distinct()
    )
    missing_ids = result_race_ids.join(
        disable_broadcast(clean_races(races)), "race_id", "left_anti"
    )
    missing_ids = materialize(missing_ids.toDF("missing_race").hint("rebalance"))
    reason = (
        F.when(~_has_valid_key(), "bad_key")
        .when(~keys.is_known(HORSE), "unknown_horse")
        .when(F.col("missing_race").isNotNull(), "no_race")
    )
    joined = results.join(missing_ids, keys.race_id() == F.col("missing_race"), "left")
    return joined.select(*results.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def payout_lines(
    payouts: DataFrame, bet_types: Collection[str] = tuple(PAYOUT_SLOTS)
) -> DataFrame:
    """Return one row per race, bet type and populated slot, with the ``amount`` per 100 staked."""
    slots = {
        name: slot for name, slot in PAYOUT_AMOUNTS.items() if slot[0] in bet_types
    }
    require_columns(payouts, (*RACE_KEY, *slots), "payouts")
    payout_structs = [
        F.struct(
            *alias_columns(
                {"bet_type": F.lit(bet_type), "slot": F.lit(slot), "text": F.col(name)}
            )
        )
        for name, (bet_type, slot) in slots.items()
    ]
    return (
        payouts.select(
            keys.race_id().alias("race_id"), F.inline(F.array(*payout_structs))
        )
        .withColumn("amount", parse_positive_int("text").cast("long"))
        .filter(all_not_null("race_id", "amount"))
        .groupBy("race_id", "bet_type", "slot")
        .agg(F.min("amount").alias("amount"))
    )


def get_parentage(pedigree: DataFrame) -> DataFrame:
    """Return one row per known horse with its sire, dam and broodmare sire IDs, null if unknown."""
    require_columns(pedigree, (HORSE, *PARENTAGE_COLUMNS), "pedigree")
    aggregates = {
        id_column: F.min(keys.known_id_or_null(id_column))
        for id_column in PARENTAGE_COLUMNS
    }
    return build_lookup_table(
        pedigree.filter(keys.is_known(HORSE)), [HORSE], **aggregates
    )


def with_parentage(df: DataFrame, pedigree: DataFrame) -> DataFrame:
    """Left join the :func:`get_parentage` columns, null if unknown. Preserves the row count."""
    return df.join(get_parentage(pedigree), HORSE, "left")
