"""The four extracts that the feature tables are computed from.

Each takes a raw table from any Spark source and returns string values without deduplicating.
"""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.labels import going_code
from formbook.periods import DEFAULT_YEARS, YearRange
from formbook.schemas import HORSE, RACE_KEY, SCHEMAS, require_columns

# The relatives in a pedigree row. Each has an ID column ending in "a" and a name ending in "b".
RELATIVES = {
    "sire": "ketto_joho_01",
    "dam": "ketto_joho_02",
    "broodmare_sire": "ketto_joho_03",
}

HorseIds = DataFrame | Iterable[str] | None


def filter_by_years(df: DataFrame, years: YearRange | None) -> DataFrame:
    """Filter raw rows to a year range, or return all rows if ``years`` is None."""
    return df.filter(years.condition()) if years else df


def sort_by_race_key(df: DataFrame, *secondary_keys: str) -> DataFrame:
    """Sort by race key and then by ``secondary_keys``, nulls last."""
    sort_cols = [F.asc_nulls_last(name) for name in (*RACE_KEY, *secondary_keys)]
    # Breaking ties by input split lets the sort spread a skewed key over several tasks.
    return (
        df.withColumn("split", _input_split(df))
        .orderBy(*sort_cols, "split")
        .drop("split")
    )


def _input_split(df: DataFrame) -> Column:
    """Identify each row's input split. Unlike a partition ID, metadata allows filter pushdown."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return F.spark_partition_id()
    return F.hash(metadata["file_name"], metadata["file_block_start"])


def filter_by_horses(df: DataFrame, horse_ids: HorseIds) -> DataFrame:
    """Filter to the given horses, or return all rows if ``horse_ids`` is None or empty.

    Pass either Python strings or, for lists of any size, a DataFrame with the horse ID column.
    """
    if isinstance(horse_ids, DataFrame):
        ids_df = horse_ids.select(HORSE).filter(F.col(HORSE).isNotNull())
        return (
            df if ids_df.isEmpty() else df.join(ids_df.distinct(), HORSE, "left_semi")
        )
    unique_ids = sorted(set(() if horse_ids is None else horse_ids) - {None})
    return df.filter(F.col(HORSE).isin(unique_ids)) if unique_ids else df


def _select_schema_columns(df: DataFrame, table_name: str) -> DataFrame:
    require_columns(df, SCHEMAS[table_name].names, table_name)
    return df.select(SCHEMAS[table_name].names)


def extract_races(
    races: DataFrame, years: YearRange | None = DEFAULT_YEARS
) -> DataFrame:
    """Extract race conditions, with the going for the race's surface as ``baba_jotai``."""
    return filter_by_years(_select_schema_columns(races, "races"), years).select(
        *RACE_KEY,
        "kyori",
        "track_code",
        "tenko_code",
        going_code().alias("baba_jotai"),
        "shusso_tosu",
        "grade_code",
        "juryo_shubetsu_code",
    )


def extract_results(
    results: DataFrame, years: YearRange | None = DEFAULT_YEARS
) -> DataFrame:
    """Extract the raw columns of each start, unchanged."""
    return filter_by_years(_select_schema_columns(results, "results"), years)


def extract_payouts(
    payouts: DataFrame, years: YearRange | None = DEFAULT_YEARS
) -> DataFrame:
    """Extract each race's payout slots without parsing them."""
    return filter_by_years(_select_schema_columns(payouts, "payouts"), years)


def extract_pedigree(pedigree: DataFrame, horse_ids: HorseIds = None) -> DataFrame:
    """Extract each horse with the IDs and trimmed names of its sire, dam and broodmare sire."""
    columns = [HORSE, F.trim("bamei").alias("bamei"), "seinengappi", "seibetsu_code"]
    for relative, prefix in RELATIVES.items():
        columns.append(F.col(f"{prefix}a").alias(f"{relative}_id"))
        columns.append(F.trim(f"{prefix}b").alias(f"{relative}_name"))
    return filter_by_horses(
        _select_schema_columns(pedigree, "pedigree"), horse_ids
    ).select(columns)


DATED_EXTRACTS = {
    "races": extract_races,
    "results": extract_results,
    "payouts": extract_payouts,
}


def extract(name: str, raw_df: DataFrame, years: YearRange | None) -> DataFrame:
    """Build the extract for the named raw table. ``years`` is ignored for the undated pedigree."""
    return (
        DATED_EXTRACTS[name](raw_df, years)
        if name in DATED_EXTRACTS
        else extract_pedigree(raw_df)
    )
