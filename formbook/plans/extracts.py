"""Extract queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from formbook.dataset import RacingData
from formbook.features import cleaning, starts
from formbook.periods import DEFAULT_RACE_DAY, DEFAULT_YEARS, YearRange, parse_race_day
from formbook.sources.extracts import filter_by_horses, sort_by_race_key


def extract_races(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return race conditions sorted by race key, with the going for each race's surface."""
    return sort_by_race_key(RacingData(spark, data_dir, years).races)


def extract_results(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return the raw columns of every start, sorted by race key and horse number."""
    return sort_by_race_key(RacingData(spark, data_dir, years).results, "umaban")


def extract_payouts(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return the raw payout slots of every race, sorted by race key."""
    return sort_by_race_key(RacingData(spark, data_dir, years).payouts)


def extract_pedigree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every horse with its sire, dam and broodmare sire."""
    return RacingData(spark, data_dir).pedigree


def race_day_pedigrees(
    spark: SparkSession, data_dir: str, race_day: str = DEFAULT_RACE_DAY
) -> DataFrame:
    """Return the pedigrees of the runners on ``race_day``.

    If no horses ran that day, all pedigrees are returned, as with any empty horse filter.
    """
    data = RacingData(spark, data_dir)
    return filter_by_horses(
        data.pedigree, starts.runners_of_day(data.results, parse_race_day(race_day))
    )


def pedigree_for_runners(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return the pedigrees of the horses that started in the year range."""
    data = RacingData(spark, data_dir, years)
    return starts.pedigree_for_runners(data.pedigree, data.starts)


def race_starts(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return typed, labelled results joined to races and sires, without deduplication."""
    data = RacingData(spark, data_dir, years)
    return starts.race_starts(data.starts, data.pedigree)


def payout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot payouts to one typed row per race, bet type and populated payout slot."""
    return cleaning.payout_lines(RacingData(spark, data_dir).payouts)
