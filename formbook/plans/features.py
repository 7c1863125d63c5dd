"""Build feature tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from formbook.dataset import RacingData
from formbook.features import (
    aptitude,
    bloodlines,
    form,
    pace,
    prerace,
    returns,
    rivals,
    speed,
)
from formbook.periods import DEFAULT_YEARS, YearRange


def sire_track_roi(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_races: int = returns.MIN_SIRE_STARTS,
) -> DataFrame:
    """Compute the win-bet ROI of each sire's offspring by surface and going."""
    data = RacingData(spark, data_dir, years)
    return returns.sire_track_roi(data.starts, data.pedigree, min_races)


def jockey_course_odds(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_rides: int = returns.MIN_JOCKEY_RIDES,
) -> DataFrame:
    """Compute each jockey's ROI and mean winning odds by course, surface and distance band."""
    data = RacingData(spark, data_dir, years)
    return returns.jockey_course_odds(data.starts, min_rides)


def broodmare_sire_track_roi(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_races: int = returns.MIN_SIRE_STARTS,
) -> DataFrame:
    """Compute win-bet ROI by broodmare sire (the dam's sire), surface and going."""
    data = RacingData(spark, data_dir, years)
    return returns.broodmare_sire_track_roi(data.starts, data.pedigree, min_races)


def trainer_course_roi(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_races: int = returns.MIN_TRAINER_STARTS,
) -> DataFrame:
    """Compute each trainer's ROI by course, surface and distance band."""
    data = RacingData(spark, data_dir, years)
    return returns.trainer_course_roi(data.starts, min_races)


def horse_course_roi(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_races: int = returns.MIN_HORSE_STARTS,
) -> DataFrame:
    """Compute each horse's ROI and repeater level by course, surface and distance band."""
    data = RacingData(spark, data_dir, years)
    return returns.horse_course_roi(data.starts, min_races)


def horse_popularity_gap(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_races: int = returns.MIN_HORSE_STARTS,
) -> DataFrame:
    """Identify the conditions under which each horse outperforms its betting rank."""
    data = RacingData(spark, data_dir, years)
    return returns.horse_popularity_gap(data.starts, min_races)


def legacy_jockey_comparison(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_rides: int = returns.MIN_JOCKEY_RIDES,
) -> DataFrame:
    """Compare true ROI with the legacy jockey table, which credits all winners to every group."""
    data = RacingData(spark, data_dir, years)
    return returns.legacy_jockey_comparison(data.starts, min_rides)


def jockey_roi_rollup(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Compute jockey ROI at every rollup level."""
    data = RacingData(spark, data_dir, years)
    return returns.jockey_roi_rollup(data.starts)


def pace_disadvantage(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return each start's running style, race pace and previous-start performance."""
    data = RacingData(spark, data_dir, years)
    return pace.pace_disadvantage(data.starts_for_windows)


def starts_with_previous(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return pace features and outcomes for starts where the horse has a previous start."""
    data = RacingData(spark, data_dir, years)
    return pace.pace_disadvantage(
        data.starts_for_windows, with_outcomes=True, require_previous=True, sort=False
    )


def pace_pattern_scores(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Score each previous-start pace pattern by subsequent performance and ROI."""
    data = RacingData(spark, data_dir, years)
    pace_features = pace.pace_disadvantage(
        data.starts_for_windows, with_outcomes=True, sort=False
    )
    return pace.pace_pattern_scores(pace_features)


def race_pace_profile(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Summarize front-runner and closer results per race and infer the race pace."""
    data = RacingData(spark, data_dir, years)
    return pace.race_pace_profile(data.starts)


def closing_time_rank(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Rank the starts in each race by time over the last 600 m."""
    return aptitude.closing_time_rank(RacingData(spark, data_dir, years).results)


def wet_track_aptitude(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Compare each horse's top-three rates on wet and firm ground."""
    data = RacingData(spark, data_dir, years)
    return aptitude.wet_track_aptitude(data.starts)


def sire_roi_before_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start with its sire's ROI on that surface and going before race day."""
    data = RacingData(spark, data_dir)
    return prerace.sire_roi_before_race(data.clean_starts, data.pedigree)


def jockey_roi_before_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start with its jockey's ROI on that course before race day."""
    return prerace.jockey_roi_before_race(RacingData(spark, data_dir).clean_starts)


def horse_roi_before_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start with the horse's course ROI and wet-track aptitude before race day."""
    return prerace.horse_roi_before_race(RacingData(spark, data_dir).clean_starts)


def pace_score_before_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start with its previous pace pattern and that pattern's score before race day."""
    return prerace.pace_score_before_race(RacingData(spark, data_dir).clean_starts)


def jockey_trainer_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling jockey and trainer stats for the 30 and 365 days before each race day."""
    return prerace.jockey_trainer_rolling_form(RacingData(spark, data_dir).clean_starts)


def horse_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each horse's career stats and recent form before every start."""
    return form.horse_recent_form(RacingData(spark, data_dir).clean_starts)


def expected_race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the habitual front-runners in each race."""
    return form.expected_race_pace(RacingData(spark, data_dir).clean_starts)


def rival_record_before_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each horse's prior head-to-head record against the other runners in its race."""
    return rivals.rival_record_before_race(RacingData(spark, data_dir).clean_starts)


def speed_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize race times for course, distance and daily track conditions."""
    return speed.speed_figures(RacingData(spark, data_dir).clean_starts)


def sire_line_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROI across each stallion's entire male line."""
    data = RacingData(spark, data_dir)
    return bloodlines.sire_line_roi(data.clean_starts, data.pedigree)


def inbreeding_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ancestors common to both sides of each horse's five-generation pedigree."""
    return bloodlines.inbreeding_crosses(RacingData(spark, data_dir).pedigree)
