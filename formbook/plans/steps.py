"""Intermediate tables of the feature jobs, for tracing the lineage of a published metric.

Each table shows the inputs and output of one transformation over the default year range.
"""

from pyspark.sql import DataFrame, SparkSession

from formbook.dataset import RacingData
from formbook.features import pace, returns, starts
from formbook.functions import keys, labels
from formbook.functions.columns import alias_columns
from formbook.functions.pace import running_style, position_gain_rate
from formbook.functions.parsing import parse_int
from formbook.functions.returns import outcome_flags, repeater_level
from formbook.periods import DEFAULT_YEARS
from formbook.schemas import COURSE, HORSE, MONTH_DAY, RACE_KEY, START_KEY, YEAR
from formbook.sources.extracts import RELATIVES, sort_by_race_key, filter_by_years
from formbook.sources.parquet import read_table

_BET_STATS = ("race_count", "win_count", "win_odds_sum", "avg_popularity")


def _data(spark: SparkSession, data_dir: str) -> RacingData:
    return RacingData(spark, data_dir, DEFAULT_YEARS)


def _races(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).races.withColumn("race_id", keys.race_id())


def _load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    derived_columns = {"race_id": keys.race_id(), **starts.parse_result_numbers()}
    return _data(spark, data_dir).results.withColumns(derived_columns)


def _starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).starts


def _load_paced_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pace.build_pace_starts(_data(spark, data_dir).starts_for_windows)


def _linked(spark: SparkSession, data_dir: str, sort: bool = False) -> DataFrame:
    return pace.with_previous_start(_load_paced_starts(spark, data_dir), sort)


def _compute_roi_stats(
    spark: SparkSession, data_dir: str, group: tuple[str, ...]
) -> DataFrame:
    return returns.compute_bet_stats(_starts(spark, data_dir), group).withColumns(
        returns.roi_measures()
    )


def races_in_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw race rows to the default year range."""
    return filter_by_years(read_table(spark, data_dir, "races"), DEFAULT_YEARS)


def race_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the race keys in the sort order used by the extracts."""
    return sort_by_race_key(_races(spark, data_dir).select(*RACE_KEY))


def race_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each composite race key with its race ID."""
    return _races(spark, data_dir).select(*RACE_KEY, "race_id")


def start_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's race and horse IDs with the derived start ID."""
    return _load_results(spark, data_dir).select(
        *START_KEY, keys.horse_race_id().alias("horse_race_id")
    )


def race_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's year and month-day with the parsed date."""
    race_date = keys.race_date().alias("race_date")
    return _races(spark, data_dir).select("race_id", YEAR, MONTH_DAY, race_date)


def race_goings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's turf and dirt going codes with the applicable code."""
    return races_in_years(spark, data_dir).select(
        keys.race_id().alias("race_id"),
        "track_code",
        "babajotai_code_shiba",
        "babajotai_code_dirt",
        labels.going_code().alias("baba_jotai"),
    )


def race_surfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's track code with its surface."""
    surface = labels.track_type().alias("track_type")
    return _races(spark, data_dir).select("race_id", "track_code", surface)


def race_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's going code with its track condition label."""
    track_condition = labels.track_condition().alias("track_condition")
    return _races(spark, data_dir).select("race_id", "baba_jotai", track_condition)


def race_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's course code with the course name."""
    course_name = labels.course_name().alias("course_name")
    return _races(spark, data_dir).select("race_id", COURSE, course_name)


def race_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's distance with its distance band."""
    races = _races(spark, data_dir).select(
        "race_id", parse_int("kyori").alias("distance")
    )
    return races.withColumn("distance_category", labels.distance_category())


def pedigree_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed names of each horse and its relatives."""
    name_columns = (f"{relative}_name" for relative in RELATIVES)
    return _data(spark, data_dir).pedigree.select(HORSE, "bamei", *name_columns)


def result_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's finish, betting rank and corner positions parsed as numbers."""
    position_columns = ("finish", "popularity", "corner1", "corner4")
    return _load_results(spark, data_dir).select(
        *START_KEY, "kakutei_chakujun", *position_columns
    )


def result_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's raw odds with the parsed decimal odds."""
    return _load_results(spark, data_dir).select(*START_KEY, "tansho_odds", "odds")


def results_with_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join results to races and return the raw columns of both."""
    data = _data(spark, data_dir)
    return starts.join_results_races(data.results, data.races).drop("race_id")


def starts_with_sires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start with the sire ID and name from the pedigree table."""
    joined = starts.join_pedigree(
        _starts(spark, data_dir), _data(spark, data_dir).pedigree
    )
    return joined.select(*START_KEY, "sire_id", "sire_name")


def started_horses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of horses with at least one start."""
    return starts.distinct_horses(_starts(spark, data_dir))


def start_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start's finish and betting rank with its outcome flags."""
    flags = alias_columns(outcome_flags())
    return _starts(spark, data_dir).select(*START_KEY, "finish", "popularity", *flags)


def late_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each start's positions gained after the last corner as a fraction of field size."""
    gain_rate = position_gain_rate().alias("up_rate")
    return _starts(spark, data_dir).select(
        *START_KEY, "corner4", "finish", "field_size", gain_rate
    )


def running_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start's first-corner position and gain rate with the derived running style."""
    columns = {"up_rate": position_gain_rate(), "running_style": running_style()}
    return _starts(spark, data_dir).select(
        *START_KEY, "corner1", *alias_columns(columns)
    )


def race_paces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's mean front-runner finish and field size with the derived pace type."""
    profile = pace.race_pace_profile(_starts(spark, data_dir))
    return profile.select("race_id", "lead_horse_avg_rank", "field_size", "pace_type")


def starts_with_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start with its race's pace type."""
    return _load_paced_starts(spark, data_dir).select(*START_KEY, "pace_type")


def pace_advantages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start's running style and pace type with the derived pace advantage."""
    columns = ("running_style", "pace_type", "pace_advantage")
    return _load_paced_starts(spark, data_dir).select(*START_KEY, *columns)


def previous_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start with the pace advantage and finish of the horse's previous start."""
    return _linked(spark, data_dir).select(
        *START_KEY, "prev_pace_advantage", "prev_finish_pos"
    )


def previous_performances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start's previous finish position with its performance grade."""
    return _linked(spark, data_dir).select(
        *START_KEY, "prev_finish_pos", "prev_performance"
    )


def previous_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start's previous pace advantage and grade with the derived pace pattern."""
    prev_columns = ("prev_pace_advantage", "prev_performance", "prev_pattern")
    return _linked(spark, data_dir).select(*START_KEY, *prev_columns)


def careers_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return starts sorted by horse and date, the order used to look up each previous start."""
    return _linked(spark, data_dir, sort=True).select(
        HORSE, "race_date", "race_id", "finish"
    )


def jockey_bet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bet stats for every jockey group, with no minimum ride count."""
    group = returns.JOCKEY_GROUP
    return _compute_roi_stats(spark, data_dir, group).select(*group, *_BET_STATS)


def supported_jockey_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bet stats for jockey groups that meet the minimum ride count for publication."""
    return returns.filter_by_min_support(
        jockey_bet_stats(spark, data_dir), returns.MIN_JOCKEY_RIDES
    )


def jockey_roi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and derived rates for every jockey group."""
    group = returns.JOCKEY_GROUP
    return _compute_roi_stats(spark, data_dir, group).select(
        *group, *returns.roi_measures()
    )


def conditions_by_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROI across all runners by course, surface and distance band, sorted descending."""
    group = returns.COURSE_CONDITIONS
    roi_stats = _compute_roi_stats(spark, data_dir, group).select(
        *group, "race_count", "roi"
    )
    return returns.sort_by_roi_desc(roi_stats, group)


def horse_repeater_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win rate and repeater level of every horse group, with no minimum start count."""
    group = returns.HORSE_GROUP
    level = repeater_level().alias("repeater_level")
    return _compute_roi_stats(spark, data_dir, group).select(
        *group, "race_count", "win_rate", level
    )


def pattern_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregates used to score each pace pattern."""
    stats = pace.pattern_stats(_linked(spark, data_dir)).withColumns(
        returns.roi_measures()
    )
    return stats.select(
        "prev_pattern", *_BET_STATS, "top3_count", "over_popularity_count"
    )


def pattern_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pace pattern's rates and ROI with the resulting score."""
    scores = pace.score_patterns(pace.pattern_stats(_linked(spark, data_dir)))
    rate_columns = ("win_rate", "top3_rate", "over_popularity_rate")
    return scores.select("prev_pattern", *rate_columns, "roi", "score")
