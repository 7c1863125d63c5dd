"""Jobs that build and publish feature tables.

Without an ``output_dir``, a job writes to a scratch folder scoped to the Spark application.
Tables built from the same input by an earlier run are reused.
"""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.dataset import RacingData
from formbook.derived import DerivedTables
from formbook.features import aptitude, pace, returns
from formbook.features.starts import build_typed_starts_for_windows
from formbook.functions.keys import race_year_partition_value, year_partition_value
from formbook.functions.parsing import from_tenths, to_tenths
from formbook.periods import DEFAULT_TRAIN_THROUGH, DEFAULT_YEARS, YearRange
from formbook.reports import drift, estimates, form_guide
from formbook.session import run_concurrently
from formbook.storage.scratch import materialize, create_scratch_folder
from formbook.storage.tables import (
    GzippedJsonLinesTable,
    JsonLinesTable,
    StoredTable,
    publish,
)

# Source overrides for feature tables whose inputs differ from the default of races and results.
_INPUTS = {
    "sire_track_roi": ("races", "results", "pedigree"),
    "closing_time_rank": ("results",),
}


def generate_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: YearRange = DEFAULT_YEARS,
    rebuild: bool = False,
) -> DataFrame:
    """Build and write the seven descriptive feature tables, and return summary totals for each.

    Tables already built for the same input and years are reused unless ``rebuild`` is set.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    data = RacingData(spark, data_dir, years)
    races = data.races
    results = data.results
    pedigree = data.pedigree
    builders: dict[str, Callable[[DataFrame], DataFrame]] = {
        "sire_track_roi": lambda starts: returns.sire_track_roi(starts, pedigree),
        "jockey_course_odds": returns.jockey_course_odds,
        "horse_course_roi": returns.horse_course_roi,
        "pace_disadvantage": lambda pace_df: pace_df.select(*pace.PACE_COLUMNS),
        "pace_pattern_scores": pace.pace_pattern_scores,
        "closing_time_rank": lambda _: aptitude.closing_time_rank(results),
        "wet_track_aptitude": aptitude.wet_track_aptitude,
    }
    tables = {name: StoredTable(spark, f"{output_dir}/{name}") for name in builders}
    fingerprints = {
        name: data.stamp(*_INPUTS.get(name, ("races", "results"))) for name in tables
    }
    up_to_date = {
        name
        for name in tables
        if tables[name].notes.get("built_from") == fingerprints[name]
    }
    if pending := [name for name in tables if rebuild or name not in up_to_date]:
        starts = materialize(build_typed_starts_for_windows(races, results))
        inputs = dict.fromkeys(pending, starts)
        if pace_table_names := [name for name in pending if name.startswith("pace_")]:
            pace_df = materialize(pace.pace_disadvantage(starts, with_outcomes=True))
            inputs |= dict.fromkeys(pace_table_names, pace_df)

        def build_table(name: str) -> None:
            tables[name].replace(
                builders[name](inputs[name]), built_from=fingerprints[name]
            )

        run_concurrently(spark, build_table, pending)
    return reduce(
        DataFrame.union,
        (_summarize_table(name, tables[name].read()) for name in tables),
    )


def _summarize_table(name: str, rows: DataFrame) -> DataFrame:
    rows = rows.withColumnRenamed("ride_count", "race_count")
    missing_columns = {"race_count", "win_count", "win_odds_sum"} - set(rows.columns)
    return rows.withColumns(
        {column: F.lit(None).cast("long") for column in missing_columns}
    ).agg(
        F.lit(name).alias("feature_table"),
        F.count("*").alias("row_count"),
        F.sum("race_count").alias("start_count"),
        F.sum("win_count").alias("win_count"),
        from_tenths(F.sum(to_tenths("win_odds_sum"))).alias("win_odds_sum"),
    )


def store_clean_starts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``clean_starts`` partitioned by year, and the rejected rows to ``rejected_results``."""
    tables = DerivedTables(spark, data_dir, output_dir)
    steps = [tables.clean_starts, tables.rejected_results]
    return run_concurrently(spark, lambda step: step(), steps)[0]


def store_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each start's core pre-race features to ``start_feature_table``, partitioned by year."""
    return DerivedTables(spark, data_dir, output_dir).start_features()


def store_feature_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pre-race features for each start to ``feature_catalog``, partitioned by year."""
    return DerivedTables(spark, data_dir, output_dir).catalog()


def publish_form_guide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    most_plain_runners: int = form_guide.MOST_PLAIN_RUNNERS,
) -> DataFrame:
    """Write one JSON document per race to ``form_guide``, for notebooks and race-day viewers.

    The output is partitioned by year, overwrites any existing guide, and is gzipped if the runner
    count exceeds ``most_plain_runners``. Returns the stored documents flattened to one row per
    runner and past run.
    """
    tables = DerivedTables(spark, data_dir, output_dir)
    starts = tables.clean_starts()
    table_cls = (
        GzippedJsonLinesTable if starts.count() > most_plain_runners else JsonLinesTable
    )
    guide = table_cls(
        spark,
        f"{tables.folder}/form_guide",
        race_year_partition_value(),
        few_files=False,
    )
    guide.replace(
        form_guide.race_documents(starts, tables.start_features(), tables.data.pedigree)
    )
    return form_guide.guide_lines(guide.read())


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_through: date = DEFAULT_TRAIN_THROUGH,
) -> DataFrame:
    """Measure drift in each numeric model input between the training years and later years."""
    features = DerivedTables(spark, data_dir, output_dir).start_features()
    return drift.feature_drift(features, train_through)


def store_horse_sketches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``horse_sketches`` and estimate yearly and cumulative distinct horses per jockey."""
    sketches = estimates.horse_sketches(RacingData(spark, data_dir).results)
    output_dir = output_dir or create_scratch_folder(spark)
    stored_sketches = publish(
        sketches, f"{output_dir}/horse_sketches", year_partition_value()
    )
    return estimates.distinct_horses_by_year(stored_sketches)
