"""Build data quality audits and analyst reports from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formbook.dataset import RacingData
from formbook.periods import DEFAULT_TRAIN_THROUGH, DEFAULT_YEARS, YearRange
from formbook.reports import angles, audits, estimates, sires
from formbook.sources.parquet import read_table


def source_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that feature jobs parse as missing or as position zero."""
    data = RacingData(spark, data_dir)
    return audits.source_value_audit(data.races, data.results)


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw tables for duplicate, conflicting, null and unmatched keys."""
    tables = ("races", "results", "pedigree", "payouts")
    return audits.source_key_audit(
        **{name: read_table(spark, data_dir, name) for name in tables}
    )


def race_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each race's field size, finish positions, betting ranks and jockeys for consistency."""
    return audits.race_consistency_audit(RacingData(spark, data_dir).clean_starts)


def win_payout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each winner's odds with the recorded win payout."""
    data = RacingData(spark, data_dir)
    return audits.win_payout_reconciliation(data.clean_starts, data.payouts)


def jockey_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names recorded for each jockey ID and when each was in use."""
    return audits.jockey_name_history(RacingData(spark, data_dir).results)


def sire_cross_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROI per sire and broodmare sire cross, with the sire's ROI as a baseline."""
    data = RacingData(spark, data_dir)
    return sires.sire_cross_roi(data.clean_starts, data.pedigree)


def leading_sires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sires by wins per year and surface."""
    data = RacingData(spark, data_dir)
    return sires.leading_sires(data.clean_starts, data.pedigree)


def draw_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROI and actual versus expected wins per starting bracket."""
    return angles.draw_bias(RacingData(spark, data_dir).clean_starts)


def front_runner_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute habitual front-runners' ROI by course and number of front-runners in the race."""
    return angles.front_runner_bias(RacingData(spark, data_dir).clean_starts)


def layoff_weight_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROI by layoff length and change in body weight."""
    return angles.layoff_weight_roi(RacingData(spark, data_dir).clean_starts)


def closing_rank_next_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute results and ROI by the previous start's closing rank and performance."""
    return angles.closing_rank_next_start(RacingData(spark, data_dir).clean_starts)


def roi_angle_search(
    spark: SparkSession, data_dir: str, found_through: date = DEFAULT_TRAIN_THROUGH
) -> DataFrame:
    """Find all small combinations of conditions that met the target ROI, with their holdout ROI."""
    data = RacingData(spark, data_dir)
    return angles.roi_angle_search(data.clean_starts, data.pedigree, found_through)


def payout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate payout quantiles for each bet type, by year and overall."""
    return estimates.payout_quantiles(RacingData(spark, data_dir).payouts)


def frequent_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the jockeys who frequently ride for each trainer."""
    return estimates.frequent_partnerships(RacingData(spark, data_dir).results)


def sire_roi_intervals(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Estimate a 90% confidence interval for each sire's ROI by surface and going."""
    data = RacingData(spark, data_dir, years)
    return estimates.sire_roi_intervals(data.starts, data.pedigree)
