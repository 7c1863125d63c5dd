"""Fit ratings and profiles from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formbook.dataset import RacingData
from formbook.models import jockey_effects as effects
from formbook.models import ratings, sire_aptitude, styles
from formbook.periods import DEFAULT_TRAIN_THROUGH


def horse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each horse's quarterly Elo rating."""
    return ratings.horse_ratings(RacingData(spark, data_dir).clean_starts)


def jockey_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each jockey's performance, adjusted for the quality of the horses ridden."""
    return effects.jockey_effects(RacingData(spark, data_dir).clean_starts)


def horse_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each horse's running profile and assigned style cluster."""
    return styles.horse_style_clusters(RacingData(spark, data_dir).clean_starts)


def sire_aptitude_model(
    spark: SparkSession, data_dir: str, train_through: date = DEFAULT_TRAIN_THROUGH
) -> DataFrame:
    """Estimate each sire's top-three rate for every surface, going and distance band."""
    data = RacingData(spark, data_dir)
    return sire_aptitude.sire_aptitude(data.clean_starts, data.pedigree, train_through)
