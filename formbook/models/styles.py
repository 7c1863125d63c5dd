"""Running styles clustered from in-race positions, as an alternative to fixed thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import all_not_null, snap_to_zero
from formbook.functions.pace import position_gain_rate
from formbook.schemas import HORSE
from formbook.storage.scratch import materialize_with_metrics

PROFILE_COLUMNS = ("early_position", "late_position", "avg_up_rate")


def build_style_profiles(starts: DataFrame, min_races: int = 3) -> DataFrame:
    """Average each horse's first- and last-corner positions and late gain, scaled by field size."""
    valid_starts = starts.filter(
        all_not_null("corner1", "corner4", "finish", "field_size")
    )
    profiles = valid_starts.groupBy(HORSE).agg(
        F.count("*").alias("race_count"),
        F.avg(F.col("corner1") / F.col("field_size")).alias("early_position"),
        F.avg(F.col("corner4") / F.col("field_size")).alias("late_position"),
        snap_to_zero(F.avg(position_gain_rate())).alias("avg_up_rate"),
    )
    return profiles.filter(F.col("race_count") >= min_races)


def horse_style_clusters(
    starts: DataFrame, num_clusters: int = 3, seed: int = 7
) -> DataFrame:
    """Return each horse's profile and k-means ``cluster_id``; cluster 0 races nearest the front."""
    profile_array = F.array(*PROFILE_COLUMNS)
    profiles, metrics = materialize_with_metrics(
        build_style_profiles(starts),
        varied=F.min(profile_array) != F.max(profile_array),
    )
    if not metrics["varied"]:
        return profiles.withColumn("cluster_id", F.lit(0))

    features_df = profiles.withColumn("features", array_to_vector(profile_array))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-4).fit(features_df)
    early_positions = [center[0] for center in model.clusterCenters()]
    cluster_order = sorted(range(len(early_positions)), key=early_positions.__getitem__)
    cluster_id = (
        F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(
        *profiles.columns, cluster_id.alias("cluster_id")
    )
