"""Physical plan tests for pushdown, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from formbook.dataset import RacingData
from formbook.features.catalog import feature_catalog
from formbook.operators.groups import in_tile_pairs, tile_join, with_group_aggregates
from formbook.operators.sequences import with_previous_row
from formbook.plans import extracts, features, reports
from formbook.schemas import RACE_KEY
from formbook.sources.extracts import sort_by_race_key
from formbook.storage.scratch import materialize


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def as_at_scale(configure):
    """Disable automatic broadcast joins to mimic large inputs, and print plans untruncated."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 1000)


def test_scans_push_down_year_filter_and_prune_columns(spark, small_dir, as_at_scale):
    scans = re.findall(
        r"FileScan .*", get_executed_plan(features.jockey_course_odds(spark, small_dir))
    )
    assert len(scans) == 2
    for scan in scans:
        assert (
            "GreaterThanOrEqual(kaisai_nen,2010), LessThanOrEqual(kaisai_nen,2023)"
            in scan
        )
        assert not re.search("bamei|corner|soha_time|babajotai|shusso_tosu", scan)


def test_filter_on_sorted_extract_is_pushed_down(spark, small_dir, as_at_scale):
    course_df = extracts.extract_results(spark, small_dir).where("keibajo_code = '05'")
    assert "EqualTo(keibajo_code,05)" in get_executed_plan(course_df)


@pytest.mark.parametrize(
    "source", [materialize, lambda df: df], ids=["files", "generated"]
)
def test_sort_spreads_duplicate_race_keys_across_partitions(spark, configure, source):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    duplicates_df = spark.range(8000, numPartitions=8).select(
        *(F.lit("01").alias(name) for name in RACE_KEY)
    )
    partition_ids = (
        sort_by_race_key(source(duplicates_df))
        .select(F.spark_partition_id())
        .toArrow()[0]
        .to_pandas()
    )
    assert len(partition_ids) == 8000 and partition_ids.value_counts().max() <= 3000


@pytest.mark.parametrize(
    "query",
    [
        extracts.race_starts,
        features.sire_track_roi,
        features.legacy_jockey_comparison,
        features.pace_pattern_scores,
        features.closing_time_rank,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, small_dir, as_at_scale, query
):
    assert not re.search(
        "Python|Cartesian|Broadcast", get_executed_plan(query(spark, small_dir))
    )


def test_pace_rows_are_shuffled_once_by_race_and_once_by_horse(
    spark, small_dir, as_at_scale
):
    plan = get_executed_plan(features.pace_disadvantage(spark, small_dir))
    assert re.findall(r"Exchange (\w+)\((\w+)", plan) == [
        ("rangepartitioning", "ketto_toroku_bango"),
        *[("hashpartitioning", "race_id")] * 2,
    ]


def test_race_windows_reuse_cleaning_shuffle(spark, small_dir, as_at_scale):
    plan = get_executed_plan(reports.closing_rank_next_start(spark, small_dir))
    plan_above_scan = plan[: plan.index("FileScan")]
    shuffle_keys = re.findall(r"Exchange hashpartitioning\(([a-z_]+)", plan_above_scan)
    assert shuffle_keys[1:] == ["ketto_toroku_bango", "race_id"]


def test_feature_catalog_shuffles_wide_rows_once(spark, small_dir, as_at_scale):
    data = RacingData(spark, small_dir)
    plan = get_executed_plan(
        feature_catalog(materialize(data.clean_starts), data.pedigree, data.payouts)
    )
    wide_scan, *history_scans = re.findall(r"FileScan .*", plan)
    assert "career_roi" in wide_scan and not any(
        "career_roi" in scan for scan in history_scans
    )
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_tile_join_emits_each_pair_once_across_partitions(spark):
    field_df = spark.range(600).select(F.lit("race").alias("key"), "id")
    tiles_df = in_tile_pairs(field_df, ["key"], "id", tile_rows=40)
    pairs_df = tile_join(tiles_df, tiles_df.withColumnRenamed("id", "rival"), ["key"])
    actual = (
        pairs_df.select("id", "rival", F.spark_partition_id().alias("task"))
        .toArrow()
        .to_pandas()
    )
    assert len(actual) == len(actual.drop_duplicates(["id", "rival"])) == 600**2
    assert actual.task.value_counts().max() < len(actual) / 4


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key and differ only by id."""
    is_hot = F.col("id") % 3 == 0
    key = F.when(is_hot, "hot").otherwise((F.col("id") % 9000).cast("string"))
    df = spark.range(0, 90_000, numPartitions=16)
    return materialize(
        df.select(key.alias("key"), F.when(~is_hot, F.col("id")).alias("n"), "id")
    )


def test_group_aggregates_use_skew_join_for_hot_key(hot_rows, as_at_scale, configure):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    joined_df = with_group_aggregates(hot_rows.drop("n"), ["key"], rows=F.count("*"))
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_with_previous_row_spreads_hot_key_duplicates_across_partitions(
    hot_rows, configure
):
    configure("spark.sql.shuffle.partitions", 24)
    configure("spark.sql.files.minPartitionNum", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    lagged_df = with_previous_row(hot_rows.drop("id"), "key", ["n"], ["n"], sort=True)
    partition_ids = lagged_df.select(
        F.spark_partition_id().alias("task"), "previous"
    ).toArrow()["task"]
    assert len(partition_ids) == 90_000
    assert partition_ids.to_pandas().value_counts().max() < 90_000 / 8
