"""Resource usage of jobs: memory, driver traffic, shuffles and disk."""

import gzip
import json
import re
import time
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from formbook.dataset import RacingData
from formbook.features.cleaning import rejected_results
from formbook.jobs import features as feature_jobs
from formbook.jobs import models as model_jobs
from formbook.jobs.daily import refresh_start_features
from formbook.models.ratings import horse_ratings
from formbook.models.top_three import build_top_three_examples
from formbook.operators import crowding, groups
from formbook.operators.history import History, with_history, with_history_by_start
from formbook.periods import DEFAULT_YEARS
from formbook.plans import betting, reports
from formbook.plans.features import pace_score_before_race
from formbook.schemas import HORSE
from formbook.sources.csv_dump import MALFORMED_COLUMN, read_dump, write_dump
from formbook.sources.parquet import read_table
from formbook.sources.stored import StoredExtract, StoredResults
from formbook.storage.scratch import materialize
from formbook.streaming.predictions import LivePredictions
from tests.comparing import assert_same_rows, run_sql_definition
from tests.test_plans import get_executed_plan


def test_favourites_roi_does_not_broadcast_races_or_payouts(spark, odd_dir):
    assert "Broadcast" not in get_executed_plan(
        betting.favourites_combination_roi(spark, odd_dir)
    )


@pytest.fixture
def written(monkeypatch, configure) -> list:
    """Capture every DataFrame that is written, with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    original_init = DataFrameWriter.__init__
    written_dfs = []

    def spy_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    return written_dfs


def count_main_branch_shuffles(df) -> int:
    """Count the shuffles on the plan's main branch, excluding those of joined inputs."""
    return get_executed_plan(df).partition("FileScan")[0].count("Exchange")


def test_catalog_write_shuffles_wide_rows_once(spark, odd_dir, written):
    feature_jobs.store_feature_catalog(spark, odd_dir)
    careers, catalog = (df for df in written if "career_roi" in df.columns)
    assert (
        count_main_branch_shuffles(careers),
        count_main_branch_shuffles(catalog),
    ) == (2, 1)


def test_history_by_start_matches_history_for_hot_regular_and_null_keys(spark, crowded):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, -1).when(row_id % 10 != 1, row_id % 40)
    day = F.when(row_id % 50 != 2, F.date_from_unix_date(row_id % 23))
    df = spark.range(300).select("id", key.alias("key"), day.alias("race_date"))
    df = materialize(df.withColumn("race_id", row_id.cast("string")))
    history = History(["key"], {"total": F.sum("id")}, [5], ["id"], {"latest": row_id})
    expected = with_history(df, history).select(*df.columns, *history.names)
    actual = with_history_by_start(df, history)
    row_json = F.to_json(F.struct("*")).alias("row")
    assert_same_rows(actual.select(row_json), expected.select(row_json))


def test_building_training_examples_shuffles_catalog_once(spark, odd_dir, written):
    model_jobs.train_catalog_model(spark, odd_dir)
    (labelled,) = (df for df in written if {"draw_roi", "finish"} <= set(df.columns))
    assert (
        count_main_branch_shuffles(labelled) == 1
        and "log_sire_roi" not in labelled.columns
    )


def test_large_form_guide_is_gzipped_and_shuffles_past_runs_once(
    spark, odd_dir, written, tmp_path
):
    guide_df = feature_jobs.publish_form_guide(
        spark, odd_dir, str(tmp_path), most_plain_runners=10
    )
    expected = run_sql_definition(odd_dir, "form_guide")
    assert_same_rows(guide_df, expected)
    # One shuffle by horse to find the past runs, then one by race with the past runs attached.
    assert count_main_branch_shuffles(written[-1]) == 2
    contents = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "form_guide").rglob("part-*")
    ]
    race_ids = [
        json.loads(line)["race_id"]
        for content in contents
        for line in content.splitlines()
    ]
    assert sorted(race_ids) == sorted(set(expected["race_id"].to_pylist()))


@pytest.mark.parametrize("lasting", [False, True])
def test_race_day_prediction_reads_only_stored_features(
    spark, odd_dir, written, tmp_path, lasting
):
    predictions = model_jobs.predict_race_day(
        spark, odd_dir, str(tmp_path) if lasting else None
    )
    assert predictions.count() > 0 and "Join" not in get_executed_plan(written[-1])


@pytest.fixture
def tiny_tasks(spark, odd_dir, monkeypatch) -> int:
    """Lower TASK_ROWS so the starts need over two tasks per core; return the minimum task count."""
    min_tasks = 2 * spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(
        crowding,
        "TASK_ROWS",
        run_sql_definition(odd_dir, "clean_starts").num_rows // min_tasks,
    )
    return min_tasks


def count_shuffle_tasks(df, key: str) -> int:
    """Return the partition count of the last shuffle that is hash-partitioned on `key` alone."""
    return int(
        re.search(
            rf"Exchange hashpartitioning\({key}#\d+, (\d+)\)", get_executed_plan(df)
        )[1]
    )


def test_race_partition_count_scales_with_starts(spark, odd_dir, tiny_tasks):
    actual = reports.draw_bias(spark, odd_dir)
    assert count_shuffle_tasks(actual, "race_id") >= tiny_tasks
    assert_same_rows(actual, run_sql_definition(odd_dir, "draw_bias"))


def test_trifecta_candidates_are_ranked_within_their_race(spark, odd_dir, tiny_tasks):
    actual = betting.trifecta_probabilities(spark, odd_dir)
    assert "Sort [" not in get_executed_plan(actual).partition("Generate")[0]
    assert count_shuffle_tasks(actual, "race_id") >= tiny_tasks
    assert_same_rows(actual, run_sql_definition(odd_dir, "trifecta_probabilities"))


def test_career_partition_count_scales_with_starts(spark, odd_dir, tiny_tasks, written):
    actual = pace_score_before_race(spark, odd_dir)
    assert (
        min(count_shuffle_tasks(written[-1], key) for key in (HORSE, "race_id"))
        >= tiny_tasks
    )
    assert_same_rows(actual, run_sql_definition(odd_dir, "pace_score_before_race"))


def test_closing_rank_next_start_bounds_partition_size(spark, odd_dir, tiny_tasks):
    actual = reports.closing_rank_next_start(spark, odd_dir)
    assert (
        min(count_shuffle_tasks(actual, key) for key in (HORSE, "race_id"))
        >= tiny_tasks
    )
    assert_same_rows(actual, run_sql_definition(odd_dir, "closing_rank_next_start"))


def test_bracket_pairing_bounds_partition_size(spark, odd_dir, tiny_tasks):
    actual = betting.bracket_quinella_tickets(spark, odd_dir)
    assert count_shuffle_tasks(
        actual, "race_id"
    ) >= tiny_tasks and "Broadcast" not in get_executed_plan(actual)
    assert_same_rows(actual, run_sql_definition(odd_dir, "bracket_quinella_tickets"))


def test_ratings_are_not_broadcast_between_quarters(spark, written, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    rows = [
        (f"r{month}", horse, date(2020, month, 1), finish)
        for month in (1, 4)
        for finish, horse in enumerate("AB", 1)
    ]
    schema = f"race_id string, {HORSE} string, race_date date, finish int"
    ratings = horse_ratings(spark.createDataFrame(rows, schema)).collect()
    assert sorted(row.rating_before for row in ratings) == [1484, 1500, 1500, 1516]
    assert "Join" in get_executed_plan(
        written[-1]
    ) and "Broadcast" not in get_executed_plan(written[-1])


def test_initial_load_shuffles_features_once(spark, odd_dir, written, tmp_path):
    refresh_start_features(spark, odd_dir, str(tmp_path), "20221231")
    assert (
        "load_number" in written[-1].columns
        and count_main_branch_shuffles(written[-1]) == 1
    )


def test_dump_is_split_into_files_without_a_shuffle(spark, odd_dir, tmp_path):
    results = read_table(spark, odd_dir, "results")
    dump_dir = tmp_path / "dump"
    write_dump(results, str(dump_dir), records_per_file=100)
    assert len(list(dump_dir.glob("*.csv"))) == -(-results.count() // 100) > 1
    assert_same_rows(
        read_dump(spark, str(dump_dir), "results").drop(MALFORMED_COLUMN), results
    )


def test_results_are_extracted_without_a_shuffle(spark, odd_dir, written, tmp_path):
    data = RacingData(spark, odd_dir)
    stored_extract = StoredExtract(spark, str(tmp_path), "results")
    stored_extract.store(lambda years: data.extract("results", years), DEFAULT_YEARS)
    assert "Exchange" not in get_executed_plan(written[-1])


def test_results_are_rejected_without_a_shuffle(spark, odd_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "2k")
    data = RacingData(spark, odd_dir)
    assert "Exchange hash" not in get_executed_plan(
        rejected_results(data.races, data.results)
    )


def test_results_are_copied_without_a_shuffle(spark, odd_dir, written, tmp_path):
    StoredResults(spark, str(tmp_path)).load(read_table(spark, odd_dir, "results"))
    assert "Exchange" not in get_executed_plan(written[-1])


@pytest.mark.parametrize("bits", [64, 2**24])
def test_bitmap_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, bits
):
    monkeypatch.setattr(groups, "_SIEVE_BITS", bits)
    df = spark.range(500).select(F.nullif("id", F.lit(7)).alias("id"))
    splits = groups.split_by_key_bitmap(df, spark.range(0, 500, 10), ["id"])
    candidates, unmatched = ([row.id for row in split.collect()] for split in splits)
    assert len(candidates + unmatched) == len({*candidates, *unmatched}) == 500 and set(
        range(0, 500, 10)
    ) <= set(candidates)
    assert (len(candidates) == 50) == (bits > 64)


def test_runners_are_not_copied_by_race_until_second_batch(spark, odd_dir, written):
    job = LivePredictions(spark, odd_dir)
    first_output = job.run().toArrow()
    assert (
        first_output.num_rows > 0
        and sum("sire_roi" in df.columns for df in written) == 1
    )
    job.store(job.changes(read_table(spark, odd_dir, "odds_ticks")), 1)
    assert sum("sire_roi" in df.columns for df in written) == 2
    assert_same_rows(job.table(), first_output)


def test_building_top_three_examples_bounds_partition_size(spark, odd_dir, tiny_tasks):
    features = spark.createDataFrame(run_sql_definition(odd_dir, "start_feature_table"))
    examples = build_top_three_examples(features.withColumn("finish", F.lit(1)))
    assert count_shuffle_tasks(examples, "race_id") >= tiny_tasks
    assert "log_sire_roi" not in get_executed_plan(examples).partition("Exchange")[2]


def test_career_features_sort_once_per_key_and_by_day_last(spark, odd_dir, written):
    assert "avg_finish_5" in RacingData(spark, odd_dir).labelled_features.columns
    post_shuffle_plan = get_executed_plan(written[-1]).partition("Exchange")[0]
    assert re.findall(rf"Sort \[{HORSE}#[^,]*, (\w+)#", post_shuffle_plan) == [
        "_day",
        "course_name",
    ]


def test_history_join_colocates_adjacent_starts(spark, configure, monkeypatch):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(crowding, "TASK_ROWS", 100)
    columns = {"key": F.col("id") % 50, "race_date": F.date_from_unix_date("id")}
    df = (
        spark.range(5000, numPartitions=1)
        .withColumns(columns)
        .withColumn("race_id", F.lit("r"))
    )
    actual = with_history_by_start(df, History(["key"], {"earlier": F.count("*")}))
    rows = sorted(
        actual.select("id", "earlier", F.spark_partition_id().alias("task")).collect()
    )
    assert [row.earlier for row in rows] == [i // 50 for i in range(5000)]
    partition_changes = sum(
        row.task != next_row.task for row, next_row in zip(rows, rows[1:])
    )
    assert 0 < partition_changes < 25 and count_main_branch_shuffles(actual) == 1


def test_value_backtest_prunes_unused_columns_before_writing(spark, odd_dir, written):
    assert model_jobs.value_bet_backtest(spark, odd_dir).count() > 0
    careers, features = (df for df in written if "horse_roi" in df.columns)
    unused_columns = {"distance", "field_size", "horse_number", "bracket"}
    assert not unused_columns & {*careers.columns, *features.columns}
