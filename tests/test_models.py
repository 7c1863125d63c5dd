"""Tests for model accuracy on holdout data and for data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from formbook.betting.backtests import value_bet_backtest
from formbook.dataset import RacingData
from formbook.features.catalog import RACE_CARD_COLUMNS
from formbook.features.cleaning import with_parentage
from formbook.features.table import FEATURE_TABLE_COLUMNS
from formbook.jobs import models as jobs
from formbook.jobs.features import store_feature_catalog
from formbook.models import race_time, styles, top_three
from formbook.models.fitting import FittedModel, ModelSpec
from formbook.models.sire_aptitude import CONDITIONS, sire_aptitude
from formbook.periods import DEFAULT_TRAIN_THROUGH as CUTOFF
from formbook.schemas import HORSE, START_KEY
from formbook.storage.scratch import materialize
from formbook.storage.tables import StoredTable
from tests.building import read_tables, write_tables
from tests.comparing import assert_same_rows, run_sql_definition

OUTCOMES = ("kakutei_chakujun", "soha_time", "kohan_3f")
CORNERS = tuple(f"corner_0{corner}_tsuka_juni" for corner in range(1, 5))


@pytest.fixture(scope="module")
def starts(spark, medium_dir):
    return materialize(RacingData(spark, medium_dir).clean_starts)


@pytest.fixture(scope="module")
def features(spark, medium_dir):
    return materialize(RacingData(spark, medium_dir).labelled_features)


@pytest.fixture(scope="module")
def before_2023_dir(odd_dir, tmp_path_factory):
    """Write a snapshot of the edge-case tables as of 1 January 2023, before that day's races."""
    tables = read_tables(odd_dir)
    for row in tables["results"]:
        if (row["kaisai_nen"] or "") >= "2023":
            row.update(dict.fromkeys(OUTCOMES + CORNERS))
    tables["payouts"] = [
        row for row in tables["payouts"] if (row["kaisai_nen"] or "") < "2023"
    ]
    return write_tables(tmp_path_factory.mktemp("before_2023"), **tables)


def log_loss(runners, weights):
    probabilities = weights / weights.groupby(runners.race_id).transform("sum")
    return -np.log(probabilities[runners.won == 1]).mean()


def test_predictions_ignore_outcomes_and_overwrite_only_their_race_day(
    spark, odd_dir, before_2023_dir, tmp_path
):
    output_dir = str(tmp_path)
    predictions = jobs.predict_race_day(spark, odd_dir, output_dir)
    assert_same_rows(jobs.predict_race_day(spark, before_2023_dir), predictions)
    runners = predictions.toPandas().sort_values(
        ["win_probability", HORSE], ascending=[False, True]
    )
    assert (runners.predicted_rank == runners.groupby("race_id").cumcount() + 1).all()
    assert (
        runners.is_value == (100 * runners.win_probability * runners.odds >= 110)
    ).all()

    other_day_predictions = jobs.predict_race_day(
        spark, odd_dir, output_dir, race_day="20240131"
    )
    assert len(list((tmp_path / "win_model" / "predictors").iterdir())) == 1
    assert not other_day_predictions.isEmpty()
    assert_same_rows(
        StoredTable(spark, f"{output_dir}/predictions").read(),
        predictions.union(other_day_predictions),
    )
    with pytest.raises(ValueError, match="inside the training period"):
        jobs.predict_race_day(
            spark, odd_dir, output_dir, "20211231", train_through=date(2010, 1, 1)
        )


def test_tuning_saves_model_with_lowest_validation_loss(spark, small_dir, tmp_path):
    model_specs = [
        ModelSpec("random_forest", {"numTrees": 3, "maxDepth": 2}),
        ModelSpec("boosted_trees", {"maxIter": 2, "maxDepth": 2}),
    ]
    trials = jobs.tune_win_model(
        spark, small_dir, str(tmp_path), recipes=model_specs
    ).collect()
    assert [row.is_best for row in trials] == [True, False]
    assert trials[0].validation_log_loss <= trials[1].validation_log_loss
    saved_model = FittedModel.load(spark, str(tmp_path / "win_model"))
    assert (
        str(saved_model.recipe) == trials[0].recipe
        and saved_model.predictor is not None
    )


def test_top_three_model_beats_field_size_baseline(features):
    examples = materialize(top_three.build_top_three_examples(features.drop("odds")))
    model = top_three.fit_top_three_model(examples, CUTOFF)
    scored = top_three.predict_top_three(model, examples).toPandas()
    assert scored.top3_probability.between(0, 1).all()
    errors = scored[["top3_probability", "base_probability"]].sub(scored.top3, axis=0)
    assert (errors**2).mean().idxmin() == "top3_probability"
    assert abs(errors.top3_probability.mean()) <= 0.03

    untrained_model = top_three.fit_top_three_model(examples, date(1990, 1, 1))
    fallback_predictions = top_three.predict_top_three(untrained_model, examples)
    assert fallback_predictions.where(
        "not top3_probability <=> base_probability"
    ).isEmpty()


def test_race_time_predictions_have_low_relative_error(spark, medium_dir, tmp_path):
    predictions = jobs.train_race_time_model(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    assert (
        np.isfinite(predictions.predicted_seconds).all()
        and predictions.predicted_seconds.min() > 0
    )
    assert (
        predictions.predicted_seconds / predictions.race_seconds - 1
    ).abs().median() <= 0.015
    assert (
        FittedModel.load(spark, str(tmp_path / "race_time_model")).predictor is not None
    )


@pytest.mark.parametrize("training_rows", [0, 1, 2])
def test_race_time_model_requires_only_one_training_row(starts, training_rows):
    examples = race_time.build_time_examples(starts)
    train_df = materialize(examples.orderBy(*START_KEY).limit(training_rows))
    predictions = race_time.predict_race_times(
        race_time.fit_time_model(train_df, CUTOFF), examples
    ).toPandas()
    in_range = predictions.predicted_seconds.astype(float).between(1, 10_000)
    assert (
        in_range.all() if training_rows else predictions.predicted_seconds.isna().all()
    )


def test_style_clusters_are_compact_and_ordered_by_early_position(starts):
    horses = styles.horse_style_clusters(starts).toPandas()
    points = horses[list(styles.PROFILE_COLUMNS)].to_numpy()
    centroids = horses.groupby("cluster_id")[list(styles.PROFILE_COLUMNS)].mean()
    assert (
        list(centroids.index) == [0, 1, 2]
        and centroids.early_position.is_monotonic_increasing
    )
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == horses.cluster_id).mean() >= 0.98
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("positions", "clusters"),
    [
        ([], []),
        ([4], [0]),
        ([9, 2, 2], [1, 0, 0]),
        ([5] * 50 + [1, 6], [1] * 50 + [0, 2]),
    ],
)
def test_style_clusters_with_few_distinct_profiles(spark, positions, clusters):
    rows = [
        (f"H{n:02d}", corner, corner, 1, 10) for n, corner in enumerate(positions)
    ] * 3
    schema = f"{HORSE} string, corner1 int, corner4 int, finish int, field_size int"
    clustered = styles.horse_style_clusters(spark.createDataFrame(rows, schema))
    horses = sorted(clustered.collect())
    assert [row.cluster_id for row in horses] == clusters
    assert [row.early_position for row in horses] == pytest.approx(
        [n / 10 for n in positions]
    )


def test_sire_aptitude_beats_overall_rate_baseline(spark, medium_dir, starts):
    pedigree = RacingData(spark, medium_dir).pedigree
    aptitude = sire_aptitude(starts, pedigree).toPandas()
    assert (aptitude.groupby("sire_id").size() == 24).all()
    assert aptitude.estimated_rate.between(0, 1, inclusive="neither").all()

    runs = with_parentage(starts.dropna(subset="odds"), pedigree).toPandas()
    runs = runs.merge(aptitude, on=["sire_id", *CONDITIONS])
    training = runs[runs.race_date <= CUTOFF]
    holdout = runs[runs.race_date > CUTOFF]
    assert aptitude.race_count.sum() == len(training)
    assert aptitude.top3_count.sum() == (training.finish <= 3).sum()
    labels = (holdout.finish <= 3).astype(float)
    overall_rate = (training.finish <= 3).mean()
    assert ((labels - holdout.estimated_rate) ** 2).mean() < (
        (labels - overall_rate) ** 2
    ).mean()


def test_catalog_matches_sql_definition_without_target_leakage(
    spark, odd_dir, before_2023_dir
):
    catalog = store_feature_catalog(spark, odd_dir)
    assert len(set(catalog.columns) - {*START_KEY, *RACE_CARD_COLUMNS}) >= 30
    core_features = run_sql_definition(odd_dir, "start_feature_table")
    extras = run_sql_definition(odd_dir, "catalog_extras")
    assert_same_rows(catalog.select(*FEATURE_TABLE_COLUMNS), core_features)
    assert set(catalog.columns) == {
        *FEATURE_TABLE_COLUMNS,
        *RACE_CARD_COLUMNS,
        *extras.column_names,
    }
    assert_same_rows(catalog.select(*extras.column_names), extras)

    as_of_filter = F.col("race_date") <= date(2023, 1, 1)
    snapshot_catalog = store_feature_catalog(spark, before_2023_dir)
    assert_same_rows(snapshot_catalog.where(as_of_filter), catalog.where(as_of_filter))
