"""End-to-end model job tests on the edge-case data, where form predicts results and odds don't."""

import re
from pathlib import Path

import numpy as np
import pytest

from formbook.jobs import models as jobs
from formbook.jobs.daily import refresh_start_features
from formbook.jobs.features import feature_drift
from formbook.models.fitting import FittedModel
from formbook.periods import DEFAULT_RACE_DAY, DEFAULT_TRAIN_THROUGH
from formbook.schemas import START_KEY, YEAR
from formbook.storage.tables import StoredTable
from tests.building import read_tables, write_tables
from tests.comparing import assert_same_rows, run_sql_definition


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def forecasts(spark, odd_dir, out):
    return jobs.train_win_model(spark, odd_dir, out).toArrow()


@pytest.fixture(scope="module")
def later_starts(odd_dir):
    starts = run_sql_definition(odd_dir, "clean_starts").to_pandas()
    return index_by_start_key(starts[starts.race_date > DEFAULT_TRAIN_THROUGH])


def index_by_start_key(pdf):
    return pdf.set_index(list(START_KEY)).sort_index()


def test_win_model_scores_all_holdout_runners_and_beats_market(forecasts, later_starts):
    runners = index_by_start_key(forecasts.to_pandas())
    expected = later_starts.dropna(subset="odds")
    assert (runners.won == (expected.finish == 1)).all()
    np.testing.assert_allclose(runners.groupby("race_id").win_probability.sum(), 1)
    market_probability = (
        1 / runners.odds / (1 / runners.odds).groupby("race_id").transform("sum")
    )
    assert (
        np.log(runners.win_probability / market_probability)[runners.won == 1].mean()
        > 0
    )


def test_backtest_writes_predictions_of_saved_model(spark, odd_dir, out, forecasts):
    zero_threshold_rows = (
        jobs.value_bet_backtest(spark, odd_dir, out).where("threshold = 0").collect()
    )
    assert sum(row.bet_count for row in zero_threshold_rows) == forecasts.num_rows
    assert all(row.roi == row.flat_roi for row in zero_threshold_rows)
    assert_same_rows(StoredTable(spark, f"{out}/value_candidates").read(), forecasts)


def test_form_is_most_important_feature_group_excluding_odds(
    spark, odd_dir, out, forecasts
):
    groups = jobs.feature_group_importance(spark, odd_dir, out).toPandas()
    assert (groups.test_count == forecasts.num_rows).all()
    assert groups.set_index("feature_group").importance.drop("odds").idxmax() == "form"


def test_stored_tickets_reconcile_with_staking_summary(spark, odd_dir, out, forecasts):
    yearly_summary = (
        jobs.staking_strategy(spark, odd_dir, out).where("bet_type = 'ALL'").toPandas()
    )
    tickets = StoredTable(spark, f"{out}/tickets").read().toPandas()
    assert tickets.race_date.min() > DEFAULT_TRAIN_THROUGH
    assert (tickets.expected_return[tickets.stake > 0] >= 110).all()
    assert yearly_summary.staked.sum() == tickets.stake.sum() > 0
    assert yearly_summary.returned.sum() == (tickets.stake // 100 * tickets.paid).sum()
    assert yearly_summary.race_count.sum() == len(forecasts["race_id"].unique())


def test_prediction_reuses_stored_features_and_model(
    spark, odd_dir, out, forecasts, monkeypatch
):
    monkeypatch.delattr("formbook.features.table.with_career_features")
    monkeypatch.delattr(FittedModel, "fit")
    predictions = index_by_start_key(
        jobs.predict_race_day(spark, odd_dir, out).toPandas()
    )
    expected = index_by_start_key(forecasts.to_pandas()).win_probability[
        predictions.index
    ]
    assert len(predictions) > 0
    np.testing.assert_allclose(predictions.win_probability, expected)


def test_incremental_prediction_does_not_require_full_history(
    spark, odd_dir, out, forecasts, tmp_path
):
    refresh_start_features(spark, odd_dir, out, f"{DEFAULT_TRAIN_THROUGH:%Y%m%d}")
    tables = read_tables(odd_dir)
    ledger_dir = Path(out, "feature_ledger")
    for name in ("races", "results"):
        tables[name] = [
            row for row in tables[name] if row[YEAR] in ("2022", "2023", "2024")
        ]
    recent_dir = write_tables(tmp_path, **tables)
    files_before = set(ledger_dir.rglob("*"))

    expected = forecasts.to_pandas().query("race_id.str.startswith(@DEFAULT_RACE_DAY)")
    predictions = index_by_start_key(
        jobs.predict_race_day(spark, recent_dir, out, incremental=True).toPandas()
    )
    assert len(predictions) > 0 and predictions.index.equals(
        index_by_start_key(expected).index
    )
    np.testing.assert_allclose(
        predictions.win_probability, index_by_start_key(expected).win_probability
    )
    assert set(ledger_dir.rglob("*")) == files_before

    refresh_start_features(spark, recent_dir, out, DEFAULT_RACE_DAY)
    after_refresh = index_by_start_key(
        jobs.predict_race_day(spark, odd_dir, out, incremental=True).toPandas()
    )
    np.testing.assert_allclose(
        after_refresh.win_probability, predictions.win_probability
    )


def test_drift_approximates_exact_ks_statistic(spark, odd_dir, out, forecasts):
    features = run_sql_definition(odd_dir, "start_feature_table").to_pandas()
    years = features.race_date.map(
        lambda day: max(day.year, DEFAULT_TRAIN_THROUGH.year)
    )
    report = feature_drift(spark, odd_dir, out).collect()
    assert len(report) == 12 * (years.nunique() - 1)
    for row in report:
        samples = [
            features[row.feature_name][years == year]
            for year in (years.min(), row.race_year)
        ]
        assert row[2:6] == tuple(
            n for sample in samples for n in (sample.count(), sample.isna().sum())
        )
        baseline, current = (sample.dropna().round(6) for sample in samples)
        if baseline.empty or current.empty:
            assert row.max_gap is None
            continue
        ks_statistic = max(
            abs((baseline <= x).mean() - (current <= x).mean())
            for x in {*baseline, *current}
        )
        assert row.max_gap == pytest.approx(ks_statistic, abs=0.001)
        assert (row.base_mean, row.year_mean) == pytest.approx(
            [sample.mean() for sample in samples]
        )


def test_catalog_model_selects_features_that_explain_market_residuals(
    spark, odd_dir, out
):
    runners = jobs.train_catalog_model(spark, odd_dir, out).toPandas()
    np.testing.assert_allclose(runners.groupby("race_id").win_probability.sum(), 1)
    assert (
        np.log(runners.win_probability / runners.market_chance)[runners.won == 1].mean()
        > 0
    )
    feature_scores = (
        StoredTable(spark, f"{out}/feature_worth")
        .read()
        .toPandas()
        .set_index("feature")
    )
    assert (
        len(feature_scores) > 30
        and feature_scores.kept["avg_finish_5"]
        and not feature_scores.kept.all()
    )
    inputs = FittedModel.load(spark, f"{out}/catalog_model").scales
    assert {re.sub("=.*|_input$", "", name) for name in inputs} == set(
        feature_scores.index[feature_scores.kept]
    )


def test_top_three_model_scores_all_holdout_starts(spark, odd_dir, out, later_starts):
    scored = index_by_start_key(
        jobs.train_top_three_model(spark, odd_dir, out).toPandas()
    )
    assert (scored.top3 == (later_starts.finish <= 3)).all()
    field_sizes = scored.groupby("race_id").top3.transform("size")
    np.testing.assert_allclose(scored.base_probability, np.minimum(3 / field_sizes, 1))
    errors = scored[["top3_probability", "base_probability"]].sub(scored.top3, axis=0)
    assert (errors**2).mean(skipna=False).idxmin() == "top3_probability"
    assert FittedModel.load(spark, f"{out}/top_three_model").predictor is not None


def test_race_time_predictions_are_valid_for_all_timed_holdout_starts(
    spark, odd_dir, later_starts
):
    predictions = index_by_start_key(
        jobs.train_race_time_model(spark, odd_dir).toPandas()
    )
    expected = later_starts.dropna(subset=["race_seconds", "distance_category"])
    assert (predictions.race_seconds == expected.race_seconds).all()
    assert (
        np.isfinite(predictions.predicted_seconds).all()
        and predictions.predicted_seconds.min() > 0
    )
