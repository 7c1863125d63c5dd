"""Tests that compare batch queries with their reference SQL definitions."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from formbook import plans
from formbook.betting.market import compute_place_probabilities
from formbook.dataset import RacingData
from formbook.jobs import features as feature_jobs
from formbook.plans import betting, extracts, features, reports, steps
from formbook.schemas import HORSE, RACE_KEY
from formbook.sources.parquet import read_table
from tests.comparing import assert_same_rows, run_sql_definition

_PLANS = {
    name: function
    for module in (extracts, features, reports, betting, steps)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}
QUERIES = {
    **{
        path.stem: _PLANS[path.stem]
        for path in sorted(Path(plans.__path__[0]).glob("sql/*.sql"))
    },
    "clean_starts": feature_jobs.store_clean_starts,
    "start_feature_table": feature_jobs.store_feature_table,
    "form_guide": feature_jobs.publish_form_guide,
}

HEADLINE_QUERIES = [
    "sire_track_roi",
    "jockey_course_odds",
    "horse_course_roi",
    "pace_disadvantage",
    "pace_pattern_scores",
    "start_feature_table",
]
SKEW_SENSITIVE_QUERIES = [
    "pace_disadvantage",
    "closing_time_rank",
    "horse_recent_form",
    "expected_race_pace",
    "rival_record_before_race",
    "start_feature_table",
    "market_place_chances",
    "trifecta_probabilities",
    "jockey_bet_drawdown",
]
# Leading sort columns and direction for queries that guarantee an output order.
EXPECTED_SORT_ORDERS = {
    **dict.fromkeys(
        ("extract_races", "extract_payouts", "race_calendar"), (RACE_KEY, "ascending")
    ),
    "careers_in_order": ((HORSE, "race_date", "race_id"), "ascending"),
    "conditions_by_return": (("roi",), "descending"),
}


@pytest.fixture(scope="module")
def odd_results(spark, odd_dir, request):
    """Return futures for the selected queries, run concurrently since each leaves cores idle."""
    selected = [
        item
        for item in request.session.items
        if item.originalname == "test_on_odd_rows"
    ]
    names = [item.callspec.params["name"] for item in selected]

    def run_query(name):
        return QUERIES[name](spark, odd_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.mark.parametrize("name", EXPECTED_SORT_ORDERS)
def test_output_has_expected_sort_order(spark, odd_dir, name):
    columns, direction = EXPECTED_SORT_ORDERS[name]
    sort_keys = QUERIES[name](spark, odd_dir).toArrow().select(list(columns))
    assert sort_keys.equals(
        sort_keys.sort_by([(column, direction) for column in columns])
    )


def test_blockwise_place_probabilities_match_sql_definition(spark, odd_dir):
    priced_df = RacingData(spark, odd_dir).clean_starts.dropna(subset="odds")
    probabilities_df = compute_place_probabilities(
        priced_df, 1 / priced_df.odds, block_prices=2
    )
    assert_same_rows(
        probabilities_df, run_sql_definition(odd_dir, "market_place_chances")
    )


def test_value_audit_lists_every_column_of_empty_tables(spark, empty_dir):
    audit = reports.source_value_audit(spark, empty_dir).collect()
    assert [(row.row_count, row.min_number) for row in audit] == [(0, None)] * 8
