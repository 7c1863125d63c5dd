"""Tests that compare approximate aggregations with exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from formbook.jobs.features import store_horse_sketches
from formbook.periods import YearRange
from formbook.plans import reports
from formbook.reports import estimates
from formbook.schemas import HORSE, JOCKEY, YEAR
from formbook.storage.tables import StoredTable
from tests.building import read_tables
from tests.comparing import run_sql_definition

_SIRE_GROUP_RETURNS_SQL = """
-- uses: starts_in_years, extract_pedigree
SELECT sire_id, sire_name, track_type, track_condition, paid
FROM starts_in_years JOIN extract_pedigree USING (ketto_toroku_bango)
"""


def test_estimates_yearly_cumulative_and_range_distinct_horse_counts(
    spark, odd_dir, tmp_path
):
    rides = [
        row
        for row in read_tables(odd_dir)["results"]
        if row[YEAR] is not None
        and all((row[name] or "").strip("0 ") for name in (JOCKEY, HORSE))
    ]

    def count_horses(jockey, start_year, end_year):
        count = len(
            {
                r[HORSE]
                for r in rides
                if r[JOCKEY] == jockey and start_year <= r[YEAR] <= end_year
            }
        )
        return pytest.approx(count, rel=0.05, abs=1)

    actual = store_horse_sketches(spark, odd_dir, str(tmp_path)).collect()
    assert sum(row.ride_count for row in actual) == len(rides)
    for jockey, year, _, yearly, cumulative in actual:
        assert (yearly, cumulative) == (
            count_horses(jockey, year, year),
            count_horses(jockey, "", year),
        )
    sketches_df = StoredTable(spark, str(tmp_path / "horse_sketches")).read()
    for row in estimates.distinct_horses_between(
        sketches_df, YearRange(2020, 2022)
    ).collect():
        assert row.horses == count_horses(row[JOCKEY], "2020", "2022")


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    ride_columns = {
        JOCKEY: F.lit("00007"),
        YEAR: F.lit("2020"),
        HORSE: F.col("id").cast("string"),
    }
    rides_df = spark.range(1, 300_001).withColumns(ride_columns)
    sketches_df = estimates.horse_sketches(rides_df)
    assert len(sketches_df.first().horses) <= 17_000
    estimate = estimates.distinct_horses_by_year(sketches_df).first().horses_in_year
    assert estimate == pytest.approx(300_000, rel=0.05)


def test_payout_quantiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    payouts = run_sql_definition(medium_dir, "payout_lines").to_pandas()
    groups = dict(list(payouts.groupby(["bet_type", payouts.race_id.str[:4]]).amount))
    groups |= {
        (bet_type, "ALL"): amounts
        for bet_type, amounts in payouts.groupby("bet_type").amount
    }
    summaries = reports.payout_quantiles(spark, medium_dir).collect()
    assert sorted(row[:2] for row in summaries) == sorted(groups)
    for row in summaries:
        amounts = groups[row[:2]].to_numpy()
        assert (row.payout_count, row.max_amount) == (len(amounts), amounts.max())
        for name, quantile in estimates.PAYOUT_QUANTILES.items():
            assert row[name] in amounts
            assert (amounts < row[name]).mean() <= quantile + 0.001
            assert (amounts <= row[name]).mean() >= quantile - 0.001
