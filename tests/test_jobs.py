"""Tests for batch job outputs and for rerunning jobs after an interruption."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from formbook.cli import get_commands, main
from formbook.jobs import daily, features
from formbook.schemas import HORSE, RESULT_COLUMNS, YEAR, MissingColumnsError
from formbook.sources.parquet import read_table
from formbook.storage.tables import StoredTable
from tests.building import (
    build_arrow_table,
    race,
    race_key,
    read_tables,
    result,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql_definition
from tests.conftest import Stopped

EXTRACTS = ("races", "results", "payouts", "pedigree")


def get_stored_partitions(spark, output_dir: Path) -> dict:
    tables = {path.name: StoredTable(spark, str(path)) for path in output_dir.iterdir()}
    return {name: table.parts for name, table in tables.items() if table.exists}


def seasons(data_dir: Path, years: list[str], finish: int = 1) -> str:
    """Write source tables with one race and one distinct horse per year, and return their path."""
    return write_tables(
        data_dir,
        races=[race(race_key("20200105") | {YEAR: year}) for year in years],
        results=[
            result(race_key("20200105") | {YEAR: year}, year, finish) for year in years
        ],
        pedigree=[{HORSE: year} for year in years],
    )


def test_incremental_refresh_matches_full_rebuild(
    spark, odd_dir, tmp_path, stop_at_publication
):
    output_dir = str(tmp_path / "out")
    tables = read_tables(odd_dir)
    initial_files = set(
        daily.refresh_start_features(
            spark, odd_dir, output_dir, "20221231"
        ).inputFiles()
    )
    for name in ("races", "results"):
        tables[name] = [row for row in tables[name] if (row[YEAR] or "") >= "2023"]
    latest_dir = write_tables(tmp_path / "latest", **tables)
    stop_at_publication(4)
    with pytest.raises(Stopped):
        daily.refresh_start_features(spark, latest_dir, output_dir, "20230101")
    for day in ("20230101", "20230101", "20991231"):
        features_df = daily.refresh_start_features(spark, latest_dir, output_dir, day)
    assert_same_rows(
        features_df.drop("load_number"),
        run_sql_definition(odd_dir, "start_feature_table"),
    )
    assert initial_files < set(features_df.inputFiles())
    with pytest.raises(ValueError, match="already run through"):
        daily.refresh_start_features(spark, latest_dir, output_dir, "20230102")


@pytest.mark.parametrize("job", [features.generate_features])
def test_nothing_is_written_when_a_column_is_missing(spark, tmp_path, job):
    data_dir = write_tables(tmp_path / "data")
    incomplete_table = build_arrow_table("pedigree", []).drop_columns("ketto_joho_01a")
    pq.write_table(incomplete_table, f"{data_dir}/pedigree.parquet")
    with pytest.raises(MissingColumnsError, match="ketto_joho_01a"):
        job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rejected_results_keep_raw_values_and_first_rejection_reason(spark, tmp_path):
    valid_key = race_key("20200105")
    invalid_key = race_key("20200230")
    rejected = [
        (result(invalid_key, "0000", 1), "bad_key"),
        (result(race_key("20200105", course="5"), "B", 1), "bad_key"),
        (result({**valid_key, "race_bango": None}, "C", 1), "bad_key"),
        (result(race_key("20200106"), "  ", 1), "unknown_horse"),
        (result(race_key("20200106"), "D", 1), "no_race"),
        (result(race_key("20200106"), "D", 1), "no_race"),
    ]
    stale_entry = result(valid_key, "A", 0, odds=0)
    final_result = result(valid_key, "A", 4, odds=7.5)
    rows = [stale_entry, final_result, *(row for row, _ in rejected)]
    data_dir = write_tables(
        tmp_path / "data", races=[race(valid_key), race(invalid_key)], results=rows
    )

    clean_rows = features.store_clean_starts(spark, data_dir, str(tmp_path)).collect()
    assert [(row[HORSE], row.finish, row.odds) for row in clean_rows] == [("A", 4, 7.5)]
    quarantined = (
        StoredTable(spark, str(tmp_path / "rejected_results")).read().collect()
    )
    expected = [(*map(row.get, RESULT_COLUMNS), reason) for row, reason in rejected]
    assert Counter(map(tuple, quarantined)) == Counter(expected)


def test_cli_lists_commands_and_rejects_reversed_year_range(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert {"extract-data", "generate-features", "predict-race-day"} <= set(
        get_commands()
    )
    assert all(name in help_text for name in get_commands())
    with pytest.raises(SystemExit, match="2"):
        main(["extract-data", "anywhere", "--years", "2023-2010"])
    assert "is reversed" in capsys.readouterr().err
