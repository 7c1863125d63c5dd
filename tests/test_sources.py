"""Tests for reading Parquet directories, databases and text dumps."""

import json
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from formbook.plans import extracts
from formbook.schemas import HORSE, RACE_KEY, MissingColumnsError
from formbook.sources.extracts import extract_pedigree
from formbook.sources.parquet import read_table
from tests.building import build_arrow_table, build_dataframe
from tests.comparing import assert_same_rows

SOURCE_ERRORS = (Py4JJavaError, PySparkException)


def test_error_lists_missing_columns(spark, tmp_path):
    incomplete_table = build_arrow_table("races", [{}]).drop_columns(
        ["kyori", "grade_code"]
    )
    pq.write_table(incomplete_table, tmp_path / "races.parquet")
    with pytest.raises(MissingColumnsError, match="races: kyori, grade_code"):
        extracts.extract_races(spark, str(tmp_path))


def test_missing_or_corrupt_source_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        extracts.extract_races(spark, str(tmp_path))
    # Simulate a corrupt Parquet file.
    (tmp_path / "races.parquet").write_text("not a Parquet file")
    with pytest.raises(SOURCE_ERRORS):
        extracts.extract_races(spark, str(tmp_path))


def test_partition_values_are_read_as_strings(spark, small_dir, tmp_path):
    races_df = read_table(spark, small_dir, "races")
    races_df.write.partitionBy("keibajo_code").parquet(str(tmp_path / "races.parquet"))
    assert_same_rows(read_table(spark, str(tmp_path), "races"), races_df)


def test_results_are_sorted_by_race_key_with_nulls_last(spark, odd_dir):
    rows = extracts.extract_results(spark, odd_dir).collect()
    sort_keys = [
        [(row[name] is None, row[name]) for name in (*RACE_KEY, "umaban")]
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("listed", "count"),
    [(None, 4), ([], 4), (["a", "a", "absent"], 2), (["it's", None], 1)],
)
def test_extract_pedigree_filters_by_horse_list_or_dataframe(spark, listed, count):
    pedigree_df = build_dataframe(
        spark, "pedigree", [{HORSE: horse} for horse in ("a", "a", "it's", None)]
    )
    horses_df = build_dataframe(
        spark, "results", [{HORSE: horse} for horse in listed or []]
    )
    assert extract_pedigree(pedigree_df, listed).count() == count
    assert extract_pedigree(pedigree_df, horses_df).count() == count


def write_csv(path: Path, header, *records):
    path.write_text(
        "".join(",".join(line) + "\n" for line in (header, *records)), encoding="utf-8"
    )
    return str(path)
