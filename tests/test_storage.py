"""Tests for stored tables and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from formbook.functions.keys import year_partition_value
from formbook.operators.crowding import has_hot_keys, with_skew_metadata
from formbook.storage.scratch import briefly_materialized, materialize
from formbook.storage.tables import BulkTable, StoredTable
from tests.conftest import Stopped


@pytest.fixture
def rows(spark):
    def build_df(*pairs):
        structs = [F.struct(F.lit(year).cast("string"), F.lit(n)) for year, n in pairs]
        return (
            spark.range(1).select(F.inline(F.array(*structs))).toDF("kaisai_nen", "n")
        )

    return build_df


@pytest.fixture
def table(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path / "table"), year_partition_value())


def collect_row_set(df):
    return set(map(tuple, df.collect()))


def test_malformed_years_round_trip(table, rows):
    records = [("2020", 1), ("0020", 2), ("", 3), (None, 4), ("20/1 ", 5)]
    table().replace(rows(*records))
    assert collect_row_set(table().read()) == set(records)
    assert sorted(table().parts) == ["0020", "2020", "other"]


def test_partition_overwrite_preserves_other_partitions(table, rows):
    table().replace(rows(("2020", 1), ("2021", 2), ("2022", 3)), source="first")
    partitions_before = table().parts
    table().replace(rows(("2021", 9)), ["2021", "2022"], step=2)
    assert collect_row_set(table().read()) == {("2020", 1), ("2021", 9)}
    assert table().parts["2020"] == partitions_before["2020"]
    assert table().notes == {"source": "first", "step": 2}
    assert table().read(["2022"]).isEmpty()
    assert sorted(Path(f).name for f in table().superseded_folders()) == [
        "part=2021",
        "part=2022",
    ]


def test_interrupted_write_preserves_previous_version(table, rows, stop_at_publication):
    table().replace(rows(("2020", 1)))
    stop_at_publication(1)
    with pytest.raises(Stopped):
        table().append(rows(("2020", 2)))
    assert collect_row_set(table().read()) == {("2020", 1)}


def test_concurrent_write_conflict_raises(table, rows):
    first_writer, second_writer = table(), table()
    first_writer.append(rows(("2020", 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(rows(("2020", 2)))


def test_reading_unpublished_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table().read()


def test_writes_one_file_per_small_year_partition(spark, table):
    year = (2020 + F.col("id") % 3).cast("string").alias("kaisai_nen")
    table().replace(spark.range(0, 240, numPartitions=24).select(year))
    assert len(table().read().inputFiles()) == 3


def test_published_table_drops_skew_metadata(spark, table, rows, crowded):
    table().replace(with_skew_metadata(rows(("2020", 1)), "kaisai_nen"))
    stored_df = table().read()
    skewed_df = rows(*[("2021", 1)] * 30)
    assert has_hot_keys(stored_df.union(skewed_df), "kaisai_nen")
    assert has_hot_keys(skewed_df.union(stored_df), "kaisai_nen")


def test_scratch_data_uses_configured_checkpoint_dir(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", tmp_path)
    (tmp_path / "someone_else").mkdir()
    materialized_df = materialize(spark.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())

    paths_before = set(tmp_path.iterdir())
    with briefly_materialized(spark, spark.range(4)) as temp_df:
        assert temp_df.count() == 4
    assert set(tmp_path.iterdir()) == paths_before


def test_bulk_write_enables_concurrent_file_writers_temporarily(
    spark, tmp_path, rows, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_save = DataFrameWriter.save
    writer_limits = []

    def save_spy(writer, *args):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    records = [(str(2000 + n % 30), n) for n in range(60)]
    bulk_table = BulkTable(spark, str(tmp_path), year_partition_value())
    bulk_table.replace(rows(*records))
    assert (
        collect_row_set(bulk_table.read()) == set(records)
        and 1 < writer_limits[0] < len(bulk_table.parts) == 30
    )
    assert spark.conf.get(conf_key, None) is None
