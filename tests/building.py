"""Helpers for building small source tables from partially specified rows."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from formbook.schemas import HORSE, JOCKEY, JOCKEY_NAME, RACE_KEY, SCHEMAS

Rows = Iterable[Mapping]


def build_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def build_dataframe(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Build a DataFrame with the named raw table's schema."""
    return spark.createDataFrame(build_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    """Read the rows of every table in a data directory, keyed by table name."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def race_key(race_date: str, course: str = "05", race_number: str = "01") -> dict:
    """Build the key columns for a race. ``race_date`` is formatted as yyyyMMdd."""
    return dict(zip(RACE_KEY, (race_date[:4], race_date[4:], course, race_number)))


def race(key: Mapping, **columns: str | None) -> dict:
    """Build a race row that defaults to 1600 m on firm turf; ``columns`` overrides the defaults."""
    defaults = {
        "kyori": "1600",
        "track_code": "11",
        "babajotai_code_shiba": "1",
        "shusso_tosu": "08",
    }
    return {**key, **defaults, **columns}


def result(
    key: Mapping, horse: str | None, finish: int, odds: float = 5.0, **columns
) -> dict:
    """Build a result row, deriving the horse name and a distinct jockey from the horse ID."""
    participants = {
        HORSE: horse,
        "bamei": horse,
        JOCKEY: f"J{horse}",
        JOCKEY_NAME: f"J{horse}",
    }
    outcome = {
        "kakutei_chakujun": f"{finish:02d}",
        "tansho_odds": f"{round(odds * 10):04d}",
    }
    return {**key, **participants, **outcome, **columns}
