"""Readers for source tables stored as ``<name>.parquet`` (a file or folder) in one data folder."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.schemas import SCHEMAS, require_columns

FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in the data folder."""
    return f"{data_dir}/{name}.parquet"


def _check_columns(spark: SparkSession, path: str, name: str) -> None:
    # With an explicit schema Spark fills missing columns with nulls, so validate the files first.
    require_columns(spark.read.parquet(path), SCHEMAS[name].names, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. Fails if it is unreadable or lacks a column."""
    path = table_path(data_dir, name)
    _check_columns(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path).select(SCHEMAS[name].names)


def table_stamp(spark: SparkSession, data_dir: str, name: str) -> str:
    """Fingerprint a table's files by path, size and modification time, without reading them."""
    files = spark.read.load(
        table_path(data_dir, name), "binaryFile", recursiveFileLookup=True
    )
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a source table as a file stream, oldest first, including files that arrive later."""
    try:
        _check_columns(spark, table_path(data_dir, name), name)
    except AnalysisException as error:
        is_source_empty = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_source_empty:
            raise
    # A file stream needs a folder or a glob pattern; a glob also supports single-file tables.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    # By default Spark ignores files more than a week older than the newest one it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
