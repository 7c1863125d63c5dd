"""Materialize intermediate results to shared storage, where they survive executor loss."""

import tempfile
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession

from formbook.functions.columns import alias_columns
from formbook.storage.files import TemporaryFolder

# Shorter writes leave too little shuffle data to justify a garbage collection.
LONG_WRITE_SECONDS = 5


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formbook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder inside ``spark.checkpoint.dir`` that lasts until the application ends."""
    return TemporaryFolder(spark, _get_checkpoint_dir(spark)).path


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Trigger driver garbage collection after a long write so Spark cleans up its shuffle files.

    Spark keeps them until the next driver GC, which can take half an hour. A multi-step job would
    otherwise need disk space for the shuffle files of every step at once.
    """
    start_time = time.monotonic()
    yield
    if time.monotonic() - start_time >= LONG_WRITE_SECONDS:
        spark._jvm.java.lang.System.gc()


def _stored(rows: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    with releasing_shuffles(spark):
        rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back, truncating the lineage.

    Later steps benefit from column pruning, and Spark plans their joins from the actual data size.
    """
    return _stored(rows, create_scratch_folder(rows.sparkSession), rows.sparkSession)


@contextmanager
def briefly_materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up after the ``with`` block, for long-running jobs."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    try:
        yield _stored(rows, folder.path, spark)
    finally:
        folder.remove()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Like :func:`materialize`, but also return aggregate metrics over all the rows."""
    # Observing the write would save a scan, but on Spark 4.1 it leaves the session unable to apply
    # MLlib models that carry a training summary.
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.agg(*alias_columns(metrics)).first()
