"""Intermediate tables for the corpus operators, stored in the cluster's shared directory.

Operators materialize the result of each phase, so losing an executor recomputes at most one phase.
Shuffle files are as large as the corpus, so they are cleaned up once their phase is materialized.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.storage.scratch import briefly_materialized, materialize

Store = Callable[[DataFrame], DataFrame]

_PHASE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and Python each hold several copies of a batch, and document batches reach this limit.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def _apply_phase_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _PHASE_SETTINGS}
    for key, value in _PHASE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def stored(rows: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame as a table that lasts until the application ends."""
    with _apply_phase_settings(rows.sparkSession):
        return materialize(rows)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    with ExitStack() as stack:

        def store(rows: DataFrame) -> DataFrame:
            with _apply_phase_settings(spark):
                return stack.enter_context(briefly_materialized(spark, rows))

        yield store


def materialize_with_ids(
    rows: DataFrame, id_col: str, store: Store = stored
) -> DataFrame:
    """Materialize the DataFrame with a unique ID for every row, including duplicate rows."""
    return store(rows.withColumn(id_col, F.monotonically_increasing_id()))
