"""Base class and helpers for streaming jobs: file sources, checkpoints and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formbook.sources.parquet import FILES_PER_BATCH, stream_table
from formbook.storage.scratch import briefly_materialized, create_scratch_folder

_DEDUP_BUCKETS = 256

# Results can be corrected weeks later and late rows are never dropped, so state cannot be evicted
# with a watermark. Keep it on disk in RocksDB and checkpoint only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would go to one
    task. Deduplicating within buckets of input partitions first leaves at most one row per key
    and bucket.
    """
    salted_df = stream_df.withColumn("_lane", F.spark_partition_id() % _DEDUP_BUCKETS)
    return (
        salted_df.dropDuplicates([*keys, "_lane"])
        .drop("_lane")
        .dropDuplicates(list(keys))
    )


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``_STATE_SETTINGS`` that are not already set on the session."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamingJob(ABC):
    """A streaming query that reads a data directory and updates tables in ``<output_dir>/<name>``.

    A job restarted with the same ``output_dir`` resumes from its checkpoint. If ``output_dir`` is
    omitted, it uses a scratch directory that exists for the lifetime of the application.
    """

    name: str
    sources: tuple[str, ...]
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = f"{output_dir or create_scratch_folder(spark)}/{self.name}"

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from one input stream per entry in ``sources``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`changes` to the output tables. Must be idempotent."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the job's currently stored result."""

    def start(
        self,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``, or ``availableNow`` if unset."""
        writer = (
            self._plan(files_per_batch)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        with _apply_state_settings(self.spark):
            return writer.start()

    def run(
        self,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        """Call :meth:`start`, wait for the query to terminate and return :meth:`table`.

        If no input files have arrived yet, empty tables are published.
        """
        query = self.start(trigger_interval, files_per_batch)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        try:
            return self.table()
        except FileNotFoundError:
            self.store(
                self.spark.createDataFrame([], self._plan(files_per_batch).schema), -1
            )
            return self.table()

    def _plan(self, files_per_batch: int) -> DataFrame:
        read_stream = partial(
            stream_table, self.spark, self.data_dir, files_per_batch=files_per_batch
        )
        return self.changes(*map(read_stream, self.sources))

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the stateful plan runs exactly once, no matter how many sinks
        # read or skip it. This also moves it to the main session, where AQE is enabled.
        with briefly_materialized(self.spark, batch_df) as materialized_df:
            self.store(materialized_df, batch_id)
