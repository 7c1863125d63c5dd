"""Global running totals and row numbers, computed without moving all rows to one partition."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.columns import ColumnOrName, zero_if_null
from formbook.llm.workspace import Store, stored


def with_prefix_sums(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    store: Store = stored,
    /,
    **amounts: Column,
) -> DataFrame:
    """Add a column for each entry in ``amounts`` with its exclusive prefix sum in ``order``.

    The table is range-partitioned. Each partition is summed independently, then offset by the total
    of the preceding partitions. Only those totals, one row per shuffle partition, are broadcast.
    """
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned = store(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    global_window = preceding.orderBy("_range")
    partition_window = preceding.partitionBy("_range").orderBy(*order)

    partition_sums = partitioned.groupBy("_range").agg(
        *(F.sum(amounts[name]).alias(name) for name in amounts)
    )
    # The global window runs in one task anyway, so finishing the aggregation there saves a shuffle.
    partition_sums = partition_sums.coalesce(1)
    offsets = F.struct(
        *(zero_if_null(F.sum(name).over(global_window)).alias(name) for name in amounts)
    )
    joined = partitioned.join(
        F.broadcast(partition_sums.select("_range", offsets.alias("_before"))), "_range"
    )
    prefix_sums = {
        name: F.col("_before")[name]
        + zero_if_null(F.sum(amount).over(partition_window))
        for name, amount in amounts.items()
    }
    return joined.withColumns(prefix_sums).drop("_range", "_before")


def with_stored_position(rows: DataFrame, column_name: str) -> DataFrame:
    """Add or replace a position column that increases in the order the rows were written.

    Spark reads a table's files largest first, so write order is restored from file paths and row
    indexes. The input rows are not shuffled. One row per file is collected and broadcast, which is
    less than Spark holds to plan the scan. Rows not read directly from Parquet files get
    non-consecutive IDs in input order.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        positions = rows.select(
            metadata["file_path"].alias("path"), metadata["row_index"].alias("index")
        )
    except AnalysisException:
        return rows.withColumn(column_name, F.monotonically_increasing_id())
    file_stats = (
        positions.groupBy("path").agg(F.xxhash64("path"), F.max("index") + 1).collect()
    )
    file_stats.sort(key=lambda row: (len(row[0]), row[0]))
    offsets = list(accumulate((row_count for *_, row_count in file_stats), initial=0))[
        :-1
    ]
    columns = {"file": [path_hash for _, path_hash, _ in file_stats], "before": offsets}
    file_offsets = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    file_offsets = rows.sparkSession.createDataFrame(file_offsets)
    base_df = rows.drop(column_name)
    joined = rows.join(
        F.broadcast(file_offsets),
        F.xxhash64(metadata["file_path"]) == file_offsets["file"],
    )
    return joined.select(
        base_df["*"],
        (file_offsets["before"] + metadata["row_index"]).alias(column_name),
    )
