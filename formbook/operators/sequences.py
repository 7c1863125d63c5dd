"""Skew-safe ``lag`` and ``row_number`` within each key.

A hot key is range-partitioned into consecutive chunks that run in separate tasks. Each chunk
receives the state it needs from the preceding chunks.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.columns import zero_if_null
from formbook.operators.crowding import has_hot_keys, route_by_skew, with_skew_metadata
from formbook.storage.scratch import materialize


def with_previous_row(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    value_cols: Sequence[str],
    sort: bool = False,
) -> DataFrame:
    """Add ``previous``: a struct of ``value_cols`` from the preceding row with the same key.

    Rows are ordered by ``order``, ascending with nulls last. The first row of a key and rows with a
    null key get null. If ``sort`` is true, the result is sorted by key and ``order``, reusing the
    window's shuffle.
    """
    window_keys, carryover = [key], F.lit(None)
    rows = with_skew_metadata(rows, key)
    if has_hot_keys(rows, key):
        sort_key = F.struct(
            *(part for name in order for part in (F.isnull(name), F.col(name)))
        )
        last_row = F.max_by(F.struct(*value_cols), sort_key)
        rows = route_by_skew(
            rows,
            key,
            ordinary=lambda df: df.withColumns(
                {"_piece": F.lit(0), "_carried": F.lit(None)}
            ),
            crowded=partial(
                _split_with_carry, key=key, order=order, summary=last_row, carry=F.last
            ),
        )
        window_keys = [key, "_piece"]
        carryover = F.col("_carried")
    if sort:
        rows = rows.repartitionByRange(*_ascending(window_keys))

    window = Window.partitionBy(*window_keys).orderBy(*_ascending(order))
    previous = F.coalesce(F.lag(F.struct(*value_cols)).over(window), carryover)
    rows = rows.withColumn("previous", F.when(F.col(key).isNotNull(), previous))
    if sort:
        rows = rows.orderBy(*_ascending([*window_keys, *order]))
    return rows.drop("_piece", "_carried")


def with_row_number(
    rows: DataFrame, key: str, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key, in ascending ``order``."""

    def row_number_within(*keys: str) -> Column:
        return F.row_number().over(
            Window.partitionBy(*keys).orderBy(*_ascending(order))
        )

    def number_hot_rows(hot_rows: DataFrame) -> DataFrame:
        chunks = _split_with_carry(
            hot_rows, key, order, summary=F.count("*"), carry=F.sum
        )
        row_number = row_number_within(key, "_piece") + zero_if_null("_carried")
        return chunks.select(*rows.columns, row_number.cast("int").alias(output_col))

    return route_by_skew(
        rows,
        key,
        lambda df: df.withColumn(output_col, row_number_within(key)),
        number_hot_rows,
    )


def _ascending(names: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in names]


def _split_with_carry(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    summary: Column,
    carry: Callable[[str], Column],
) -> DataFrame:
    """Range-partition rows into chunks, adding the chunk ID ``_piece`` and the state ``_carried``.

    ``_carried`` is ``carry`` applied to the ``summary`` values of the key's preceding chunks.
    """
    # A row ID breaks ties so that even identical rows can be split across partitions. It is stable
    # across retries because the input is read directly from a materialized table. Range bounds are
    # sampled, so the chunks are also materialized before being read twice.
    with_row_ids = rows.withColumn("_row", F.monotonically_increasing_id())
    partitioned = with_row_ids.repartitionByRange(
        *_ascending([key, *order, "_row"])
    ).drop("_row")
    chunks = materialize(partitioned.withColumn("_piece", F.spark_partition_id()))

    preceding = (
        Window.partitionBy(key)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = chunks.groupBy(key, "_piece").agg(summary.alias("_summary"))
    join_key = F.struct(key, "_piece").alias("_whose")
    carryovers = summaries.select(
        join_key, carry("_summary").over(preceding).alias("_carried")
    ).dropna()
    # Only keys that cross a range boundary carry state, so at most one row per partition is broadcast.
    return (
        chunks.select("*", join_key)
        .join(F.broadcast(carryovers), "_whose", "left")
        .drop("_whose")
    )
