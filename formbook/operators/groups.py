"""Add per-group values to each row without shuffling a large group into a single task.

A window sends all rows of a group to one task, which only suits small groups such as a race.
Large groups are aggregated first and joined back, which lets Spark combine a hot group map-side and
split it in a skew join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.columns import all_not_null, alias_columns
from formbook.operators.crowding import route_by_skew

# Size of the bitmap that ``split_by_key_bitmap`` uses to prefilter rows.
_SIEVE_BITS = 2**24


def build_lookup_table(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per non-null key, for joining to a large table.

    Spark splits a hot join key only when both sides come directly from a shuffle. Grouping by a
    struct stops the join from reusing this side's partitioning, so skew join handling still applies.
    """
    keyed = rows.filter(all_not_null(*keys)).withColumn("_key", F.struct(*keys))
    if not aggregates:
        return keyed.select("_key").distinct().select("_key.*")
    return (
        keyed.groupBy("_key")
        .agg(*alias_columns(aggregates))
        .select("_key.*", *aggregates)
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the data, however small its files are.

    Spark chooses a broadcast join based on compressed file size. Rows of short codes take many times
    that in memory, on the driver and on every executor. A sort-merge join can spill to disk instead.
    """
    return rows.hint("merge")


def split_by_key_bitmap(
    rows: DataFrame, other_rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches in ``other_rows`` and definite non-matches.

    ``rows`` is not shuffled, and only the possible matches need a join. The key hashes are broadcast
    as a fixed-size bitmap, so more keys only raise the false positive rate. The key columns must
    have the same types on both sides.
    """
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(_SIEVE_BITS))
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = F.broadcast(
        other_rows.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to its rows. Rows with a null key get nulls."""
    return rows.join(build_lookup_table(rows, keys, **aggregates), list(keys), "left")


def with_small_group_aggregates(
    rows: DataFrame, key: str, /, **aggregates: Column
) -> DataFrame:
    """Like :func:`with_group_aggregates`, for simple aggregates over typically small groups."""
    window = Window.partitionBy(key)
    has_key = F.col(key).isNotNull()
    columns = {
        name: F.when(has_key, agg.over(window)) for name, agg in aggregates.items()
    }
    return route_by_skew(
        rows,
        key,
        ordinary=lambda df: df.withColumns(columns),
        crowded=lambda df: with_group_aggregates(df, [key], **aggregates),
    )


def in_tile_pairs(
    rows: DataFrame, keys: Sequence[str], by: str, tile_rows: int
) -> DataFrame:
    """Hash each row to a ``tile`` within its group and replicate it for every ``other_tile``.

    A self-join with those two columns swapped produces each pair of rows in a group exactly once,
    while no join key has more than about ``tile_rows`` rows on either side.
    """
    with_tile_counts = with_group_aggregates(
        rows, keys, _tiles=F.ceil(F.count("*") / tile_rows)
    )
    tile = F.pmod(F.xxhash64(by), "_tiles").alias("tile")
    other_tile = F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)).alias(
        "other_tile"
    )
    return with_tile_counts.select(*rows.columns, tile, other_tile)


def tile_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join two views of an :func:`in_tile_pairs` result, using all shuffle partitions."""
    join_keys = [*keys, "tile", "other_tile"]
    swapped = right.withColumns(
        {"tile": F.col("other_tile"), "other_tile": F.col("tile")}
    )
    # Output size dominates the cost, so Spark must not coalesce the small input partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(num_partitions, *join_keys).join(swapped, join_keys)


def histogram(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value.

    ``ties`` counts the rows with that value, and ``below`` the group's rows with a smaller value.
    """
    grouped = rows.filter(all_not_null(*keys, value_col)).groupBy(*keys, value_col)
    window = (
        Window.partitionBy(*keys)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    below = F.sum("ties").over(window) - F.col("ties")
    return grouped.agg(F.count("*").alias("ties")).withColumn("below", below)


def with_rank_counts(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``ties`` and ``below`` from :func:`histogram`, or nulls if a key or the value is null."""
    return rows.join(histogram(rows, keys, value_col), [*keys, value_col], "left")


def with_small_group_rank_counts(
    rows: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Like :func:`with_rank_counts`, for typically small groups."""
    window = Window.partitionBy(key).orderBy(F.asc_nulls_last(value_col))
    below = F.rank().over(window).cast("long") - 1
    counts = {"ties": F.count("*").over(window) - below, "below": below}
    columns = {
        name: F.when(all_not_null(key, value_col), count)
        for name, count in counts.items()
    }
    return route_by_skew(
        rows,
        key,
        ordinary=lambda df: df.withColumns(columns),
        crowded=lambda df: with_rank_counts(df, [key], value_col),
    )


def rank_from_counts() -> Column:
    """Return the 1-based ascending rank derived from ``below``, with gaps after ties."""
    return (F.col("below") + 1).cast("int")


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Build a lookup table of group medians, averaging the two middle values for even counts."""
    midpoint = F.sum("ties").over(Window.partitionBy(*keys)) / 2
    is_middle = midpoint.between(F.col("below"), F.col("below") + F.col("ties"))
    middle_values = (
        histogram(rows, keys, value_col)
        .withColumn("middle", is_middle)
        .filter("middle")
    )
    return build_lookup_table(middle_values, keys, **{name: F.avg(value_col)})


def with_cumulative_counts(counts: DataFrame, value: Column, count: str) -> DataFrame:
    """Add cumulative ``below`` and overall ``total`` to counts per distinct 32-bit ``value``.

    The running sum is computed within blocks of 2**16 values and then across the blocks, so no
    window partition has more than 2**16 rows.
    """
    counts = counts.withColumn("_block", F.shiftright(value, 16))
    block_sizes = counts.groupBy("_block").agg(F.sum(count).alias("_size"))
    running_window = Window.orderBy("_block")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = block_sizes.select(
        "_block",
        (F.sum("_size").over(running_window) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(full_window).alias("total"),
    )
    below_in_block = F.sum(count).over(
        Window.partitionBy("_block").orderBy(value)
    ) - F.col(count)
    joined = counts.join(F.broadcast(offsets), "_block")
    return joined.withColumn("below", F.col("_offset") + below_in_block).drop(
        "_block", "_offset"
    )
