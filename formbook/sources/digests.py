"""Order-independent digests for checking that two tables have the same rows, duplicates included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_digest(columns: Sequence[str]) -> Column:
    """Build a digest from the row count and two 64-bit hash sums; supports map-side aggregation."""
    # Spark's hash skips nulls, so without null flags (x, null) and (null, x) would collide.
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28)"))
        for seed in (1, 2)
    )
    return F.concat_ws(":", F.count("*"), *hash_sums)


def compute_partition_digests(df: DataFrame, partition_col: Column) -> dict[str, str]:
    """Return each non-empty partition's digest. ``partition_col`` must have low cardinality."""
    return dict(
        df.groupBy(partition_col.alias("part"))
        .agg(content_digest(df.columns))
        .collect()
    )
