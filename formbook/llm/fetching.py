"""Re-read selected rows from a wide table without shuffling the rest.

The lookup keys are broadcast to a second scan. To keep the broadcast size bounded, files are hashed
into buckets and scanned in waves. Each wave covers a range of buckets and receives only their keys.
Spark prunes the files that belong to other waves, so the table is still read only once.
"""

from collections.abc import Iterable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WAVE = 2**22
_NUM_BUCKETS = 2**16


def bucket_id(docs: DataFrame) -> Column:
    """Hash each row into a bucket by file path, or by ``doc_id`` if there is no file metadata."""
    try:
        bucket_key = docs.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        bucket_key = F.col("doc_id")
    return F.pmod(F.xxhash64(bucket_key), F.lit(_NUM_BUCKETS)).alias("lane")


def fetch_in_waves(
    docs: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    keys_per_wave: int = KEYS_PER_WAVE,
    how: str = "left_semi",
) -> Iterator[DataFrame]:
    """Yield each wave's rows whose ``key`` is in ``lookup_df``, or the rest with ``left_anti``.

    ``lookup_df`` must be materialized, with two columns: each target row's :func:`bucket_id` and key.
    Materialize each wave before requesting the next, so only one broadcast is in use at a time.
    """
    lookup_df = lookup_df.toDF("lane", "key")
    for first, last, num_keys in _plan_waves(
        lookup_df.groupBy("lane").count().collect(), keys_per_wave
    ):
        keys = (
            lookup_df.filter(F.col("lane").between(first, last))
            .select("key")
            .distinct()
        )
        # Only a single oversized bucket can exceed the limit. Fall back to a sort-merge join for it.
        keys = keys.hint("broadcast" if num_keys <= keys_per_wave else "merge")
        yield docs.filter(bucket_id(docs).between(first, last)).join(
            keys, key == keys["key"], how
        )


def _plan_waves(
    bucket_sizes: Iterable[tuple[int, int]], max_keys: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (first bucket, last bucket, key count) for contiguous ranges covering all buckets."""
    first, total = 0, 0
    for bucket, size in sorted(bucket_sizes):
        if total and total + size > max_keys:
            yield first, bucket - 1, total
            first, total = bucket, 0
        total += size
    yield first, _NUM_BUCKETS - 1, total
