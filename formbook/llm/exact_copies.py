"""Exact deduplication by progressive refinement.

Texts are grouped by length, then by a hash of their prefix. Only texts that collide on both are
re-read and grouped by the SHA-256 of their full content. A text that is unique at any level skips
the remaining levels. The first two levels are only an optimization: two texts are duplicates if
and only if their full content hashes match.

Only built-in Spark expressions are used. Finding the groups shuffles a few numbers per row and no
text, and groups of any size are aggregated map-side.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.fetching import KEYS_PER_WAVE, fetch_in_waves, bucket_id
from formbook.llm.workspace import Store, stored, workspace
from formbook.operators.groups import with_group_aggregates

KeepStrategy = Literal["smallest", "largest"]
Normalizer = Callable[[Column], Column]

_PREFIX_CHARACTERS = 64


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalize: Normalizer | None = None,
    carry: Sequence[str] = (),
    keys_per_wave: int = KEYS_PER_WAVE,
) -> DataFrame:
    """Group rows with identical ``text``, after applying ``normalize`` if provided.

    Returns each row's ``doc_id``, ``keep_id`` (the group's smallest or largest ID, depending on
    ``keep``), ``group_size``, ``kept``, the passthrough columns in ``carry``, and ``settled_by``
    (the level that resolved the row: ``length``, ``prefix`` or ``content``).

    Null texts are treated as empty. Texts of any length are compared in full, using no more memory
    than their own size. Duplicate rows are all counted and returned, but exactly one row per group
    is ``kept``; a null ID is kept only if the group has no other. Other columns are ignored, and
    empty input returns an empty result. ``keys_per_wave`` limits the broadcast size and does not
    affect the result.
    """
    text = _normalized_text(normalize)
    priority = _keep_priority(keep)
    columns = [
        F.col("doc_id").cast("long"),
        F.struct("doc_id", *carry).alias("carried"),
    ]
    with workspace(docs.sparkSession) as store:
        unique_df, candidates = _split_unique_and_candidates(docs, text, columns, store)
        hashed = (
            store(wave.select(*columns, _digest(text), _unique_row_id(wave_id)))
            for wave_id, wave in enumerate(
                fetch_in_waves(
                    docs, _length_prefix_key(text), candidates, keys_per_wave
                )
            )
        )
        canonical = F.max(F.struct(*priority, "copy", "doc_id"))
        grouped = with_group_aggregates(
            reduce(DataFrame.union, hashed),
            ["digest"],
            first=canonical,
            group_size=F.count("*"),
        )
        passthrough = [F.col("carried")[name].alias(name) for name in carry]
        candidate_results = grouped.select(
            "doc_id",
            F.col("first.doc_id").alias("keep_id"),
            "group_size",
            (F.col("copy") == F.col("first.copy")).alias("kept"),
            *passthrough,
            F.lit("content").alias("settled_by"),
        )
        unique_results = unique_df.select(
            "doc_id", "doc_id", F.lit(1), F.lit(True), *passthrough, "settled_by"
        )
        return stored(candidate_results.union(unique_results))


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalize: Normalizer | None = None,
    keys_per_wave: int = KEYS_PER_WAVE,
) -> DataFrame:
    """Return the full, unmodified rows that :func:`find_exact_duplicates` marks as kept.

    Rows that are unique by length or prefix are never shuffled. Ties between rows with the same text
    and ID are broken by a hash of all columns, so the result doesn't depend on input order.
    """
    text = _normalized_text(normalize)
    priority = _keep_priority(keep)
    columns = [F.col("doc_id").cast("long"), F.struct("*").alias("row")]
    with workspace(docs.sparkSession) as store:
        _, candidates = _split_unique_and_candidates(docs, text, [], store)
        unique_waves = fetch_in_waves(
            docs, _length_prefix_key(text), candidates, keys_per_wave, "left_anti"
        )
        candidate_waves = fetch_in_waves(
            docs, _length_prefix_key(text), candidates, keys_per_wave
        )
        hashed = reduce(
            DataFrame.union,
            (store(wave.select(*columns, _digest(text))) for wave in candidate_waves),
        )
        canonical = F.max_by("row", F.struct(*priority, F.xxhash64(F.to_json("row"))))
        deduplicated = (
            hashed.groupBy("digest").agg(canonical.alias("row")).select("row.*")
        )
        return reduce(DataFrame.union, map(stored, unique_waves), stored(deduplicated))


def _split_unique_and_candidates(
    docs: DataFrame, text: Column, columns: Sequence[Column], store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the rows unique by length or prefix, and the bucket IDs and prefix keys of the rest."""
    df = store(
        docs.select(*columns, bucket_id(docs), _length_prefix_key(text).alias("prefix"))
    )
    df = df.withColumn("length", F.shiftright("prefix", 32))
    unique_dfs = []
    for level in ("length", "prefix"):
        counted = store(with_group_aggregates(df, [level], peers=F.count("*")))
        unique_dfs.append(
            counted.filter("peers = 1").withColumn("settled_by", F.lit(level))
        )
        df = counted.filter("peers > 1").drop("peers")
    return reduce(DataFrame.unionByName, unique_dfs), df.select("lane", "prefix")


def _normalized_text(normalize: Normalizer | None) -> Column:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.coalesce(normalize(text), F.lit("")) if normalize else text


def _length_prefix_key(text: Column) -> Column:
    """Pack the text's byte length (upper 32 bits) and prefix hash (lower 32 bits) into a long."""
    prefix_hash = F.xxhash64(F.substring(text, 1, _PREFIX_CHARACTERS))
    return F.shiftleft(F.octet_length(text).cast("long"), 32) + F.shiftrightunsigned(
        prefix_hash, 32
    )


def _digest(text: Column) -> Column:
    return F.sha2(text, 256).alias("digest")


def _unique_row_id(wave_id: int) -> Column:
    """Return an ID that distinguishes identical rows. It is only stable once materialized."""
    return F.struct(F.lit(wave_id), F.monotonically_increasing_id()).alias("copy")


def _keep_priority(keep: KeepStrategy) -> list[Column]:
    """Return sort keys that are highest for the row to keep."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep the smallest or the largest ID, not {keep!r}")
    rank = F.col("doc_id") if keep == "largest" else F.bitwise_not("doc_id")
    return [F.col("doc_id").isNotNull().alias("has_id"), rank.alias("rank")]
