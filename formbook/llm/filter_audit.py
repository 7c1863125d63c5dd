"""Audit how document filters overlap and what each one removes under any filter order.

The set of filters a document fails is independent of their order. The corpus is therefore
aggregated to counts per failure bitmask, and the metrics for every order are derived from those.
The counts are additive, so several data batches can be combined in one report.

Only the duplicate filter depends on other documents. A counting Bloom filter rules out texts that
are definitely unique, so only duplicate candidates are re-read and compared in full.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import flag, alias_columns
from formbook.llm.counting_bloom import COUNTERS_PER_ROW, find_duplicate_candidates
from formbook.llm.fetching import KEYS_PER_WAVE, fetch_in_waves, bucket_id
from formbook.llm.workspace import Store, stored, workspace

# Sentinel for the exact-duplicate filter, which fails a row if a smaller ID has the same text.
DUPLICATE = None

Filters = Mapping[str, Column | None]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def basic_filters() -> Filters:
    """Return failure conditions: A too short, B repetitive, C excess caps, D symbols, E duplicate."""
    words = F.regexp_extract_all(_text_or_empty(), F.lit(_WORD_PATTERN), 0)
    n_words = F.size(words).cast("long")
    n_distinct = F.size(F.array_distinct(words)).cast("long")
    n_uppercase = F.regexp_count(_text_or_empty(), F.lit("[A-Z]")).cast("long")
    return {
        "A": n_words < 50,
        "B": 100 * n_distinct < 65 * n_words,
        "C": 100 * n_uppercase > 5 * F.length(_text_or_empty()).cast("long"),
        "D": _text_or_empty().rlike("[#$%&*|]"),
        "E": DUPLICATE,
    }


def count_by_filter_mask(
    docs: DataFrame,
    filters: Filters,
    labels: DataFrame | None = None,
    part: str = "source",
    counters_per_row: float = COUNTERS_PER_ROW,
    keys_per_wave: int = KEYS_PER_WAVE,
) -> DataFrame:
    """Count all ``documents``, and the ``good`` and ``toxic`` ones, per ``part`` and ``mask``.

    ``filters`` maps each name to a failure condition or to :data:`DUPLICATE`. The n-th filter sets
    bit n of the mask, and a null condition counts as a pass. ``labels`` has ``doc_id``, ``quality``
    and ``toxic``. A document is good, or toxic, if any of its corresponding labels is 1.

    A null text or part is treated as empty, and texts are never truncated. Duplicate rows are each
    counted. Duplicates are detected across all parts; rows tied for a text's smallest ID all pass,
    and a null ID is neither smaller nor larger than any other. Other columns are used only by the
    filters, and empty input gives empty output. ``counters_per_row`` sizes the Bloom filter and
    ``keys_per_wave`` limits the broadcast size; neither affects the result.
    """
    filter_bits = [(1 << i, condition) for i, condition in enumerate(filters.values())]
    mask = sum(
        (bit * flag(cond) for bit, cond in filter_bits if cond is not DUPLICATE),
        F.lit(0),
    )
    columns = {
        "doc_id": F.col("doc_id").cast("long"),
        "part": F.coalesce(F.col(part).cast("string"), F.lit("")),
        "mask": mask,
        "text_hash": F.xxhash64(_text_or_empty()),
    }
    with workspace(docs.sparkSession) as store:
        df = store(docs.select(*alias_columns(columns), bucket_id(docs)))
        if duplicate_bits := sum(bit for bit, cond in filter_bits if cond is DUPLICATE):
            hashes = df.select("lane", "text_hash")
            candidates = store(
                find_duplicate_candidates(hashes, "text_hash", counters_per_row)
            )
            duplicates = _find_later_duplicates(docs, candidates, keys_per_wave, store)
            df = df.join(
                duplicates.withColumn("later", F.lit(True)), duplicates.columns, "left"
            )
            df = df.withColumn(
                "mask", F.col("mask") + duplicate_bits * flag(F.col("later"))
            )
        counts = {
            "documents": F.count("*"),
            **{c: F.count_if(c) for c in ("good", "toxic")},
        }
        return stored(
            _with_labels(df, labels).groupBy("part", "mask").agg(*alias_columns(counts))
        )


def _find_later_duplicates(
    docs: DataFrame, candidates: DataFrame, keys_per_wave: int, store: Store
) -> DataFrame:
    """Return the distinct ``doc_id`` and ``text_hash`` of rows that repeat a smaller ID's text."""
    text_hash = F.xxhash64(_text_or_empty()).alias("text_hash")
    columns = F.col("doc_id").cast("long"), text_hash, _text_or_empty().alias("text")
    waves = fetch_in_waves(docs, text_hash, candidates, keys_per_wave)
    texts = reduce(DataFrame.union, (store(wave.select(*columns)) for wave in waves))
    min_ids = texts.groupBy("text_hash", "text").agg(F.min("doc_id").alias("doc_id"))
    return (
        texts.drop("text")
        .distinct()
        .join(min_ids, ["doc_id", "text_hash"], "left_anti")
    )


def _with_labels(df: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        return df.withColumns({"good": F.lit(False), "toxic": F.lit(False)})
    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    return df.join(doc_labels, "doc_id", "left")


def build_filter_order_report(
    counts: DataFrame,
    names: Iterable[str],
    orders: Iterable[Sequence[str]] | None = None,
    separator: str = "",
) -> DataFrame:
    """Report the effect of each ``step`` of each ``filter_order`` on each ``part``.

    ``counts`` is the output of :func:`count_by_filter_mask`, and ``names`` lists the filters in bit
    order. ``orders`` defaults to all permutations. Each row, including all-zero rows, names the
    step's ``filter`` and counts the documents that

    - are ``kept`` after the step, or ``removed`` by it;
    - fail its filter but were already removed (``redundant``), or fail only it (``unique_fails``);
    - are removed by it and labelled good (``good_lost``) or toxic (``toxic_lost``).

    ``shapley`` sums the filter's removals over all possible orders, reported or not. A document
    that fails k filters is attributed to each of them in 1/k of the orders.
    """
    filter_bits = {name: 1 << i for i, name in enumerate(names)}
    steps = [
        {
            "filter_order": separator.join(order),
            "step": i + 1,
            "filter": name,
            "own": filter_bits[name],
            "earlier": sum(filter_bits[previous] for previous in order[:i]),
        }
        for order in (permutations(filter_bits) if orders is None else orders)
        for i, name in enumerate(order)
    ]
    schema = "array<struct<filter_order string, step int, filter string, own long, earlier long>>"
    df = counts.select("*", F.inline(F.from_json(F.lit(json.dumps(steps)), schema)))

    mask = F.col("mask")
    documents = F.col("documents")
    fails = mask.bitwiseAND(F.col("own")) != 0
    passed_prior = mask.bitwiseAND(F.col("earlier")) == 0
    shapley_weight = F.expr(f"{factorial(len(filter_bits))} DIV bit_count(mask)")
    metrics = {
        "kept": F.when(passed_prior & ~fails, documents),
        "removed": F.when(passed_prior & fails, documents),
        "redundant": F.when(~passed_prior & fails, documents),
        "unique_fails": F.when(mask == F.col("own"), documents),
        "good_lost": F.when(passed_prior & fails, F.col("good")),
        "toxic_lost": F.when(passed_prior & fails, F.col("toxic")),
        "shapley": F.when(fails, documents * shapley_weight),
    }
    totals = {name: F.sum(metric.otherwise(0)) for name, metric in metrics.items()}
    report = df.groupBy("part", "filter_order", "step", "filter").agg(
        *alias_columns(totals)
    )
    return report.select("part", "filter_order", "step", *totals, "filter")
