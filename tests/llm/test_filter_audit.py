"""Test the filter audit against a reference that applies every filter order to every document."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from formbook.llm import filter_audit
from formbook.llm.counting_bloom import merge_sketches, find_duplicate_candidates
from formbook.llm.filter_audit import (
    DUPLICATE,
    basic_filters,
    count_by_filter_mask,
    build_filter_order_report,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, to_multiset, prose, with_clashing_columns

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def table(spark, rows: list[tuple]):
    schema = "doc_id long, source string, text string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def get_failed_filters(doc_id: int | None, text: str, rows: list[tuple]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    matching_ids = [
        other_id
        for other_id, _, other_text in rows
        if (other_text or "") == text and other_id is not None
    ]
    failure_flags = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        bool(set(text) & set("#$%&*|")),
        doc_id is not None and min(matching_ids) < doc_id,
    )
    return {name for name, failed in zip("ABCDE", failure_flags) if failed}


def reference_filter_audit(rows: list[tuple], labels: list[tuple]) -> Counter:
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    evaluated_rows = [
        (source or "", n, get_failed_filters(n, text or "", rows))
        for n, source, text in rows
    ]
    report, total_removed = [], Counter()
    for source_name in {row[0] for row in evaluated_rows}:
        docs = [row[1:] for row in evaluated_rows if row[0] == source_name]
        for order in permutations("ABCDE"):
            remaining = docs
            for step, name in enumerate(order, start=1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                redundant_count = sum(name in failed for _, failed in docs) - len(
                    removed_ids
                )
                exclusive_count = sum(failed == {name} for _, failed in docs)
                removed_per_label = [
                    sum(doc_id in labelled_ids for doc_id in removed_ids)
                    for labelled_ids in (quality_ids, toxic_ids)
                ]
                metrics = (
                    len(remaining),
                    len(removed_ids),
                    redundant_count,
                    exclusive_count,
                    *removed_per_label,
                )
                report.append((name, (source_name, "".join(order), step, *metrics)))
                total_removed[source_name, name] += len(removed_ids)
    return Counter((*row, total_removed[row[0], name], name) for name, row in report)


@pytest.mark.parametrize("sizes", [{}, {"counters_per_row": 0.5, "keys_per_wave": 200}])
def test_report_matches_reference_for_all_filter_orders(spark, rng, sizes):
    def build_text(num_words: int, num_distinct: int) -> str:
        return " ".join(f"w{n % num_distinct}" for n in range(num_words))

    texts = [
        build_text(*args)
        for args in ((49, 49), (50, 50), (100, 64), (100, 65), (90_000, 70_000))
    ]
    texts += ["A" + "😀" * 19, "A" + "😀" * 18, "É" * 9, *EDGE_CASE_TEXTS]
    for _ in range(120):
        text = prose(rng, rng.randrange(30, 140)) + rng.choice(["", "", " | ", "#"])
        texts += [text.upper() if rng.random() < 0.3 else text] * rng.choice([1, 1, 2])
    texts += [texts[-1]] * 60 + texts[:9]
    rng.shuffle(texts)
    rows = [
        (n, rng.choice(["web", "web", "books", "", None]), doc_text)
        for n, doc_text in enumerate(texts)
    ]
    rows += [
        *rows[:7],
        (None, "web", texts[3]),
        (None, "lone", None),
        (2, "web", "a second text"),
    ]
    labels = [(rng.randrange(400), *rng.choices([0, 1, None], k=2)) for _ in range(300)]
    labels.append((None, 1, 1))

    docs_df = table(spark, rows)
    filters = basic_filters()
    counts_df = count_by_filter_mask(
        docs_df, filters, spark.createDataFrame(labels, LABELS_SCHEMA), **sizes
    )
    assert to_multiset(
        build_filter_order_report(counts_df, filters)
    ) == reference_filter_audit(rows, labels)


def test_hash_collisions_are_not_counted_as_duplicates(spark, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        filter_audit.F, "xxhash64", lambda value: original_xxhash64(F.length(value))
    )
    docs_df = table(spark, [(1, "", "ab"), (2, "", "cd"), (3, "", "cd"), (4, "", "ef")])
    counts_df = count_by_filter_mask(docs_df, {"copy": DUPLICATE})
    assert to_multiset(counts_df.select("mask", "documents")) == Counter(
        [(0, 3), (1, 1)]
    )


def test_report_sums_batch_counts_with_custom_filters_and_order(spark):
    filters = {"short": F.length("text") < 3, "odd": F.col("doc_id") % 2 == 1}
    counts_df = count_by_filter_mask(
        table(spark, [(1, "s", "a"), (2, "s", "b"), (3, "s", None)]), filters
    )
    report_df = build_filter_order_report(
        counts_df.union(counts_df), filters, [["odd", "short"]], " > "
    )
    result_df = report_df.select(
        "filter_order", "filter", "kept", "removed", "redundant", "shapley"
    )
    assert to_multiset(result_df) == Counter(
        [("odd > short", "odd", 2, 4, 0, 6), ("odd > short", "short", 0, 2, 2, 6)]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, scattered):
    values_df = (
        spark.range(30_000)
        .union(spark.range(500))
        .union(spark.range(15_000).select(F.lit(7)))
    )
    hashes_df = values_df.withColumn("hashed", F.xxhash64("id"))
    candidate_ids = [
        row.id for row in find_duplicate_candidates(hashes_df, "hashed").collect()
    ]
    assert (
        set(range(500)) <= set(candidate_ids)
        and len(candidate_ids) < 500 + 0.01 * 30_000
    )


def test_merged_sketches_match_reference_counters(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    generator = np.random.default_rng(2)
    hits = [
        (int(generator.geometric(0.1)), int(generator.integers(63))) for _ in range(600)
    ]
    rows = [(block, 1 << bit, 0) for block, bit in hits]
    sketch_df = merge_sketches(
        spark.createDataFrame(rows, "block long, once long, twice long")
    )
    counters = Counter(hits)

    def build_bitmask(block: int, min_count: int) -> int:
        return sum(1 << bit for bit in range(63) if counters[block, bit] >= min_count)

    assert to_multiset(sketch_df) == Counter(
        {(block, build_bitmask(block, 1), build_bitmask(block, 2)) for block, _ in hits}
    )


def test_handles_empty_input(spark):
    counts_df = count_by_filter_mask(
        table(spark, []), basic_filters(), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert build_filter_order_report(counts_df, basic_filters()).collect() == []
