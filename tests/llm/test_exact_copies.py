"""Test multi-stage exact deduplication against a reference group-by on the full text."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from formbook.llm import exact_copies
from formbook.llm.exact_copies import find_exact_duplicates, drop_exact_duplicates
from formbook.llm.fetching import fetch_in_waves, bucket_id
from tests.llm.corpora import EDGE_CASE_TEXTS, to_multiset, prose, build_texts_df


def reference_duplicate_groups(rows: list[tuple], select_id) -> Counter:
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for ids in groups.values():
        keep_id = select_id(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        keep_index = ids.index(keep_id)
        expected.update(
            (member_id, keep_id, len(ids), i == keep_index)
            for i, member_id in enumerate(ids)
        )
    return expected


def build_edge_case_corpus(rng) -> list[tuple]:
    prefix = prose(rng, 40)
    long_text = prose(rng, 150_000)
    texts = EDGE_CASE_TEXTS * 2 + [prose(rng, rng.randrange(12)) for _ in range(200)]
    texts += [f"{prefix} {n % 30:02d}" for n in range(40)] + ["the same"] * 120
    texts += [f"{long_text}{suffix}" for suffix in "aab"] + [
        "é",
        "e\u0301",
        "a ",
        "a",
        "A",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-50))
    null_id_rows = [
        (None, "the same"),
        (None, "no ID"),
        (None, "no ID"),
        (None, "alone"),
    ]
    return [
        *rows,
        *rows[:9],
        *null_id_rows,
        (3, "another text"),
        (-(2**63), "a"),
        (2**63 - 1, "a"),
    ]


def round_trip_parquet(spark, rows: list[tuple], output_dir):
    build_texts_df(spark, rows).repartition(6).write.parquet(str(output_dir / "docs"))
    return spark.read.parquet(str(output_dir / "docs"))


def test_duplicate_groups_match_full_text_grouping(spark, rng):
    rows = build_edge_case_corpus(rng)
    result_df = find_exact_duplicates(build_texts_df(spark, rows)).drop("settled_by")
    assert to_multiset(result_df) == reference_duplicate_groups(rows, min)


def test_small_fetch_batches_produce_same_groups(spark, rng, tmp_path):
    rows = build_edge_case_corpus(rng)
    result_df = find_exact_duplicates(
        round_trip_parquet(spark, rows, tmp_path), "largest", keys_per_wave=120
    )
    assert to_multiset(result_df.drop("settled_by")) == reference_duplicate_groups(
        rows, max
    )


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    prefix = "x" * 64
    texts = ["short", "ab", "cd", f"{prefix}1", f"{prefix}2", "copy", "copy"]
    original_digest = exact_copies._digest

    def guarded_digest(text):
        return original_digest(
            F.when(text.isin(texts[:3]), F.raise_error("settled")).otherwise(text)
        )

    monkeypatch.setattr(exact_copies, "_digest", guarded_digest)
    result_df = find_exact_duplicates(
        build_texts_df(spark, enumerate(texts)), carry=["digest"]
    )
    assert [
        (row.settled_by, row.group_size, row.digest)
        for row in sorted(result_df.collect())
    ] == [
        ("length", 1, "clash"),
        *[("prefix", 1, "clash")] * 2,
        *[("content", 1, "clash")] * 2,
        *[("content", 2, "clash")] * 2,
    ]


def test_deduplication_on_normalized_text_preserves_original_rows(spark, tmp_path):
    rows = [
        (1, "Same "),
        (2, "same"),
        (2, "same"),
        (3, None),
        (4, " "),
        (None, "own"),
        (5, "else"),
    ]
    docs_df = round_trip_parquet(spark, rows, tmp_path)
    deduplicated_df = drop_exact_duplicates(
        docs_df, normalize=lambda text: F.lower(F.trim(text))
    )
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [rows[0], rows[3], *rows[5:]]
    )


def test_each_fetch_batch_scans_only_its_own_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4m")
    docs_df = round_trip_parquet(spark, [(n, str(n)) for n in range(60)], tmp_path)
    keys_df = docs_df.filter("doc_id % 2 = 0").select(bucket_id(docs_df), "doc_id")
    batches = list(fetch_in_waves(docs_df, F.col("doc_id"), keys_df, keys_per_wave=24))
    assert (
        len(batches) > 1
        and sum(batch_df.rdd.getNumPartitions() for batch_df in batches) == 6
    )
    assert sorted(
        row.doc_id for batch_df in batches for row in batch_df.collect()
    ) == list(range(0, 60, 2))


def test_bucket_too_large_to_broadcast_uses_shuffle_join(spark, tmp_path):
    docs_df = round_trip_parquet(spark, [(n, str(n)) for n in range(60)], tmp_path)
    batch_df = next(
        fetch_in_waves(
            docs_df,
            F.col("doc_id"),
            docs_df.select(bucket_id(docs_df), "doc_id"),
            keys_per_wave=2,
        )
    )
    assert "Broadcast" not in batch_df._jdf.queryExecution().executedPlan().toString()
    assert batch_df.count() > 2


def test_handles_empty_input(spark):
    assert find_exact_duplicates(build_texts_df(spark, [])).collect() == []
    assert drop_exact_duplicates(build_texts_df(spark, [])).collect() == []


def test_rejects_invalid_keep_option(spark):
    with pytest.raises(ValueError):
        find_exact_duplicates(build_texts_df(spark, []), keep="first")
