"""Integration tests for the corpus pipeline stages. All personal data and keys are synthetic."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from formbook.llm.credentials import scan_secrets
from formbook.llm.queries import read_corpus
from formbook.llm.workspace import stored
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    replace_random_words,
    prose,
    with_clashing_columns,
)


def documents(spark, rows: list[tuple]):
    return spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in rows], DOCUMENTS_SCHEMA
    )


def test_each_stage_processes_full_output_of_previous_stage(spark, rng, plain_ids):
    languages = ["north", "south"] * 30
    sources = ["large"] * 45 + ["small"] * 10 + [None] * 5
    rows = [
        (n, prose(rng, 120, languages[n]), languages[n], sources[n]) for n in range(60)
    ]
    valid_ids = {row[0] for row in rows} | {None, 70, 71}
    rows += [
        rows[5],
        (60, None, None, None),
        (61, "", "north", "large"),
        (62, "12 + 34", "north", "large"),
        (63, rows[0][1], "north", "small"),
        (64, replace_random_words(rng, rows[1][1], 1), "south", "small"),
        (65, "αβγ δεζη θικλ " * 40, None, "small"),
        (None, prose(rng, 50), "north", "large"),
        (70, f"{prose(rng, 40)} ann@mail.example", None, "small"),
        (71, prose(rng, 3000), "north", "large"),
    ]
    docs, outputs = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        docs = stored(stage(spark, with_clashing_columns(docs), ""))
        outputs[name] = docs.collect()

    def count_doc_ids(stage_name: str) -> Counter:
        return Counter(row.doc_id for row in outputs[stage_name])

    assert count_doc_ids("language_id") == Counter([*valid_ids, 5, 63, 64])
    assert (
        count_doc_ids("near_duplicates")
        == count_doc_ids("personal_data")
        == Counter(valid_ids)
    )
    (masked,) = set(outputs["personal_data"]) - set(outputs["near_duplicates"])
    assert masked.text.endswith(" [EMAIL]")
    assert (masked.doc_id, masked.lang, masked.n_chars) == (
        70,
        "north",
        len(masked.text),
    )

    assert set(outputs["source_mix"]) < set(outputs["personal_data"])
    assert {count_doc_ids("source_mix")[n] for n in range(45, 60)} == {3}
    expected, actual = Counter(), Counter()
    for row in outputs["source_mix"]:
        expected.update(
            (row.doc_id, i, token) for i, token in enumerate(plain_ids(row.text))
        )
    for row in outputs["packing"]:
        tokens = np.frombuffer(row.token_ids, "<u4").tolist()
        actual.update(
            (row.doc_id, i, token) for i, token in enumerate(tokens, row.start)
        )
    assert actual == expected


def test_language_filter_keeps_all_documents_in_unlabeled_corpus(spark):
    docs = documents(spark, [(1, "some words", None, None), (2, None, None, None)])
    assert (
        corpus_pipeline.keep_identified_languages(spark, docs, "").collect()
        == docs.collect()
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_language_filter_keeps_mix_of_known_languages(spark, rng):
    rows = [
        (n, prose(rng, 200, language), language, None)
        for n, language in enumerate(SYLLABLES)
    ]
    mixed_text = " ".join(prose(rng, 60, language) for language in SYLLABLES)
    rows += [
        (3, mixed_text, None, None),
        (4, mixed_text + " αβγ δεζη" * 300, None, None),
    ]
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, documents(spark, rows), ""
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1, 2, 3]


def test_downstream_stages_handle_unfiltered_edge_cases(spark, plain_ids):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[0], rows[5], (None, "without an ID", None, None)]
    docs = with_clashing_columns(documents(spark, rows))
    input_counts = Counter(row[:2] for row in rows)
    stages = dict(corpus_pipeline.STAGES)

    def run_stage(stage_name: str) -> Counter:
        return Counter(row[:2] for row in stages[stage_name](spark, docs, "").collect())

    assert run_stage("near_duplicates") == Counter(set(input_counts) - {(4, "ONE")})
    assert run_stage("personal_data") == input_counts
    assert run_stage("source_mix") == Counter(
        row for row in input_counts.elements() if (row[1] or "").strip()
    )
    packed_lengths = (
        stages["packing"](spark, docs, "").groupBy("position", "doc_id").sum("length")
    )
    assert [row[1:] for row in sorted(packed_lengths.collect())] == [
        (doc_id, len(plain_ids(text))) for doc_id, text, *_ in rows
    ]


def test_sequences_have_stable_source_mix_and_no_live_secrets(
    spark, medium_dir, scattered
):
    def count_docs_with_live_secrets(docs) -> int:
        return (
            scan_secrets(docs).filter("array_contains(secrets.verdict, 'live')").count()
        )

    docs = read_corpus(spark, medium_dir)
    masked_df = stored(corpus_pipeline.mask_personal_data(spark, docs, ""))
    mixed_df = stored(corpus_pipeline.mix_sources(spark, masked_df, ""))
    assert (
        count_docs_with_live_secrets(docs) > 0 == count_docs_with_live_secrets(mixed_df)
    )

    file_dfs = map(spark.read.parquet, sorted(mixed_df.inputFiles()))
    ordered_docs = [row for file_df in file_dfs for row in file_df.collect()]
    chunks = (
        corpus_pipeline.pack_sequences(spark, mixed_df, "")
        .orderBy("sequence_id")
        .collect()
    )
    assert all(ordered_docs[chunk.position].doc_id == chunk.doc_id for chunk in chunks)

    def compute_source_shares(num_chunks: int) -> list[float]:
        token_counts = Counter({row.source: 0 for row in ordered_docs})
        for chunk in chunks[:num_chunks]:
            token_counts[ordered_docs[chunk.position].source] += chunk.length
        return [count / token_counts.total() for count in token_counts.values()]

    for num_chunks in range(len(chunks) // 5, len(chunks), 20):
        assert compute_source_shares(num_chunks) == pytest.approx(
            compute_source_shares(len(chunks)), abs=0.04
        )
