"""Test language identification on synthetic languages and held-out documents."""

import random
import string
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from formbook.llm.language import train_language_model, with_language
from formbook.llm.mixtures import LanguageMixtures
from formbook.llm.queries import document_languages, read_corpus
from tests.llm.corpora import (
    SYLLABLES,
    to_multiset,
    prose,
    build_texts_df,
    with_clashing_columns,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (language, prose(rng, 80, language))
        for language in SYLLABLES
        for _ in range(20)
    ]
    rows += [
        (None, "unlabelled"),
        ("north", None),
        ("silent", "123"),
        ("silent", None),
        rows[0],
    ]
    return train_language_model(
        with_clashing_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))
    )


def detect_languages(spark, model, texts: list) -> list:
    return (
        with_language(build_texts_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_detects_languages_and_shares_in_multilingual_text(spark, model, rng):
    mixes = [
        {"south": 3},
        {"north": 60_000, "east": 90_000},
        {"north": 140, "south": 60},
        {"east": 150, "south": 90, "north": 60},
    ]
    texts = [
        " ".join(prose(rng, n, language) for language, n in mix.items())
        for mix in mixes
    ]
    for mix, row in zip(mixes, detect_languages(spark, model, texts)):
        expected_shares = {
            language: count / sum(mix.values()) for language, count in mix.items()
        }
        assert row.lang_shares == pytest.approx(expected_shares, abs=0.02)
        assert row.lang_pred == max(mix, key=mix.get)
        assert row.score == pytest.approx(max(expected_shares.values()), abs=0.02)


def test_ignores_single_word_from_another_language(spark, model, rng):
    text = f"{prose(rng, 300, 'south')} {prose(rng, 1, 'east')}"
    rows = detect_languages(
        spark, model, [text, text, text.upper().replace(" ", "!! ")]
    )
    assert [(row.lang_shares, row.node) for row in rows] == [
        ({"south": 1.0}, "clash")
    ] * 3


def test_texts_without_letters_are_undetermined(spark, model):
    assert sorted(model.languages) == sorted(SYLLABLES)
    rows = detect_languages(spark, model, [None, "", " \n", "12 + 3 = 15 €", "😀"])
    assert [(row.lang_pred, row.score, row.lang_shares) for row in rows] == [
        ("und", 0, {})
    ] * 5


def test_unknown_script_predicts_first_language_with_zero_score(spark, model):
    (row,) = detect_languages(spark, model, ["日本語"])
    assert (row.lang_pred, row.score, row.lang_shares) == (
        model.languages[0],
        0,
        {"und": 1.0},
    )


def test_unknown_language_words_lower_the_score(spark, medium_dir, rng):
    docs_df = read_corpus(spark, medium_dir)
    model = train_language_model(docs_df)
    alphabets = (string.ascii_lowercase, "абвгдежзиклмнопрст", "αβγδεζηθικλμ")
    noise_texts = [
        " ".join("".join(rng.choices(alphabet, k=8)) for _ in range(400))
        for alphabet in alphabets
    ]
    for row in detect_languages(spark, model, noise_texts):
        assert row.lang_pred in model.languages
        assert row.score < 0.1 and row.lang_shares["und"] > 0.85


def test_reports_unknown_language_share_as_undetermined(spark, model, rng):
    (row,) = detect_languages(
        spark, model, [prose(rng, 60, "south") + " αβγ δεζη" * 70]
    )
    assert row.lang_shares == pytest.approx({"south": 0.3, "und": 0.7}, abs=0.02)
    assert (row.lang_pred, row.score) == ("south", pytest.approx(0.3, abs=0.02))


def test_handles_empty_input(spark, model):
    empty_model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert [
        row.lang_pred for row in detect_languages(spark, empty_model, ["some words"])
    ] == ["und"]
    assert detect_languages(spark, model, []) == []


def test_supports_hundreds_of_labels_and_many_languages_per_text(spark, rng):
    def generate_text(language: int, num_words: int) -> str:
        letters = [chr(0x4E00 + 3 * language + n) for n in range(3)]
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(num_words))

    rows = [(f"l{n}", generate_text(n, 60)) for n in range(300)]
    large_model = train_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), model_cells=2**22
    )
    assert (
        len(large_model.languages) == 300
        and large_model.log_probabilities.size <= 2**22
    )
    mixes = [rng.sample(range(300), size) for size in (1, 4, 5, 9)]
    texts = [" ".join(generate_text(language, 40) for language in mix) for mix in mixes]
    for mix, row in zip(mixes, detect_languages(spark, large_model, texts)):
        assert row.lang_shares == pytest.approx(
            {f"l{n}": 1 / len(mix) for n in mix}, abs=0.01
        )


def brute_force_language_mixture(likelihoods: np.ndarray, penalty: float) -> np.ndarray:
    """Fit every language subset by per-word expectation-maximisation and return the best shares."""
    num_languages, num_words = likelihoods.shape
    fits = []
    for subset in (
        combo
        for size in range(num_languages)
        for combo in combinations(range(num_languages), size + 1)
    ):
        shares = np.isin(np.arange(num_languages), subset) / len(subset)
        for _ in range(60):
            joint_probs = shares[:, None] * likelihoods
            shares = (joint_probs / joint_probs.sum(axis=0)).mean(axis=1)
        complexity_penalty = len(subset) * penalty * np.log1p(num_words)
        fits.append((np.log(shares @ likelihoods).sum() - complexity_penalty, shares))
    return max(fits, key=lambda fit: fit[0])[1]


def test_greedy_language_selection_matches_exhaustive_search():
    generator = np.random.default_rng(8)
    vocabulary_weights = np.kron(np.eye(6), np.ones(50)) + 0.01
    word_probs = (
        generator.gamma(0.7, size=vocabulary_weights.shape) * vocabulary_weights + 1e-5
    )
    word_probs /= word_probs.sum(axis=1, keepdims=True)
    # Add a decoy that averages the other languages: the best single fit for a mixture, but not in it.
    likelihoods = np.vstack([word_probs, word_probs.mean(axis=0) * 0.8])
    docs = []
    for size in [1, 2, 3, 4, 5, 6] * 3:
        component_probs = word_probs[generator.choice(6, size, replace=False)]
        parts = [
            generator.choice(300, generator.integers(3, 150), p=probs)
            for probs in component_probs
        ]
        docs.append(np.concatenate(parts))
    actual = LanguageMixtures(
        likelihoods, np.concatenate(docs), np.array(list(map(len, docs))), 2.0
    ).shares
    expected = np.array(
        [brute_force_language_mixture(likelihoods[:, doc], 2.0) for doc in docs]
    )
    assert {4, 5} <= set(np.count_nonzero(expected, axis=1))
    np.testing.assert_array_equal(actual > 0, expected > 0)
    np.testing.assert_allclose(actual, expected, atol=2e-3)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs_df = read_corpus(spark, medium_dir)
    predictions_df = document_languages(spark, medium_dir)
    rows = predictions_df.join(docs_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0

    corrupted_label = (
        F.when(F.col("held_out"), "xx").otherwise(F.col("lang")).alias("lang")
    )
    relabelled_df = docs_df.join(predictions_df, "doc_id").select(
        "doc_id", "text", corrupted_label
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(
        document_languages(spark, str(tmp_path)).drop("score")
    ) == to_multiset(predictions_df.drop("score"))
