"""Language identification for documents that may mix several languages.

A model holds each language's character n-gram probabilities, which give every word a likelihood per
language. Expectation-maximisation then estimates each language's share of a document's words.
Languages are added as long as the penalised likelihood improves, so a few isolated words don't
count as a language (following Lui, Lau and Baldwin, 2014). An extra component with a uniform n-gram
distribution absorbs words that fit no trained language, such as words in another script or random
letters.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    lengths_to_offsets,
    slice_by_bytes,
)
from formbook.llm.mixtures import LanguageMixtures

UNDETERMINED = "und"

_LONGEST_NGRAM = 4
_FEWEST_BUCKET_BITS, _MOST_BUCKET_BITS = 8, 18
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SLICE_BYTES = 2**21

# Smoothing weight of the background n-gram distribution, which is pooled over all languages.
_BACKGROUND_WEIGHT = 0.01
# Overlapping n-grams count the same evidence roughly this many times.
_NGRAM_OVERLAP = 5
# Names and loanwords occur in any language, so a word's relative likelihood has this lower bound.
_MIN_LIKELIHOOD = 1e-4

_MIXTURE_TYPE = "map<string, double>"


@dataclass(frozen=True)
class LanguageModel:
    """The ``languages``, most frequent first, and a row of n-gram log probabilities for each.

    An extra final row represents text in an unknown language.
    """

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame, model_cells: int = 2**24) -> LanguageModel:
    """Train a model from the n-gram counts of each full ``text``, grouped by ``lang``.

    Rows with no label or no letters are skipped, and duplicate rows are each counted. Other columns
    are ignored, and empty input gives a model with no languages. Any number of labels is supported:
    n-grams are hashed into buckets, with fewer buckets when there are very many labels, so a model
    holds at most about ``model_cells`` values.
    """
    labelled = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    labelled = labelled.filter("lang IS NOT NULL")
    cells_per_label = model_cells // max(1, labelled.select("lang").distinct().count())
    bits = min(
        max(cells_per_label.bit_length() - 1, _FEWEST_BUCKET_BITS), _MOST_BUCKET_BITS
    )
    count_ngrams = partial(_count_ngrams, buckets=2**bits)
    counts = map_batches(labelled, count_ngrams, "lang string, bucket long, count long")
    counts = (
        counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toArrow()
    )

    totals = counts.group_by("lang").aggregate([("count", "sum")])
    languages = totals.sort_by([("count_sum", "descending"), ("lang", "ascending")])[
        "lang"
    ]
    probs = np.zeros((len(languages), 2**bits), np.float32)
    rows = pc.index_in(counts["lang"], value_set=languages.combine_chunks()).to_numpy()
    probs[rows, counts["bucket"].to_numpy()] = counts["count"].to_numpy()
    probs /= probs.sum(axis=1, dtype=float, keepdims=True)
    uniform = np.full(2**bits, 2**-bits, np.float32)
    background = (probs.sum(axis=0) + uniform) / (len(languages) + 1)
    smoothed = (1 - _BACKGROUND_WEIGHT) * probs + _BACKGROUND_WEIGHT * background
    return LanguageModel(languages.to_pylist(), np.log(np.vstack([smoothed, uniform])))


def with_language(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add or replace three language columns, predicted only from each row's full ``text``.

    ``lang_shares`` maps each selected language to its share of the words. Any number may be
    selected, each at a cost of ``penalty`` times the log of the word count. ``lang_pred`` is the
    trained language with the largest share, with ties going to the more frequent language.
    ``score`` is that share times the probability that it isn't actually an unselected language.

    Words that fit no trained language are reported under ``und``. A text with only such words gets
    the closest trained language and a score of 0.

    A text that is null or has no letters gets ``und``, a score of 0 and no shares, as does every
    text if the model has no languages. Memory use is linear in the text length, plus two values per
    language and distinct word. Duplicate rows get the same result, other columns are preserved, and
    empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_texts(
        "text",
        lambda texts: _predict_languages(texts, broadcast_model.value, penalty),
        f"struct<lang_pred string, score double, lang_shares {_MIXTURE_TYPE}>",
        _SLICE_BYTES * 4 // max(4, len(model.languages)),
    )
    df = docs.drop("lang_pred", "score", "lang_shares")
    return df.withColumn("lang_pred", prediction).select(df["*"], "lang_pred.*")


def known_language_share() -> Column:
    """Return the share of words in any trained language. Requires :func:`with_language` output."""
    known_shares = F.map_filter(
        "lang_shares", lambda language, _: language != UNDETERMINED
    )
    return F.aggregate(
        F.map_values(known_shares), F.lit(0.0), lambda total, share: total + share
    )


@cache
def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


class _WordIndex:
    """Dictionary-encoded words of a batch of texts, ignoring words that contain no letter."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(encoded.dictionary), " ", ""
        )
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(padded)], padded), "")[
            0
        ].as_py()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self._is_letter = _build_letter_mask()[code_points]
        self._codes = code_points * self._is_letter
        self.lengths = pc.utf8_length(padded).to_numpy()

        word_ids = encoded.indices.to_numpy()
        has_letter = self.per_kind(self._is_letter.astype(np.int32))[word_ids] > 0
        self.kinds = word_ids[has_letter].astype(np.intp)
        self.counts = np.diff(lengths_to_offsets(has_letter)[tokens.offsets.to_numpy()])

    def per_kind(self, values: np.ndarray) -> np.ndarray:
        """Sum per-character values for each distinct word."""
        return np.add.reduceat(values, lengths_to_offsets(self.lengths)[:-1])

    def ngrams(self, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the hash bucket at each character and a validity mask.

        Any non-letter is a boundary, which may appear only at the start or end of an n-gram.
        """
        hashes = np.zeros_like(self._codes)
        is_valid = self._is_letter
        for offset in range(_LONGEST_NGRAM):
            hashes = (
                hashes + np.roll(self._codes, -offset) + np.uint32(1)
            ) * _HASH_FACTOR
            if offset == 1:
                is_valid = self._is_letter | np.roll(self._is_letter, -1)
            elif offset > 1:
                is_valid = is_valid & np.roll(self._is_letter, 1 - offset)
            yield (hashes >> np.uint32(33 - buckets.bit_length())).astype(
                np.intp
            ), is_valid

    def likelihoods(self, model: LanguageModel) -> np.ndarray:
        """Return likelihoods by language and distinct word, relative to each word's maximum."""
        ngrams = list(self.ngrams(model.log_probabilities.shape[1]))
        per_character = (
            sum(
                log_probs.take(bucket_ids) * is_valid for bucket_ids, is_valid in ngrams
            )
            for log_probs in model.log_probabilities
        )
        log_likelihoods = (
            np.array(list(map(self.per_kind, per_character))) / _NGRAM_OVERLAP
        )
        return np.maximum(
            np.exp(log_likelihoods - log_likelihoods.max(axis=0)), _MIN_LIKELIHOOD
        )


def _count_ngrams(batches: Batches, buckets: int) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            totals = np.zeros(buckets)
            for chunk in slice_by_bytes(texts, _SLICE_BYTES):
                words = _WordIndex(texts[chunk])
                freqs = np.bincount(words.kinds, minlength=len(words.lengths)).repeat(
                    words.lengths
                )
                for bucket_ids, is_valid in words.ngrams(buckets):
                    totals += np.bincount(bucket_ids, freqs * is_valid, buckets)
            nonzero = np.flatnonzero(totals)
            columns = [
                pa.repeat(language, len(nonzero)),
                nonzero,
                totals[nonzero].astype(np.int64),
            ]
            yield pa.record_batch(columns, ["lang", "bucket", "count"])


def _get_top_languages(mixtures: LanguageMixtures) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's top trained language and its score."""
    unmixed = mixtures.unmixed_log_likelihoods.T
    shares = mixtures.shares.T
    top_langs = np.where(shares[:-1].any(axis=0), shares[:-1], unmixed[:-1]).argmax(
        axis=0
    )
    top_index = top_langs, np.arange(len(top_langs))
    odds_against = (
        np.exp(np.minimum(unmixed - unmixed[top_index], 0)) * (shares == 0)
    ).sum(axis=0)
    return top_langs, shares[top_index] / (1 + odds_against)


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.Array:
    words = _WordIndex(texts)
    n_languages = len(model.languages)
    shares = np.zeros((len(texts), n_languages + 1))
    top_langs = np.full(len(texts), n_languages)
    scores = np.zeros(len(texts))
    if n_languages and len(words.kinds):
        has_words = words.counts > 0
        mixtures = LanguageMixtures(
            words.likelihoods(model), words.kinds, words.counts[has_words], penalty
        )
        shares[has_words] = mixtures.shares
        top_langs[has_words], scores[has_words] = _get_top_languages(mixtures)

    names = pa.array([*model.languages, UNDETERMINED])
    rows, lang_ids = np.nonzero(shares)
    offsets = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
    mixture = pa.MapArray.from_arrays(
        offsets, names.take(lang_ids), pa.array(shares[rows, lang_ids])
    )
    columns = [names.take(top_langs), pa.array(scores), mixture]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "lang_shares"])
