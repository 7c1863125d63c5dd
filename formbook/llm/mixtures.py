"""Estimate the languages and their mixture weights for each document in a batch.

Each document starts with its most likely language. Forward selection then tries adding each other
language, fits the weights by expectation-maximisation (EM), and accepts the best candidate if its
log likelihood gain exceeds the penalty. Backward elimination then drops languages that no longer
justify their penalty. One selected language may mask several that do not help individually, so
multilingual documents also get a backward search starting from all their candidates. Only the
penalty limits the number of languages.
"""

from collections.abc import Callable

import numpy as np

from formbook.llm.batches import expand_counts, lengths_to_offsets, slice_by_weight

# EM stops once the per-word log likelihood is provably within this distance of its maximum.
TOLERANCE = 1e-4

_NEW_LANGUAGE_SHARE = 1 / 16
_CELLS_PER_BATCH = 2**19


class LanguageMixtures:
    """Fitted mixture weights in ``shares``, with one row per document and one column per language.

    Args:
        likelihoods: Likelihood of each distinct word, with one row per language.
        kinds: Word IDs (column indices into ``likelihoods``), concatenated in document order.
        counts: Number of words in each document; must be at least one.
        penalty: Coefficient of the per-language penalty, ``penalty * log(1 + word count)``.
    """

    def __init__(
        self,
        likelihoods: np.ndarray,
        kinds: np.ndarray,
        counts: np.ndarray,
        penalty: float,
    ):
        # An entry is a distinct (document, word) pair with its term frequency.
        vocab_size = likelihoods.shape[1]
        entries, freqs = np.unique(
            expand_counts(counts)[0] * vocab_size + kinds, return_counts=True
        )
        self._kinds = entries % vocab_size
        self._uses = freqs.astype(float)
        self._sizes = np.bincount(entries // vocab_size)
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._likelihoods = likelihoods
        self._logs = np.log(likelihoods)
        self._words = counts
        self._costs = penalty * np.log1p(counts)

        totals = (
            np.add.reduceat(row[self._kinds] * self._uses, self._starts)
            for row in self._logs
        )
        self.unmixed_log_likelihoods = np.column_stack(list(totals))
        self.shares = np.zeros_like(self.unmixed_log_likelihoods)
        self.shares[
            np.arange(len(counts)), self.unmixed_log_likelihoods.argmax(axis=1)
        ] = 1
        self._merits = self.unmixed_log_likelihoods.max(axis=1) - self._costs

        docs = np.arange(len(counts))
        self._climb(docs, self._additions)
        self._climb(docs, self._removals)
        self._search_from_above(docs[np.count_nonzero(self.shares, axis=1) > 1])

    def _climb(
        self, docs: np.ndarray, generate_candidates: Callable[[np.ndarray], tuple]
    ) -> None:
        while len(docs):
            docs = self._adopt_best(*generate_candidates(docs))

    def _search_from_above(self, multilingual_docs: np.ndarray) -> None:
        if not len(multilingual_docs):
            return
        candidate_docs, candidates = self._additions(multilingual_docs)
        docs, starts, counts = np.unique(
            candidate_docs, return_index=True, return_counts=True
        )
        shares = self.shares[docs]
        scores = self._merits[docs]
        self._merits[docs] = -np.inf
        self._adopt_best(docs, np.add.reduceat(candidates, starts) / counts[:, None])
        self._climb(docs, self._removals)
        revert = self._merits[docs] <= scores
        self.shares[docs[revert]], self._merits[docs[revert]] = (
            shares[revert],
            scores[revert],
        )

    def _entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated word IDs and term frequencies of the given documents."""
        doc_idx, offsets = expand_counts(self._sizes[docs])
        entry_idx = self._starts[docs][doc_idx] + offsets
        return self._kinds[entry_idx], self._uses[entry_idx]

    def _members(
        self, docs: np.ndarray, shares: np.ndarray, kinds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the languages, weights and likelihoods, with one row per mixture component."""
        max_components = np.count_nonzero(shares, axis=1).max()
        languages = np.argsort(-shares, axis=1, kind="stable")[:, :max_components].T
        flat_idx = (languages * self._likelihoods.shape[1]).repeat(
            self._sizes[docs], axis=1
        ) + kinds
        return (
            languages,
            np.take_along_axis(shares.T, languages, 0),
            self._likelihoods.take(flat_idx),
        )

    def _additions(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a document index and initial weights for each candidate language to add.

        A language is pruned if its gain is at most half the penalty even when it is assigned, at
        no cost, every word it explains better than the current mixture.
        """
        sizes, (kinds, freqs) = self._sizes[docs], self._entries(docs)
        _, shares, likelihoods = self._members(docs, self.shares[docs], kinds)
        baseline = np.log((shares.repeat(sizes, axis=1) * likelihoods).sum(axis=0))
        starts = lengths_to_offsets(sizes)[:-1]
        gains = [
            np.add.reduceat((row[kinds] - baseline).clip(0) * freqs, starts)
            for row in self._logs
        ]
        is_candidate = (2 * np.array(gains) > self._costs[docs]).T & (
            self.shares[docs] == 0
        )
        rows, added_languages = np.nonzero(is_candidate)
        candidates = self.shares[docs[rows]] * (1 - _NEW_LANGUAGE_SHARE)
        candidates[np.arange(len(rows)), added_languages] = _NEW_LANGUAGE_SHARE
        return docs[rows], candidates

    def _removals(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a document index and initial weights for each candidate language to remove.

        Two-language mixtures are skipped because they already outscore every single language.
        """
        docs = docs[np.count_nonzero(self.shares[docs], axis=1) > 2]
        rows, removed_languages = np.nonzero(self.shares[docs])
        candidates = self.shares[docs[rows]]
        candidates[np.arange(len(rows)), removed_languages] = 0
        return docs[rows], candidates / candidates.sum(axis=1, keepdims=True)

    def _adopt_best(self, docs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Fit the candidates, apply each document's best improvement, and return updated docs."""
        if not len(docs):
            return docs
        num_languages = np.count_nonzero(candidates, axis=1)
        scores = np.empty(len(docs))
        penalties = self._costs[docs] * num_languages
        for batch in slice_by_weight(
            self._sizes[docs] * num_languages, _CELLS_PER_BATCH
        ):
            thresholds = self._merits[docs[batch]] + penalties[batch]
            scores[batch] = (
                self._fit(docs[batch], candidates[batch], thresholds) - penalties[batch]
            )
        order = np.lexsort((-scores, docs))
        best = order[np.unique(docs[order], return_index=True)[1]]
        best = best[scores[best] > self._merits[docs[best]]]
        self.shares[docs[best]], self._merits[docs[best]] = (
            candidates[best],
            scores[best],
        )
        return docs[best]

    def _fit(
        self, docs: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Fit the candidates' weights in place with EM and return their log likelihoods.

        Each iteration multiplies each weight by a factor, and the largest factor bounds the
        remaining gain (Lindsay, 1983). A candidate stops when that bound is within the tolerance
        or too small for its log likelihood to exceed its value in ``thresholds``.
        """
        kinds, freqs = self._entries(docs)
        languages, shares, likelihoods = self._members(docs, candidates, kinds)
        active = np.arange(len(docs))
        log_likelihoods = np.empty(len(docs))
        while len(active):
            sizes = self._sizes[docs[active]]
            num_words = self._words[docs[active]]
            starts = lengths_to_offsets(sizes)[:-1]
            word_probs = (shares.repeat(sizes, axis=1) * likelihoods).sum(axis=0)
            log_likelihoods[active] = np.add.reduceat(
                np.log(word_probs) * freqs, starts
            )
            candidates[active, languages[:, active]] = shares
            factors = (
                np.add.reduceat(likelihoods * (freqs / word_probs), starts, axis=1)
                / num_words
            )
            max_gain = np.log((factors * (shares > 0)).max(axis=0))
            is_viable = (
                log_likelihoods[active] + max_gain * num_words > thresholds[active]
            )
            still_active = is_viable & (max_gain > TOLERANCE)
            active = active[still_active]
            shares = (shares * factors)[:, still_active]
            if not still_active.all():
                active_entries = np.flatnonzero(still_active.repeat(sizes))
                freqs = freqs[active_entries]
                likelihoods = likelihoods.take(active_entries, axis=1)
        return log_likelihoods
