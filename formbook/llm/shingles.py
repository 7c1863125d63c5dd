"""Vectorized extraction of word shingles as 64-bit hashes.

Texts are ASCII-lowercased and split into words on ASCII whitespace. A shingle is ``width``
consecutive words. A shorter text yields one shingle, and a text without words yields none.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formbook.llm.batches import expand_counts, lengths_to_offsets, to_utf8_buffers

SHINGLE_WORDS = 5

# SplitMix64 constants: the increment, and the finalizer's shifts and multipliers.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_FINAL_SHIFT = 31


class Shingles(NamedTuple):
    """The distinct shingles of each text in a batch, as parallel arrays ordered by row."""

    hashes: np.ndarray
    rows: np.ndarray
    occurrences: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all 64 bits."""
    values = values.astype(np.uint64)
    for shift, multiplier in _MIX_ROUNDS:
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(_FINAL_SHIFT))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text."""
    # Padding terminates each text's last word and allows reading it in 8-byte chunks.
    lowered = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = to_utf8_buffers(pc.binary_join_element_wise(lowered, " " * 8, ""))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return np.empty(0, np.uint64), word_counts

    lengths = ends - starts
    word_indices, chunk_indices = expand_counts((lengths + 7) >> 3)
    chunk_offsets = chunk_indices << 3
    chunk_lengths = np.minimum(lengths[word_indices] - chunk_offsets, 8)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunks = uint64_view[starts[word_indices] + chunk_offsets] << (
        64 - 8 * chunk_lengths
    ).astype(np.uint64)
    chunk_hashes = mix64(
        mix64(chunks) + (chunk_offsets + chunk_lengths).astype(np.uint64)
    )
    return (
        np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_indices == 0)),
        word_counts,
    )


def extract_shingles(texts: pa.Array, width: int = SHINGLE_WORDS) -> Shingles:
    """Return each text's distinct shingles and their counts. Null text has no shingles."""
    word_hashes, word_counts = _words(texts)
    # Zero-pad each text so a short text's only shingle doesn't include words from the next text.
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), width), 0)
    window_hashes = padded.copy()
    for step in range(1, width):
        window_hashes[:-step] = window_hashes[:-step] * HASH_MULTIPLIER + padded[step:]

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    row_indices, positions = expand_counts(shingle_counts)
    hashes = mix64(
        window_hashes[lengths_to_offsets(word_counts + width)[row_indices] + positions]
    )
    offsets = lengths_to_offsets(shingle_counts).tolist()
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    run_starts = np.flatnonzero((positions == 0) | (hashes != np.roll(hashes, 1)))
    return Shingles(
        hashes[run_starts],
        row_indices[run_starts],
        np.diff(run_starts, append=len(hashes)),
    )
