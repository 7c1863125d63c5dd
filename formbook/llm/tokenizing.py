"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from formbook.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    slice_by_bytes,
    to_utf8_buffers,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2

_SLICE_BYTES = 2**22
_MEMORY_BYTES = 2**26
_WORDS_PER_CALL = 512


class Vocabulary:
    """A tokenizer file, read on the driver and broadcast to the executors.

    If ``path`` is omitted, the default vocabulary is loaded from ``TOKENIZER_DIR``. No special
    tokens are added, except that ``end_id`` is appended to every document.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._definition = spark.sparkContext.broadcast(
            file.read_text(encoding="utf-8")
        )
        self._end_id = end_id

    @property
    def id_type(self) -> np.dtype:
        """The narrowest little-endian dtype that holds every token ID."""
        max_id = max(_get_encoder(self._definition.value).largest_id, self._end_id)
        return np.dtype("<u2" if max_id < 2**16 else "<u4")

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the ``doc_id`` values, concatenated token IDs and token counts of each slice."""
        for docs in (
            batch[part]
            for batch in batches
            for part in slice_by_bytes(batch["text"], _SLICE_BYTES)
        ):
            ids, offsets = _get_encoder(self._definition.value).encode(docs["text"])
            terminated_ids = np.insert(
                ids.astype("<u4", copy=False), offsets[1:], self._end_id
            )
            yield docs["doc_id"], terminated_ids, np.diff(offsets) + 1
            # Arrow would keep the slice's memory for the life of the worker, through later stages.
            pa.default_memory_pool().release_unused()


class _Encoder:
    """Encodes each text as a whole."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self.largest_id = max(tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets of each text."""
        return self._ids(texts.fill_null("").to_pylist())

    def _ids(self, inputs: list, **options: bool) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([item], add_special_tokens=False, **options)[0].ids
            for item in inputs
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            [len(x) for x in ids]
        )


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


class _WordEncoder(_Encoder):
    """Encodes each distinct word once, which gives the same IDs several times as fast.

    A byte-level tokenizer never merges whitespace with the preceding visible character, nor
    punctuation with the preceding letter. Texts are split at those boundaries, and previously seen
    words are looked up in a cache.
    """

    _LETTERS = _build_byte_mask(string.ascii_letters.encode())
    # Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
    _IN_WIDE_SPACE = _build_byte_mask(b"\x80\x81\x9a\xa0\xc2")

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        added = {
            n: token.content
            for n, token in tokenizer.get_added_tokens_decoder().items()
        }
        no_split = _build_byte_mask("".join(added.values()).encode())
        self._spaces = _build_byte_mask(b" \t\n\r") & ~no_split
        self._openers = self._spaces | (
            _build_byte_mask(string.punctuation.encode()) & ~no_split
        )
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        for token, token_id in tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(
                token.encode() if token_id in added else token
            )
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    @staticmethod
    def suits(definition: dict) -> bool:
        """Check whether the tokenizer is plain byte-level BPE, for which word splitting is safe."""
        pre_tokenizer = definition.get("pre_tokenizer") or {}
        model = definition["model"]
        model_options = ("continuing_subword_prefix", "end_of_word_suffix", "dropout")
        token_flags = ("lstrip", "rstrip", "single_word")
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or definition.get("normalizer"))
            and model.get("type") == "BPE"
            and not any(model.get(option) for option in model_options)
            and not any(
                token[flag]
                for token in definition["added_tokens"]
                for flag in token_flags
            )
            and all(char in model["vocab"] for char in ByteLevel.alphabet())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_utf8_buffers(texts)
        word_offsets = self._cuts(data, offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        return ids.values.to_numpy(), token_offsets.astype(np.int64)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pos = np.flatnonzero(self._openers.take(data[2:])) + 2
        prev = data[pos - 1]
        prev_visible = (prev > 0x20) & ~(
            (prev >= 0x80) & self._IN_WIDE_SPACE.take(data[pos - 2])
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[pos] = self._LETTERS.take(prev) | (
            self._spaces.take(data[pos]) & prev_visible
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct words, encoding and caching any cache misses."""
        # Frequent words tend to appear early, so evict the newer half of the cache.
        while self._words.nbytes + self._word_ids.nbytes > _MEMORY_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        strings = misses.cast(pa.string()).to_pylist()
        chunks = [
            strings[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        ids, _ = self._ids(chunks, is_pretokenized=True)
        byte_offsets = lengths_to_offsets(pc.binary_length(misses).to_numpy())
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, pa.ListArray.from_arrays(offsets, ids)]
        )
        return self._word_ids.take(cache_indices)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return one encoder per worker process, so that its word cache is reused across tasks."""
    encoder_cls = (
        _WordEncoder if _WordEncoder.suits(json.loads(definition)) else _Encoder
    )
    return encoder_cls(Tokenizer.from_str(definition))
