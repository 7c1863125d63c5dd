"""Tests that per-word lookup produces the same token IDs as tokenizing the full text."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from formbook.llm import tokenizing
from formbook.llm.tokenizing import Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, prose

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎   　.,'!<|>é€日😀7",
    *(" ", " ", "  ", "the", "word", "'s", "'ll", "s", "<|endoftext|>"),
]


def tokenize_texts(vocabulary: Vocabulary, texts: list) -> list[list[int]]:
    batch = pa.record_batch(
        {"doc_id": range(len(texts) + 1), "text": ["cut off", *texts]}
    )[1:]
    chunks = (
        np.split(ids, np.cumsum(counts))[:-1]
        for _, ids, counts in vocabulary.encode([batch])
    )
    return [ids.tolist() for chunk in chunks for ids in chunk]


@pytest.mark.parametrize("memory_bytes", [2**26, 2000])
def test_token_ids_match_reference_for_edge_case_texts(
    vocabulary, plain_ids, rng, monkeypatch, memory_bytes
):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", memory_bytes)
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 50_000)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(4000)
    ]
    for texts in (
        [*random_texts, *EDGE_CASE_TEXTS, prose(rng, 20_000)],
        [None],
        ["a"],
        [],
    ):
        assert tokenize_texts(vocabulary, texts) == [plain_ids(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark, tokenizer_dir):
    path = str(tokenizer_dir / "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path)
        .encode("It's  Two Words.", add_special_tokens=False)
        .ids
    )
    vocabulary = Vocabulary(spark, path, end_id=70_000)
    assert tokenize_texts(vocabulary, ["It's  Two Words.", None]) == [
        [*expected, 70_000],
        [70_000],
    ]
    assert vocabulary.id_type.itemsize == 4
