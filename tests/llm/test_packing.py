"""Test splitting documents into token chunks and bin packing the chunks into sequences."""

from collections import Counter, defaultdict

import numpy as np

from formbook.llm.packing import pack, assemble_sequences, tokenize_into_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    build_texts_df,
    with_clashing_columns,
)


def decode_token_ids(token_bytes: bytes) -> tuple:
    return tuple(np.frombuffer(token_bytes, "<u4").tolist())


def validate_sequences(rows: list, capacity: int) -> dict[int, list]:
    bins = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sum(previous.length for previous in bins[row.sequence_id])
        assert row.offset + row.length <= capacity
        bins[row.sequence_id].append(row)
    return bins


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        if candidates := [space for space in free_space if space >= length]:
            free_space[free_space.index(min(candidates))] -= length
        else:
            free_space.append(capacity - length)
    return len(free_space)


def build_lengths_df(spark, lengths: list):
    return with_clashing_columns(
        spark.createDataFrame([(n,) for n in lengths], "length int")
    )


def test_packing_preserves_all_tokens(spark, vocabulary, plain_ids, rng):
    texts = [*EDGE_CASE_TEXTS, *(" a" * count for count in (62, 63, 64, 127, 128))]
    rows = list(
        enumerate([*texts, *(prose(rng, rng.randrange(60)) for _ in range(80))])
    )
    rows += [rows[-1], rows[-1], (None, "no ID")]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = plain_ids(text)
        boundaries = [0, *range(len(token_ids), 0, -64)[::-1]]
        chunks = enumerate(zip(boundaries, boundaries[1:]))
        expected.update(
            (doc_id, n, start, end - start, tuple(token_ids[start:end]))
            for n, (start, end) in chunks
        )

    packed_df = pack(
        tokenize_into_pieces(build_texts_df(spark, rows), vocabulary, 64), 64
    )
    packed_rows = packed_df.collect()
    assert (
        Counter((*row[:4], decode_token_ids(row.token_ids)) for row in packed_rows)
        == expected
    )
    bins = validate_sequences(packed_rows, 64)
    expected_sequences = {
        sequence_id: b"".join(row.token_ids for row in bin_rows)
        for sequence_id, bin_rows in bins.items()
    }
    assert {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_hierarchical_packing_is_close_to_best_fit_decreasing(spark, rng):
    lengths = [min(1024, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(4000)]
    packed_rows = pack(
        build_lengths_df(spark, lengths), group_size=500, fan_in=3
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert len(validate_sequences(packed_rows, 1024)) <= 1.005 * count_best_fit_bins(
        lengths, 1024
    )
    assert {(row.item, row.bin, row.content) for row in packed_rows} == {("clash",) * 3}


def test_merges_underfull_bins_across_tree_levels(spark):
    packed_rows = pack(
        build_lengths_df(spark, [1] * 300), group_size=20, fan_in=4
    ).collect()
    assert len(validate_sequences(packed_rows, 1024)) == 1


def test_no_two_output_bins_can_be_merged(spark, rng):
    lengths = [rng.randint(400, 700) for _ in range(3000)]
    packed_rows = pack(
        build_lengths_df(spark, lengths), group_size=40, fan_in=4
    ).collect()
    bins = validate_sequences(packed_rows, 1024).values()
    smallest, second_smallest = sorted(
        sum(row.length for row in bin_rows) for bin_rows in bins
    )[:2]
    assert len(packed_rows) == len(lengths) and smallest + second_smallest > 1024


def test_sequences_follow_order_columns(spark, rng):
    rows = [(n, rng.randint(1, 1024)) for n in range(3000)]
    input_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "turn long, length int"
    )
    packed_rows = pack(input_df, group_size=100, order=["turn"]).collect()
    validate_sequences(packed_rows, 1024)
    # Each group leaves at most one bin small enough to merge with a bin from another group.
    assignments = {(row.turn // 100, row.sequence_id) for row in packed_rows}
    cross_group_merges = [
        group for group, sequence_id in assignments if group != sequence_id // 100
    ]
    assert len(packed_rows) == len(rows) and len(cross_group_merges) <= 30


def test_invalid_lengths_get_null_offsets(spark):
    packed_rows = pack(
        build_lengths_df(spark, [None, -1, 11, 10, 0]), capacity=10
    ).collect()
    offsets = {row.length: row.offset for row in packed_rows}
    assert offsets == {None: None, -1: None, 11: None, 10: 0, 0: 10}


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert (
        assemble_sequences(
            pack(tokenize_into_pieces(build_texts_df(spark, []), vocabulary))
        ).collect()
        == []
    )
