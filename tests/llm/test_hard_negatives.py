"""Test hard negative mining with segment-summary pruning against brute-force scoring."""

from collections import Counter
from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from formbook.llm.hard_negatives import mine_hard_negatives
from formbook.llm.summaries import (
    compute_product_bounds,
    filter_candidate_pairs,
    segment_counts,
    summarise_vectors,
)
from tests.llm.corpora import to_multiset, with_clashing_columns

INVALID_VECTORS = [None, [1.0, None], [1.0, nan], [inf, 1.0], [1e9, 1.0], [1e308, 1.0]]


def table(spark, rows: list[tuple]):
    schema = "vec_id long, label string, embedding array<double>"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def takes_part(row: tuple) -> bool:
    return None not in row and all(
        x is not None and isfinite(x) and x < 1e8 for x in row[2]
    )


def brute_force_triplets(
    rows, every: int, positives=5, negatives=3, percent=(50, 95)
) -> Counter:
    quantized_rows = [
        (vec_id, label, [floor(256 * x) for x in vector])
        for vec_id, label, vector in filter(takes_part, rows)
    ]
    triplets = Counter()
    for anchor_id, anchor_label, anchor_vector in (
        row for row in quantized_rows if row[0] % every == 0
    ):
        scored = [
            (
                sum(map(int.__mul__, anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, vector in quantized_rows
            if len(vector) == len(anchor_vector)
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        ranked_positives = [
            (score, vec_id)
            for score, vec_id, same_label in scored
            if same_label and vec_id != anchor_id
        ]
        for positive_rank, (positive_score, positive_id) in enumerate(
            ranked_positives[:positives], start=1
        ):
            lower, upper = (pct * positive_score for pct in percent)
            hard_negatives = [
                row[:2]
                for row in scored
                if not row[2] and lower <= 100 * row[0] <= upper
            ]
            for negative_rank, (negative_score, negative_id) in enumerate(
                hard_negatives[:negatives], start=1
            ):
                triplets[
                    anchor_id,
                    positive_id,
                    negative_rank,
                    negative_id,
                    positive_score,
                    negative_score,
                    positive_rank,
                ] += 1
    return triplets


def build_edge_case_rows() -> list[tuple]:
    generator = np.random.default_rng(5)
    vectors = generator.normal(scale=0.3, size=(400, 37)).tolist()
    # Low-cardinality values produce ties, zero scores and scores exactly on the range boundaries.
    vectors += (generator.integers(-2, 5, size=(250, 2)) / 256).tolist()
    vectors += [vectors[0]] * 150 + [[]] * 25 + INVALID_VECTORS * 5
    vectors += (
        generator.integers(1, 10, size=(40, 3)) * 3e5 + generator.random((40, 3))
    ).tolist()
    ids = (generator.permutation(len(vectors)) - 100).tolist()
    labels = generator.choice(["a", "a", "b", "c", "", None], len(vectors)).tolist()
    rows = list(zip(ids, labels, vectors))
    opposite_sign_rows = [
        (7000, "d", [1.0]),
        (7001, "d", [-1.0]),
        (7002, "e", [-0.75]),
        (7010, "f", [1.0]),
    ]
    return [
        *rows,
        *rows[:40],
        (None, "a", vectors[1]),
        (ids[2], "b", vectors[3]),
        *opposite_sign_rows,
    ]


def test_triplets_match_brute_force(spark):
    rows = build_edge_case_rows()
    expected = brute_force_triplets(rows, every=10)
    assert expected.total() > 800
    assert (
        to_multiset(mine_hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0))
        == expected
    )


def test_triplets_match_brute_force_with_small_tiles_and_custom_score_range(
    spark, scattered
):
    rows = build_edge_case_rows()
    options = {"positives": 2, "negatives": 7, "percent": (0, 120)}
    result_df = mine_hard_negatives(
        table(spark, rows),
        F.col("vec_id") % 3 == 0,
        segments=(1, 5, 99),
        tile_size=24,
        **options
    )
    assert to_multiset(result_df) == brute_force_triplets(rows, every=3, **options)


@pytest.mark.parametrize("length", [1, 7, 64, 1000])
@pytest.mark.parametrize("largest", [2, 2**25])
def test_dot_product_bounds_hold_and_tighten_with_more_segments(length, largest):
    generator = np.random.default_rng(length)
    vectors = generator.integers(-largest, largest, size=(60, length))
    vectors[:10], vectors[10:20] = vectors[:10, :1], -vectors[20:30]
    i, j = np.divmod(np.arange(60 * 60), 60)
    exact_scores = (vectors @ vectors.T).ravel()
    widths = []
    for segments in (1, 4, 16, length):
        lower, upper = compute_product_bounds(
            *[summarise_vectors(vectors, segments)] * 2, i, j
        )
        assert (lower <= exact_scores).all() and (exact_scores <= upper).all()
        widths.append((upper - lower).sum())
    assert widths == sorted(widths, reverse=True)


def test_prunes_most_pairs_of_smooth_vectors():
    vectors = np.random.default_rng(1).normal(size=(200, 64)).cumsum(axis=1).round()
    exact_scores = vectors @ vectors.T
    min_scores, max_scores = np.sort(exact_scores)[:, [-12, -4]].T
    levels = [summarise_vectors(vectors, segments) for segments in (4, 16, 32)]
    all_pairs_mask = np.ones(exact_scores.shape, bool)
    coarse_pairs = filter_candidate_pairs(
        levels[:1], levels[:1], all_pairs_mask, min_scores, max_scores
    )
    fine_pairs = filter_candidate_pairs(
        levels, levels, all_pairs_mask, min_scores, max_scores
    )
    expected_pairs = np.nonzero(
        (min_scores[:, None] <= exact_scores) & (exact_scores <= max_scores[:, None])
    )
    assert set(zip(*expected_pairs)) <= set(zip(*fine_pairs)) < set(zip(*coarse_pairs))
    assert len(fine_pairs[0]) < 0.1 * exact_scores.size


@pytest.mark.parametrize("length, most_scored", [(64, 0.1), (768, 0.6)])
def test_default_levels_prune_pairs_of_random_vectors(length, most_scored):
    vectors = np.random.default_rng(2).normal(scale=30, size=(1000, length)).round()
    exact_scores = vectors @ vectors.T
    min_scores, max_scores = np.sort(exact_scores)[:, [-6, -2]].T
    levels = [
        summarise_vectors(vectors, segments) for segments in segment_counts(length)
    ]
    candidate_pairs = filter_candidate_pairs(
        levels, levels, np.ones(exact_scores.shape, bool), min_scores, max_scores
    )
    expected_pairs = np.nonzero(
        (min_scores[:, None] <= exact_scores) & (exact_scores <= max_scores[:, None])
    )
    assert (
        set(zip(*expected_pairs)) <= set(zip(*candidate_pairs))
        and len(candidate_pairs[0]) < most_scored * exact_scores.size
    )


@pytest.mark.parametrize("rows", [[], [(0, "a", vector) for vector in INVALID_VECTORS]])
def test_handles_input_without_valid_rows(spark, rows):
    assert mine_hard_negatives(table(spark, rows), F.lit(True)).collect() == []


@pytest.mark.parametrize("options", [{"negatives": 0}, {"percent": (95, 50)}])
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        mine_hard_negatives(table(spark, []), F.lit(True), **options)
