"""Tests for SimHash fingerprinting and Hamming radius search."""

from collections import Counter
from itertools import combinations
from statistics import mean

import pyarrow as pa

from formbook.llm.shingles import extract_shingles
from formbook.llm.simhash import (
    hamming_similarity,
    find_near_fingerprint_pairs,
    simhash,
    with_fingerprint_clusters,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    component_ids,
    replace_random_words,
    prose,
    build_texts_df,
    with_clashing_columns,
)

FINGERPRINTS_SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def voted_bit_by_bit(text: str | None) -> int:
    shingles = extract_shingles(pa.array([text], pa.string()))
    weighted_hashes = list(
        zip(
            shingles.hashes.tolist(), map(int.bit_length, shingles.occurrences.tolist())
        )
    )
    votes = [
        sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) for bit in range(64)
    ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def clustered_fingerprints(rng) -> list[int]:
    centres = [rng.getrandbits(64) for _ in range(20)] + [0, 2**63, 2**64 - 1] * 10
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(600)
    )
    return [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]


def test_fingerprints_match_reference_implementation(spark, rng):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 3000),
        f"{prose(rng, 9)} " * 40 + prose(rng, 30),
    ] * 2
    actual_df = build_texts_df(spark, enumerate(texts)).select(
        "doc_id", simhash("text")
    )
    assert dict(actual_df.collect()) == dict(enumerate(map(voted_bit_by_bit, texts)))


def test_similarity_decreases_with_edit_count(spark, rng):
    originals = [prose(rng, 300) for _ in range(30)]
    pairs = [
        (n, text, replace_random_words(rng, text, n))
        for text in originals
        for n in (0, 2, 30, 300)
    ]
    pairs_df = spark.createDataFrame(pairs, "edits int, text string, copy string")
    scores = pairs_df.select(
        "edits", hamming_similarity(simhash("text"), simhash("copy"))
    ).collect()
    identical, near, far, unrelated = (
        mean(x for e, x in scores if e == n) for n in (0, 2, 30, 300)
    )
    assert 1 == identical > near > 0.88 > far > 0.6 > unrelated > 0.45


def test_finds_each_near_pair_once_including_in_tiled_buckets(spark, rng):
    fingerprints = clustered_fingerprints(rng)
    input_df = spark.createDataFrame(
        [*enumerate(fingerprints), (None, None)], FINGERPRINTS_SCHEMA
    )
    pairs = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
    ]
    for radius, leading_blocks in ((3, 3), (5, 1)):
        actual_df = find_near_fingerprint_pairs(
            input_df, radius, leading_blocks, tile_size=16
        )
        assert to_multiset(actual_df) == Counter(
            pair for pair in pairs if pair[2] <= radius
        )


def test_clusters_count_identical_fingerprints_and_duplicate_rows(spark, rng):
    rows = list(enumerate(clustered_fingerprints(rng)))
    rows += [rows[3], (None, 0), (900, None), (901, None), (None, None)]
    non_null = [(i, value) for i, (_, value) in enumerate(rows) if value is not None]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(non_null, 2)
        if hamming_distance(a, b) <= 3
    ]
    degrees = Counter(node for edge in edges for node in edge)
    ids = [row[0] for row in rows]
    expected = zip(
        ids, map(degrees.__getitem__, range(len(rows))), component_ids(ids, edges)
    )

    input_df = with_clashing_columns(spark.createDataFrame(rows, FINGERPRINTS_SCHEMA))
    actual_df = with_fingerprint_clusters(input_df)
    assert to_multiset(
        actual_df.select("doc_id", "n_links", "component_id")
    ) == Counter(expected)
    assert actual_df.first()["node"] == "clash"


def test_empty_input_returns_no_clusters(spark):
    fingerprints_df = build_texts_df(spark, []).withColumn(
        "fingerprint", simhash("text")
    )
    assert with_fingerprint_clusters(fingerprints_df).collect() == []
