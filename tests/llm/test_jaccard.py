"""Test the parity-sketch Jaccard similarity join against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from formbook.llm import jaccard
from formbook.llm.jaccard import find_jaccard_components, without_near_duplicates
from formbook.llm.sketches import assign_size_bands
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    component_ids,
    replace_random_words,
    prose,
    shingle_list,
    build_texts_df,
)


def brute_force_clusters(
    rows: list[tuple], percent: int = 80, width: int = 5
) -> Counter:
    ids = [row[0] for row in rows]
    shingle_sets = [set(shingle_list(text, width)) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    return Counter(zip(ids, map(len, shingle_sets), component_ids(ids, edges)))


def build_edge_case_corpus(rng) -> list[tuple]:
    texts = EDGE_CASE_TEXTS * 2
    # Add pairs at and just below the similarity threshold, on both sides of size band boundaries.
    for size in (4, 8, 104, 128, 132, 208, 256, 2048):
        for extra in (0, 1):
            words = [f"w{size}.{extra}.{n}" for n in range(size * 5 // 4 + 4 + extra)]
            texts += [" ".join(words), " ".join(words[: size + 4])]
    base_text = prose(rng, 120)
    boilerplate = prose(rng, 70)
    edit_chain = [prose(rng, 100)]
    texts += [
        replace_random_words(rng, base_text, rng.randint(1, 3)) for _ in range(90)
    ]
    texts += [f"{prose(rng, rng.randint(4, 30))} {boilerplate}" for _ in range(70)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts += [*edit_chain, *(prose(rng, rng.randint(1, 200)) for _ in range(50))]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    duplicate_id_rows = [
        (999, replace_random_words(rng, edit_chain[0], 2)),
        (999, prose(rng, 300)),
    ]
    return [
        *rows,
        *rows[:5],
        *duplicate_id_rows,
        (None, edit_chain[3]),
        (None, prose(rng, 20)),
        (None, None),
    ]


def test_components_match_brute_force(spark, rng):
    rows = build_edge_case_corpus(rng)
    assert to_multiset(
        find_jaccard_components(build_texts_df(spark, rows), tile_size=16)
    ) == brute_force_clusters(rows)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark, rng):
    a, b, c, d, e = (prose(rng, 150) for _ in range(5))
    representatives = [(1, a), (1, b), (None, c), (2, None), (2, ""), (None, None)]
    duplicates = [
        (1, a),
        (5, a),
        (None, a),
        (7, replace_random_words(rng, b, 1)),
        (None, c),
        (2, None),
    ]
    tied_pairs = [
        {(None, d), (None, replace_random_words(rng, d, 1))},
        {(3, e), (3, replace_random_words(rng, e, 1))},
    ]
    docs_df = build_texts_df(
        spark, [*duplicates, *representatives, *tied_pairs[0], *tied_pairs[1]]
    )
    docs_df = docs_df.withColumn("tags", F.create_map(F.lit("kind"), F.lit("prose")))
    result_df = without_near_duplicates(docs_df)
    actual = to_multiset(result_df.select("doc_id", "text"))
    assert result_df.dtypes == docs_df.dtypes
    assert actual.total() == len(representatives) + len(tied_pairs) and set(
        representatives
    ) < set(actual)
    assert all(len(pair & set(actual)) == 1 for pair in tied_pairs)


def test_deduplication_shuffles_text_once(spark, text_shuffles):
    assert (
        text_shuffles(
            without_near_duplicates(build_texts_df(spark, [(1, "a"), (2, "a")]))
        )
        == 1
    )


def test_tile_comparison_finds_components_without_pivot_edges(spark, rng, monkeypatch):
    empty_edges_df = spark.createDataFrame([], "node long, pivot long")
    monkeypatch.setattr(jaccard, "_links_to_pivots", lambda *_: empty_edges_df)
    rows = build_edge_case_corpus(rng)
    result_df = find_jaccard_components(
        build_texts_df(spark, rows), percent=90, width=2, tile_size=8
    )
    assert to_multiset(result_df) == brute_force_clusters(rows, percent=90, width=2)


@pytest.fixture
def shipped(monkeypatch) -> list[int]:
    """Record the number of shingle sets each join sends to the tile comparison stage."""
    counts = []
    original_tile_pairs = jaccard._tile_pairs

    def tile_pairs_spy(*args):
        sets_df = original_tile_pairs(*args)
        counts.append(sets_df.count())
        return sets_df

    monkeypatch.setattr(jaccard, "_tile_pairs", tile_pairs_spy)
    return counts


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, rng, shipped):
    original = prose(rng, 150)
    texts = [
        replace_random_words(rng, original, 5),
        *(replace_random_words(rng, original, 1) for _ in range(1500)),
    ]
    result_df = find_jaccard_components(
        build_texts_df(spark, enumerate(texts)), tile_size=16
    )
    assert (
        len({row.component_id for row in result_df.filter("doc_id > 0").collect()}) == 1
    )
    assert shipped[0] < 2 * len(texts)


def build_boilerplate_corpus(docs_per_group: int) -> list[tuple]:
    """Build groups of documents that share a 100-word prefix and have different suffixes."""

    def build_text(word_prefix: str, num_words: int) -> str:
        return " ".join(f"{word_prefix}.{i}" for i in range(num_words))

    suffix_builders = {
        "apart": lambda n: build_text(f"a{n}", 16),
        "uneven": lambda n: build_text(f"b{n}", 6 + n % 19),
        "in pairs": lambda n: f"{build_text(f'c{n // 2}', 15)} c{n}",
        "barely apart": lambda n: f"{build_text(f'd{n // 3}', 2)} {build_text(f'e{n}', 14 + n % 3)}",
        "one short": lambda n: build_text(f"f{n}", 20 if n else 5),
    }
    groups = enumerate(suffix_builders.values())
    texts = (
        f"{build_text(f'p{i}', 100)} {build_suffix(n)}"
        for i, build_suffix in groups
        for n in range(docs_per_group)
    )
    return list(enumerate(texts))


def test_shared_boilerplate_does_not_inflate_candidate_count(spark, shipped):
    rows = build_boilerplate_corpus(150)
    assert to_multiset(
        find_jaccard_components(build_texts_df(spark, rows), tile_size=32)
    ) == brute_force_clusters(rows)
    find_jaccard_components(
        build_texts_df(spark, build_boilerplate_corpus(600)), tile_size=32
    )
    assert shipped[0] <= len(rows) and shipped[1] <= 5 * max(shipped[0], 1)


@pytest.mark.parametrize("percent", [50, 80, 100])
@pytest.mark.parametrize("hash_bits", [64, 30])
def test_similar_sets_share_a_key_in_any_slack_plus_one_blocks(percent, hash_bits):
    """Short hashes all map to the first block, which produces the sparsest possible sketches."""
    generator = np.random.default_rng(1)
    for union_size in [*range(1, 330), 1023, 1200]:
        intersection_size = -(-union_size * percent // 100)
        offset = generator.choice([0, (union_size - intersection_size) // 2])
        hashes = generator.integers(1, 2**hash_bits, union_size, np.uint64)
        pair = hashes[: offset + intersection_size], hashes[offset:]
        sizes, keys_and_slack = np.array([len(members) for members in pair]), []
        for band in assign_size_bands(sizes, percent):
            blocks = band.blocks(np.concatenate(pair), np.repeat([0, 1], sizes))
            keys_and_slack += [
                (set(blocks.keys[blocks.rows == row]), band.slack[row])
                for row in (0, 1)
            ]
        larger_keys, larger_slack = keys_and_slack[1]
        assert any(
            smaller_keys & larger_keys
            and len(smaller_keys - larger_keys)
            <= smaller_slack + (len(smaller_keys) <= smaller_slack + 1)
            and len(larger_keys - smaller_keys)
            <= larger_slack + (len(larger_keys) <= larger_slack + 1)
            for smaller_keys, smaller_slack in keys_and_slack[::2]
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " "), (3, " ")]])
def test_handles_empty_or_blank_input(spark, rows):
    assert to_multiset(
        find_jaccard_components(build_texts_df(spark, rows))
    ) == brute_force_clusters(rows)


def test_rejects_similarity_threshold_below_50_percent(spark):
    with pytest.raises(ValueError):
        find_jaccard_components(build_texts_df(spark, []), percent=40)
