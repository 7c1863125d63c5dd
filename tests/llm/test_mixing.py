"""Test the per-source targets, block schedule and output documents of a data mix."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil

import pytest

from formbook.llm.mixing import plan_mix
from tests.llm.corpora import to_multiset, prose, with_clashing_columns

BLOCK_WORDS = 50
SOURCES = {"big": 150, "Z": 30, "": 4, "a": 1, "é": 25, "～": 20, "😀": 9, None: 15}


def table(spark, rows: list[tuple]):
    schema = "doc_id long, source string, text string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_capped_targets(sizes: dict, weights: dict, total: float) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (total - sum(capped.values())) / (sum(uncapped_weights.values()) or 1)
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [
        (source, prose(rng, rng.randrange(90)))
        for source, n in SOURCES.items()
        for _ in range(n)
    ]
    texts += [
        ("big", prose(rng, 9000)),
        ("big", None),
        ("blank", " "),
        ("Z", "no\xa0break\there"),
    ]
    indexed_rows = [(n, *row) for n, row in enumerate(texts)]
    return [*indexed_rows, *indexed_rows[150:155], (None, "é", "without an ID")]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(table(spark, rows), (1, 2, 3), block_words=BLOCK_WORDS)


def test_source_usage_matches_redistributed_targets(rows, mix):
    sizes = Counter()
    sampled_words = Counter()
    usage = mix.usage().collect()
    for _, source, text in rows:
        sizes[source] += size(text)
    sorted_sources = [*sorted(set(sizes) - {None}), None]
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = reference_capped_targets(sizes, weights, sizes.total())

    assert Counter(row[:2] for row in usage) == Counter(
        (doc_id, size(doc_text)) for doc_id, _, doc_text in rows
    )
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target / (row.source_size or 1)
        assert int(epochs) * row.size <= row.taken <= min(3, int(epochs) + 1) * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_fixed_size_blocks_preserve_source_proportions_in_every_prefix(mix):
    blocks = defaultdict(list)
    for row in mix.schedule().orderBy("slot", "offset").collect():
        assert row.offset == sum(previous.words for previous in blocks[row.slot])
        blocks[row.slot].append(row)
    totals = Counter(block[0].source for block in blocks.values())
    running_counts = Counter()
    for prefix_length, block in enumerate(blocks.values(), start=1):
        (source,) = {row.source for row in block}
        running_counts[source] += 1
        assert (
            sum(row.words for row in block) == BLOCK_WORDS
            or running_counts[source] == totals[source]
        )
        assert all(
            abs(running_counts[name] - prefix_length * totals[name] / len(blocks)) < 4
            for name in totals
        )


def test_slots_match_reference_van_der_corput_schedule(mix):
    def radical_inverse(number: int) -> float:
        return sum(
            int(bit) / 2 ** (i + 1) for i, bit in enumerate(reversed(f"{number:b}"))
        )

    sampled_words, slots = Counter(), defaultdict(set)
    for row in mix.usage().collect():
        assert row.slots == sorted(set(row.slots)) and bool(row.slots) == bool(
            row.taken
        )
        sampled_words[row.source] += row.taken
        slots[row.source].update(row.slots)
    sources = [*sorted(set(sampled_words) - {None}), None]
    cumulative_blocks = list(
        accumulate(ceil(sampled_words[source] / BLOCK_WORDS) for source in sources)
    )
    num_slots = 1 << (cumulative_blocks[-1] - 1).bit_length()
    expected = {source: set() for source in sources}
    for slot in range(num_slots):
        if (block_index := radical_inverse(slot) * num_slots) < cumulative_blocks[-1]:
            expected[sources[bisect_right(cumulative_blocks, block_index)]].add(slot)
    assert slots == expected


def test_documents_are_unsplit_and_repeated_according_to_usage(spark, rows, mix):
    expected_counts = Counter()
    for row in mix.usage().filter("taken > 0").collect():
        expected_counts[row.doc_id] += int(row.taken / row.size + 0.5)
    docs_df = mix.documents()
    assert docs_df.columns == table(spark, []).columns
    result_rows = docs_df.collect()
    assert Counter(row.doc_id for row in result_rows) == expected_counts
    assert {tuple(row[:3]) for row in result_rows} <= set(rows)
    assert len({row.source for row in result_rows[:40]}) >= 5


def test_shuffles_text_once_for_usage_join_and_once_for_sort(mix, text_shuffles):
    assert text_shuffles(mix.documents()) == 2


def test_redistribution_repeats_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 60, "c": 75, "d": 85, "e": 770}
    rows = [
        (n, source, "w " * num_words)
        for n, (source, num_words) in enumerate(sizes.items())
    ]
    usage = plan_mix(table(spark, rows), (1,)).usage().collect()
    targets = {"a": 30, "b": 180, "c": 225, "d": 255, "e": 310}
    assert {row.source: row.target for row in usage} == targets


def test_plan_is_independent_of_row_order_and_partitioning(spark, rows, mix, scattered):
    reordered_mix = plan_mix(
        table(spark, rows[::-1]).repartition(3), (1, 2, 3), block_words=BLOCK_WORDS
    )
    assert to_multiset(reordered_mix.schedule()) == to_multiset(mix.schedule())


def test_named_weights_exclude_unlisted_sources_and_respect_epoch_cap(spark):
    rows = [(1, "kept", "a b"), (2, None, "c"), (3, "other", "d " * 50)]
    usage_df = plan_mix(table(spark, rows), {"kept": 0.1, None: 5, "absent": 1}).usage()
    assert {row.doc_id: row.taken for row in usage_df.collect()} == {1: 6, 2: 3, 3: 0}


@pytest.mark.parametrize("blank", [[], [(1, None, None)]])
def test_handles_empty_or_blank_input(spark, blank):
    empty_mix = plan_mix(table(spark, blank), (1, 2, 3))
    assert list(map(tuple, empty_mix.usage().collect())) == [
        (1, 0, 0, 0, 0, None, [])
    ] * len(blank)
    assert empty_mix.documents().collect() == []
