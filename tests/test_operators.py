"""Tests comparing the DataFrame operators with brute-force implementations on random data."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.operators import groups
from formbook.operators.crowding import (
    HOT_KEY_ROWS_SETTING,
    has_hot_keys,
    route_by_skew,
    with_skew_metadata,
)
from formbook.operators.history import History, with_history
from formbook.operators.lineage import descendant_totals
from formbook.operators.sequences import with_previous_row, with_row_number
from formbook.storage.scratch import materialize


def stored(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema))


def nulls_last(row):
    return [(value is None, value) for value in row]


def test_only_frequent_keys_are_hot(spark, crowded):
    keys = ["hot"] * 100 + [None] * 50 + [f"k{i}" for i in range(40)] * 3
    df = stored(spark, [(key,) for key in keys], "key string")
    hot_keys_df = route_by_skew(
        df,
        "key",
        ordinary=lambda regular_df: regular_df.limit(0),
        crowded=DataFrame.distinct,
    )
    assert {key for (key,) in hot_keys_df.collect()} == {"hot", None}
    assert has_hot_keys(hot_keys_df, "key")
    assert not has_hot_keys(df.filter("key like 'k%'"), "key")


def test_skew_metadata_survives_filters_joins_and_materialization(spark, crowded):
    df = with_skew_metadata(
        spark.range(100).select(F.lit("hot").alias("key"), "id"), "key"
    )
    subset_df = materialize(df.filter("id < 3").join(spark.range(5), "id"))
    assert has_hot_keys(subset_df, "key")


def test_previous_row_with_hot_keys_and_duplicates(spark, crowded):
    rng = random.Random(2)
    keys = ["hot"] * 6 + ["warm", "warm", None, None, *"abc"]
    days = [None, *range(30)]
    rows = [(rng.choice(keys), rng.choice(days), rng.randrange(4)) for _ in range(200)]
    rows += [("hot", 7, 1)] * 300
    rng.shuffle(rows)

    expected, previous_by_key = [], {}
    for key, day, value in sorted(rows, key=nulls_last):
        expected.append((key, day, value, previous_by_key.get(key) if key else None))
        previous_by_key[key] = value
    df = stored(spark, rows, "key string, day int, value int")
    lagged_df = with_previous_row(df, "key", ["day", "value"], ["value"], sort=True)
    assert (
        list(map(tuple, lagged_df.select(*df.columns, "previous.value").collect()))
        == expected
    )


def test_row_number_with_hot_keys(spark, crowded):
    sizes = {"hot": 300, None: 100, "warm": 30, "a": 3, "b": 1}
    rows = [(key, value) for key, size in sizes.items() for value in range(size)]
    random.Random(7).shuffle(rows)
    numbered_df = with_row_number(
        stored(spark, rows, "key string, value int"), "key", ["value"], "n"
    )
    assert Counter(map(tuple, numbered_df.collect())) == Counter(
        (*row, row[1] + 1) for row in rows
    )


@pytest.mark.parametrize("limit", [5, 10_000], ids=["crowded", "ordinary"])
def test_rank_counts_within_group(spark, configure, limit):
    configure(HOT_KEY_ROWS_SETTING, limit)
    rng = random.Random(3)
    keys = ["a"] * 9 + [None, *"bcd"]
    rows = [(rng.choice(keys), rng.choice([None, 1, 2, 5])) for _ in range(60)]

    def compute_rank_counts(key, value):
        if key is None or value is None:
            return None, None
        group_values = [
            other for group, other in rows if group == key and other is not None
        ]
        return group_values.count(value), sum(other < value for other in group_values)

    ranked_df = groups.with_small_group_rank_counts(
        stored(spark, rows, "key string, value int"), "key", "value"
    )
    assert Counter(map(tuple, ranked_df.collect())) == Counter(
        (*r, *compute_rank_counts(*r)) for r in rows
    )


def test_exact_medians(spark):
    rng = random.Random(4)
    values = {
        key: [float(rng.randrange(6)) for _ in range(key)] for key in range(1, 25)
    }
    df = stored(
        spark, [(k, v) for k in values for v in [*values[k], None]], "key int, v double"
    )
    medians = dict(groups.exact_medians(df, ["key"], "v", "median").collect())
    assert medians == {key: statistics.median(group) for key, group in values.items()}


def test_cumulative_counts_across_buckets(spark):
    counts = {5: 2, 65_535: 1, 65_536: 4, 70_000: 3, 2**31 - 1: 1}
    df = stored(spark, list(counts.items()), "value long, n long")
    actual = (
        groups.with_cumulative_counts(df, F.col("value"), "n")
        .orderBy("value")
        .collect()
    )
    assert [(row.below, row.total) for row in actual] == [
        (below, 11) for below in (0, 2, 3, 7, 10)
    ]


@pytest.mark.parametrize("by_day", [True, False], ids=["by day", "over rows"])
def test_history(spark, by_day):
    rng = random.Random(5)
    days = [
        date(2020, 1, 1) + timedelta(offset)
        for offset in (0, 1, 2, 9, 10, 11, 12, 30, 31, 40)
    ]
    keys = ["hot"] * 8 + ["a", "b", None]
    rows = [
        (
            rng.choice(keys),
            rng.choice(days),
            f"r{i:03d}",
            rng.choice([None, None, 1, 2, 3]),
        )
        for i in range(200)
    ]
    df = stored(spark, rows, "key string, race_date date, race_id string, value int")
    history = History(
        ["key"], {"sum": F.sum("value")}, [10], ["value"], {"recent": F.col("value")}
    )
    history_df = with_history(df, history) if by_day else history.over_rows(df)

    actual = history_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        same_key_rows = [other[1:] for other in rows if row.key and other[0] == row.key]
        prior_rows = sorted(
            other for other in same_key_rows if other[0] < row.race_date
        )
        values = [value for *_, value in prior_rows if value is not None]
        assert row["sum"] == sum(values)
        window_start = row.race_date - timedelta(10)
        assert row.sum_10 == sum(
            value or 0 for day, _, value in prior_rows if day >= window_start
        )
        assert row.last == (prior_rows[-1] if prior_rows else None)
        assert row.recent == (values[::-1][:5] or None)


def test_combining_histories_with_different_keys_raises():
    with pytest.raises(ValueError):
        History(["horse"]) | History(["jockey"])


def random_links(seed):
    rng = random.Random(seed)
    return {node: rng.choice([None, *range(330)]) for node in range(300)}


LINKS = {
    "random": random_links(6),
    "long line": {node: node + 1 for node in range(70)},
    "loops": {
        **{node: (node + 1) % 13 for node in range(13)},
        **{20: 21, 21: 20, 22: 22, 23: 22, 24: 24},
        **{30: 4, 31: 30, 32: 31, 33: 9, 34: 21},
    },
}


@pytest.mark.parametrize("shape", LINKS)
def test_descendant_totals(spark, shape):
    parents = LINKS[shape]
    descendants_by_ancestor = defaultdict(list)
    for node in parents:
        visited, ancestor = [node], parents[node]
        while ancestor is not None and ancestor not in visited:
            descendants_by_ancestor[ancestor].append((len(visited), node))
            visited.append(ancestor)
            ancestor = parents.get(ancestor)
    expected = {
        (
            str(ancestor),
            max(depth for depth, _ in descendants),
            len(descendants),
            sum(node for _, node in descendants),
        )
        for ancestor, descendants in descendants_by_ancestor.items()
    }

    rows = [
        (str(node), None if parent is None else str(parent), node)
        for node, parent in parents.items()
    ]
    totals = descendant_totals(
        stored(spark, rows, "node string, parent string, n long"), ["n"]
    )
    assert sorted(map(tuple, totals.collect())) == sorted(expected)
