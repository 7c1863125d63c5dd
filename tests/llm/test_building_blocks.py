"""Tests for shingle hashing, prefix sums and connected components."""

from collections import Counter
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formbook.llm.batches import map_batches, slice_by_weight
from formbook.llm.components import find_component_roots
from formbook.llm.running import with_prefix_sums
from formbook.llm.shingles import extract_shingles
from formbook.llm.workspace import stored, workspace
from tests.llm.corpora import component_ids, shingle_list

WORDS = [
    "a",
    "A",
    "a\x00",
    "é",
    "É",
    "long-word-1",
    "long-word-2",
    "12345678",
    " ",
    "\n",
    "\xa0",
]
TEXTS = st.none() | st.lists(st.sampled_from(WORDS), max_size=12).map(" ".join)


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, max_size=6), st.sampled_from([1, 2, 5]))
def test_hashes_match_iff_shingles_match(texts, width):
    shingles = extract_shingles(pa.array(["cut off", *texts], pa.string())[1:], width)
    hash_sets = [
        set(shingles.hashes[shingles.rows == row]) for row in range(len(texts))
    ]
    expected = [Counter(shingle_list(text, width)) for text in texts]
    for row, counts in enumerate(expected):
        assert sorted(shingles.occurrences[shingles.rows == row]) == sorted(
            counts.values()
        )
        assert [len(hash_sets[row] & other) for other in hash_sets] == [
            len(counts & other) for other in expected
        ]


def test_oversized_item_ends_its_slice():
    assert slice_by_weight(np.array([3, 3, 50, 1, 1]), 10) == [slice(0, 3), slice(3, 5)]


def test_prefix_sums_continue_across_partitions(spark, scattered, rng):
    amounts = [rng.randrange(100) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(amounts))[::-1], "id long, amount long")
    totals = with_prefix_sums(df, ["id"], before=F.col("amount"), rank=F.lit(1))
    expected = list(zip(accumulate(amounts, initial=0), range(500)))
    assert [
        (row.before, row.rank) for row in totals.orderBy("id").collect()
    ] == expected


def test_connected_components_of_chain_and_star_graphs(spark, scattered, rng):
    chain = rng.sample(range(1, 200), 199)
    edges = [*zip(chain, chain[1:]), (5, 5)]
    edges += [(0, leaf) for leaf in range(200, 400)] + [
        (leaf, 600) for leaf in range(400, 600)
    ]
    with workspace(spark) as materialize:
        roots = dict(
            find_component_roots(
                spark.createDataFrame(edges * 2, "a long, b long"), materialize
            ).collect()
        )
    assert roots == dict(enumerate(component_ids(range(601), edges)))


def test_workspace_deletes_tables_on_exit(spark):
    with workspace(spark) as materialize:
        path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert path.exists()
    assert not path.exists()


def test_arrow_batch_size_is_limited_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_limit = spark.conf.get(config_key)
    texts = spark.range(200, numPartitions=1).select(F.repeat(F.lit("word "), 20_000))
    sizes = [
        row.size
        for row in stored(map_batches(texts, get_batch_sizes, "size long")).collect()
    ]
    assert sum(sizes) >= 20_000_000 and max(sizes) < 5_000_000
    assert spark.conf.get(config_key) == original_limit
