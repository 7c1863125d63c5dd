"""Test tiled embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter
from itertools import combinations
from math import cos, hypot, inf, isfinite, nan, sin

import numpy as np
import pytest

from formbook.llm.axes import fit_principal_axes
from formbook.llm.embeddings import find_near_duplicate_vectors
from formbook.llm.tiles import TileStore, tile_store
from tests.llm.corpora import to_multiset, component_ids, with_clashing_columns

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, nan],
    [1.0, inf],
    [-inf, 1.0],
]


def unit(vector: list | None) -> np.ndarray | None:
    if vector and None not in vector and all(map(isfinite, vector)) and any(vector):
        return np.array(vector) / hypot(*vector)


def brute_force_clusters(rows: list[tuple], threshold: float = 0.9) -> Counter:
    ids = [row[0] for row in rows]
    unit_vectors = [unit(vector) for _, vector in rows]
    valid_vectors = [
        (i, vector) for i, vector in enumerate(unit_vectors) if vector is not None
    ]
    pairs = combinations(valid_vectors, 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if len(a) == len(b) and a @ b >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    assignments = enumerate(zip(ids, component_ids(ids, edges)))
    return Counter(
        (vec_id, degrees[i], component_id, vec_id == component_id)
        for i, (vec_id, component_id) in assignments
    )


def table(spark, rows: list[tuple], element_type: str = "double"):
    schema = f"vec_id long, embedding array<{element_type}>"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def test_degrees_and_components_match_brute_force(spark):
    generator = np.random.default_rng(3)
    centroids = generator.normal(size=(12, 24)) * np.linspace(2, 0.3, 24)
    members = centroids[np.minimum(generator.integers(18, size=500), 11)]
    vectors = (members + generator.normal(scale=0.45, size=members.shape)).tolist()
    vectors += [vectors[0]] * 40 + INVALID_VECTORS * 2
    vectors += [[x * scale for x in vectors[1]] for scale in (1e200, 1e-200, -1)]
    vectors += [
        [1.0],
        [2.0],
        [1.0, 0.0],
        [0.9 + 1e-9, -(0.19**0.5)],
        [0.9 - 1e-9, 0.19**0.5],
    ]
    rows = [*enumerate(vectors), (7, vectors[7]), (None, vectors[9]), (None, None)]
    assert to_multiset(
        find_near_duplicate_vectors(table(spark, rows), tile_size=70)
    ) == brute_force_clusters(rows)


@pytest.fixture
def met(monkeypatch) -> list[tuple[int, int]]:
    """Record the number of tiles and candidate tile pairs for each search."""
    counts, original_meetings = [], TileStore.meetings

    def meetings_spy(store, index, *args):
        pairs_df = original_meetings(store, index, *args)
        counts.append(
            (index.count(), sum(len(row.partners) for row in pairs_df.collect()))
        )
        return pairs_df

    monkeypatch.setattr(TileStore, "meetings", meetings_spy)
    return counts


def test_prunes_tile_pairs_separated_on_first_axis(spark, met):
    rows = [
        (n, np.float32([cos(n / 32), sin(n / 32), 0.01]).tolist()) for n in range(200)
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, rows, "float"), threshold=0.99, tile_size=10
    )
    assert to_multiset(result_df) == brute_force_clusters(rows, 0.99)
    assert met[0][1] < 20 * 21 / 2 / 2


def test_prunes_tile_pairs_separated_only_on_later_axes(spark, met):
    generator = np.random.default_rng(4)
    angles = generator.uniform(0, 6.28, 400)
    circle_vectors = (
        [1.0, cos(angle), sin(angle), *generator.normal(0, 0.01, 9).tolist()]
        for angle in angles
    )
    rows = list(enumerate(circle_vectors))
    result_df = find_near_duplicate_vectors(
        table(spark, rows), threshold=0.99, tile_size=10
    )
    assert to_multiset(result_df) == brute_force_clusters(rows, 0.99)
    num_tiles, num_pairs = met[0]
    assert num_pairs < num_tiles * (num_tiles + 1) / 2 / 3


def test_principal_axes_match_svd_for_each_vector_length(spark):
    generator = np.random.default_rng(6)
    bases = [
        generator.normal(size=(3, length)) * [[4], [2], [1]] for length in (40, 4200)
    ]
    blocks = [generator.normal(size=(50, 3)) @ basis for basis in bases]
    blocks = [block + generator.normal(scale=0.2, size=block.shape) for block in blocks]
    rows = [(vector,) for block in blocks for vector in block.tolist()]
    with tile_store(spark) as store:
        fitted_axes = fit_principal_axes(
            spark.createDataFrame(rows, "vector array<double>").coalesce(1), store
        )
        for block in blocks:
            unit_vectors, axes = np.array(
                list(map(unit, block.tolist()))
            ), fitted_axes.of_length(block.shape[1])
            np.testing.assert_allclose(axes.T @ axes, np.eye(axes.shape[1]), atol=1e-9)
            projection_norms = np.linalg.norm(unit_vectors @ axes[:, :3], axis=0)
            np.testing.assert_allclose(
                projection_norms,
                np.linalg.svd(unit_vectors, compute_uv=False)[:3],
                rtol=1e-3,
            )


@pytest.mark.parametrize("rows", [[], list(enumerate(INVALID_VECTORS))])
def test_handles_input_without_valid_vectors(spark, rows):
    assert to_multiset(
        find_near_duplicate_vectors(table(spark, rows))
    ) == brute_force_clusters(rows)
