"""Exact near-duplicate search over embeddings, using tiled comparison along principal axes.

Rotating unit vectors onto their principal axes preserves dot products and concentrates most of the
norm in the leading dimensions. Dot products are accumulated from those dimensions first. The rest
can contribute at most the product of their norms, so most pairs are pruned early.

Vectors are tiled along a Z-order curve over the first few axes, and tile pairs whose bounding boxes
are too far apart are skipped. Tasks read tiles directly from storage, so shuffle size grows only
with the input. Bounding boxes don't help with isotropic embeddings: their compute cost is quadratic
in the number of tiles, although it remains balanced across tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import zero_if_null
from formbook.llm.axes import fit_principal_axes, rescale_vectors, normalize_vectors
from formbook.llm.batches import Batches, map_batches
from formbook.llm.components import (
    find_component_roots,
    label_components,
    with_component_id,
)
from formbook.llm.tiles import (
    TILE_ROWS,
    TileStore,
    as_lists,
    as_matrix,
    split_into_tiles,
    pairwise_dot_products,
    tile_store,
    vector_length,
)
from formbook.llm.workspace import stored, materialize_with_ids, workspace
from formbook.operators.groups import build_lookup_table

_BOUNDING_BOX_AXES = 6
_BITS_PER_AXIS = 10
_ROWS_PER_CHUNK = 64
# Bounds use single precision, so a pair is pruned only if it misses the threshold by this margin.
_ROUNDING_TOLERANCE = 1e-3


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, tile_size: int = TILE_ROWS
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` with cosine similarity at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest non-null ID in its connected component) and ``kept`` (whether that
    ID is its own). Similarities are computed in double precision, with no false negatives.

    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing.
    Vectors of different dimensions never match; axes are fitted per dimension, with no size limit.
    Rows with null or duplicate IDs still count. Other columns are ignored, and empty input returns
    an empty result. ``tile_size`` does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies from -1 to 1, not at {threshold}")
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = (
        F.col("embedding") if is_float32 else F.col("embedding").cast("array<double>")
    )
    # Deduplicate identical vectors into one node; rows join back to it on a 128-bit hash.
    content_hash = F.when(
        _is_valid_vector(vector),
        F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)),
    )
    df = vectors.select(F.col("vec_id").cast("long"), vector, content_hash)
    df = df.toDF("vec_id", "vector", "content")

    spark = vectors.sparkSession
    with workspace(spark) as store, tile_store(spark) as tiles:
        aggregates = {
            "first_id": F.min("vec_id"),
            "copies": F.count("*"),
            "vector": F.first("vector"),
        }
        nodes = materialize_with_ids(
            build_lookup_table(df, ["content"], **aggregates), "node", store
        )
        index = store(
            _build_tile_index(
                nodes.select("node", "copies", "vector"), tiles, tile_size
            )
        )
        tile_pairs = tiles.meetings(
            index, index, partial(_find_candidate_tiles, threshold=threshold)
        )
        compare = partial(_compare_tiles, tiles=tiles, threshold=threshold)
        matches = store(
            map_batches(tile_pairs, compare, "node long, root long, nearby long")
        )

        components = with_component_id(
            nodes, find_component_roots(matches.select("node", "root"), store)
        )
        counts = build_lookup_table(matches, ["node"], nearby=F.sum("nearby"))
        result = df.join(
            components.join(counts, "node", "left"), "content", "left"
        ).select(
            "vec_id",
            (zero_if_null(F.col("copies") - 1) + zero_if_null("nearby")).alias(
                "n_links"
            ),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        return stored(
            result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        )


def _is_valid_vector(vector: Column) -> Column:
    # NaN sorts above infinity, and array_contains returns null if it finds a null but no match.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & ~F.array_contains(vector, float("inf"))
    )


def _build_tile_index(nodes: DataFrame, tiles: TileStore, tile_size: int) -> DataFrame:
    """Write nodes to tiles in Z-order and return an index of the tiles' bounding boxes."""
    axes = fit_principal_axes(nodes, tiles)

    def project(tile: pa.RecordBatch) -> np.ndarray:
        rotated = normalize_vectors(tile["vector"]) @ axes.of_length(
            vector_length(tile)
        )
        return np.pad(
            rotated.astype(np.float32),
            [(0, 0), (0, max(0, _BOUNDING_BOX_AXES - len(rotated.T)))],
        )

    def add_z_order(batches: Batches) -> Batches:
        for tile in split_into_tiles(batches):
            yield tile.append_column(
                "place", pa.array(_z_order(project(tile)[:, :_BOUNDING_BOX_AXES]))
            )

    def write_tiles(batches: Batches) -> Batches:
        for tile in split_into_tiles(batches, tile_size):
            leading = project(tile)
            yield pa.record_batch(
                {
                    "file": [
                        tiles.write(tile.append_column("leading", as_lists(leading)))
                    ],
                    "length": [vector_length(tile)],
                    "lows": as_lists(
                        leading[:, :_BOUNDING_BOX_AXES].min(axis=0, keepdims=True)
                    ),
                    "highs": as_lists(
                        leading[:, :_BOUNDING_BOX_AXES].max(axis=0, keepdims=True)
                    ),
                }
            )

    length = F.size("vector")
    schema = f"{nodes.schema.toDDL()}, place long"
    sort_keys = [length, "place", "node"]
    keyed_df = map_batches(nodes.sortWithinPartitions(length), add_z_order, schema)
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    index_schema = "file string, length long, lows array<float>, highs array<float>"
    return map_batches(sorted_df.drop("place"), write_tiles, index_schema)


def _z_order(coordinates: np.ndarray) -> np.ndarray:
    """Return each row's Z-order (Morton) code, which preserves spatial locality."""
    # Map zero to a third of the range so that low-variance axes aren't split by the high bits.
    cells = ((coordinates + 1) / 3 * 2**_BITS_PER_AXIS).astype(np.int64)
    codes = np.zeros(len(cells), np.int64)
    for bit in reversed(range(_BITS_PER_AXIS)):
        for axis in cells.T:
            codes = codes << 1 | axis >> bit & 1
    return codes


def _find_candidate_tiles(
    tile: dict, page: pa.RecordBatch, threshold: float
) -> np.ndarray:
    """Return a mask of tiles at or after this one whose bounding boxes are close enough to match."""
    lows = as_matrix(page["lows"])
    highs = as_matrix(page["highs"])
    gaps = np.maximum(lows - tile["highs"], tile["lows"] - highs).clip(0)
    is_same_or_later = pc.greater_equal(page["file"], tile["file"]).to_numpy(
        zero_copy_only=False
    )
    return is_same_or_later & (
        (gaps**2).sum(axis=1) <= 2 - 2 * threshold + _ROUNDING_TOLERANCE
    )


def _compare_tiles(batches: Batches, tiles: TileStore, threshold: float) -> Batches:
    for comparison in (row for batch in batches for row in batch.to_pylist()):
        left = _Tile(tiles.read(comparison["file"]))
        for file in comparison["partners"]:
            tile_group = (
                [left]
                if file == comparison["file"]
                else [left, _Tile(tiles.read(file))]
            )
            yield _summarize_edges(tile_group, threshold)


class _Tile:
    """A tile's vectors, with their leading coordinates split into stages for incremental pruning."""

    def __init__(self, tile: pa.RecordBatch):
        self.nodes = tile["node"].to_numpy()
        self.copies = tile["copies"].to_numpy()
        self.values = rescale_vectors(tile["vector"])
        leading = as_matrix(tile["leading"])
        self.norms = np.linalg.norm(self.values, axis=1)
        stage_ends = [leading.shape[1] * quarters // 4 for quarters in (2, 3, 4)]
        self.stages = [
            np.ascontiguousarray(stage) for stage in np.hsplit(leading, stage_ends[:-1])
        ]
        residual_sq = (
            1 + _ROUNDING_TOLERANCE**2 - np.square(leading, dtype=float).cumsum(axis=1)
        )
        self.suffix_norms = [
            np.sqrt(residual_sq[:, end - 1]).astype(np.float32) for end in stage_ends
        ]
        # Append the suffix norm as an extra dimension so one matmul gives the first upper bound.
        self.head = np.column_stack([self.stages[0], self.suffix_norms[0]])


def _find_similar_pairs(
    left: _Tile, right: _Tile, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs that meet ``threshold``, one chunk of ``left`` at a time."""
    cutoff = threshold - _ROUNDING_TOLERANCE
    for start in range(0, len(left.nodes), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        bounds = left.head[chunk] @ right.head.T
        i, j = np.divmod(np.flatnonzero(bounds >= cutoff), len(right.nodes))
        if left is right:
            i, j = i[i + start < j], j[i + start < j]
        partial_sums = (
            bounds[i, j] - left.suffix_norms[0][chunk][i] * right.suffix_norms[0][j]
        )
        for stage in range(1, len(left.stages)):
            partial_sums += pairwise_dot_products(
                left.stages[stage][chunk], right.stages[stage], i, j
            )
            upper_bounds = (
                partial_sums
                + left.suffix_norms[stage][chunk][i] * right.suffix_norms[stage][j]
            )
            i, j, partial_sums = (
                values[upper_bounds >= cutoff] for values in (i, j, partial_sums)
            )
        products = pairwise_dot_products(left.values[chunk], right.values, i, j)
        is_match = products / (left.norms[chunk][i] * right.norms[j]) >= threshold
        yield i[is_match] + start, j[is_match]


def _summarize_edges(tiles: list[_Tile], threshold: float) -> pa.RecordBatch:
    """Return each matched node's local root and match count, within one tile or between two."""
    nodes = np.concatenate([tile.nodes for tile in tiles])
    copies = np.concatenate([tile.copies for tile in tiles])
    match_counts = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    for i, j in _find_similar_pairs(tiles[0], tiles[-1], threshold):
        j = j + len(nodes) - len(tiles[-1].nodes)
        np.add.at(match_counts, i, copies[j])
        np.add.at(match_counts, j, copies[i])
        labels = label_components(len(nodes), labels[i], labels[j])[labels]
    summary = pa.record_batch(
        {"node": nodes, "root": nodes[labels], "nearby": match_counts}
    )
    return summary.filter(match_counts > 0)
