"""Exact hard negative mining for contrastive training.

A hard negative has a different label from its anchor but scores nearly as high as one of the
anchor's positives. A candidate that scores even higher is more likely mislabelled than useful, so
negatives are selected from a score window below the positive's score.

All rows are stored in tiles with their segment summaries and are never shuffled. Each task scans a
series of tiles for one block of anchors. At each level, the summaries prune pairs that score above
every window or cannot enter the current top k, and only the remaining pairs are scored exactly.
The search runs twice: first for the positives, then for the negatives in their score windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.columns import all_not_null
from formbook.llm.batches import Batches, expand_counts, map_batches
from formbook.llm.summaries import (
    SegmentSummary,
    filter_candidate_pairs,
    segment_counts,
    summarise_vectors,
)
from formbook.llm.tiles import (
    TILE_ROWS,
    TileStore,
    as_lists,
    as_matrix,
    split_into_tiles,
    tile_store,
    vector_length,
)
from formbook.llm.workspace import Store, stored, materialize_with_ids, workspace

_ANCHORS_PER_TILE = 256
_ROWS_PER_BATCH = 512
_VALUES_PER_BATCH = 2**20
# Below this squared norm, every score fits in 64 bits, even when doubled.
_MAX_SQUARED_NORM = 2.0**61
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: float = 256,
    segments: Sequence[int] = (),
    tile_size: int = TILE_ROWS,
) -> DataFrame:
    """Mine training triplets from rows with ``vec_id``, ``label`` and ``embedding``.

    Each component x is quantised to ``floor(scale * x)``, and a row's score is its integer inner
    product with the anchor. Rows are ranked by descending score, with ties broken by smaller ID.
    Each anchor (a row matching ``is_anchor``) gets the top ``positives`` rows with the same label
    and a different ID. Each positive gets the top ``negatives`` rows with a different label whose
    scores fall within the inclusive ``percent`` range of the positive's score.

    Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score`` and ``positive_rank``. A positive without negatives, such
    as one with a score below zero, produces no row.

    A row is skipped if its ID, label or vector is null, if a component is null or not finite, or if
    its norm is so large that scores could overflow 64 bits. Vectors may have any length, including
    zero, and are compared only with vectors of the same length. Duplicate rows each count, both as
    anchors and as results. Other columns are ignored, and empty input gives empty output.
    ``segments`` is the number of segments at each pruning level, derived from the vector length by
    default. Neither it nor ``tile_size`` affects the result.
    """
    if min(positives, negatives, tile_size, *segments) < 1:
        raise ValueError(
            "the numbers of positives, negatives, segments and rows start at 1"
        )
    if not 0 <= percent[0] <= percent[1] <= 200:
        raise ValueError(f"a window lies between 0 and 200 percent, unlike {percent}")
    non_null = vectors.filter(all_not_null("vec_id", "label", "embedding"))
    columns = [
        F.col("vec_id").cast("long"),
        F.xxhash64("label").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    ]
    spark = vectors.sparkSession
    with workspace(spark) as store, tile_store(spark) as tiles:
        search = _TileSearch(tiles, scale, tuple(segments), tile_size)
        index = search.index(non_null.select(columns), tile_size, store)
        anchors = materialize_with_ids(
            non_null.filter(is_anchor).select(columns), "anchor", store
        )

        full_range = F.array(_score_range(F.lit(_LOWEST + 1), F.lit(_HIGHEST)))
        queries = anchors.withColumn("windows", full_range)
        top_positives = store(
            search.best(queries, index, positives, store, same_label=True)
        )

        score = F.col("score").cast("decimal(20)")
        bounds = _score_range(
            F.ceil(score * percent[0] / 100), F.floor(score * percent[1] / 100)
        )
        sorted_bounds = F.array_sort(
            F.collect_list(F.struct("rank", bounds.alias("below")))
        )
        windows = top_positives.groupBy("anchor").agg(
            sorted_bounds["below"].alias("windows")
        )
        queries = store(anchors.join(windows, "anchor"))
        top_negatives = search.best(queries, index, negatives, store, same_label=False)

        positive_pairs = top_positives.select(
            "anchor",
            (F.col("rank") - 1).alias("window"),
            F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
            F.col("rank").alias("positive_rank"),
        )
        triplets = top_negatives.join(positive_pairs, ["anchor", "window"]).selectExpr(
            *("anchor_id", "positive_id", "rank", "vec_id AS negative_id"),
            *("positive_score", "score AS negative_score", "positive_rank"),
        )
        return stored(triplets)


def _score_range(low: Column, high: Column) -> Column:
    return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))


@dataclass(frozen=True)
class _TileSearch:
    """Indexes rows as summarised tiles and finds the top k in each anchor's score windows."""

    tiles: TileStore
    scale: float
    segments: tuple[int, ...]
    tile_size: int

    def index(self, df: DataFrame, tile_rows: int, store: Store) -> DataFrame:
        """Write each partition's valid rows as tiles and return a manifest of the tile files."""

        def write_tiles(batches: Batches) -> Batches:
            for tile in filter(
                len, map(self._prepared, split_into_tiles(batches, tile_rows))
            ):
                entry = {
                    "file": [self.tiles.write(tile)],
                    "length": [vector_length(tile)],
                }
                yield pa.record_batch(entry)

        sorted_by_length = df.sortWithinPartitions(F.size("vector"))
        return store(
            map_batches(sorted_by_length, write_tiles, "file string, length long")
        )

    def best(
        self,
        anchors: DataFrame,
        index: DataFrame,
        count: int,
        store: Store,
        same_label: bool,
    ) -> DataFrame:
        """Return the top rows' ``vec_id``, ``score`` and ``rank`` per ``anchor`` and ``window``."""

        def scan_tiles(batches: Batches) -> Batches:
            for task in (row for batch in batches for row in batch.to_pylist()):
                top_k = _TopKAccumulator(
                    self.tiles.read(task["file"]), count, same_label
                )
                for tile in map(self.tiles.read, task["partners"]):
                    for start in range(0, len(tile), _ROWS_PER_BATCH):
                        top_k.consider(
                            _TileArrays(tile[start : start + _ROWS_PER_BATCH])
                        )
                yield top_k.result()

        block_size = min(self.tile_size, _ANCHORS_PER_TILE)
        repartitioned = anchors.repartition(
            max(1, ceil(anchors.count() / (16 * self.tile_size)))
        )
        tasks = self.tiles.meetings(self.index(repartitioned, block_size, store), index)
        schema = "anchor long, anchor_id long, window long, vec_id long, score long"
        by_score = Window.partitionBy("anchor", "window").orderBy(
            F.desc("score"), "vec_id"
        )
        ranked = map_batches(tasks, scan_tiles, schema).withColumn(
            "rank", F.row_number().over(by_score)
        )
        return ranked.filter(F.col("rank") <= count)

    def _prepared(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Quantise the vectors, drop invalid rows and append each level's segment summary."""
        with np.errstate(over="ignore"):
            values = np.floor(as_matrix(tile["vector"]) * self.scale)
            is_valid = (values**2).sum(axis=1) < _MAX_SQUARED_NORM
        values = values[is_valid]
        min_dtype = np.min_scalar_type(-int(np.abs(values).max(initial=0)) - 1)
        tile = tile.drop_columns("vector").filter(is_valid)
        tile = tile.append_column("vector", as_lists(values.astype(min_dtype)))
        for level, segments in enumerate(
            self.segments or segment_counts(values.shape[1])
        ):
            for name, stats in summarise_vectors(values, segments)._asdict().items():
                tile = tile.append_column(f"{name}_{level}", as_lists(stats))
        return tile


class _TileArrays:
    """A stored tile, or a slice of one, as NumPy arrays."""

    def __init__(self, tile: pa.RecordBatch):
        def get_matrices(prefix: str) -> list[np.ndarray]:
            return [
                as_matrix(tile[name])
                for name in tile.schema.names
                if name.startswith(prefix)
            ]

        self.ids = tile["vec_id"].to_numpy()
        self.labels = tile["label"].to_numpy()
        self.values = as_matrix(tile["vector"])
        self.levels = list(
            map(SegmentSummary, get_matrices("means"), get_matrices("deviations"))
        )


def _compute_exact_scores(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(i), np.int64)
    step = 1 + _VALUES_PER_BATCH // (left.shape[1] + 1)
    for start in range(0, len(i), step):
        chunk = slice(start, start + step)
        operands = left.take(i[chunk], axis=0), right.take(j[chunk], axis=0)
        scores[chunk] = np.einsum("pd,pd->p", *operands, dtype=np.int64)
    return scores


class _TopKAccumulator:
    """Tracks the running top k rows for each score window of a block of anchors."""

    def __init__(self, anchors: pa.RecordBatch, count: int, same_label: bool):
        self._anchors = _TileArrays(anchors)
        self._numbers = anchors["anchor"]
        self._same_label = same_label
        indices = expand_counts(anchors["windows"].value_lengths().to_numpy())
        shape = len(anchors), indices[1].max() + 1
        # Anchors with fewer windows than the maximum are padded with empty windows.
        self._floors = np.full(shape, _HIGHEST)
        self._ceilings = np.full(shape, _LOWEST)
        self._floors[indices], self._ceilings[indices] = (
            anchors["windows"].flatten().flatten()
        )
        self._scores = np.full((self._floors.size, count), _LOWEST)
        self._ids = np.zeros_like(self._scores)

    def consider(self, candidates: _TileArrays) -> None:
        """Score the candidates and update the top k of every window."""
        anchors = self._anchors
        eligible = (anchors.labels[:, None] == candidates.labels) == self._same_label
        if self._same_label:
            eligible &= anchors.ids[:, None] != candidates.ids
        bounds = self._floors.min(axis=1), self._ceilings.max(axis=1)
        i, j = filter_candidate_pairs(
            anchors.levels, candidates.levels, eligible, *bounds
        )
        scores = _compute_exact_scores(anchors.values, candidates.values, i, j)
        meets_min_score = scores >= self._floors.min(axis=1)[i]
        i = i[meets_min_score]
        j = j[meets_min_score]
        scores = scores[meets_min_score, None]
        pairs, windows = np.nonzero(
            (scores >= self._floors[i]) & (scores <= self._ceilings[i])
        )
        window_ids = np.ravel_multi_index((i[pairs], windows), self._floors.shape)
        self._admit(window_ids, scores[pairs, 0], candidates.ids[j[pairs]])

    def _admit(
        self, window_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        affected = np.unique(window_ids)
        k = self._scores.shape[1]
        window_ids = np.concatenate([window_ids, affected.repeat(k)])
        scores = np.concatenate([scores, self._scores[affected].ravel()])
        ids = np.concatenate([ids, self._ids[affected].ravel()])
        order = np.lexsort((ids, ~scores, window_ids))
        top_k = order[
            np.searchsorted(window_ids[order], affected)[:, None] + np.arange(k)
        ]
        self._scores[affected], self._ids[affected] = scores[top_k], ids[top_k]
        self._floors = np.maximum(
            self._floors, self._scores[:, -1].reshape(self._floors.shape)
        )

    def result(self) -> pa.RecordBatch:
        """Return the current top k rows for each anchor and window."""
        window_ids, ranks = np.nonzero(self._scores > _LOWEST)
        anchors, windows = np.divmod(window_ids, self._floors.shape[1])
        return pa.record_batch(
            {
                "anchor": self._numbers.take(anchors),
                "anchor_id": self._anchors.ids[anchors],
                "window": windows,
                "vec_id": self._ids[window_ids, ranks],
                "score": self._scores[window_ids, ranks],
            }
        )
