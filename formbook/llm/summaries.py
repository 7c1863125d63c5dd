"""Inner product bounds from the means and standard deviations of vector segments.

Over a segment of n values, ``x . y = n * mean(x) * mean(y) + n * cov(x, y)``, and the absolute
covariance is at most the product of the two standard deviations. Summing over segments gives lower
and upper bounds on the inner product, which tighten as segments shrink (Hwang, Han and Ahn, 2012).
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

import numpy as np

from formbook.llm.tiles import pairwise_dot_products

# Summaries are in single precision, so bounds are widened by this fraction of the norms' product.
_ROUNDING_MARGIN = 1e-3
# Segments per dimension at each level. The last level can distinguish even non-smooth vectors.
_LEVEL_FRACTIONS = (1 / 16, 1 / 4, 7 / 8)
# Approximate cost of bounding an individual pair, relative to one pair in a matrix product.
_PAIR_COST = 32


class SegmentSummary(NamedTuple):
    """Segment statistics, one row per vector, scaled by the square root of the segment length.

    No deviation is stored for single-value segments.
    """

    means: np.ndarray
    deviations: np.ndarray


def segment_counts(dim: int) -> list[int]:
    """Return the segment count at each level for vectors of dimension ``dim``, coarsest first."""
    return sorted({max(1, ceil(fraction * dim)) for fraction in _LEVEL_FRACTIONS})


def summarise_vectors(vectors: np.ndarray, num_segments: int) -> SegmentSummary:
    """Summarise each row in ``num_segments`` near-equal segments, capped at one per value."""
    values = vectors.astype(np.float64)
    offsets = np.unique(np.arange(num_segments + 1) * values.shape[1] // num_segments)
    means = np.add.reduceat(values, offsets[:-1], axis=1) / np.sqrt(np.diff(offsets))
    sum_squares = np.add.reduceat(values**2, offsets[:-1], axis=1)
    variances = (sum_squares - means**2).clip(0)[:, np.diff(offsets) > 1]
    # The rounding margin acts as the deviation of one extra segment.
    variances = np.column_stack([variances, _ROUNDING_MARGIN * sum_squares.sum(axis=1)])
    return SegmentSummary(
        means.astype(np.float32), np.sqrt(variances).astype(np.float32)
    )


def compute_product_bounds(
    left: SegmentSummary, right: SegmentSummary, i: np.ndarray, j: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner products of ``left[i]`` and ``right[j]``."""
    centre = pairwise_dot_products(left.means, right.means, i, j)
    radius = pairwise_dot_products(left.deviations, right.deviations, i, j)
    return centre - radius, centre + radius


def filter_candidate_pairs(
    left: Sequence[SegmentSummary],
    right: Sequence[SegmentSummary],
    mask: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose inner product may lie between ``lower`` and ``upper``.

    Thresholds are per left vector. ``mask`` selects the pairs to consider, with one row per left
    vector. Summaries are ordered coarsest first. While many pairs remain, each level bounds the
    whole block with two matrix products. Later levels check only the remaining candidates.
    """
    # Rounding is monotonic, so the cast can't move a threshold past a bound.
    lower = lower.astype("f4")
    upper = upper.astype("f4")
    levels = zip(left, right)
    for lhs, rhs in levels:
        centre = lhs.means @ rhs.means.T
        radius = lhs.deviations @ rhs.deviations.T
        mask = mask & (centre + radius >= lower[:, None])
        mask &= centre - radius <= upper[:, None]
        if _PAIR_COST * np.count_nonzero(mask) < mask.size:
            break
    i, j = np.divmod(np.flatnonzero(mask), mask.shape[1])
    for summaries in levels:
        min_products, max_products = compute_product_bounds(*summaries, i, j)
        is_candidate = (max_products >= lower[i]) & (min_products <= upper[i])
        i, j = i[is_candidate], j[is_candidate]
    return i, j
