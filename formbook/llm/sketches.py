"""Parity sketches of shingle sets.

A sketch is an array of 64-bit blocks, and each shingle is XORed into the block its hash selects.
Shingles shared by two sets cancel out, and any other changes one block. The Hamming distance of two
sketches, counted in blocks, is therefore at most the size of their sets' symmetric difference.

Only sketches of equal length are comparable, so sets are bucketed into power-of-two size bands, and
a pair is compared in the band of its larger set. A set near the upper bound of its band is also
sketched for the next band.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from formbook.llm.batches import lengths_to_offsets
from formbook.llm.shingles import HASH_MULTIPLIER, mix64

_FIRST_BAND_MAX_SIZE = 128
_MIN_BLOCKS = 16
# A sketch has 50% more blocks than are allowed to differ. The extra blocks let the join skip those
# that contain only boilerplate shared by many documents.
_BLOCKS_PER_DIFFERENCE = 1.5


class SketchBlocks(NamedTuple):
    """Non-empty blocks of a batch of sketches. Equal keys mean equal band, position and content."""

    keys: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class SizeBand:
    """Sets of the given ``sizes``, assigned to their own size band or, if ``upper``, the next."""

    sizes: np.ndarray
    percent: int
    upper: bool

    @property
    def _top(self) -> np.ndarray:
        exponents = np.frexp(np.maximum(self.sizes, _FIRST_BAND_MAX_SIZE) - 1)[
            1
        ].astype(np.int64)
        return 1 << (exponents + self.upper)

    @property
    def _largest_partner(self) -> np.ndarray:
        return np.minimum(self.sizes * 100 // self.percent, self._top)

    def _difference(self, combined_sizes: np.ndarray) -> np.ndarray:
        return combined_sizes * (100 - self.percent) // (100 + self.percent)

    @property
    def attends(self) -> np.ndarray:
        """Boolean mask of the sets that could have a match in the band."""
        return self._largest_partner > (self._top // 2 if self.upper else 0)

    @property
    def slack(self) -> np.ndarray:
        """Maximum Hamming distance, in blocks, between each set's sketch and that of a match."""
        return self._difference(self.sizes + self._largest_partner)

    def blocks(self, hashes: np.ndarray, rows: np.ndarray) -> SketchBlocks:
        """Sketch the eligible sets, given each shingle's hash and the row index of its set."""
        eligible, upper_bounds = self.attends, self._top
        lengths = (self._difference(2 * upper_bounds) * _BLOCKS_PER_DIFFERENCE).astype(
            np.int64
        )
        lengths = np.maximum(lengths, _MIN_BLOCKS) * eligible
        offsets = lengths_to_offsets(lengths)
        hashes = hashes[eligible[rows]]
        rows = rows[eligible[rows]]
        positions = ((hashes >> np.uint64(32)).astype(np.int64) * lengths[rows]) >> 32
        sketches = np.zeros(offsets[-1], np.uint64)
        np.bitwise_xor.at(sketches, offsets[rows] + positions, hashes)

        nonzero_indices = np.flatnonzero(sketches)
        block_rows = np.repeat(np.arange(len(lengths)), lengths)[nonzero_indices]
        block_ids = (
            nonzero_indices + (2 * upper_bounds - offsets[:-1])[block_rows]
        ).astype(np.uint64)
        keys = mix64(sketches[nonzero_indices] + block_ids * HASH_MULTIPLIER)
        # Empty blocks match far too often to be join keys. Sketches so sparse that they might match
        # only on empty blocks share one fallback key per band instead.
        sparse_rows = np.flatnonzero(
            eligible
            & (np.bincount(block_rows, minlength=len(upper_bounds)) <= self.slack)
        )
        keys = np.concatenate([keys, mix64(upper_bounds[sparse_rows])])
        return SketchBlocks(
            keys.view(np.int64), np.concatenate([block_rows, sparse_rows])
        )


def assign_size_bands(sizes: np.ndarray, percent: int) -> tuple[SizeBand, SizeBand]:
    """Return each set's own size band and the next larger one."""
    return SizeBand(sizes, percent, upper=False), SizeBand(sizes, percent, upper=True)
