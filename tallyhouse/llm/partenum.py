"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Sets are grouped into bands by size. For each band, the element domain is hash-partitioned into
parts, and each part into three cells. A signature covers a set's elements in two of a part's three
cells, and all three combinations are enumerated. One differing element leaves one signature of its
part unchanged, so it takes two to change all three. Each band has more parts than the maximum
symmetric difference between two similar sets.

Prefix filtering reduces the number of signatures emitted. All sets rank their signatures by the
same rule, rarest content first, and emit the shortest prefix that the allowed differences cannot
change entirely. Two similar sets therefore both emit their first common signature, while signatures
of empty cells and boilerplate, which dissimilar sets also share, are rarely emitted.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from tallyhouse.llm.shingles import GOLDEN_RATIO, hash_uint64

_CELLS = 3

# Default weight for elements that are not known to be frequent.
_RARE = 1 << 36


@dataclass(frozen=True)
class FrequentElements:
    """Sorted frequent `elements`, with log2 of the number of sets containing each in `levels`.

    These only affect signature ranking. The choice of elements never causes a false negative.
    """

    elements: np.ndarray
    levels: np.ndarray

    def weights(self, elements: np.ndarray) -> np.ndarray:
        """Return a positive integer inverse-frequency weight for each element."""
        weights = np.full(len(elements), _RARE)
        candidate_indices = np.flatnonzero(self._marks[self._slots(elements)])
        if len(candidate_indices):
            candidates = elements[candidate_indices]
            indices = np.minimum(
                np.searchsorted(self.elements, candidates), len(self.elements) - 1
            )
            levels = np.where(
                self.elements[indices] == candidates, self.levels[indices], 0
            )
            weights[candidate_indices] = np.maximum(_RARE >> levels.astype(np.int64), 1)
        return weights

    @cached_property
    def _marks(self) -> np.ndarray:
        """Bitmap of occupied hash slots, so most rare elements skip searching the large table."""
        occupied = np.zeros(1 << self._slot_bits, bool)
        occupied[self._slots(self.elements)] = True
        return occupied

    @property
    def _slot_bits(self) -> int:
        return len(self.elements).bit_length() + 4

    def _slots(self, elements: np.ndarray) -> np.ndarray:
        return (elements >> np.uint64(64 - self._slot_bits)).view(np.int64)


def compute_signatures(
    elements: np.ndarray, threshold: Fraction, frequent: FrequentElements
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a non-empty set and a mask of those with no rare element.

    Two sets with Jaccard similarity of at least `threshold` share a signature. They match in the
    larger set's band, so a set also emits signatures for higher bands that could contain a match.
    """
    size = len(elements)
    weights = frequent.weights(elements)
    max_diff = _max_symmetric_difference(size, threshold)
    bands = range(_size_band(size), _size_band(size + max_diff) + 1)
    signatures = [
        _compute_band_signatures(elements, weights, band, threshold, max_diff)
        for band in bands
    ]
    hashes, rarities = (
        np.concatenate(column) for column in zip(*signatures, strict=True)
    )
    return hashes.view(np.int64), rarities < _RARE


def _size_band(size: int) -> int:
    """Return the band b such that 2 ** (b - 1) < size <= 2 ** b."""
    return (size - 1).bit_length()


def _max_symmetric_difference(size: int, threshold: Fraction) -> int:
    """Return the maximum symmetric difference between a set of this size and a similar set."""
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


def _compute_band_signatures(
    elements: np.ndarray,
    weights: np.ndarray,
    band: int,
    threshold: Fraction,
    max_diff: int,
) -> tuple[np.ndarray, np.ndarray]:
    num_cells = _CELLS * (_max_symmetric_difference(1 << band, threshold) + 1)
    cells = ((elements >> np.uint64(16)) % np.uint64(num_cells)).astype(np.intp)
    salts = (
        np.arange(num_cells, dtype=np.uint64) + np.uint64(band << 40)
    ) * GOLDEN_RATIO
    hashes = hash_uint64(_subset_sums(hash_uint64(elements), cells, num_cells) + salts)
    rarities = _subset_sums(weights, cells, num_cells)
    order = np.argsort(-rarities, kind="stable")

    # It takes one differing element to change a part's first signature, and two to change them all.
    ranks = np.empty(num_cells, np.intp)
    ranks[order] = np.arange(num_cells)
    costs = np.zeros(num_cells, np.intp)
    costs[ranks.reshape(_CELLS, -1).min(axis=0)] = 1
    costs[ranks.reshape(_CELLS, -1).max(axis=0)] = 1
    prefix = order[: np.flatnonzero(costs)[max_diff] + 1]
    return hashes[prefix], rarities[prefix]


def _subset_sums(values: np.ndarray, cells: np.ndarray, num_cells: int) -> np.ndarray:
    """For each cell, sum the values in the other cells of the same part."""
    sums = np.zeros(num_cells, values.dtype)
    np.add.at(sums, cells, values)
    sums = sums.reshape(_CELLS, -1)
    return (sums.sum(axis=0) - sums).reshape(-1)
