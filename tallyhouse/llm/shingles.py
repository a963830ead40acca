"""Word shingle sets stored as sorted 64-bit hashes, and their exact pairwise intersection sizes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.batches import concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Shingles shared by more than this fraction of all pairs are counted by matrix multiplication.
_DENSE_SHARE = 1 / 512
_DENSE_COLUMNS = 1024
_SPARSE_PAIRS = 2**21


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct hashed shingles of `shingle_size` words in each text.

    A shorter text yields a single shingle, and null yields none. Words are split on ASCII
    whitespace, and only ASCII letters are lowercased.
    """
    return [
        _compute_shingles(text or b"", shingle_size)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _compute_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    num_shingles = max(1, len(hashes) - shingle_size + 1)
    shingles = hashes[:num_shingles]
    for offset in range(1, min(shingle_size, len(hashes))):
        shingles = shingles * GOLDEN_RATIO + hashes[offset : offset + num_shingles]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


class InvertedSets:
    """An inverted index from each element to the sets that contain it.

    The posting list for `elements[i]` is `owners[starts[i] : starts[i] + counts[i]]`.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(elements) for elements in sets])
        elements = np.concatenate(sets)
        order = np.argsort(elements)
        elements = elements[order]
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.starts = np.flatnonzero(np.append(True, elements[1:] != elements[:-1]))
        self.counts = np.diff(self.starts, append=len(elements))
        self.elements = elements[self.starts]

    def overlaps(self, other: "InvertedSets") -> np.ndarray:
        """Return the matrix of intersection sizes between these sets and those in `other`."""
        positions = np.minimum(
            np.searchsorted(self.elements, other.elements), len(self.elements) - 1
        )
        right_idx = np.flatnonzero(self.elements[positions] == other.elements)
        left_idx = positions[right_idx]
        sizes = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        pair_counts = self.counts[left_idx] * other.counts[right_idx]
        is_dense = pair_counts > _DENSE_SHARE * sizes.size

        dense_idx = np.flatnonzero(is_dense)
        for start in range(0, len(dense_idx), _DENSE_COLUMNS):
            batch = dense_idx[start : start + _DENSE_COLUMNS]
            product = (
                self._incidence(left_idx[batch]) @ other._incidence(right_idx[batch]).T
            )
            sizes += product.astype(np.int64)

        sparse_idx = np.flatnonzero(~is_dense)
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(pair_counts[sparse_idx]) // _SPARSE_PAIRS))
            + 1
        )
        for batch in np.split(sparse_idx, split_points) if len(sparse_idx) else ():
            matched = np.repeat(right_idx[batch], self.counts[left_idx[batch]])
            rows = np.repeat(self._owners_of(left_idx[batch]), other.counts[matched])
            np.add.at(
                sizes.reshape(-1), rows * sizes.shape[1] + other._owners_of(matched), 1
            )
        return sizes

    def _owners_of(self, indices: np.ndarray) -> np.ndarray:
        return self.owners[concat_ranges(self.starts[indices], self.counts[indices])]

    def _incidence(self, indices: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.sizes), len(indices)), np.float32)
        matrix[
            self._owners_of(indices),
            np.repeat(np.arange(len(indices)), self.counts[indices]),
        ] = 1
        return matrix
