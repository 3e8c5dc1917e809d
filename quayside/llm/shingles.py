"""Word shingles for a block of texts, hashed for sketches or dictionary-encoded for exact set comparison."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from quayside.llm.words import to_binary_array, split_words

_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class Shingles:
    """Word n-grams of length `width` for each text. A shorter text has one shingle, or none if it has no words."""

    windows: np.ndarray
    ranges: list[slice]
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        words = split_words(texts)
        pad_id = len(words.vocabulary)
        padded = np.insert(words.ids, np.repeat(words.offsets, width), pad_id)
        starts = words.offsets[:-1] + width * np.arange(1, len(texts) + 1)
        ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
        ranges = list(map(slice, starts.tolist(), ends.tolist()))
        return cls(sliding_window_view(padded, width), ranges, words.vocabulary)

    def hashed_sets(self) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. Hashes are comparable across blocks."""
        word_hashes = np.array(
            [
                *map(xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)),
                0,
            ],
            np.uint64,
        )
        hashes = np.zeros(len(self.windows), np.uint64)
        for ids in self.windows.T:
            hashes += word_hashes[ids]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        return self._sets(hashes.view(np.int64))

    def exact_sets(self) -> list[np.ndarray]:
        """Return each text's shingles as collision-free integer ids, comparable only within this block."""
        rows = np.ascontiguousarray(self.windows)
        shingles = to_binary_array(
            rows, np.arange(len(rows) + 1) * rows.shape[1] * rows.itemsize
        )
        return self._sets(shingles.dictionary_encode().indices.to_numpy())

    def _sets(self, values: np.ndarray) -> list[np.ndarray]:
        return [_distinct(values[text_range]) for text_range in self.ranges]


def cluster_by_jaccard(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each exact set with the lowest index in its connected component, linking at Jaccard >= `threshold`."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    overlaps = _intersection_sizes(sets, sizes)
    adjacency = (
        overlaps * threshold.denominator
        >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
    )
    cluster_ids = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if cluster_ids[root] < 0 else []
        while len(frontier):
            cluster_ids[frontier] = root
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (cluster_ids < 0)
            )
    return cluster_ids


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes. Only off-diagonal entries are valid.

    Multiplies the incidence matrix of shared shingles by its transpose, one block of columns at a time.
    """
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets)
    is_shared = np.bincount(shingles) > 1
    set_ids = set_ids[is_shared[shingles]]
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    num_shared = is_shared.sum()
    step = _MATRIX_CELLS // len(sets)
    for start in range(0, num_shared, step):
        in_block = (start <= columns) & (columns < start + step)
        block = np.zeros((len(sets), min(step, num_shared - start)), np.float32)
        block[set_ids[in_block], columns[in_block] - start] = 1
        overlaps += (block @ block.T).astype(np.int64)
    return overlaps
