"""Word-level suffix array over one document shard, with vectorized search for all suffixes of the test items."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from quayside.llm.words import Words


class Match(NamedTuple):
    """A span of `length` words found at word offset `start` in a document and `item_start` in a test item."""

    document: int
    start: int
    item: int
    item_start: int
    length: int


class SuffixArray:
    """Sorted suffixes of a shard. Each document ends in a unique sentinel, so matches never span documents."""

    def __init__(self, words: Words):
        doc_ids = np.arange(len(words.counts))
        self._vocabulary = words.vocabulary
        self._tokens = np.insert(
            words.ids, words.offsets[1:], len(words.vocabulary) + doc_ids
        )
        self._firsts = words.offsets[:-1] + doc_ids
        self._order = build_suffix_array(self._tokens)

    def matches(self, items: Words, min_length: int) -> Iterator[Match]:
        """Yield every maximal match that has at least `min_length` words or covers an entire shorter item.

        Each test suffix starts with the whole array as its search range and narrows it one word at a time by
        binary search. Training suffixes that leave the range at a given depth match exactly that many words.
        """
        vocab_map = (
            pc.index_in(items.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        query = np.insert(vocab_map[items.ids], items.offsets[1:], -1)
        item_ids = items.owners
        item_starts = np.arange(len(item_ids)) - items.offsets[item_ids]
        query_pos = np.arange(len(item_ids)) + item_ids
        min_lengths = np.minimum(items.counts, min_length)[item_ids]
        active = np.flatnonzero(items.counts[item_ids] - item_starts >= min_lengths)
        low, high, depth = (
            np.zeros(len(active), np.intp),
            np.full(len(active), len(self._order)),
            0,
        )
        while len(active):
            targets = query[query_pos[active] + depth]
            new_low = self._bisect(low, high, depth, targets)
            new_high = self._bisect(new_low, high, depth, targets + 1)
            eligible = np.flatnonzero(depth >= min_lengths[active])
            for starts, ends in ((low, new_low), (new_high, high)):
                range_ids, indices = _expand_ranges(starts[eligible], ends[eligible])
                suffixes = active[eligible[range_ids]]
                positions = self._order[indices]
                is_left_maximal = (
                    self._tokens[positions - 1] != query[query_pos[suffixes] - 1]
                )
                suffixes = suffixes[is_left_maximal]
                positions = positions[is_left_maximal]
                doc_ids = np.searchsorted(self._firsts, positions, "right") - 1
                columns = (
                    doc_ids,
                    positions - self._firsts[doc_ids],
                    item_ids[suffixes],
                    item_starts[suffixes],
                )
                yield from (
                    Match(*row, depth)
                    for row in zip(*(column.tolist() for column in columns))
                )
            has_match = new_low < new_high
            active, low, high, depth = (
                active[has_match],
                new_low[has_match],
                new_high[has_match],
                depth + 1,
            )

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first suffix in each range whose token at `depth` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self._tokens[self._order[middle] + depth] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
            active = active[low[active] < high[active]]
        return low


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson-Sadakane). The last token must be unique."""
    size = len(tokens)
    order = np.argsort(tokens)
    unresolved = np.arange(size)
    rank = np.empty(size, np.int64)
    keys, step = tokens[order], 1
    while len(unresolved):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[order[unresolved]] = np.maximum.accumulate(unresolved * is_group_start)
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = order[unresolved]
        keys = rank[suffixes] * size + rank[suffixes + step]
        key_order = np.argsort(keys)
        order[unresolved], keys, step = suffixes[key_order], keys[key_order], 2 * step
    return order


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (ends - np.cumsum(ends - starts))[range_ids],
    )
