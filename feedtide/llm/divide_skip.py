"""T-occurrence search over inverted lists using DivideSkip (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

from feedtide.llm.arrays import (
    sizes_to_bounds,
    filter_grouped_values,
    group_indices,
    concat_ranges,
    run_bounds,
)

# The paper's coefficient for the cost of probing a list relative to merging it.
_MU = 0.0085


class InvertedIndex:
    """Maps each token to the sorted indices of the sets containing it. Sets must be non-empty."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self._bounds = run_bounds(tokens[order])
        self._lengths = np.diff(self._bounds)
        self._tokens = tokens[order[self._bounds[:-1]]]
        self._postings = group_indices(sizes_to_bounds(self.sizes))[order]
        # Encode all posting lists in one sorted array so a single call can probe many of them.
        self._chained = group_indices(self._bounds) * len(sets) + self._postings

    def search(
        self, query: np.ndarray, min_overlap: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(index, overlap)`` for each set in ``candidate_mask`` meeting its ``min_overlap``.

        Let T be the smallest required overlap. With the L longest posting lists excluded, a match
        must appear in at least T - L of the short lists. The short lists are merged, and only the
        resulting candidates are probed in the long lists.
        """
        positions = self._tokens.searchsorted(query)
        list_ids = positions[self._tokens.take(positions, mode="clip") == query]
        candidate_mask = candidate_mask & (
            min_overlap <= np.minimum(self.sizes, len(list_ids))
        )
        if not candidate_mask.any():
            return
        threshold = int(min_overlap[candidate_mask].min())
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        max_length = self._lengths[list_ids[0]]
        n_long = min(int(threshold / (_MU * math.log2(max_length) + 1)), threshold - 1)
        long_list_offsets = np.sort(list_ids[:n_long]) * len(self.sizes)
        short_lists = self._lists(list_ids[n_long:], candidate_mask)
        for candidate, overlap in merge_skip(short_lists, threshold - n_long):
            if overlap + n_long >= min_overlap[candidate]:
                probes = long_list_offsets + candidate
                hits = (
                    self._chained.take(self._chained.searchsorted(probes), mode="clip")
                    == probes
                )
                overlap += np.count_nonzero(hits)
                if overlap >= min_overlap[candidate]:
                    yield candidate, int(overlap)

    def _lists(
        self, list_ids: np.ndarray, candidate_mask: np.ndarray
    ) -> Counter[tuple[int, ...]]:
        """Filter posting lists to candidates and count identical lists (e.g. from one passage)."""
        lengths = self._lengths[list_ids]
        postings = self._postings[concat_ranges(self._bounds[list_ids], lengths)]
        postings, bounds = filter_grouped_values(
            postings, sizes_to_bounds(lengths), candidate_mask[postings]
        )
        entries = tuple(postings.tolist())
        return Counter(
            entries[start:end]
            for start, end in pairwise(bounds.tolist())
            if start < end
        )


def merge_skip(
    list_weights: Mapping[tuple[int, ...], int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for each value in at least ``threshold`` of the sorted lists.

    ``list_weights`` maps each list to the number of times it counts. When the minimum value misses
    the threshold, more lists are popped as long as their combined weight stays below it. All popped
    lists then skip ahead to the new heap minimum.
    """
    heap = [
        (values[0], list_id, values, weight)
        for list_id, (values, weight) in enumerate(list_weights.items())
    ]
    heapify(heap)
    while heap:
        min_value, popped, count = heap[0][0], [], 0
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
            count += popped[-1][3]
        if count >= threshold:
            yield min_value, count
            target = min_value + 1
        else:
            while heap and count + heap[0][3] < threshold:
                popped.append(heappop(heap))
                count += popped[-1][3]
            if not heap:
                return
            target = heap[0][0]
        for _, list_id, values, weight in popped:
            position = bisect_left(values, target)
            if position < len(values):
                heappush(heap, (values[position], list_id, values, weight))
