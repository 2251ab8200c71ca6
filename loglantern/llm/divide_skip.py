"""T-occurrence search over inverted lists with DivideSkip (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from loglantern.llm.words import isin_sorted

# The paper's ratio of the cost of probing a posting list to the cost of merging it.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each element to a sorted posting list of the ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(elements) for elements in sets])
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        sorted_elements = elements[order]
        is_list_start = np.concatenate(
            [[True], sorted_elements[1:] != sorted_elements[:-1]]
        )
        list_ids = np.cumsum(is_list_start) - 1
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)[order]
        # Lists are concatenated and `_keys` is sorted, so one binary search can probe any list.
        self._keys = list_ids * len(sets) + set_ids
        self._postings = memoryview(set_ids)
        self._starts = np.flatnonzero(is_list_start)
        list_ids_by_set = np.empty_like(list_ids)
        list_ids_by_set[order] = list_ids
        self._lists_of = np.split(list_ids_by_set, np.cumsum(self.sizes)[:-1])

    def search(
        self, query_id: int, min_overlaps: np.ndarray, candidates: list[int]
    ) -> Iterator[int]:
        """Yield each candidate id sharing at least `min_overlaps[id]` elements with set `query_id`.

        `candidates` must be sorted in ascending order. The caller may remove entries while
        iterating, and those are then skipped.
        """
        list_ids = self._lists_of[query_id]
        n_sets = len(self.sizes)
        starts = self._starts[list_ids]
        ends = self._keys.searchsorted(list_ids * n_sets + candidates[-1] + 1)
        lengths = ends - starts
        by_length = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        threshold = int(min_overlaps[candidates].min())
        if len(by_length) < threshold:
            return
        max_length = lengths[by_length[-1]]
        n_long = min(
            threshold - 1, int(threshold / (_PROBE_COST * math.log2(max_length) + 1))
        )
        short_lists, long_lists = np.split(by_length, [len(by_length) - n_long])
        long_keys = list_ids[long_lists] * n_sets

        def next_candidate(set_id: int) -> int:
            idx = bisect_left(candidates, set_id)
            return candidates[idx] if idx < len(candidates) else n_sets

        cursors = zip(starts[short_lists].tolist(), ends[short_lists].tolist())
        for set_id, hits in _merge_skip(
            self._postings, cursors, threshold - n_long, next_candidate
        ):
            missing = min_overlaps[set_id] - hits
            if (
                missing <= n_long
                and isin_sorted(self._keys, long_keys + set_id).sum() >= missing
            ):
                yield set_id


def _merge_skip(
    postings: Sequence[int],
    cursors: Iterator[tuple[int, int]],
    threshold: int,
    next_candidate: Callable[[int], int],
) -> Iterator[tuple[int, int]]:
    """Yield each candidate that occurs in at least `threshold` posting lists, with its count."""
    heap = [(postings[start], start, end) for start, end in cursors]
    heapify(heap)
    while len(heap) >= threshold:
        value = heap[0][0]
        target = next_candidate(value)
        popped = []
        while heap and heap[0][0] < max(target, value + 1):
            popped.append(heappop(heap))
        if target == value:
            if len(popped) >= threshold:
                yield value, len(popped)
                target = next_candidate(value + 1)
            else:
                # No value below the head of the `threshold`-th list can be in enough lists.
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target = heap[0][0]
        for _, start, end in popped:
            start = bisect_left(postings, target, start, end)
            if start < end:
                heappush(heap, (postings[start], start, end))
