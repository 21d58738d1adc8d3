"""DivideSkip T-occurrence search (Li, Lu and Lu, ICDE 2008): find the sets in at least T of a query's posting lists."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from maskline.llm.arrays import (
    lookup_sorted,
    filter_offsets,
    offsets_of,
    row_indices,
    run_start_mask,
    spans,
)

# Cost of probing a long posting list relative to merging, as measured in the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each element to a sorted posting list of the ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(elements) for elements in sets])
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        starts = np.flatnonzero(run_start_mask(elements[order]))
        self._elements = elements[order[starts]]
        self._list_numbers = np.arange(len(starts))
        self._offsets = np.append(starts, len(order))
        self._members = row_indices(offsets_of(self.sizes))[order]
        # Encode (list id, set id) as a sorted composite key so that a single binary search can probe any list.
        self._entries = row_indices(self._offsets) * len(sets) + self._members

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray, is_eligible: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return (set id, overlap) for each eligible set whose overlap with `query` meets its `min_overlaps` entry."""
        list_ids = lookup_sorted(self._elements, self._list_numbers, query, -1)
        list_ids = list_ids[list_ids >= 0]
        is_eligible = is_eligible & (
            min_overlaps <= np.minimum(self.sizes, len(list_ids))
        )
        if not is_eligible.any():
            return []
        lengths = self._offsets[list_ids + 1] - self._offsets[list_ids]
        threshold = int(min_overlaps[is_eligible].min())
        num_long_lists = min(
            threshold - 1, int(threshold / (_PROBE_COST * math.log2(lengths.max()) + 1))
        )
        short_indices, long_indices = np.split(
            np.argsort(lengths), [len(list_ids) - num_long_lists]
        )

        postings = self._members[
            spans(self._offsets[list_ids[short_indices]], lengths[short_indices])
        ]
        offsets = filter_offsets(
            is_eligible[postings], offsets_of(lengths[short_indices])
        )
        merged = list(
            merge_skip(
                postings[is_eligible[postings]].tolist(),
                offsets.tolist(),
                threshold - num_long_lists,
            )
        )
        if not merged:
            return []
        candidates, overlaps = np.array(merged).T
        probe_keys = (
            np.sort(list_ids[long_indices])[:, None] * len(self.sizes) + candidates
        )
        overlaps = overlaps + (
            lookup_sorted(self._entries, self._entries, probe_keys, -1) >= 0
        ).sum(axis=0)
        is_match = overlaps >= min_overlaps[candidates]
        return list(zip(candidates[is_match].tolist(), overlaps[is_match].tolist()))


def merge_skip(
    postings: list[int], offsets: list[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield (id, count) for each id that occurs in at least `threshold` of the sorted lists delimited by `offsets`.

    If the smallest id occurs in too few lists, no id below the `threshold`-th smallest list head can qualify, so
    the lists with smaller heads skip ahead to that value.
    """
    heap = sorted(
        (postings[start], start, end) for start, end in pairwise(offsets) if start < end
    )
    while len(heap) >= threshold:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            yield min_id, len(popped)
            target = min_id + 1
        else:
            popped += [heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, position, end in popped:
            if (position := bisect_left(postings, target, position, end)) < end:
                heapq.heappush(heap, (postings[position], position, end))
