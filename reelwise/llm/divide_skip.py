"""T-occurrence search over one shard's inverted index using DivideSkip (Li, Lu and Lu, ICDE 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from reelwise.functions.arrays import run_starts
from reelwise.llm.texts import segment_ids

# Cost of a binary search probe relative to a heap operation, used to choose the number of long lists.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token to a sorted posting list of set ids. ``bounds`` delimits the sets within ``tokens``."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        starts = run_starts(tokens[order])
        postings = segment_ids(bounds)[order]
        self._n_sets = len(bounds) - 1
        self._tokens = tokens[order[starts]]
        self._bounds = np.append(starts, len(order))
        self._members = memoryview(postings)
        # Flatten the posting lists into one sorted array so that a single call can probe many of them.
        self._entries = segment_ids(self._bounds) * self._n_sets + postings

    def search(
        self, query: np.ndarray, threshold: int, eligible: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for each ``eligible`` set sharing at least ``threshold`` tokens with the query.

        The longest posting lists, too few to reach the threshold on their own, are excluded from the merge. Merging
        the short lists produces candidates, which are then looked up in the long ones. The caller may clear entries
        of the ``eligible`` mask while iterating.
        """
        list_ids = np.searchsorted(self._tokens, query).clip(max=len(self._tokens) - 1)
        list_ids = list_ids[self._tokens[list_ids] == query]
        if len(list_ids) < threshold:
            return
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        n_long = min(
            threshold - 1, int(threshold / (_PROBE_COST * math.log2(lengths.max()) + 1))
        )
        short_lists, long_lists = np.split(
            list_ids[np.argsort(lengths, kind="stable")], [len(list_ids) - n_long]
        )
        long_lists = np.sort(long_lists) * self._n_sets
        for set_id, count in self._merge_skip(
            short_lists, threshold - n_long, eligible
        ):
            probes = long_lists + set_id
            count += np.count_nonzero(
                self._entries.take(np.searchsorted(self._entries, probes), mode="clip")
                == probes
            )
            if count >= threshold:
                yield set_id, count

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, eligible: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, count)`` for eligible sets in at least ``threshold`` of the given lists, using MergeSkip."""
        postings = self._members
        cursors = zip(
            self._bounds[list_ids].tolist(), self._bounds[list_ids + 1].tolist()
        )
        heap = [(postings[pos], pos, end) for pos, end in cursors]
        heapq.heapify(heap)
        while len(heap) >= threshold:
            set_id, popped = heap[0][0], []
            while heap and heap[0][0] == set_id:
                popped.append(heapq.heappop(heap))
            if len(popped) >= threshold:
                if eligible[set_id]:
                    yield set_id, len(popped)
                target = set_id + 1
            else:
                # No set id below the head of the next list can reach the threshold.
                popped += [
                    heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))
                ]
                target = heap[0][0]
            if (
                target == len(eligible)
                or not eligible[target := target + int(eligible[target:].argmax())]
            ):
                return
            for _, pos, end in popped:
                pos = bisect_left(postings, target, pos, end)
                if pos < end:
                    heapq.heappush(heap, (postings[pos], pos, end))
