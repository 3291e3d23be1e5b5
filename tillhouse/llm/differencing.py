"""Multiway number partitioning by largest differencing (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Iterable

# A subset's sum and its item indices.
Subset = tuple[int, tuple[int, ...]]


def difference(partitions: Iterable[list[Subset]], num_subsets: int) -> list[Subset]:
    """Merge partial partitions into one partition of at most `num_subsets` subsets with nearly equal sums.

    A partition lists its non-empty subsets in ascending order of sum; a single item is a valid
    partition. The two partitions with the largest spread of sums are merged repeatedly until one
    remains, pairing the largest subsets with the smallest so that their imbalances cancel.
    """

    def make_heap_entry(
        index: int, subsets: list[Subset]
    ) -> tuple[int, int, list[Subset]]:
        min_sum = subsets[0][0] if len(subsets) == num_subsets else 0
        return min_sum - subsets[-1][0], index, subsets

    heap = [
        make_heap_entry(index, list(subsets))
        for index, subsets in enumerate(partitions)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, index, partition = heapq.heappop(heap)
        heapq.heapreplace(
            heap,
            make_heap_entry(index, _merge_subsets(partition, heap[0][2], num_subsets)),
        )
    return heap[0][2] if heap else []


def _merge_subsets(
    target: list[Subset], source: list[Subset], num_subsets: int
) -> list[Subset]:
    """Merge in place into the longer list. The largest subsets of each fill the other's empty slots."""
    if len(target) < len(source):
        target, source = source, target
    overlap = len(target) + len(source) - num_subsets
    if overlap > 0:
        pairs = zip(target[overlap - 1 :: -1], source)
        source[:overlap] = [
            (left[0] + right[0], left[1] + right[1]) for left, right in pairs
        ]
        del target[:overlap]
    for subset in source:
        insort(target, subset)
    return target
