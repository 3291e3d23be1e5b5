"""Binary tries for Hamming distance joins on 64-bit keys."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, concat_ranges

# Maximum number of node pairs expanded per step; the rest stay on the stack.
FRONTIER = 1 << 15


@dataclass(frozen=True)
class Tries:
    """Path-compressed tries, one array entry per node; node `i` is the root of the `i`-th trie.

    A node covers `size` sorted keys starting at index `first`. `ones` and `zeros` are masks of the bits
    that are set and clear in all of those keys: the common prefix plus any other shared bits. The
    children of an internal node are `child` and `child + 1`.
    """

    first: np.ndarray
    size: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray
    child: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, offsets: np.ndarray) -> Tries:
        """Build one trie per run of keys between consecutive offsets. Each run must be strictly increasing."""
        levels, num_nodes = [], 0
        first, size = offsets[:-1], np.diff(offsets)
        while len(first):
            node_keys = keys[concat_ranges(first, size)]
            starts = sizes_to_offsets(size)[:-1]
            ones = np.bitwise_and.reduceat(node_keys, starts)
            zeros = np.bitwise_and.reduceat(~node_keys, starts)
            is_internal = size > 1
            num_nodes = num_nodes + len(first)
            levels.append(
                (first, size, ones, zeros, num_nodes + 2 * (np.cumsum(is_internal) - 1))
            )

            branching_bit = np.repeat(_highest_bit(~(ones | zeros)), size)
            left_size = np.add.reduceat(
                node_keys & branching_bit == 0, starts, dtype=np.int64
            )[is_internal]
            first = np.column_stack(
                [first[is_internal], first[is_internal] + left_size]
            ).ravel()
            size = np.column_stack([left_size, size[is_internal] - left_size]).ravel()
        return cls(*map(np.concatenate, zip(*levels)))

    def join(
        self, a: np.ndarray, b: np.ndarray, budget: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all key pairs under `a[i]` and `b[i]` with Hamming distance at most `budget`.

        Both subtrees are traversed together. Each step fixes more bits, and a node pair is pruned
        once its mismatched bits exceed the budget. A node may be joined with itself, in which case
        each pair of distinct keys under it is yielded once.
        """
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            if len(a) > FRONTIER:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2))
                continue
            min_distance = np.bitwise_count(
                (self.ones[a] & self.zeros[b]) | (self.zeros[a] & self.ones[b])
            )
            a = a[min_distance <= budget]
            b = b[min_distance <= budget]
            swap = self.size[a] < self.size[b]
            larger = np.where(swap, b, a)
            smaller = np.where(swap, a, b)
            is_internal = self.size[larger] > 1
            is_self_pair = a == b

            if (is_match := ~is_internal & ~is_self_pair).any():
                yield self.first[a[is_match]], self.first[b[is_match]]
            if is_internal.any():
                child = self.child[larger[is_internal & ~is_self_pair]]
                other = smaller[is_internal & ~is_self_pair]
                shared_child = self.child[a[is_internal & is_self_pair]]
                stack.append(
                    (
                        np.concatenate(
                            [
                                child,
                                child + 1,
                                shared_child,
                                shared_child,
                                shared_child + 1,
                            ]
                        ),
                        np.concatenate(
                            [
                                other,
                                other,
                                shared_child,
                                shared_child + 1,
                                shared_child + 1,
                            ]
                        ),
                    )
                )


def _highest_bit(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> shift)
    return values ^ (values >> 1)
