"""Recompression (Jeż, JACM 2016): locally consistent parsing of word sequences.

Rounds alternately replace runs of one symbol, and pairs of a "left" and a "right" symbol, with new
symbols. A symbol's name is a hash of what it replaces, and a hash of its name and the round makes it
left or right. Names are therefore global without a shared dictionary, and every task parses a
passage identically except near its boundaries.

To bound these boundary effects, each symbol tracks its context: the range of words that determines
whether the symbol is created. The symbol occurs wherever those words occur.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import mix64

# Each round shortens the sequence by about a quarter, so the final symbols average ten words.
ROUNDS = 8
NO_ANCHOR = 0


class Symbols(NamedTuple):
    """A parsed sequence. Symbol `i` spans words `edge[i]` to `edge[i + 1]`, with context `low[i]` to `high[i]`."""

    name: np.ndarray
    edge: np.ndarray
    low: np.ndarray
    high: np.ndarray


def select_window_anchors(
    words: np.ndarray, window: int, anchor_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the name and position of an anchor symbol inside the window starting at each word.

    Only symbols whose context lies inside the window are candidates, so the choice depends only on
    the window's words: identical windows have the same anchor at the same offset. Symbols of at
    least `anchor_words` words are preferred because they rarely recur by chance, then those with
    narrow contexts because many neighbouring windows can share them. A window with no candidate gets
    `NO_ANCHOR` at its start. Entries for windows that extend past the end of the input are undefined.
    """
    positions = np.arange(len(words) + 1, dtype=np.int32)
    symbols = Symbols(words, positions, positions[:-1], positions[1:])
    names = [np.full(1, NO_ANCHOR, np.uint64)]
    starts = [positions[:1]]
    range_max = _RangeMaximum(len(words), window)
    for round_idx in range(ROUNDS if len(words) else 0):
        symbols, pair_idx = _compress_pairs(_compress_runs(symbols, words), round_idx)
        pair_idx = pair_idx[symbols.high[pair_idx] - symbols.low[pair_idx] <= window]
        candidate_ids = sum(map(len, names)) + np.arange(len(pair_idx), dtype=np.uint64)
        names.append(symbols.name[pair_idx])
        starts.append(symbols.edge[pair_idx])

        low = symbols.low[pair_idx]
        high = symbols.high[pair_idx]
        length = np.minimum(
            symbols.edge[pair_idx + 1] - starts[-1], min(anchor_words, 15)
        )
        priority = (length * 16 + (window - (high - low)) * 16 // window).astype(
            np.uint64
        )
        range_max.offer(
            high - window, low, priority << 56 | names[-1] >> 40 << 32 | candidate_ids
        )
    anchor_ids = range_max.result().astype(np.uint32)
    return np.concatenate(names)[anchor_ids], np.where(
        anchor_ids, np.concatenate(starts)[anchor_ids], positions[:-1]
    )


def _compress_runs(symbols: Symbols, words: np.ndarray) -> Symbols:
    """Replace each maximal run of equal symbols with a single symbol."""
    name, edge, low, high = symbols
    first_word = words[edge[:-1]]
    last_word = words[edge[1:] - 1]
    same_first = first_word[1:] == first_word[:-1]
    same_last = last_word[1:] == last_word[:-1]
    # One word is usually enough to distinguish a neighbouring symbol. Otherwise include its whole context.
    low = np.minimum(
        low,
        np.concatenate([low[:1] - 1, np.where(same_last, low[:-1], edge[1:-1] - 1)]),
    )
    high = np.maximum(
        high,
        np.concatenate([np.where(same_first, high[1:], edge[1:-1] + 1), high[-1:] + 1]),
    )

    is_repeat = (name[1:] == name[:-1]) & same_first & same_last
    if not is_repeat.any():
        return Symbols(name, edge, low, high)
    run_offsets = np.flatnonzero(np.concatenate([[True], ~is_repeat, [True]]))
    run_starts = run_offsets[:-1]
    run_lengths = np.diff(run_offsets).astype(np.uint64)
    new_names = np.where(
        run_lengths > 1, mix64(name[run_starts] ^ mix64(run_lengths)), name[run_starts]
    )
    return Symbols(
        new_names,
        edge[run_offsets],
        np.minimum.reduceat(low, run_starts),
        np.maximum.reduceat(high, run_starts),
    )


def _compress_pairs(symbols: Symbols, round_idx: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair into one symbol; return the new parse and the merged symbols' indices."""
    name, edge, low, high = symbols
    is_left = (name >> round_idx) & 1 == 1
    # A left symbol depends on its successor and a right symbol on its predecessor, even if they do not merge.
    neighbour_idx = np.arange(len(name)) + 2 * is_left
    low = np.minimum(low, np.concatenate([low[:1] - 1, low, low[-1:]])[neighbour_idx])
    high = np.maximum(
        high, np.concatenate([high[:1], high, high[-1:] + 1])[neighbour_idx]
    )

    offsets = np.flatnonzero(
        np.concatenate([[True], ~is_left[:-1] | is_left[1:], [True]])
    )
    starts = offsets[:-1]
    pair_idx = np.flatnonzero(np.diff(offsets) == 2)
    new_names = name[starts]
    new_names[pair_idx] = mix64(
        new_names[pair_idx] * np.uint64(3) + name[starts[pair_idx] + 1]
    )
    return Symbols(new_names, edge[offsets], low[starts], high[starts]), pair_idx


class _RangeMaximum:
    """A reverse sparse table that computes the maximum at each position over a set of range updates.

    Each range is covered by two intervals whose length is a power of two. `result` propagates their
    values down, halving the intervals at each level.
    """

    def __init__(self, size: int, max_range_length: int) -> None:
        self._levels = np.zeros((max_range_length.bit_length(), size), np.uint64)

    def offer(self, first: np.ndarray, last: np.ndarray, values: np.ndarray) -> None:
        first = np.maximum(first, 0)
        non_empty = first <= last
        first = first[non_empty]
        last = last[non_empty]
        values = values[non_empty]
        level = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        for start in (first, last + 1 - (1 << level)):
            np.maximum.at(
                self._levels.ravel(), level * self._levels.shape[1] + start, values
            )

    def result(self) -> np.ndarray:
        for level in range(len(self._levels) - 1, 0, -1):
            upper = self._levels[level]
            lower = self._levels[level - 1]
            half = 1 << (level - 1)
            np.maximum(lower, upper, out=lower)
            np.maximum(lower[half:], upper[:-half], out=lower[half:])
        return self._levels[0]
