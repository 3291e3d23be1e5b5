"""Word tokenization on ASCII whitespace. A null text has no words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_count, regexp_substr, zeroifnull

from tillhouse.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets, mix64

SPACE = ord(" ")


def word_count(text_col: str) -> Column:
    return zeroifnull(regexp_count(text_col, lit(r"\S+"))).cast("bigint")


def first_words(text_col: str, num_words: Column) -> Column:
    """Return the first `num_words` words of the text, preserving the original whitespace."""
    return regexp_substr(
        text_col, concat(lit(r"\A(?:\s*+\S++){"), num_words.cast("string"), lit("}+"))
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    `data` holds the UTF-8 words, each followed by one space. `starts` holds each word's offset in `data`,
    and `bounds` the index of each text's first word. Both have an extra entry marking the end.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets[1:], SPACE)
        is_whitespace = (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))
        after_word = np.concatenate([[False], ~is_whitespace[:-1]])
        text_starts = offsets[:-1] + np.arange(len(texts))
        counts = np.add.reduceat(
            is_whitespace & after_word, text_starts, dtype=np.int64
        )
        data[is_whitespace] = SPACE
        data = data[~is_whitespace | after_word]
        return cls(
            data,
            np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]),
            sizes_to_offsets(counts),
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def phrases(
        self, start_indices: np.ndarray, num_words: np.ndarray | int
    ) -> Iterator[bytes]:
        """Return the n-gram of `num_words` words at each start index, as UTF-8 joined by single spaces."""
        starts = memoryview(self.starts[start_indices])
        ends = memoryview(self.starts[start_indices + num_words] - 1)
        return map(self.data.tobytes().__getitem__, map(slice, starts, ends))

    def phrase_hashes(
        self, start_indices: np.ndarray, num_words: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Return the XXH64 hash of each n-gram produced by `phrases`."""
        return np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                self.phrases(start_indices, num_words),
                repeat(seed),
            ),
            np.uint64,
            len(start_indices),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Most words are short enough to hash from their first and last eight bytes."""
        starts = self.starts[:-1]
        sizes = np.diff(self.starts) - 1
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=1)
        excess_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
        head = windows[starts] << excess_bits
        tail = windows[starts + np.maximum(sizes - 8, 0)] << excess_bits
        hashes = mix64(mix64(mix64(head) + sizes.astype(np.uint64)) + tail)
        long_word_indices = np.flatnonzero(sizes > 16)
        hashes[long_word_indices] = self.phrase_hashes(long_word_indices, 1)
        return hashes

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by `keep_mask`, joined by single spaces."""
        sizes = np.diff(self.starts)
        data = self.data[np.repeat(keep_mask, sizes)]
        offsets = sizes_to_offsets(sizes * keep_mask)[self.bounds]
        has_words = np.diff(offsets) > 0
        data = np.delete(data, offsets[1:][has_words] - 1)
        return to_binary_array(data, offsets - sizes_to_offsets(has_words)).view(
            pa.large_string()
        )
