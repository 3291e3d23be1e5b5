"""Linear softmax classifier over averaged hashed subword embeddings (fastText; Joulin et al., EACL 2017)."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)

BUCKET_BITS = 17
DIMENSIONS = 16
# Subwords are byte n-grams of these lengths, taken from a word padded with a space on each side.
SUBWORD_BYTES = (2, 3, 4)
# Padding bucket for n-grams that are not valid subwords. Its embedding stays zero.
NOTHING = 0
BYTES_AT_ONCE = 1 << 16

EPOCHS = 4
MIN_STEPS = 200
BATCH_SIZE = 32
LEARNING_RATE = 1.0

_BLANK = ord(" ")
_FOLDED = np.array(
    list(re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)).lower())), np.uint32
)


@dataclass(frozen=True)
class SubwordClassifier:
    """Text classifier that computes logits as `mean(embeddings[subword buckets]) @ output + bias`.

    Calibration scales the logits by `sharpness * min(subwords, saturation) ** growth`, since an
    average over more subwords is more reliable.
    """

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    saturation: int = 1

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, num_classes: int, seed: int = 0
    ) -> SubwordClassifier:
        """Train with mini-batch SGD on the cross-entropy loss, using a linearly decaying learning rate."""
        rng = np.random.default_rng(seed)
        buckets, sizes = _subword_buckets_by_text(texts)
        starts = sizes_to_offsets(sizes)
        example_indices = np.flatnonzero(sizes)
        # Initialize embeddings to zero so that unseen subwords do not favor any class.
        embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
        output = rng.normal(0, 0.5, (DIMENSIONS, num_classes)).astype(np.float32)
        bias = np.zeros(num_classes, np.float32)

        num_steps = (
            max(EPOCHS * len(example_indices) // BATCH_SIZE, MIN_STEPS)
            if len(example_indices)
            else 0
        )
        for step in range(num_steps):
            batch = rng.choice(example_indices, BATCH_SIZE)
            bucket_ids, inverse = np.unique(
                buckets[concat_ranges(starts[batch], sizes[batch])], return_inverse=True
            )
            counts = np.bincount(
                segment_ids(sizes[batch]) * len(bucket_ids) + inverse,
                minlength=BATCH_SIZE * len(bucket_ids),
            )
            frequencies = (counts.reshape(BATCH_SIZE, -1) / sizes[batch, None]).astype(
                np.float32
            )
            hidden = frequencies @ embeddings[bucket_ids]
            error = _softmax(hidden @ output + bias)
            error[np.arange(BATCH_SIZE), labels[batch]] -= 1
            error *= LEARNING_RATE * (1 - step / num_steps)
            embeddings[bucket_ids] -= frequencies.T @ (error @ output.T)
            output -= hidden.T @ error / BATCH_SIZE
            bias -= error.mean(axis=0)
        return cls(embeddings, output, bias)

    def calibrated(
        self, logits: np.ndarray, subwords: np.ndarray, labels: np.ndarray
    ) -> SubwordClassifier:
        """Return a copy with the temperature scaling that maximizes the label likelihood on held-out `logits`."""
        candidates = [
            replace(
                self,
                sharpness=sharpness,
                growth=growth,
                saturation=max(int(subwords.max()), 1),
            )
            for growth in np.linspace(0, 1, 6)
            for sharpness in np.geomspace(0.003, 10, 30)
        ]
        # Platt's label smoothing prevents overconfidence on a small calibration set.
        smoothing = 1 / (len(labels) + 2)
        num_classes = logits.shape[1]
        targets = (
            np.eye(num_classes)[labels] * (1 - smoothing) + smoothing / num_classes
        )
        return max(
            candidates,
            key=lambda model: (
                targets * np.log(model._probabilities(logits, subwords) + 1e-12)
            ).sum(),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self._probabilities(*self.logits(texts))

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and subword count of each text, without truncation."""
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        subword_counts = np.zeros(len(texts), np.int64)
        for rows, starts, buckets in _iter_subword_buckets(texts):
            position_sums = sum(
                self.embeddings.take(ngram_buckets, axis=0) for ngram_buckets in buckets
            )
            sums[rows] += np.add.reduceat(
                np.ascontiguousarray(position_sums.T), starts, axis=1
            ).T
            subword_counts[rows] += np.add.reduceat(
                (buckets != NOTHING).sum(axis=0, dtype=np.int32), starts
            )
        return (
            sums / np.maximum(subword_counts, 1)[:, None] @ self.output + self.bias,
            subword_counts,
        )

    def compact(self) -> SubwordClassifier:
        """Return an equivalent classifier, folding the output layer into the embeddings if that makes them smaller."""
        embedding_dim, num_classes = self.output.shape
        if num_classes >= embedding_dim:
            return self
        return replace(
            self,
            embeddings=self.embeddings @ self.output,
            output=np.eye(num_classes, dtype=np.float32),
        )

    def _probabilities(self, logits: np.ndarray, subwords: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * np.clip(subwords, 1, self.saturation) ** self.growth)[
                :, None
            ]
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _iter_subword_buckets(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, chunk-relative text offsets and subword buckets for each chunk of bytes.

    The bucket array has one row per subword length and one column per byte. ASCII letters are
    lowercased, and all other ASCII characters are treated as spaces.
    """
    data, offsets = flatten_bytes(texts)
    lookahead = max(SUBWORD_BYTES) - 1
    data = np.concatenate(
        [np.insert(data, offsets[:-1], _BLANK), np.full(lookahead, _BLANK, np.uint8)]
    )
    offsets = offsets + np.arange(len(offsets))
    for start in range(0, offsets[-1], BYTES_AT_ONCE):
        size = min(BYTES_AT_ONCE, offsets[-1] - start)
        start_row = np.searchsorted(offsets, start, "right") - 1
        end_row = np.searchsorted(offsets, start + size)
        normalized = _FOLDED[data[start : start + size + lookahead]]
        shifted = [normalized[shift : shift + size] for shift in range(lookahead + 1)]
        yield slice(start_row, end_row), np.maximum(
            offsets[start_row:end_row] - start, 0
        ), _hash_to_buckets(shifted)


def _hash_to_buckets(shifted: Sequence[np.ndarray]) -> np.ndarray:
    """Hash the n-grams at each position into buckets. `shifted[i]` holds the bytes `i` positions ahead."""
    rows, ngrams = [], shifted[0]
    within_word = (shifted[0] != _BLANK) | (shifted[1] != _BLANK)
    for length, last_bytes in enumerate(shifted[1:], 2):
        ngrams = ngrams << 8 | last_bytes
        if length in SUBWORD_BYTES:
            rows.append(
                (ngrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)) * within_word
            )
        within_word &= last_bytes != _BLANK
    return np.stack(rows)


def _subword_buckets_by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all subword buckets concatenated in text order, and the subword count of each text."""
    chunks = [np.empty(0, np.uint32)]
    sizes = np.zeros(len(texts), np.int64)
    for rows, starts, buckets in _iter_subword_buckets(texts):
        chunks.append(buckets.T[buckets.T != NOTHING])
        sizes[rows] += np.add.reduceat((buckets != NOTHING).sum(axis=0), starts)
    return np.concatenate(chunks), sizes
