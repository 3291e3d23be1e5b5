"""Binary codes for multi-index hashing, learned by iterative quantisation (Gong and Lazebnik, CVPR 2011)."""

from __future__ import annotations

from dataclasses import dataclass
from math import asin, ceil, log, log2, pi, sqrt

import numpy as np

ITERATIONS = 20
# Centring balances the bits but widens the angles between vectors. Capping the norm of the
# centre at this value bounds that distortion.
MAX_SHIFT = 0.25
# Target number of vectors per bucket in the largest group, used to choose the substring width.
BUCKET_SIZE = 8
SUBSTRING_BITS = range(8, 33)


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors as binary codes of `tables` substrings of `width` bits each.

    With high probability, near-duplicate vectors match on at least one full substring and are within
    Hamming distance `radius` of each other.
    """

    centre: np.ndarray
    rotation: np.ndarray
    tables: int
    width: int
    radius: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        group_size: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> Quantiser:
        """Fit on unit vectors to reach the given `recall` for pairs with cosine similarity exactly `threshold`."""
        centre = sample.mean(axis=0)
        shift = float(np.linalg.norm(centre))
        if shift > MAX_SHIFT:
            centre = centre * MAX_SHIFT / shift
            shift = MAX_SHIFT

        # The probability that a bit differs between two vectors is their angle divided by pi (Charikar).
        half_chord = sqrt((1 - threshold) / 2)
        flip_prob = min(max(2 * asin(min(half_chord / (1 - shift), 1)) / pi, 1e-6), 0.5)
        width = min(
            max(ceil(log2(group_size / BUCKET_SIZE)), SUBSTRING_BITS[0]),
            SUBSTRING_BITS[-1],
        )
        num_tables = ceil(log(1 - recall) / log(1 - (1 - flip_prob) ** width))
        num_bits = num_tables * width
        # Bits beyond the number of dimensions are not independent, which increases the Hamming distance variance.
        radius = ceil(
            num_bits * flip_prob
            + 5 * sqrt(num_bits * flip_prob * max(1, num_bits / sample.shape[1]))
        )
        return cls(
            centre,
            learn_rotation(sample - centre, num_bits, seed),
            num_tables,
            width,
            radius,
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as one row of bit-packed bytes."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)

    def substrings(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket key for each hash table."""
        bits = np.unpackbits(codes, axis=1, count=self.tables * self.width)
        return bits.reshape(len(codes), self.tables, self.width) @ (
            1 << np.arange(self.width, dtype=np.uint32)
        )


def learn_rotation(
    centred_vectors: np.ndarray,
    num_bits: int,
    seed: int = 0,
    iterations: int = ITERATIONS,
) -> np.ndarray:
    """Learn the rotation into `num_bits` dimensions that brings the vectors closest to binary hypercube vertices.

    Starting from a random rotation, alternate between binarising by sign and solving the orthogonal
    Procrustes problem for those signs. Neither step can increase the quantisation error.
    """
    rotation = _nearest_orthogonal(
        np.random.default_rng(seed).standard_normal(
            (centred_vectors.shape[1], num_bits)
        )
    )
    for _ in range(iterations):
        signs = np.where(centred_vectors @ rotation > 0, 1.0, -1.0)
        # The small regularisation term preserves the rotation in directions that the sample does not span.
        rotation = _nearest_orthogonal(centred_vectors.T @ signs + 1e-6 * rotation)
    return rotation


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
