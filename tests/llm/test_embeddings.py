"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import EMBEDDING_SCHEMA, fetch_sql_rows, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.embeddings import find_near_duplicate_vectors
from tillhouse.llm.quantisation import Quantiser, learn_rotation
from tillhouse.sources.literals import create_literal_df


def normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with the given cosine similarity to the input unit vectors."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalise(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_components(rows):
    """Compute connected components by brute force. All rows must be valid and have the same vector dimension."""
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = normalise(vectors.astype(np.float32).astype(float))
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    min_ids = ids
    while (
        (next_min_ids := np.where(adjacency, min_ids, min_ids.max()).min(axis=1))
        != min_ids
    ).any():
        min_ids = next_min_ids
    return list(
        zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            min_ids.tolist(),
            (ids == min_ids).tolist(),
        )
    )


def test_rotation_reduces_quantisation_error_and_preserves_norms():
    data = np.random.default_rng(0).standard_normal((500, 32)) * np.geomspace(
        3, 0.2, 32
    )
    initial, learned = (learn_rotation(data, 32, iterations=count) for count in (0, 20))
    assert np.allclose(learned @ learned.T, np.eye(32))
    assert np.abs(data @ learned).sum() > 1.03 * np.abs(data @ initial).sum()
    assert np.abs((data @ learned > 0).mean(axis=0) - 0.5).max() < 0.1


@pytest.mark.parametrize(
    "dimensions, drift, group_size",
    [(64, 0, 100), (64, 0, 10**9), (64, 2, 10**5), (300, 0, 10**5), (4, 0, 10**4)],
)
def test_recall_at_threshold_on_held_out_vectors(dimensions, drift, group_size):
    rng = np.random.default_rng(1)
    vectors = normalise(
        rng.standard_normal((3_000, dimensions)) * np.geomspace(2, 0.5, dimensions)
        + drift
    )
    sample, held_out = np.split(vectors, [1_000])
    quantiser = Quantiser.fit(sample, group_size, threshold=0.98, recall=0.999)
    a, b = (
        quantiser.substrings(quantiser.encode(side))
        for side in (held_out, rotate_to_cosine(rng, held_out, 0.98))
    )
    is_candidate = (a == b).any(axis=1) & (
        np.bitwise_count(a ^ b).sum(axis=1) <= quantiser.radius
    )
    assert is_candidate.mean() >= 0.99


def test_handles_edge_cases_transitive_chains_and_skewed_group_split_across_cells(
    spark, as_if_large
):
    rng = np.random.default_rng(2)
    base = normalise(rng.standard_normal((60, 24)))
    chain = [base[1]]
    while len(chain) < 15:
        chain.append(rotate_to_cosine(rng, chain[-1], 0.985))
    skewed_group = rotate_to_cosine(rng, np.tile(base[0], (50, 1)), 0.991)
    vectors = [
        *base,
        *chain,
        *skewed_group,
        *[base[0]] * 30,
        base[2] * 1e30,
        base[3] * 1e-30,
        -base[4],
    ]
    vectors += [
        *rotate_to_cosine(rng, base[2:20], 0.9801),
        *rotate_to_cosine(rng, base[20:40], 0.9799),
    ]
    rows = [
        (int(vec_id), vector.tolist(), 1)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    rows += [(-1, base[0].tolist(), 2), rows[50]]
    invalid = [None, [], [0.0] * 24, [1.0, None], [nan] * 24, [inf] * 24]
    singletons = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(
            [*invalid, *invalid, [*base[0].tolist(), 0.0]], 1_000
        )
    ]
    singletons += [
        (2_000, rows[0][1], None),
        (2_001, rows[0][1], None),
        (None, rows[0][1], 1),
    ]

    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(
            create_literal_df(spark, rows + singletons, EMBEDDING_SCHEMA)
        ),
        slice_size=8,
    )
    assert_same_rows(
        result_df,
        reference_components(rows)
        + [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons],
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 0.05], 0), (2, [1.0, -0.05], 0)]])
def test_handles_too_few_training_vectors(spark, rows):
    assert_same_rows(
        find_near_duplicate_vectors(create_literal_df(spark, rows, EMBEDDING_SCHEMA)),
        rows and reference_components(rows),
    )


def test_embedding_components_matches_reference_on_realistic_vectors(spark, large_dir):
    expected = reference_components(
        fetch_sql_rows("select vec_id, embedding, label from embeddings", large_dir)
    )
    assert_same_rows(queries.embedding_components(spark, large_dir), expected)
