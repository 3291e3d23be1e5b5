"""Test top-k search against brute-force pairwise scoring."""

from __future__ import annotations

from math import floor, inf, nan
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import assert_same_rows
from tests.llm.corpus import EMBEDDING_SCHEMA, fetch_sql_rows, with_conflicting_columns
from tillhouse.llm import queries, sql
from tillhouse.llm.search import quantise, find_top_matches
from tillhouse.sources.literals import create_literal_df

SPARSE_VECTOR_SCHEMA = "vec_id bigint, terms array<int>, weights array<bigint>"


def reference_top_k(vectors, k):
    """Yield each vector's top k matches by dot product. `vectors` maps ids to {term: weight} dicts."""
    for query_id, query in vectors.items():
        scores = {
            i: sum(w * query.get(term, 0) for term, w in vector.items())
            for i, vector in vectors.items()
        }
        del scores[query_id]
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda i: (-scores[i], i))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def test_handles_edge_case_vectors_and_ties_across_blocks(spark, as_if_large):
    rng = Random(0)
    valid = [[rng.randrange(-8, 8) / 1024 for _ in range(6)] for _ in range(80)]
    valid += [
        *[valid[0]] * 40,
        [0.0] * 6,
        [],
        [1.0],
        [0.5] * 900,
        [4096.0] * 6,
        [-4096.0] * 6,
    ]
    rng.shuffle(valid)
    invalid = [None, [1.0, None], [nan] * 6, [1.0, inf], [-inf], [3e38] * 6]
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(valid + invalid, -5)]
    embeddings_df = create_literal_df(
        spark, [*rows, rows[0], (None, [1.0] * 6, 1)], EMBEDDING_SCHEMA
    )

    vectors_df = quantise(with_conflicting_columns(embeddings_df))
    expected = {
        i: {term: floor(256 * x) for term, x in enumerate(vector)}
        for i, vector, _ in rows[: len(valid)]
    }
    assert_same_rows(
        find_top_matches(vectors_df, vectors_df, k=5, block_postings=400),
        reference_top_k(expected, 5),
    )


def test_supports_large_magnitude_vectors_as_queries_and_candidates(spark):
    embeddings = [
        [1.0, 0.5],
        [-1.0, 0.25],
        [0.0, 1.0],
        [],
        [1e7, 0.0],
        [0.0, -(2.0**40)],
        [0.0, 0.0, -(2.0**55)],
    ]
    vectors_df = quantise(
        create_literal_df(
            spark,
            [(i, vector, None) for i, vector in enumerate(embeddings)],
            EMBEDDING_SCHEMA,
        )
    )
    expected = {
        i: {term: floor(256 * x) for term, x in enumerate(vector)}
        for i, vector in enumerate(embeddings)
    }
    assert_same_rows(
        find_top_matches(vectors_df, vectors_df, k=5), reference_top_k(expected, 5)
    )


def test_bigint_overflow_raises_only_for_top_k_scores(spark):
    huge = 2**62 + 1
    weights = [[huge, huge], [huge, 1 - huge], [-huge, -huge], [0, -1], [huge, 0]]
    vectors_df = create_literal_df(
        spark,
        [(i, [0, 1], vector) for i, vector in enumerate(weights)],
        SPARSE_VECTOR_SCHEMA,
    )
    query_df = vectors_df.filter("vec_id = 0")
    assert_same_rows(
        find_top_matches(query_df, vectors_df.filter("vec_id < 4"), k=2),
        [(0, 1, 1, huge), (0, 2, 3, -huge)],
    )
    with pytest.raises(SparkRuntimeException, match="vectors 0 and 4 does not fit"):
        find_top_matches(query_df, vectors_df, k=2).collect()


def test_sparse_vectors_with_disjoint_terms_score_zero(spark):
    rng, terms = Random(1), range(10**9, 10**9 + 200)
    vectors = {
        i: {term: rng.choice([-9, -4, 3]) for term in rng.sample(terms, 3)}
        for i in range(150)
    }
    vectors_df = create_literal_df(
        spark,
        [(i, list(vector), list(vector.values())) for i, vector in vectors.items()],
        SPARSE_VECTOR_SCHEMA,
    )
    assert_same_rows(
        find_top_matches(vectors_df, vectors_df, k=7), reference_top_k(vectors, 7)
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = create_literal_df(spark, [(1, [0], [2]), (2, [0], [-3])], SPARSE_VECTOR_SCHEMA)
    assert_same_rows(find_top_matches(df, df), [(1, 1, 2, -6), (2, 1, 1, -6)])
    assert (
        find_top_matches(df, df.limit(0)).collect()
        == find_top_matches(df.limit(0), df.limit(0)).collect()
        == []
    )


def test_nearest_vectors_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.nearest_vectors(spark, small_dir),
        fetch_sql_rows(sql.NEAREST_VECTORS, small_dir),
    )
