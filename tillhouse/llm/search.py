"""Exact top-k inner product search with term-at-a-time scoring.

The query set grows with the data, so it is not broadcast. Queries and candidates are each
hash-partitioned into blocks with a bounded number of postings, and a task processes one pair of
blocks. It builds an inverted index of the candidates, accumulates each query term's weighted postings
into a dense score array, and selects each query's top k with `np.partition`. Spark then merges these
small per-block results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    isnotnull,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import flatten_lists, segment_ids, find_run_offsets
from tillhouse.llm.tasks import Columns, map_groups
from tillhouse.operators.ordering import top_n
from tillhouse.sources.scratch import materialize

# Number of queries scored together. Their score arrays are interleaved so each posting is read once per batch.
QUERY_BATCH_SIZE = 64
# Below this squared norm, no inner product or partial sum of two vectors overflows a bigint.
# Vectors with larger norms are searched separately, so only their pairs may need arbitrary-precision integers.
MAX_SAFE_SQUARED_NORM = 2.0**62

_BIGINT = np.iinfo(np.int64)
_VECTOR_COLUMNS = ("vec_id", "terms", "weights")

Postings = dict[int, tuple[np.ndarray, np.ndarray]]


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert embeddings to sparse integer vectors: `vec_id`, `terms` and their non-zero `weights`.

    Each weight is `floor(scale * x)`. A vector is dropped if it or its id is null, if it has a null or
    non-finite component, or if a weight overflows a bigint. Vectors may differ in size or be empty.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    scaled_df = embeddings.select(col("vec_id").cast("bigint"), scaled.alias("scaled"))
    valid_df = scaled_df.filter(
        isnotnull("vec_id")
        & forall("scaled", lambda x: (x >= -(2.0**63)) & (x < 2.0**63))
    )
    postings = transform(
        "scaled", lambda x, term: struct(term.alias("terms"), floor(x).alias("weights"))
    )
    sparse_df = valid_df.select(
        "vec_id",
        F.filter(postings, lambda posting: posting["weights"] != 0).alias("postings"),
    )
    return sparse_df.select("vec_id", "postings.terms", "postings.weights")


def find_top_matches(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_postings: int = 1 << 18
) -> DataFrame:
    """Return each query's top `k` matches by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id`, distinct integer `terms` and their integer `weights`, as produced by
    `quantise`. Candidates with the query's own id are excluded; those that share no term with it
    are eligible and score 0. Ties are broken by the smaller id. Duplicate rows count once. Different
    vectors with the same id are scored independently, as separate candidates or as queries that
    share one result list. If there are fewer than `k` candidates, all are returned. Other columns
    are ignored.

    All scores are exact. If a score in the result overflows a bigint, the job fails with an error
    that identifies the pair.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        materialize(df.select(*_VECTOR_COLUMNS).dropna().distinct())
        for df in (queries, candidates)
    )
    num_query_blocks, num_row_blocks = (
        _block_count(df, block_postings) for df in (queries, candidates)
    )

    def assign_blocks(
        df: DataFrame, is_query: bool, query_block: Column, row_block: Column
    ) -> DataFrame:
        block_columns = query_block.cast("int").alias("query_block"), row_block.cast(
            "int"
        ).alias("row_block")
        return df.select(
            *_VECTOR_COLUMNS, lit(is_query).alias("is_query"), *block_columns
        )

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id", "weights"), lit(num_blocks))

    def replicate(df: DataFrame, num_blocks: int) -> DataFrame:
        return df.withColumn("each", explode(sequence(lit(0), lit(num_blocks - 1))))

    cells = assign_blocks(
        replicate(queries, num_row_blocks),
        True,
        hash_to_block(num_query_blocks),
        col("each"),
    ).union(
        assign_blocks(
            replicate(candidates, num_query_blocks),
            False,
            col("each"),
            hash_to_block(num_row_blocks),
        )
    )
    search = partial(_search_cells, k)
    schema = "query_id bigint, vec_id bigint, score bigint, overflow tinyint"
    block_matches = map_groups(cells, ["query_block", "row_block"], search, schema)
    top_matches = top_n(
        block_matches,
        ["query_id"],
        [desc("score"), desc("overflow"), col("vec_id")],
        k,
        "rank",
    )
    error_message = format_string(
        "The score of vectors %d and %d does not fit a bigint.", "query_id", "vec_id"
    )
    score = when(col("overflow") == 0, col("score")).otherwise(
        raise_error(error_message)
    )
    return top_matches.select(
        "query_id", col("rank").cast("int"), "vec_id", score.alias("score")
    )


def _block_count(vectors: DataFrame, block_postings: int) -> int:
    return ceil(
        (vectors.agg(F.sum(F.size("terms") + 1)).first()[0] or 1) / block_postings
    )


def _search_cells(k: int, batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
    matches = [np.empty((4, 0), np.int64)]
    for start, end in zip(bounds, bounds[1:]):
        cell = batch[start:end].sort_by(
            [("is_query", "ascending"), ("vec_id", "ascending")]
        )
        split = len(cell) - cell["is_query"].true_count
        if 0 < split < len(cell):
            for queries, candidates in product(
                _split_by_overflow_risk(cell[split:]),
                _split_by_overflow_risk(cell[:split]),
            ):
                matches += _search(queries, candidates, k)
    return dict(zip(("query_id", "vec_id", "score", "overflow"), np.hstack(matches)))


def _split_by_overflow_risk(vectors: pa.RecordBatch) -> list[pa.RecordBatch]:
    is_safe = _squared_norms(vectors) < MAX_SAFE_SQUARED_NORM
    return [vectors.filter(mask) for mask in (is_safe, ~is_safe) if mask.any()]


def _search(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> Iterator[np.ndarray]:
    """Yield each query's top `k` matches, one query batch at a time. Candidates must be sorted by id.

    A score outside the bigint range is clamped and flagged with an overflow of 1 or -1.
    """
    # No inner product or partial sum exceeds the product of the two norms (Cauchy-Schwarz).
    score_bound = np.sqrt(
        _squared_norms(queries).max(initial=1)
        * _squared_norms(candidates).max(initial=1)
    )
    dtype = (
        np.int32
        if score_bound < 2**31 - 1
        else np.int64 if score_bound < MAX_SAFE_SQUARED_NORM else object
    )
    sentinel = -np.inf if dtype is object else np.iinfo(dtype).min
    index = _build_inverted_index(candidates, dtype)
    candidate_ids = candidates["vec_id"].to_numpy()

    for query_batch in (
        queries[start : start + QUERY_BATCH_SIZE]
        for start in range(0, len(queries), QUERY_BATCH_SIZE)
    ):
        accumulators = np.zeros((len(candidates), len(query_batch)), dtype)
        for term, query_postings in _build_inverted_index(query_batch, dtype).items():
            if term in index:
                positions, weights = index[term]
                accumulators[positions] += np.outer(
                    weights, _to_dense(*query_postings, len(query_batch))
                )

        scores = np.ascontiguousarray(accumulators.T)
        query_ids = query_batch["vec_id"].to_numpy()
        scores[query_ids[:, None] == candidate_ids] = sentinel
        query_idx, candidate_idx = np.nonzero(
            _top_k_mask(scores, k) & (scores != sentinel)
        )
        exact = scores[query_idx, candidate_idx].astype(np.result_type(dtype, np.int64))
        clamped = exact.clip(_BIGINT.min, _BIGINT.max)
        yield np.stack(
            [
                query_ids[query_idx],
                candidate_ids[candidate_idx],
                clamped,
                np.sign(exact - clamped),
            ]
        ).astype(np.int64)


def _build_inverted_index(vectors: pa.RecordBatch, dtype: type) -> Postings:
    """Map each term to its posting list: the positions of the vectors containing it, and its weights."""
    (terms, sizes), (weights, _) = flatten_lists(vectors["terms"]), flatten_lists(
        vectors["weights"]
    )
    order = np.argsort(terms, kind="stable")
    terms, positions, weights = (
        terms[order],
        segment_ids(sizes)[order],
        weights[order].astype(dtype),
    )
    bounds = find_run_offsets(terms)
    return {
        terms[start]: (positions[start:end], weights[start:end])
        for start, end in zip(bounds, bounds[1:])
    }


def _to_dense(positions: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    dense = np.zeros(size, weights.dtype)
    dense[positions] = weights
    return dense


def _squared_norms(vectors: pa.RecordBatch) -> np.ndarray:
    weights, sizes = flatten_lists(vectors["weights"])
    return np.bincount(
        segment_ids(sizes), np.square(weights, dtype=float), minlength=len(vectors)
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest entries in each row, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > threshold
    tied = scores == threshold
    return above | (
        tied
        & (
            np.cumsum(tied, axis=1, dtype=np.int32)
            <= k - above.sum(axis=1, keepdims=True)
        )
    )
