"""Near-duplicate vector detection using learned binary codes, multi-index hashing and exact reranking.

Identical vectors are deduplicated before any comparison. Each distinct vector's code is indexed in one
hash table per substring (Norouzi, Punjani and Fleet, CVPR 2012). A first pass uses only the codes to
find entries with a candidate match; only those are joined to their vectors for reranking. Pairs are
never materialised as rows: tasks return link counts and one edge per vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    segment_ids,
    concat_ranges,
    iter_bounded_slices,
)
from tillhouse.llm.links import UnionFind, assign_pair_cells, connected_components
from tillhouse.llm.quantisation import Quantiser
from tillhouse.llm.tasks import Columns, map_batches, map_groups
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

# Limits for one comparison step: the number of code pairs, and the number of vector elements.
MAX_PAIRS_PER_BATCH = 1 << 16
MAX_ELEMENTS_PER_BATCH = 1 << 18

_VECTOR_HASH_COLUMNS = ["high", "low"]
_BUCKET_KEYS = ["group", "table", "key"]
_CELL_KEYS = [*_BUCKET_KEYS, "cell"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.999,
    sample_size: int = 4096,
    slice_size: int = 512,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Vectors with the same dimension and `label` are linked if their double-precision cosine similarity is
    at least `threshold`. There are no false positives. The index is tuned to find a pair exactly at the
    threshold with probability `recall`; closer pairs are more likely to be found, and exact duplicates
    always are. `n_links` counts the other directly linked rows, `component_id` is the smallest id in the
    connected component, and `kept` flags that id.

    A row has no links if its id or label is null, or its vector is null, all zeros or contains a null
    or non-finite element. Repeated rows count as exact duplicates. Other columns are ignored.

    The rotation is fitted on at most `sample_size` distinct vectors, sampled by hash; all are indexed.
    `slice_size` limits the comparisons per task and does not affect the result.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be from 0.5 to 1, and recall between 0 and 1")
    vectors = _with_group_and_hash(embeddings)
    distinct_df = materialize(
        vectors.filter("high IS NOT NULL")
        .groupBy(*_VECTOR_HASH_COLUMNS, "group")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    edges = _link_similar_vectors(
        distinct_df, threshold, recall, sample_size, slice_size
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(edges.select("node", "root"))
    results = (
        distinct_df.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            *_VECTOR_HASH_COLUMNS,
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            coalesce("component_id", "node").alias("component_id"),
        )
    )

    joined_df = lookup_join(
        materialize(vectors.select("vec_id", *_VECTOR_HASH_COLUMNS)),
        materialize(results),
        _VECTOR_HASH_COLUMNS,
        "left",
    )
    component_id = coalesce("component_id", "vec_id")
    return joined_df.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _with_group_and_hash(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key `group` and a 128-bit hash, which is null for rows that cannot be linked."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("label")
        & is_finite
        & exists("embedding", lambda x: x != 0)
    )
    hashes = [
        when(is_valid, xxhash64(lit(name), "label", "embedding")).alias(name)
        for name in _VECTOR_HASH_COLUMNS
    ]
    group = xxhash64("label", size("embedding")).alias("group")
    return embeddings.select(col("vec_id").cast("bigint"), "embedding", group, *hashes)


def _link_similar_vectors(
    distinct_df: DataFrame,
    threshold: float,
    recall: float,
    sample_size: int,
    slice_size: int,
) -> DataFrame:
    """Return materialised rows of a `node`, a partial count of its `links`, and a `root` it is connected to."""
    group_stats = distinct_df.groupBy("group").agg(
        count("*").alias("members"), F.max(size("embedding")).alias("size")
    )
    num_vectors, max_group_size, dimensions = group_stats.agg(
        F.sum("members"), F.max("members"), F.max("size")
    ).first()
    if not max_group_size:
        return distinct_df.select(
            "node", col("copies").alias("links"), col("node").alias("root")
        )
    sampled_df = distinct_df.filter(pmod("high", lit(num_vectors)) < 2 * sample_size)
    sample = (
        sampled_df.orderBy(*_VECTOR_HASH_COLUMNS)
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    quantiser = Quantiser.fit(
        _to_unit_vectors(sample.combine_chunks(), dimensions),
        max_group_size,
        threshold,
        recall,
    )

    schema = "node bigint, group bigint, code binary, keys array<bigint>"
    encoded_df = materialize(
        map_batches(
            distinct_df.select("node", "group", "embedding"),
            partial(_encode, quantiser),
            schema,
        )
    )
    index_entries = encoded_df.select(
        "node", "group", "code", posexplode("keys").alias("table", "key")
    )
    cells = assign_pair_cells(index_entries, _BUCKET_KEYS, "node", slice_size)
    candidates = map_groups(
        cells, _CELL_KEYS, partial(_filter_candidates, quantiser), cells.schema
    )
    candidate_vectors = candidates.join(
        distinct_df.select("node", "copies", "embedding"), "node"
    )
    rerank = partial(_rerank, quantiser, threshold)
    return materialize(
        map_groups(
            candidate_vectors,
            _CELL_KEYS,
            rerank,
            "node bigint, links bigint, root bigint",
        )
    )


def _to_unit_vectors(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Return the vectors in double precision, zero-padded to `dimensions` and L2-normalised."""
    values, sizes = flatten_lists(embeddings)
    vectors = np.zeros((len(sizes), dimensions))
    vectors[np.arange(dimensions) < sizes[:, None]] = values
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _encode(
    quantiser: Quantiser, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        codes = quantiser.encode(
            _to_unit_vectors(batch["embedding"], len(quantiser.centre))
        )
        row_offsets = np.arange(len(batch) + 1)
        yield {
            "node": batch["node"],
            "group": batch["group"],
            "code": to_binary_array(codes.ravel(), row_offsets * codes.shape[1]),
            "keys": pa.ListArray.from_arrays(
                row_offsets * quantiser.tables, quantiser.substrings(codes).ravel()
            ),
        }


def _iter_candidate_pairs(
    quantiser: Quantiser, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each cell's row index pairs within the Hamming radius, skipping pairs that collide in an earlier table."""
    codes = flatten_bytes(batch["code"])[0].reshape(len(batch), -1)
    keys = quantiser.substrings(codes)
    table = batch["table"].to_numpy()
    side = batch["side"].to_numpy()
    cell_ids = segment_ids(np.diff(bounds))
    order = np.lexsort((side, cell_ids))
    side = side[order]
    cell_ends = bounds[1:][cell_ids]
    right_counts = np.bincount(cell_ids, side > 0).astype(np.int64)[cell_ids]
    pair_counts = np.select(
        [side == 0, side < 0], [cell_ends - np.arange(len(batch)) - 1, right_counts], 0
    )

    for chunk in iter_bounded_slices(pair_counts, MAX_PAIRS_PER_BATCH):
        a = np.repeat(order[chunk], pair_counts[chunk])
        b = order[
            concat_ranges(cell_ends[chunk] - pair_counts[chunk], pair_counts[chunk])
        ]
        diff_bits = keys[a] ^ keys[b]
        is_first_collision = (diff_bits == 0).argmax(axis=1) == table[a]
        a = a[is_first_collision]
        b = b[is_first_collision]
        diff_bits = diff_bits[is_first_collision]
        within_radius = np.bitwise_count(diff_bits).sum(axis=1) <= quantiser.radius
        yield a[within_radius], b[within_radius]


def _filter_candidates(
    quantiser: Quantiser, batch: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    has_candidate = np.zeros(len(batch), bool)
    for a, b in _iter_candidate_pairs(quantiser, batch, bounds):
        has_candidate[a] = has_candidate[b] = True
    return batch.filter(has_candidate)


def _rerank(
    quantiser: Quantiser, threshold: float, batch: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    vectors = _to_unit_vectors(batch["embedding"], len(quantiser.centre))
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    link_counts = np.zeros(len(batch), np.int64)
    union_find = UnionFind(nodes)
    for pairs in _iter_candidate_pairs(quantiser, batch, bounds):
        num_chunks = len(pairs[0]) * vectors.shape[1] // MAX_ELEMENTS_PER_BATCH + 1
        for a, b in zip(*(np.array_split(side, num_chunks) for side in pairs)):
            is_similar = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold
            a, b = a[is_similar], b[is_similar]
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            union_find.join(a, b)
    return {
        "node": nodes[link_counts > 0],
        "links": link_counts[link_counts > 0],
        "root": union_find.roots()[link_counts > 0],
    }
