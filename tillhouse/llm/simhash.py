"""Near-duplicate document detection using SimHash (Charikar, STOC 2002) and a self-join of binary tries.

Texts are read once and never shuffled. Fingerprints are deduplicated before comparison. To distribute
the join, the 64 bits are split into more blocks than the maximum Hamming distance, so near-duplicate
fingerprints match exactly on some combination of blocks (Manku, Jain and Das Sarma, WWW 2007). Each
combination forms the prefix of a trie; Spark partitions the subtrees across tasks, which join them.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    posexplode,
    struct,
)

from tillhouse.llm.arrays import segment_ids, concat_ranges, find_run_offsets
from tillhouse.llm.links import UnionFind, assign_pair_cells, connected_components
from tillhouse.llm.tasks import Columns, map_groups, map_texts
from tillhouse.llm.trie import Tries
from tillhouse.llm.words import Words
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import first_per_key
from tillhouse.sources.scratch import materialize

BITS = 64
SEED = 42
# Blocks are added while the average subtree would exceed this size, at the cost of more replication.
SUBTREE_SIZE = 256
MAX_TRIES = 128

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's `doc_id` and its 64-bit SimHash `fingerprint` as a bigint.

    ASCII letters are lower-cased. Every shingle of `shingle_words` words, including duplicates, is
    hashed with XXH64. A fingerprint bit is 1 if it is set in more than half the hashes, so ties give 0.
    A shorter text is a single shingle; a null or blank text has fingerprint 0.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return map_texts(
        texts,
        partial(_fingerprint_batch, shingle_words),
        "doc_id bigint, fingerprint bigint",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    slice_size: int = 4096,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `fingerprint` and `component_id` for each input row.

    Documents share an edge if the Hamming distance between their fingerprints is at most
    `max_distance`, and `component_id` is the smallest `doc_id` in the connected component. No edge
    is missed. Null and blank texts are duplicates of one another, and duplicate rows get identical
    results. A row with a null id adds no edges, and has a component only if it shares its fingerprint
    with a row that has an id. Other columns are ignored. `slice_size` limits the size of each task's
    join and does not affect the result.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).dropna()
    )

    masks = prefix_masks(nodes.count(), max_distance)
    prefixes = array(*[col("fingerprint").bitwiseAND(mask) for mask in masks])
    entries = nodes.select("*", posexplode(prefixes).alias("trie", "prefix"))
    cells = assign_pair_cells(entries, ["trie", "prefix"], "fingerprint", slice_size)
    edges = map_groups(
        cells,
        ["trie", "prefix", "cell"],
        partial(_find_cell_edges, max_distance),
        "node bigint, other bigint",
    )

    labelled = nodes.join(connected_components(materialize(edges)), "node", "left")
    labels = materialize(
        labelled.select(
            "fingerprint", coalesce("component_id", "node").alias("component_id")
        )
    )
    return lookup_join(fingerprints, labels, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all its columns.

    Rows that share an id count as one document, and the first in text order is kept. Rows with a
    null id are dropped.
    """
    components = find_near_duplicates(docs, shingle_words, max_distance)
    canonical_ids = components.groupBy("doc_id").agg(
        count("*").alias("rows"), F.max("component_id").alias("component_id")
    )
    canonical_ids = materialize(
        canonical_ids.filter("doc_id = component_id").select("doc_id", "rows")
    )
    nested = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = lookup_join(nested, canonical_ids.select("doc_id"), "doc_id", "semi")
    if not canonical_ids.filter("rows > 1").isEmpty():
        deduplicated = first_per_key(
            deduplicated, ["doc_id"], [asc_nulls_last("row.text")]
        )
    return deduplicated.select("row.*")


def prefix_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that fingerprints within `max_distance` match under at least one."""
    num_blocks = max_distance + 1
    while (
        num_fingerprints
        > SUBTREE_SIZE << (BITS * (num_blocks - max_distance) // num_blocks)
        and comb(num_blocks + 1, max_distance) <= MAX_TRIES
    ):
        num_blocks += 1
    boundaries = [1 << (BITS * block // num_blocks) for block in range(num_blocks + 1)]
    block_masks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    masks = [
        sum(combination)
        for combination in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    words = Words.of(pc.ascii_lower(batch["text"]))
    width = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(width > 0, words.counts - width + 1, 0)
    doc_idx = segment_ids(shingle_counts)
    hashes = words.phrase_hashes(
        concat_ranges(words.bounds[:-1], shingle_counts), width[doc_idx], SEED
    )

    # Counting byte values takes one eighth of the work of counting individual bits.
    bit_counts = [
        np.bincount(doc_idx * 256 + byte, minlength=len(batch) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    fingerprints = np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    return {"doc_id": batch["doc_id"], "fingerprint": fingerprints}


def _find_cell_edges(
    max_distance: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    """Return edges that connect the near-duplicate fingerprints within each cell."""
    keys = batch["fingerprint"].to_numpy().view(np.uint64)
    side = batch["side"].to_numpy()
    cell_idx = segment_ids(np.diff(bounds))
    order = np.lexsort((keys, side, cell_idx))
    trie_bounds = find_run_offsets(cell_idx, side[order])
    tries = Tries.build(keys[order], trie_bounds)

    starts = trie_bounds[:-1]
    self_joins = np.flatnonzero(side[order][starts] == 0)
    cross_joins = np.flatnonzero(np.diff(cell_idx[starts]) == 0)
    union_find = UnionFind(batch["node"].to_numpy()[order])
    for pair in tries.join(
        np.concatenate([self_joins, cross_joins]),
        np.concatenate([self_joins, cross_joins + 1]),
        max_distance,
    ):
        union_find.join(*pair)
    return dict(zip(("node", "other"), union_find.edges()))
