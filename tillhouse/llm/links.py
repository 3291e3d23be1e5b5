"""Shared near-duplicate detection helpers: bounded pairwise comparison cells and connected components."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from tillhouse.operators.components import with_components
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize


def assign_pair_cells(
    entries: DataFrame, bucket_cols: Sequence[str], id_col: str, slice_size: int
) -> DataFrame:
    """Assign each bucket's entries to cells so that every pair is compared in exactly one cell.

    A bucket of up to `slice_size` entries is a single cell. Larger buckets are hash-partitioned on
    `id_col` into slices of about that size, with one cell per slice and one per pair of slices. Adds
    the `cell` within the bucket and a `side`: entries on side 0 are compared with one another, and
    entries on side -1 with those on side 1. The input is scanned twice.
    """
    slice_counts = entries.groupBy(*bucket_cols).agg(
        ceil(count("*") / slice_size).alias("_parts")
    )
    joined_df = lookup_join(
        entries, materialize(slice_counts.filter("_parts > 1")), bucket_cols, "left"
    ).fillna(1, ["_parts"])
    own_slice = pmod(xxhash64(id_col), "_parts")
    other_slice = col("_other")
    return joined_df.withColumn(
        "_other", explode(sequence(lit(0), col("_parts") - 1))
    ).select(
        *entries.columns,
        (
            least(own_slice, other_slice) * col("_parts")
            + greatest(own_slice, other_slice)
        ).alias("cell"),
        signum(own_slice - other_slice).cast("tinyint").alias("side"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the materialized edges with its component's smallest node, as `component_id`."""
    nodes = edges.select(explode(array(*edges.columns)).alias("node")).distinct()
    labelled_df = materialize(with_components(nodes, "node", edges, "label"))
    component_ids = materialize(
        labelled_df.groupBy("label").agg(F.min("node").alias("component_id"))
    )
    return lookup_join(labelled_df, component_ids, "label").select(
        "node", "component_id"
    )


class UnionFind:
    """Disjoint sets over the nodes in a single task.

    The number of edges in a near-duplicate cluster is quadratic in its size. Merging them as they
    are found lets the task emit at most one edge per node.
    """

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._index = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self._nodes))

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair of nodes, given as indices into the original `nodes` array."""
        left = self._index[left]
        right = self._index[right]
        while (roots_differ := self._root[left] != self._root[right]).any():
            left = self._root[left[roots_differ]]
            right = self._root[right[roots_differ]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes and their roots. A root is the smallest node in its set."""
        is_non_root = self._root != np.arange(len(self._root))
        return self._nodes[is_non_root], self._nodes[self._root[is_non_root]]

    def roots(self) -> np.ndarray:
        """Return the root (smallest node in the set) for each element of the original `nodes` array."""
        return self._nodes[self._root[self._index]]
