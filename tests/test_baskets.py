"""Tests for market basket analysis against brute force, treating none, some or all of the orders as bulk orders."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, format_string, lit

from tests.compare import assert_matches_sql, fetch_sql_rows
from tests.samples import line, write_tables
from tillhouse.analytics import centrality, sql
from tillhouse.analytics.baskets import (
    BULK_ORDER_THRESHOLD,
    Baskets,
    count_neighbours,
    compute_pair_affinity,
)
from tillhouse.analytics.centrality import compute_copurchase_pagerank
from tillhouse.sources.tables import read_order_lines


def assert_matches_pagerank(result_df, data_dir):
    edges = fetch_sql_rows(
        """select a.product_id, b.product_id, count(distinct order_id)
        from order_lines a join order_lines b using (order_id) where a.product_id <> b.product_id group by all""",
        data_dir,
    )
    index = {
        product: i for i, product in enumerate(sorted({edge[0] for edge in edges}))
    }
    weights = np.zeros((len(index), len(index)))
    for src, dst, order_count in edges:
        weights[index[src], index[dst]] = order_count
    coefficients = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(index), 0.15 / len(index)))

    rows = sorted(result_df.collect())
    assert [row[:2] for row in rows] == list(
        zip(index, np.count_nonzero(weights, axis=0))
    )
    assert [row.score for row in rows] == pytest.approx(scores, rel=1e-8)


@pytest.mark.parametrize("bulk_size", [0, 4])
def test_pair_affinity_is_independent_of_bulk_threshold(spark, awkward_dir, bulk_size):
    baskets = Baskets.of(read_order_lines(spark, awkward_dir), bulk_size)
    assert baskets.bulk_orders >= 3
    assert_matches_sql(
        compute_pair_affinity(baskets), sql.PRODUCT_PAIR_AFFINITY, awkward_dir
    )


@pytest.mark.parametrize(
    "broadcast_limit", ["1m", pytest.param("-1", marks=pytest.mark.thorough)]
)
def test_pagerank_with_bulk_orders(spark, awkward_dir, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_matches_pagerank(
        compute_copurchase_pagerank(
            Baskets.of(read_order_lines(spark, awkward_dir), bulk_size=4)
        ),
        awkward_dir,
    )


def test_pagerank_with_paths_stars_and_isolated_nodes(spark, tmp_path):
    orders = ["AB", "BC", "BC", "CD", "DE", "FG", "FH", "FI", "JKK", "L"]
    rows = [
        line(1, order_id=str(order), product_id=item)
        for order, items in enumerate(orders)
        for item in items
    ]
    data_dir = write_tables(tmp_path, order_lines=rows)
    assert_matches_pagerank(
        compute_copurchase_pagerank(Baskets.of(read_order_lines(spark, data_dir))),
        data_dir,
    )


def test_pagerank_with_mixed_order_sizes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(centrality, "ORDERS_PER_LIST", 1)
    orders = [range(2), range(2), range(3), range(16), range(10, 27), range(20, 50)]
    rows = [
        line(1, order_id=str(order), product_id=str(item))
        for order, items in enumerate(orders)
        for item in items
    ]
    data_dir = write_tables(tmp_path, order_lines=rows)
    assert_matches_pagerank(
        compute_copurchase_pagerank(
            Baskets.of(read_order_lines(spark, data_dir), bulk_size=20)
        ),
        data_dir,
    )


def test_pagerank_groups_small_orders_once_across_iterations(
    spark, tmp_path, monkeypatch, capsys
):
    materialize = centrality.materialize

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(centrality, "materialize", explain_and_materialize)
    rows = [
        line(1, order_id=order, product_id=item)
        for order in ("AB", "BC")
        for item in order
    ]
    data_dir = write_tables(tmp_path, order_lines=rows)
    assert_matches_pagerank(
        compute_copurchase_pagerank(Baskets.of(read_order_lines(spark, data_dir))),
        data_dir,
    )
    assert capsys.readouterr().out.count("Window [") == 1


def test_very_large_orders_avoid_pair_explosion(spark):
    order_size = 200 * BULK_ORDER_THRESHOLD
    bulk_lines_df = spark.range(order_size).select(
        explode(lit(["a", "b"])), col("id").cast("string")
    )
    lines_df = bulk_lines_df.union(spark.range(2).selectExpr("'c'", "string(id)")).toDF(
        "order_id", "product_id"
    )
    assert [
        row[:3] for row in compute_pair_affinity(Baskets.of(lines_df)).collect()
    ] == [("0", "1", 3)]


def test_pair_and_neighbour_counts_with_many_overlapping_large_orders(spark):
    """Order `i` contains products `1000 * i` to `1000 * i + 2001`, so three consecutive orders share two products."""
    lines_df = spark.range(200).selectExpr(
        "string(id) as order_id", "explode(sequence(1000 * id, 1000 * id + 2001)) as p"
    )
    baskets = Baskets.of(lines_df.withColumn("product_id", format_string("%06d", "p")))
    expected_pairs = [
        (f"{first:06}", f"{first + 1:06}", 3) for first in range(2_000, 200_000, 1_000)
    ]
    assert (
        sorted(row[:3] for row in compute_pair_affinity(baskets).collect())
        == expected_pairs
    )

    histogram = dict(count_neighbours(baskets).groupBy("neighbours").count().collect())
    assert histogram == {
        2_001: 2_000,
        3_001: 201_002 - 2_000 - 2 * len(expected_pairs),
        4_001: 2 * len(expected_pairs),
    }
