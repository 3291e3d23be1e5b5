"""Tests that approximate results stay within their error bounds relative to exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.compare import assert_same_rows, fetch_sql_rows
from tillhouse.estimates import frequent, queries, sampling
from tillhouse.reports.sql import DASHBOARD_REFRESH
from tillhouse.warehouse.sql import MART_CUSTOMER_SUMMARY, STAGED, STAR
from tillhouse.warehouse.staging import read_staging


@pytest.fixture(
    params=["awkward_dir", pytest.param("large_dir", marks=pytest.mark.thorough)]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact):
    """Assert that estimates are within tolerance. Both arguments map a key to one exact metric and then two counts."""
    assert estimated.keys() == exact.keys()
    for key, (metric, *counts) in exact.items():
        assert estimated[key][0] == (
            None if metric is None else pytest.approx(metric, rel=1e-12)
        )
        assert list(estimated[key][1:]) == pytest.approx(counts, rel=0.04, abs=2)


def test_approx_counts_per_month_and_overall(spark, data_dir):
    exact_sql = f"""{STAR} select month, region, category, count(*), count(distinct order_id), count(distinct customer_id)
        from located group by region, category, rollup (month)"""
    estimated = queries.approx_region_category_counts(spark, data_dir).collect()
    assert_close_counts(
        *(
            {row[:3]: row[3:] for row in rows}
            for rows in (estimated, fetch_sql_rows(exact_sql, data_dir))
        )
    )


def test_approx_counts_per_saved_filter(spark, data_dir):
    exact = {
        row[0]: row[2:5]
        for row in fetch_sql_rows(DASHBOARD_REFRESH, data_dir)
        if row[1] == "ok"
    }
    assert_close_counts(
        {
            row[0]: row[1:]
            for row in queries.approx_filter_kpis(spark, data_dir).collect()
        },
        exact,
    )


def test_approx_order_value_quantiles(spark, data_dir):
    exact_sql = f"""{STAR} select region, list(value order by value) from (
        select region, sum(amount)::double as value from located where order_id is not null group by region, order_id
    ) where value is not null group by region"""
    order_values = dict(fetch_sql_rows(exact_sql, data_dir))
    rows = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(order_values)
    for region, percentile, order_count, estimate in rows:
        assert order_count == len(order_values[region])
        assert (
            100 * bisect_left(order_values[region], estimate - 1e-7) / order_count
            <= percentile + 0.5
        )
        assert (
            100 * bisect_right(order_values[region], estimate + 1e-7) / order_count
            >= percentile - 0.5
        )


def test_rfm_scores_match_quartiles_and_are_equal_for_ties(spark, data_dir):
    rows = queries.approx_rfm_scores(spark, data_dir).collect()
    exact_sql = f"select customer_id, recency_days, frequency, monetary from ({MART_CUSTOMER_SUMMARY})"
    assert_same_rows([row[:4] for row in rows], fetch_sql_rows(exact_sql, data_dir))

    for scored_values in (
        sorted((row.recency_days, row.recency_score) for row in rows),
        sorted((-row.frequency, row.frequency_score) for row in rows),
        sorted(
            (math.inf if row.monetary is None else -row.monetary, row.monetary_score)
            for row in rows
        ),
    ):
        values, scores = zip(*scored_values)
        assert list(scores) == sorted(scores) and len(set(scored_values)) == len(
            set(values)
        )
        for value, score in set(scored_values):
            assert bisect_left(values, value) / len(rows) <= score / 4 + 0.01
            assert bisect_right(values, value) / len(rows) >= (score - 1) / 4 - 0.01


def assert_finds_frequent(rows, exact):
    total_count = sum(exact.values())
    rows_by_value = {row.value: row for row in rows}
    assert {
        value for value, count in exact.items() if count >= 0.002 * total_count
    } <= rows_by_value.keys()
    for value, row in rows_by_value.items():
        assert (
            exact[value] >= 0.001 * total_count >= abs(row.approx_lines - exact[value])
        )
        assert row.total_lines == total_count


def test_approx_frequent_keys(spark, data_dir):
    rows = queries.approx_frequent_keys(spark, data_dir).collect()
    for name in ("product_id", "customer_id", "city"):
        exact = fetch_sql_rows(
            f"{STAGED} select {name}, count(*) from staged where {name} is not null group by 1",
            data_dir,
        )
        assert_finds_frequent(
            [row for row in rows if row.column_name == name], dict(exact)
        )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000, numPartitions=3).selectExpr(
        "string(if(id % 500 < 40, id % 500, id)) as key"
    )
    exact = Counter(str(i % 500 if i % 500 < 40 else i) for i in range(300_000))
    assert_finds_frequent(frequent.find_frequent_values(df, ["key"]).collect(), exact)


def test_stratified_sample_selects_complete_orders_at_per_region_rates(
    spark, warehouse, medium_dir
):
    staging = read_staging(spark, medium_dir)
    sampled_rows = sampling.write_sample(staging, warehouse).collect()
    all_orders_sql = f"""{STAGED} select order_id, max(region), count(*), sum(amount)::double
        from staged where order_id is not null group by 1"""
    orders = {row[0]: row for row in fetch_sql_rows(all_orders_sql, medium_dir)}
    assert_same_rows(
        [row[:4] for row in sampled_rows],
        [orders[row.order_id] for row in sampled_rows],
    )

    for region, order_count in Counter(order[1] for order in orders.values()).items():
        fraction = min(1, max(0.05, 200 / order_count))
        weights = [row.weight for row in sampled_rows if row.region == region]
        assert abs(len(weights) - order_count * fraction) <= 5 * math.sqrt(
            order_count * fraction * (1 - fraction)
        )
        assert weights == pytest.approx([1 / fraction] * len(weights))

    line_counts_df = (
        warehouse.read(sampling.LINES_TABLE).groupBy("order_id", "weight").count()
    )
    assert_same_rows(
        line_counts_df, [(row.order_id, row.weight, row.lines) for row in sampled_rows]
    )
    assert_same_rows(
        sampling.sample_orders(staging.lines().repartition(7)), sampled_rows
    )
