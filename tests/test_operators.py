"""Compare the operators' large-input code paths with plain windows, plain joins and brute-force results."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lag,
    least,
    lit,
    ntile,
    row_number,
    spark_partition_id,
)

from tests.compare import assert_same_rows
from tillhouse.functions.columns import ascending, named, so_far
from tillhouse.operators import components, gaps, joins, ordering, repeats, similarity
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where about half the rows share one hot key and some keys and values are null."""
    rng = random.Random(0)
    keys = ["hot"] * 20 + [None, None, *"abcdefghijklmnopqr"]
    rows = [
        (index, rng.choice(keys), rng.choice([None, *range(-3, 9)]))
        for index in range(4_000)
    ]
    return materialize(
        create_literal_df(spark, rows, "id bigint, key string, value bigint")
    )


@pytest.fixture(scope="module")
def ids():
    """Return IDs with gaps and duplicates around zero, a contiguous range, a hot ID and the int64 min and max."""
    rng = random.Random(0)
    return [
        *rng.choices(range(-300, 300), k=700),
        *range(1_000, 1_200),
        *[63] * 900,
        *[-(2**63), 2**63 - 1] * 2,
    ]


def test_find_duplicate_ids_matches_brute_force_count(spark, ids):
    rows = [(index % 2, value) for index, value in enumerate([*ids, None, None, None])]
    duplicates_df = repeats.find_duplicate_ids(
        create_literal_df(spark, rows, "half int, id bigint"), "id", groups=["half"]
    )
    assert_same_rows(
        duplicates_df,
        [
            row
            for row, count in Counter(rows).items()
            if count > 1 and row[1] is not None
        ],
    )


def test_find_id_gaps_returns_missing_ranges_between_adjacent_ids(spark, ids):
    gaps_df = gaps.find_id_gaps(
        create_literal_df(spark, zip([*ids, None]), "id bigint"), "id"
    )
    assert_same_rows(
        gaps_df,
        [(low + 1, high - 1) for low, high in pairwise(sorted(ids)) if high - low > 1],
    )


def test_number_rows_matches_global_row_number(skewed):
    order_by = ascending("key", "value", "id")
    expected_df = skewed.select(row_number().over(Window.orderBy(*order_by)) + 10, "*")
    assert_same_rows(
        ordering.number_rows(skewed, order_by, "number", after=10), expected_df
    )


@pytest.mark.parametrize("groups", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, groups):
    order_by = [col("value"), col("id")]
    window = Window.partitionBy(*groups).orderBy(*order_by)
    expected_df = skewed.select(
        "*",
        row_number().over(window),
        F.sum("value").over(so_far(window)),
        F.sum("value").over(Window.partitionBy(*groups)),
        lag("value").over(window),
    )
    aggregates = {
        "sums": {"a": "value"},
        "totals": {"b": "value"},
        "previous": {"c": "value"},
    }
    assert_same_rows(
        ordering.with_running_aggregates(skewed, groups, order_by, **aggregates),
        expected_df,
    )


def test_medians_are_exact(skewed):
    values_by_key = defaultdict(list)
    for row in skewed.collect():
        values_by_key[row.key].append(row.id // 3)
    medians_df = ordering.exact_medians(
        skewed.selectExpr("key", "id div 3 as x"), ["key"], "x"
    )
    assert_same_rows(
        medians_df,
        [
            (key, len(values), float(statistics.median(values)))
            for key, values in values_by_key.items()
        ],
    )


@pytest.mark.parametrize("size", [0, 1, 3, 6, 7, 1_501])
def test_ntile_columns_match_window_ntile(skewed, size):
    df = skewed.filter(col("id") < size)
    measures = {"up": col("value"), "down": -col("value")}
    expected = [
        ntile(4).over(Window.orderBy(value.asc_nulls_last(), "id"))
        for value in measures.values()
    ]
    assert_same_rows(
        df.select("id", *named(ordering.ntile_columns(df, "id", measures, 4))),
        df.select("id", *expected),
    )


@pytest.mark.parametrize(
    "how, null_safe",
    [("inner", ["key"]), ("left", []), ("semi", []), ("anti", ["key"])],
)
def test_salted_lookup_join_matches_plain_join(spark, skewed, how, null_safe):
    lookup_df = create_literal_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("unused", 5)],
        "key string, extra int",
    )
    expected_df = joins.join_on(skewed, lookup_df, ["key"], how, null_safe)
    assert_same_rows(
        joins.lookup_join(skewed, lookup_df, "key", how, null_safe=null_safe),
        expected_df,
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "16")
    df = spark.range(100_000).selectExpr("id", "if(id % 2 = 0, 0, id % 5000) as key")
    joined_df = joins.lookup_join(df, spark.range(5_000).toDF("key"), "key")
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 15_000
    )


def test_fits_broadcast_compares_measured_size_to_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    assert joins.fits_broadcast(spark.range(100))
    assert not joins.fits_broadcast(spark.range(1_000))
    assert not joins.fits_broadcast(spark.range(100).withColumn("text", lit("x" * 200)))
    assert not joins.fits_broadcast(
        spark.range(100).withColumn("list", array(lit("x" * 200)))
    )


def test_many_to_many_join_matches_plain_join_and_limits_skew(skewed):
    left_df = skewed.filter("id < 300").select("key", "id")
    right_df = skewed.filter("id % 20 = 0").select("key", "value")
    joined_df = joins.join_many(left_df, right_df, "key")
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 0.6 * partition_sizes.total()


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    chain_edges = [(node, node + 1) for node in range(199)]
    star_edges = [(399, leaf) for leaf in range(300, 399)]
    edges_df = create_literal_df(
        spark,
        [*chain_edges, *star_edges, (250, 251), (251, 250), (260, 260)],
        "a bigint, b bigint",
    )
    nodes_by_label = defaultdict(set)
    for node, label in components.with_components(
        spark.range(400), "id", edges_df, "label"
    ).collect():
        nodes_by_label[label].add(node)
    assert sorted(
        (nodes for nodes in nodes_by_label.values() if len(nodes) > 1), key=min
    ) == [
        set(range(200)),
        {250, 251},
        set(range(300, 400)),
    ]
    assert all(label in nodes for label, nodes in nodes_by_label.items())


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(3, 5)])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng, vocabulary, sets = (
        random.Random(0),
        [f"w{index}" for index in range(60)],
        set(),
    )
    for size in [*range(1, 16), 30, 45]:
        base = set(rng.sample(vocabulary, size))
        for _ in range(8):
            dropped = rng.sample(sorted(base), min(rng.randrange(3), size - 1))
            sets.add(
                frozenset(
                    base.difference(dropped).union(
                        rng.sample(vocabulary, rng.randrange(3))
                    )
                )
            )
    sets = sorted(map(sorted, sets))

    similarities = {
        (a, b): Fraction(len({*sets[a]} & {*sets[b]}), len({*sets[a], *sets[b]}))
        for a, b in combinations(range(len(sets)), 2)
    }
    pairs_df = similarity.find_similar_sets(
        create_literal_df(spark, enumerate(sets), "set_id int, words array<string>"),
        threshold,
    )
    assert_same_rows(
        pairs_df.select(
            least("set_a", "set_b"), greatest("set_a", "set_b"), "similarity"
        ),
        [
            (*pair, float(value))
            for pair, value in similarities.items()
            if value >= threshold
        ],
    )


def test_remaining_concurrent_jobs_finish_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "bad": lambda: 1 / 0,
                "good": lambda: results.append(spark.range(5).count()),
            },
        )
    assert results == [5]
