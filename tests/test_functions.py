from __future__ import annotations

import random
from datetime import date

from pyspark.sql.functions import struct

from tillhouse.functions import dates, money, text
from tillhouse.sources.literals import create_literal_df


def values(spark, rows, schema, expression):
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).select(expression).collect()
    ]


def test_total_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(0)
    cents = [rng.randrange(-(10**7), 10**9) for _ in range(2_000)]
    amounts_df = create_literal_df(
        spark, [(amount / 100,) for amount in cents], "sales double"
    )
    for num_partitions in (1, 7):
        assert (
            amounts_df.repartition(num_partitions).agg(money.total()).first()[0]
            == sum(cents) / 100
        )


def test_total_in_the_trillions_keeps_cent_precision(spark):
    rng = random.Random(0)
    cents = [rng.randrange(4 * 10**10) for _ in range(20_000)]
    amounts_df = create_literal_df(
        spark, [(amount / 100,) for amount in cents], "sales double"
    )
    agg_exprs = [money.total(), money.to_cents(money.total())]
    ((_, total_cents),) = {
        tuple(amounts_df.repartition(n).agg(*agg_exprs).first()) for n in (1, 3, 7)
    }
    assert total_cents == sum(cents) > 3.9e14


def test_total_is_zero_after_full_refund_and_null_for_all_null_input(spark):
    assert values(spark, [(0.1,), (0.2,), (-0.3,)], "sales double", money.total()) == [
        0.0
    ]
    assert values(spark, [(None,)], "sales double", money.total()) == [None]


def test_rounds_half_away_from_zero(spark):
    amounts = [(1.005,), (-1.005,), (0.125,), (1.004999,), (None,)]
    assert values(spark, amounts, "x double", money.to_cents("x")) == [
        101,
        -101,
        13,
        100,
        None,
    ]
    ratios = [
        (2.01, 200.0),
        (-2.01, 200.0),
        (2.01, -200.0),
        (1.0, 3.0),
        (1.0, 0.0),
        (None, 1.0),
    ]
    percents = values(spark, ratios, "a double, b double", money.percent("a", "b"))
    assert percents == [1.01, -1.01, -1.01, 33.33, None, None]


def test_iso_week_spans_year_boundary(spark):
    date_parts = struct(
        dates.date_key("day"), dates.iso_year("day"), dates.week_start("day")
    )
    assert values(spark, [(date(2021, 1, 3),)], "day date", date_parts) == [
        (20210103, 2020, date(2020, 12, 28))
    ]


def test_tokenizes_and_normalizes_names(spark):
    rows = [(" Zoë  BRØK-Łuk\t zoë",)]
    assert values(spark, rows, "name string", text.distinct_words("name")) == [
        ["brøk-łuk\t", "zoë"]
    ]
    normalized_tokens = text.tokenize_words(text.strip_accents("name"))
    assert values(spark, rows, "name string", normalized_tokens) == [
        ["zoe", "brok", "luk", "zoe"]
    ]
