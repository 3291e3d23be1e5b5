from __future__ import annotations

from collections import Counter

from tests.compare import assert_same_rows
from tests.samples import line, make_lines_df
from tillhouse.quality import checks, profiling, rules
from tillhouse.sources.literals import create_literal_df


def test_each_check_type_reports_expected_failure_count(spark):
    tables = {
        "child": create_literal_df(
            spark, [(value,) for value in [*"aaabbcd", None, None]], "value string"
        ),
        "parent": create_literal_df(
            spark, [("b",), ("b",), ("c",), ("z",), (None,)], "key string"
        ),
        "empty": create_literal_df(spark, [], "value string"),
    }
    quality_checks = [
        checks.unique("child", "value"),
        checks.not_null("child", "value"),
        checks.accepted_values("child", "value", ["b"]),
        checks.relationships("child", "value", "parent", "key"),
        checks.relationships("empty", "value", "parent", "key"),
    ]
    assert_same_rows(
        checks.run_checks(tables, quality_checks).drop("column_name"),
        [
            ("child", "unique", 2, False),
            ("child", "not_null", 2, False),
            ("child", "accepted_values", 3, False),
            ("child", "relationships", 4, False),
            ("empty", "relationships", 0, True),
        ],
    )


def test_suite_has_expected_check_counts_by_layer_and_type():
    assert [
        len(set(layer))
        for layer in (rules.STAGING_CHECKS, rules.STAR_CHECKS, rules.MART_CHECKS)
    ] == [7, 31, 9]
    counts_by_type = Counter(check.name for check in rules.ALL_CHECKS)
    assert counts_by_type == {
        "unique": 12,
        "not_null": 25,
        "accepted_values": 4,
        "relationships": 6,
    }


def test_accepted_values_are_configurable(spark):
    lines_df = make_lines_df(
        spark,
        [
            line(1),
            line(2, country="Ösel"),
            line(3, country="Ösel"),
            line(4, country=None),
        ],
    )
    assert_same_rows(
        profiling.find_unaccepted_values(lines_df, {"country": ["Norland"]}),
        [("country", "Ösel", 2, 20.0, 2)],
    )


def test_exactly_twenty_times_the_median_is_not_an_outlier(spark):
    amounts = [0.01, 0.01, 0.01, 0.06, 0.7, 0.71]
    lines_df = make_lines_df(
        spark, [line(index, sales=amount) for index, amount in enumerate(amounts)]
    )
    assert_same_rows(
        profiling.find_sales_outliers(lines_df),
        [(5, "P1", 0.71, 0.035, 6, 0.71 / 0.035)],
    )
