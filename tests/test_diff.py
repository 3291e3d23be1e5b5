"""Tests for row matching when diffing two warehouses."""

from __future__ import annotations

from tests.compare import assert_same_rows
from tests.samples import line, make_lines_df
from tillhouse.plans import diff
from tillhouse.sources.storage import Warehouse
from tillhouse.warehouse.layers import FACT, write_through


def test_diff_avoids_sort_and_detects_values_shifted_between_columns(
    spark, tmp_path, as_if_large, monkeypatch, capsys
):
    old, new, output = (
        Warehouse(spark, str(tmp_path / name)) for name in ("old", "new", "rows")
    )
    write_through(
        FACT,
        old,
        make_lines_df(spark, [line(1, city="X", postal_code=None), line(2), line(3)]),
    )
    lines = [
        line(1, city=None, state="X", postal_code=line(1)["state"]),
        line(2),
        line(4, customer_id="A"),
    ]
    write_through(FACT, new, make_lines_df(spark, lines))
    materialize = diff.materialize

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(diff, "materialize", explain_and_materialize)
    monkeypatch.setattr(
        diff,
        "IDENTITIES",
        dict.fromkeys(["stg_order_lines", "fact_sales"], ("row_id",)),
    )
    expected_counts = [
        ("stg_order_lines", 1, 1, 1, 0, 1),
        ("fact_sales", 1, 1, 1, 1, 0),
    ]
    assert_same_rows(diff.compare_warehouses(old, new, output), expected_counts)
    plans = capsys.readouterr().out
    assert "HashAggregate" in plans and "Sort" not in plans
