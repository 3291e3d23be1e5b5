"""The versions that order lines went through, from which a figure of any past day can be reproduced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.columns import union_all
from tillhouse.operators.ordering import first_per_key, with_running_aggregates
from tillhouse.sources.loads import ChangedKeys
from tillhouse.sources.schemas import LINE_COLUMNS
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.staging import trim_names

_VALUE_COLUMNS = LINE_COLUMNS[1:]


def build_line_history(staged: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per `row_id` and `version`, valid from one change to the next that alters or deletes the line.

    The exported state has neither a `change_id` nor a `valid_from`, and the current one no `valid_to`.
    Of a line's changes at one instant the last counts. Lines that never changed are not sorted, and
    the others are walked through in sorted ranges, however many changes one of them has.
    """
    counted = materialize(
        trim_names(
            first_per_key(changes, ["row_id", "changed_at"], [desc("change_id")])
        )
    )
    changed = ChangedKeys(counted.select("row_id").distinct())
    line = struct(*_VALUE_COLUMNS)
    states = union_all(
        [
            counted.select(
                "row_id",
                when(~col("is_deleted"), line).alias("line"),
                "change_id",
                "changed_at",
            ),
            changed.among(staged).select("row_id", line.alias("line")),
        ]
    )

    # A deleted line is a null, so a state matters exactly if it differs from the one before it.
    forwards = with_running_aggregates(
        states, ["row_id"], [asc_nulls_first("changed_at")], previous={"before": "line"}
    )
    events = forwards.filter("not line <=> before").select(
        *states.columns, expr("int(line is not null) as starts")
    )
    backwards = with_running_aggregates(
        events,
        ["row_id"],
        [desc_nulls_last("changed_at")],
        sums={"from_here_on": "starts"},
        totals={"versions": "starts"},
        previous={"valid_to": "changed_at"},
    )
    versions = backwards.filter("starts = 1").selectExpr(
        "row_id",
        "versions - from_here_on + 1 as version",
        "line.*",
        "change_id",
        "changed_at as valid_from",
        "valid_to",
    )
    untouched = changed.others(staged).withColumn("version", lit(1))
    return union_all([versions, untouched]).withColumn("is_current", isnull("valid_to"))
