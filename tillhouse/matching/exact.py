"""Exact matching: group ids that are linked by equal values, directly or transitively."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lower, trim

from tillhouse.functions.columns import named
from tillhouse.functions.money import total
from tillhouse.operators.components import shared_key_edges, with_components
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize


def identity_groups(lines: DataFrame) -> DataFrame:
    """Assign each account to a group of accounts linked by a shared name and postal code."""
    name = lower(trim("customer_name")).alias("name")
    identities = materialize(
        lines.filter(isnotnull("customer_id"))
        .select("customer_id", name, "postal_code")
        .distinct()
    )
    edges = shared_key_edges(
        identities.filter("name != '' and postal_code != ''"),
        "customer_id",
        ["name", "postal_code"],
    )
    accounts = identities.select("customer_id").distinct()
    return add_component_aggregates(
        accounts,
        "customer_id",
        edges,
        group_id=F.min("customer_id"),
        group_size=count("*"),
    )


def product_families(staged: DataFrame) -> DataFrame:
    """Assign each product id to a family of ids that ever shared a name, and add the family's total sales."""
    names = staged.filter(isnotnull("product_id")).groupBy("product_id", "product_name")
    names = materialize(names.agg(total().alias("sales")))
    return add_component_aggregates(
        names.groupBy("product_id").agg(total().alias("sales")),
        "product_id",
        shared_key_edges(
            names.filter("product_name != ''"), "product_id", ["product_name"]
        ),
        family_id=F.min("product_id"),
        family_size=count("*"),
        family_sales=total(),
    ).drop("sales")


def add_component_aggregates(
    nodes: DataFrame, node_col: str, edges: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add aggregates computed over each node's connected component, including the node itself."""
    labelled = materialize(with_components(nodes, node_col, edges, "_group"))
    groups = materialize(labelled.groupBy("_group").agg(*named(aggregates)))
    return lookup_join(labelled, groups, "_group").drop("_group")
