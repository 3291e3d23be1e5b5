"""Entry points that run the matching jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.matching import exact, fuzzy, names
from tillhouse.sources.tables import read_order_lines
from tillhouse.warehouse.dimensions import PRODUCT
from tillhouse.warehouse.staging import read_staged_lines


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs whose names have a word-level Jaccard similarity of at least 0.8."""
    return names.find_similar_names(
        PRODUCT.members(read_staged_lines(spark, data_dir, through="product_name"))
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that have had the same name at the same postal code."""
    return exact.identity_groups(read_order_lines(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product IDs that have shared a name into families, with total sales per family."""
    return exact.product_families(read_staged_lines(spark, data_dir))


def customer_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts to people by fuzzy matching on names, locations and purchases."""
    return fuzzy.match_accounts(read_order_lines(spark, data_dir))
