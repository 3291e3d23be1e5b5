"""Detection of duplicate and near-duplicate product names."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.functions.text import distinct_words
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.similarity import expand_to_member_pairs, find_similar_sets
from tillhouse.sources.scratch import materialize


def find_similar_names(
    products: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all product pairs whose names have a word-set similarity of at least `threshold`.

    Names are deduplicated by word set, so each set is compared once however many products share it.
    Matching sets are expanded to product pairs only at the end, so no expanded pair is discarded.
    """
    products = products.select(
        "product_id", distinct_words("product_name").alias("words")
    )
    products = materialize(
        products.filter("product_id is not null and size(words) > 0")
    )
    word_sets = products.groupBy("words").agg(
        F.min("product_id").alias("set_id"), count("*").alias("products")
    )
    word_sets = materialize(word_sets)

    exact_matches = word_sets.filter("products > 1").select(
        "set_id", "set_id", lit(1.0)
    )
    matches = materialize(
        find_similar_sets(word_sets.drop("products"), threshold).union(exact_matches)
    )
    members = materialize(
        lookup_join(products, word_sets, "words").select("product_id", "set_id")
    )
    return expand_to_member_pairs(matches, members).toDF(
        "product_a", "product_b", "similarity"
    )
