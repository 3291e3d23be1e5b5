"""An exact Jaccard similarity self-join that avoids all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    col,
    collect_list,
    explode,
    greatest,
    least,
    sort_array,
    struct,
    transform,
)

from tillhouse.functions.columns import union_all
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import join_many, lookup_join
from tillhouse.sources.scratch import materialize


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the unique (`set_a`, `set_b`) pairs whose Jaccard `similarity` is at least `threshold`.

    `sets` must be materialized, with unique `set_id` and unique `words` (a sorted, deduplicated
    array). A small set can contain at most one word missing from its match, so an equi-join finds
    pairs of small sets with no false positives. Large sets use prefix filtering: each is compared
    only with sets that share one of its rarest words.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    size = F.size("words")
    cutoff = ceil(2 / (1 - threshold))
    jobs = {
        "small": partial(
            _find_pairs_one_word_apart, sets.filter(size < cutoff), threshold
        ),
        "large": partial(
            _find_pairs_by_prefix_filter,
            sets.filter(size >= ceil(threshold * cutoff)),
            threshold,
            cutoff,
        ),
    }
    return union_all(run_concurrently(sets.sparkSession, jobs).values())


def expand_to_member_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand materialized (`set_a`, `set_b`) pairs into member pairs with `member_a` < `member_b`.

    `members` must be materialized and have a member column followed by a set column. A set may be
    paired with itself. Other columns of `set_pairs` are preserved.
    """
    left_expanded = materialize(
        join_many(set_pairs, members.toDF("_a", "set_a"), "set_a")
    )
    pairs = join_many(left_expanded, members.toDF("_b", "set_b"), "set_b").filter(
        "set_a != set_b or _a < _b"
    )
    return pairs.select(
        least("_a", "_b").alias("member_a"),
        greatest("_a", "_b").alias("member_b"),
        *set_pairs.drop("set_a", "set_b").columns,
    )


def _find_pairs_one_word_apart(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar pairs that become equal after removing one word from either or both sets."""
    overlap = F.size("words")
    overlap_ratio = threshold / (1 - threshold)
    leave_one_out = transform("words", lambda word: array_except("words", array(word)))
    subsets = sets.select("set_id", explode(leave_one_out).alias("words")).filter(
        overlap >= ceil(overlap_ratio)
    )
    candidates = union_all(
        [
            sets.selectExpr("set_id as set_b", "words", "1 as lost"),
            subsets.filter(overlap >= ceil(2 * overlap_ratio)).selectExpr(
                "set_id as set_b", "words", "2 as lost"
            ),
        ]
    )
    pairs = join_many(subsets.toDF("set_a", "words"), candidates, "words").filter(
        "lost = 1 or set_a < set_b"
    )
    return pairs.select(
        "set_a", "set_b", (overlap / (overlap + col("lost"))).alias("similarity")
    )


def _find_pairs_by_prefix_filter(
    sets: DataFrame, threshold: Fraction, large: int
) -> DataFrame:
    """Prefix-filter (Xiao et al., WWW 2008) and verify pairs in which a set has at least `large` words."""
    tokens = sets.select("set_id", explode("words").alias("word"))
    tokens_with_counts = lookup_join(
        tokens, materialize(tokens.groupBy("word").count()), "word"
    )
    rarest_first = sort_array(collect_list(struct("count", "word")))["word"]
    ordered_sets = materialize(
        tokens_with_counts.groupBy("set_id").agg(rarest_first.alias("words"))
    )

    def explode_prefix(side: str, overlap_fraction: Fraction) -> DataFrame:
        min_overlap = F.ceil(
            F.size("words") * overlap_fraction.numerator / overlap_fraction.denominator
        )
        prefix = F.slice("words", 1, (F.size("words") - min_overlap + 1).cast("int"))
        return ordered_sets.select("set_id", "words", explode(prefix)).toDF(
            f"set_{side}", f"words_{side}", "word"
        )

    def build_sort_key(side: str) -> Column:
        return struct(
            F.size(f"words_{side}").alias("size"), col(f"set_{side}").alias("id")
        )

    smaller_sets = explode_prefix("a", 2 * threshold / (1 + threshold))
    larger_sets = explode_prefix("b", threshold).filter(F.size("words_b") >= large)
    overlap = F.size(array_intersect("words_a", "words_b"))
    union_size = F.size("words_a") + F.size("words_b") - overlap
    return (
        join_many(smaller_sets, larger_sets, "word")
        .filter(build_sort_key("a") < build_sort_key("b"))
        .filter(overlap * threshold.denominator >= union_size * threshold.numerator)
        .select("set_a", "set_b", (overlap / union_size).alias("similarity"))
        .distinct()
    )
