"""Classification of products into sub-categories based on the words in their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    isnull,
    lit,
    log,
    struct,
)

from tillhouse.functions.columns import all_not_null
from tillhouse.functions.text import tokenize_words
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import first_per_key
from tillhouse.sources.scratch import materialize

PREDICTION_COLUMN = "predicted_sub_category"
SMOOTHING = 0.1
# Appended to every name so that the join scores every product against every sub-category.
BIAS_TOKEN = ""


def predict_sub_categories(products: DataFrame, held_out: Column) -> DataFrame:
    """Predict a sub-category for each named product that is unlabelled or `held_out`, training on the rest.

    Uses naive Bayes: the model is a table built from word counts, and a name is scored by joining its words to it.
    """
    products = products.filter(all_not_null("product_id", "product_name")).select(
        "product_id",
        col("sub_category").alias("actual_sub_category"),
        array_distinct(array_append(tokenize_words("product_name"), BIAS_TOKEN)).alias(
            "words"
        ),
        (held_out | isnull("sub_category")).alias("is_asked"),
    )
    products = materialize(products)
    words = products.withColumn("word", explode("words"))
    log_likelihoods = materialize(
        _compute_word_log_likelihoods(words.filter("not is_asked"))
    )

    scores = (
        lookup_join(
            words.filter("is_asked").select("product_id", "word"),
            log_likelihoods,
            "word",
        )
        .withColumn("known_words", count("*").over(Window.partitionBy("product_id")))
        .select("product_id", "known_words", inline("votes"))
        .groupBy("product_id", PREDICTION_COLUMN)
        .agg(F.sum(col("once") + col("known_words") * col("per_word")).alias("score"))
    )
    top_scores = first_per_key(
        scores, ["product_id"], [desc("score"), col(PREDICTION_COLUMN)]
    )
    predictions = products.filter("is_asked").join(top_scores, "product_id", "left")
    return predictions.select("product_id", "actual_sub_category", PREDICTION_COLUMN)


def _compute_word_log_likelihoods(train_df: DataFrame) -> DataFrame:
    """Compute each word's contribution to the log likelihood of every sub-category it occurs in.

    The bias token also carries each sub-category's prior and, in `per_word`, the smoothed likelihood of an
    unseen word. Log values are stored as integer millionths so that identical names get identical scores.
    """
    word_counts = materialize(
        train_df.groupBy(
            "word", col("actual_sub_category").alias(PREDICTION_COLUMN)
        ).count()
    )
    vocab_size = word_counts.select("word").distinct().count()

    def build_log_weights(base: Column, per_word: Column) -> Column:
        base, per_word = (floor(log(factor) * 1e6) for factor in (base, per_word))
        return struct(
            PREDICTION_COLUMN, base.alias("once"), per_word.alias("per_word")
        ).alias("vote")

    word_weights = word_counts.select(
        "word", build_log_weights(1 + col("count") / SMOOTHING, lit(1.0))
    )
    class_totals = word_counts.groupBy(PREDICTION_COLUMN).agg(
        F.max("count").alias("products"), F.sum("count").alias("words")
    )
    unseen_likelihood = SMOOTHING / (col("words") + SMOOTHING * vocab_size)
    priors = class_totals.select(
        lit(BIAS_TOKEN), build_log_weights(col("products"), unseen_likelihood)
    )
    return (
        word_weights.union(priors)
        .groupBy("word")
        .agg(collect_list("vote").alias("votes"))
    )
