"""Corpus token statistics, computed from an exact histogram of document lengths in tokens.

Texts are tokenized once, map-side, and only counts are shuffled. The distinct lengths sum to at most
the total token count, so the histogram has at most `sqrt(2 * tokens) + 1` rows. All other
statistics are derived from it without rescanning the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lit, when, zeroifnull

from tillhouse.llm import tokenizer
from tillhouse.llm.tasks import Columns, map_texts
from tillhouse.operators.ordering import with_running_aggregates


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct document length `n_tokens`, without adding special tokens.

    `n_docs` counts the documents of that length. `docs_at_least` and `tokens_at_least` are suffix sums
    over this and all greater lengths, and `total_docs` and `total_tokens` are corpus totals. `quantile`
    is the fraction of documents of at most this length, and `truncated_tokens` is the number of tokens
    that remain if every document is truncated to it.

    Null and empty texts have length 0, duplicate rows are all counted, and empty input yields no rows.
    Only the `text` column is read.
    """
    count_fn = partial(_count_lengths, tokenizer_path)
    lengths = map_texts(
        docs.select("text"),
        count_fn,
        "n_tokens bigint, n_docs bigint",
        slice_bytes=tokenizer.SLICE_BYTES,
    )
    histogram = lengths.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    cumulative = with_running_aggregates(
        histogram.withColumn("tokens", col("n_tokens") * col("n_docs")),
        [],
        [desc("n_tokens")],
        sums={"docs_at_least": "n_docs", "tokens_at_least": "tokens"},
        totals={"total_docs": "n_docs", "total_tokens": "tokens"},
    )
    return cumulative.drop("position", "tokens").withColumns(
        {
            "quantile": expr("(total_docs - docs_at_least + n_docs) / total_docs"),
            "truncated_tokens": expr(
                "total_tokens - tokens_at_least + n_tokens * docs_at_least"
            ),
        }
    )


def truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the `truncated_docs`, `kept_tokens` and `lost_tokens` counts for each `context_limit`."""
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
    )
    exceeds_limit = col("n_tokens") > col("context_limit")
    suffix_sums = exploded.groupBy("context_limit").agg(
        zeroifnull(F.max(when(exceeds_limit, col("docs_at_least")))).alias(
            "truncated_docs"
        ),
        zeroifnull(F.max(when(exceeds_limit, col("tokens_at_least")))).alias(
            "their_tokens"
        ),
        F.max("total_tokens").alias("total_tokens"),
    )
    lost_tokens = col("their_tokens") - col("context_limit") * col("truncated_docs")
    kept_tokens = col("total_tokens") - lost_tokens
    return suffix_sums.select(
        "context_limit",
        "truncated_docs",
        kept_tokens.alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """For each quantile `share`, return the smallest `n_tokens` that covers at least that fraction of documents."""
    decimal_quantiles = array(*[lit(Decimal(str(q))) for q in quantiles]).cast(
        "array<decimal(13, 12)>"
    )
    exploded = histogram.withColumn("share", explode(decimal_quantiles))
    candidates = exploded.filter(
        "total_docs - docs_at_least + n_docs >= share * total_docs"
    )
    return candidates.groupBy(col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def _count_lengths(path: str, batch: pa.RecordBatch) -> Columns:
    _, offsets = tokenizer.encode(path, batch["text"])
    return dict(
        zip(("n_tokens", "n_docs"), np.unique(np.diff(offsets), return_counts=True))
    )
