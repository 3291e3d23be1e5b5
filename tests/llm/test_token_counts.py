"""Tests for histogram-based token statistics against per-document token counts."""

from __future__ import annotations

from random import Random

from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.settings import TOKENIZER
from tillhouse.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_stats,
)
from tillhouse.llm.tokenizer import get_tokenizer_path

PATH = get_tokenizer_path(TOKENIZER)


def get_token_lengths(texts):
    encoded = Tokenizer.from_file(PATH).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return sorted(map(len, encoded))


def reference_histogram(lengths):
    for length in set(lengths):
        upper_tail = [other for other in lengths if other >= length]
        cdf = sum(other <= length for other in lengths) / len(lengths)
        retained = sum(min(other, length) for other in lengths)
        yield length, lengths.count(length), len(upper_tail), sum(upper_tail), len(
            lengths
        ), sum(lengths), cdf, retained


def test_histogram_truncation_stats_and_quantiles_on_edge_cases(spark, as_if_large):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 20_000),
        *["the same"] * 33,
        *[prose(rng, rng.randrange(80)) for _ in range(60)],
    ]
    lengths = get_token_lengths(texts)
    histogram_df = length_histogram(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts])),
        PATH,
    )
    assert_same_rows(histogram_df, reference_histogram(lengths))

    limits = [0, 1, 2, 77, max(lengths), 10**9]
    retained = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    expected = [
        (
            limit,
            sum(n > limit for n in lengths),
            retained[limit],
            sum(lengths) - retained[limit],
        )
        for limit in limits
    ]
    assert_same_rows(truncation_stats(histogram_df, limits), expected)

    ranks = {0.0: 0, 0.07: 6, 0.5: 49, 0.55: 54, 0.991: 99, 1.0: 99}
    assert_same_rows(
        length_quantiles(histogram_df, list(ranks)),
        [(q, lengths[rank]) for q, rank in ranks.items()],
    )


def test_empty_input_returns_no_rows(spark):
    assert length_histogram(documents(spark, []), PATH).collect() == []


def test_job_matches_reference_on_realistic_documents(spark, small_dir):
    lengths = get_token_lengths(
        [text for text, in fetch_sql_rows("select text from documents", small_dir)]
    )
    assert_same_rows(
        queries.token_length_histogram(spark, small_dir), reference_histogram(lengths)
    )
