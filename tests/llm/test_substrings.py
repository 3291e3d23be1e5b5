"""Tests for substring deduplication against a reference implementation that counts every sliding window."""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries, sql
from tillhouse.llm.arrays import mix64
from tillhouse.llm.recompression import NO_ANCHOR, select_window_anchors
from tillhouse.llm.substrings import PARSE_WORDS, remove_repeated_passages


def reference_substring_dedup(rows, window):
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    counts = Counter(
        words[i : i + window]
        for _, words in tokenized
        for i in range(len(words) - window + 1)
    )
    for doc_id, words in tokenized:
        duplicate_starts = [
            i
            for i in range(len(words) - window + 1)
            if counts[words[i : i + window]] > 1
        ]
        removed = {i + offset for i in duplicate_starts for offset in range(window)}
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        cleaned_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        ).decode()
        yield doc_id, len(words), len(removed), [
            (span[0], span[-1] + 1) for span in spans
        ], cleaned_text


@pytest.mark.parametrize("alphabet", [1, 2, 3, 1_000])
@pytest.mark.parametrize("window", [1, 6, 35])
def test_anchor_depends_only_on_window_contents(alphabet, window):
    word_hashes = mix64(
        np.random.default_rng(alphabet).integers(1, alphabet + 1, 200).astype(np.uint64)
    )
    anchors, positions = select_window_anchors(word_hashes, window, 7)
    for i in range(len(word_hashes) - window + 1):
        anchor, position = select_window_anchors(word_hashes[i : i + window], window, 7)
        assert (anchors[i], positions[i]) == (anchor[0], i + position[0])


def test_anchors_are_sparse_and_cover_nearly_all_windows():
    anchors = select_window_anchors(
        mix64(np.arange(1, 20_000, dtype=np.uint64)), 35, 7
    )[0][:-35]
    assert len(set(anchors.tolist())) < len(anchors) / 10
    assert (anchors == NO_ANCHOR).mean() < 0.001


@pytest.mark.parametrize("window", [3, 35])
def test_handles_edge_cases_periodic_text_and_heavily_duplicated_passage(
    spark, as_if_large, window
):
    rng = Random(window)
    passage = prose(rng, 60)
    original = prose(rng, 300)
    long_text = prose(rng, PARSE_WORDS + 500 if window > 3 else 500)
    full_window = prose(rng, window)
    partial_window = prose(rng, window - 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{prose(rng, rng.randrange(50))} {passage}\n{prose(rng, rng.randrange(50))}"
            for _ in range(40)
        ],
        *[original] * 5,
        *[replace_random_words(rng, original, 4) for _ in range(5)],
        *[
            f"{delimiter} {full_window} {delimiter} {partial_window} {delimiter}"
            for delimiter in "<>"
        ],
        "la " * window,
        "li " * (window + 1),
        "to be or not " * 40 + "end",
        *[" ".join(rng.choices("01", [9, 1], k=400)) for _ in range(5)],
        long_text,
        " ".join(long_text.split(" ")[-520:-460]),
    ]
    duplicate = prose(rng, 50)
    rows = [
        *enumerate(texts),
        (-1, duplicate),
        (-1, duplicate),
        (3, f"{passage} same id"),
        (None, f"no id {passage}"),
    ]
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), window
    )
    assert_same_rows(cleaned_df, reference_substring_dedup(rows, window))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, small_dir):
    expected = fetch_sql_rows(sql.REPEATED_PASSAGES, small_dir)
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)
    assert any(
        0 < removed_count < word_count for _, word_count, removed_count, _ in expected
    )
