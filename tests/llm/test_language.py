"""Test language identification on held-out documents."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries, subwords
from tillhouse.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tillhouse.llm.tables import read_documents


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    languages = rng.choices(list(SYLLABLES), [20, 3, 1], k=900)
    rows = [
        (doc_id, prose(rng, rng.randrange(1, 120), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        (-1, "no label", None),
        (-2, None, "mute"),
        (-3, "123", "mute"),
        (None, "skvik", "north"),
        *[rows[0]] * 9,
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows)), sample_size=300
    )


def test_accepts_only_known_languages(spark, model):
    rng = Random(1)
    known = [
        (prose(rng, num_words, lang), lang)
        for lang in SYLLABLES
        for num_words in (8, 40, 300)
    ]
    known.append(
        (prose(rng, 3_000, "north") + " " + prose(rng, 60_000, "south"), "south")
    )
    non_alphabetic = [
        text for text in EDGE_CASE_TEXTS if not any(map(str.isalpha, text or ""))
    ]
    unknown = ["これは知らない言葉です。" * 20, "xzq wwxq zzx qxw " * 20]
    texts = [*(text for text, _ in known), *non_alphabetic, *unknown]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))

    predictions = sorted(identify_languages(docs_df, model).collect())
    assert model.languages == tuple(sorted(SYLLABLES))
    assert [(row.lang_pred, row.score > 0.9) for row in predictions[: len(known)]] == [
        (lang, True) for _, lang in known
    ]
    assert {row[1:] for row in predictions[len(known) : -len(unknown)]} == {
        ("und", 0.0, True)
    }
    assert all(
        row.rejected and row.lang_pred in SYLLABLES
        for row in predictions[-len(unknown) :]
    )
    assert_same_rows(
        drop_unidentified(docs_df.union(docs_df), model),
        docs_df.filter(col("doc_id") < len(known)).collect() * 2,
    )


def test_scores_are_independent_of_batching_and_chunk_boundaries(model, monkeypatch):
    rng = Random(2)
    texts = [
        prose(rng, rng.randrange(9), rng.choice(list(SYLLABLES))) for _ in range(30)
    ]
    unbatched_scores = np.vstack(
        [model.classifier.probabilities(pa.array([text])) for text in texts]
    )
    monkeypatch.setattr(subwords, "BYTES_AT_ONCE", 37)
    assert np.allclose(
        model.classifier.probabilities(pa.array(texts)), unbatched_scores, atol=1e-5
    )


def test_scores_are_calibrated_on_whole_texts(spark):
    # Each synthetic text ends in another language, so passages often disagree with the label but whole texts do not.
    rng = Random(3)
    pairs = [("north", "south"), ("south", "north")] * 100
    rows = [
        (i, f"{prose(rng, 600, main)} {prose(rng, 200, other)}", main)
        for i, (main, other) in enumerate(pairs)
    ]
    docs_df = documents(spark, rows)
    predictions = sorted(
        identify_languages(docs_df, fit_language_model(docs_df)).collect()
    )
    assert [row.lang_pred for row in predictions] == [main for main, _ in pairs]
    assert np.mean([row.score for row in predictions]) > 0.95


def test_passage_chars_controls_amount_of_training_text(spark):
    docs_df = documents(
        spark,
        [(i, prose(Random(i), 300, lang), lang) for i, lang in enumerate(SYLLABLES)],
    )
    short_model, full_model = (
        fit_language_model(docs_df, passage_chars=[chars]).classifier
        for chars in (5, 10_000)
    )
    assert (
        0
        < 10 * np.count_nonzero(short_model.embeddings)
        < np.count_nonzero(full_model.embeddings)
    )
    with pytest.raises(ValueError, match="passage_chars"):
        fit_language_model(docs_df, passage_chars=[])


@pytest.mark.parametrize(
    "labelled, expected",
    [([], ("und", 0.0, False)), ([(1, "only one", "solo")], ("solo", 1.0, False))],
)
def test_handles_zero_or_one_training_example(spark, labelled, expected):
    model = fit_language_model(documents(spark, labelled))
    predictions_df = identify_languages(
        documents(spark, [(None, "words"), (2, None)]), model
    )
    assert_same_rows(predictions_df, [(None, *expected), (2, "und", 0.0, True)])
    assert identify_languages(documents(spark, []), model).collect() == []


def test_document_languages_is_accurate_and_calibrated_without_label_leakage(
    spark, medium_dir, tmp_path
):
    true_labels = dict(fetch_sql_rows("select doc_id, lang from documents", medium_dir))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    lang = when(col("doc_id").isin(held_out_ids), "leaked").otherwise(col("lang"))
    read_documents(spark, medium_dir).withColumn("lang", lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(true_labels) and sorted(
        row.doc_id for row in held_out
    ) == sorted(held_out_ids)
    assert "leaked" not in {row.lang_pred for row in predictions}
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert (
        accuracy >= 0.97
        and abs(np.mean([row.score for row in held_out]) - accuracy) < 0.03
    )
    assert np.mean([row.rejected for row in predictions]) < 0.01
