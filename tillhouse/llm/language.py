"""Language identification trained on the corpus's own labels, with calibrated rejection.

The classifier is fitted on a bounded sample. It has a fixed size of a few megabytes and is serialized
with the tasks, which score each full text in its input partition. Only the sample is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from tillhouse.llm.arrays import flatten_lists, segment_ids, concat_ranges
from tillhouse.llm.subwords import SubwordClassifier
from tillhouse.llm.tasks import Columns, map_texts, build_output_schema
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

UNDETERMINED = "und"
# Default passage lengths. Each document contributes one of each, so training covers short texts too.
PASSAGE_CHARS = (12, 40, 120, 400)
# Every Nth sampled document per language is held out for calibration; languages with fewer hold out none.
CALIBRATION_FOLD = 5


@dataclass(frozen=True)
class LanguageModel:
    """A classifier for `languages`. Predictions that score below `min_score` are rejected."""

    languages: tuple[str, ...]
    classifier: SubwordClassifier | None
    min_score: float


def fit_language_model(
    labelled_df: DataFrame,
    sample_size: int = 4000,
    min_score: float = 0.5,
    passage_chars: Sequence[int] = PASSAGE_CHARS,
) -> LanguageModel:
    """Fit a model on at most `sample_size` rows with a non-null `lang` and a `text` containing a letter.

    The sample is stratified evenly by language and selected by text hash, so duplicates count once.
    Each document contributes one passage per length in `passage_chars`, or its full text if shorter.
    The full texts of a holdout set calibrate the scores to the probability of a correct prediction.
    The default `min_score` therefore rejects only predictions that are more likely wrong than right.
    """
    if min(passage_chars, default=0) < 1:
        raise ValueError("passage_chars must hold one length or more, each at least 1")
    sample = (
        _sample_passages(labelled_df, sample_size, passage_chars)
        .toArrow()
        .combine_chunks()
    )
    if not sample.num_rows:
        return LanguageModel((), None, 0.0)
    sample = sample.sort_by(
        [("lang", "ascending"), ("draw", "ascending")]
    ).to_batches()[0]
    languages, counts = np.unique(sample["lang"].to_numpy(False), return_counts=True)
    labels = segment_ids(counts)
    is_holdout = concat_ranges(np.ones_like(counts), counts) % CALIBRATION_FOLD == 0

    passages = sample["passages"].filter(~is_holdout).flatten()
    classifier = SubwordClassifier.train(
        passages, np.repeat(labels[~is_holdout], len(passage_chars)), len(languages)
    )
    classifier = classifier.compact()
    if is_holdout.any():
        logits, subword_counts = _compute_full_text_logits(
            classifier, labelled_df, sample["draw"].filter(is_holdout).to_numpy()
        )
        classifier = classifier.calibrated(logits, subword_counts, labels[is_holdout])
    return LanguageModel(tuple(languages), classifier, min_score)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, a `score` from 0 to 1 and a `rejected` flag for each input row.

    Predictions depend only on the text; ties are broken by language name in ascending order.
    Null texts and texts without letters are labelled `und`, score 0 and are rejected. A model fitted
    on an empty sample labels every text `und` but rejects only null or letterless ones. Ids may be
    null or duplicated, and other columns are ignored.
    """
    return _predict(docs.select("doc_id", "text"), ["doc_id"], model)


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows that `identify_languages` does not reject, with all columns unchanged."""
    nested_df = docs.select("text", struct("*").withField("text", lit("")).alias("row"))
    accepted_df = _predict(nested_df, nested_df.columns, model).filter("NOT rejected")
    return accepted_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _has_letter(text_col: str) -> Column:
    return coalesce(col(text_col).rlike(r"\p{L}"), lit(False))


def _sample_passages(
    labelled_df: DataFrame, sample_size: int, passage_chars: Sequence[int]
) -> DataFrame:
    """Sample at most `sample_size` rows with `lang`, `draw` (the text hash) and the text's `passages`."""
    candidates = labelled_df.select("lang", "text").filter(isnotnull("lang"))
    lang_counts = materialize(
        candidates.groupBy("lang").agg(count("*").alias("documents"))
    )
    # A hash-based position replaces a rank within the language, so no task has to sort an entire language.
    return (
        lookup_join(candidates, lang_counts, "lang")
        .withColumn("draw", xxhash64("text"))
        .withColumn("place", pmod("draw", "documents"))
        .filter((col("place") < sample_size) & _has_letter("text"))
        .select(
            "place",
            "lang",
            "draw",
            array(*map(_extract_passage, passage_chars)).alias("passages"),
        )
        .distinct()
        .orderBy("place", "lang", "draw")
        .limit(sample_size)
    )


def _extract_passage(chars: int) -> Column:
    """Extract up to `chars` characters of the text, at an offset derived from its `draw` hash."""
    num_offsets = greatest(length("text") - chars, lit(0)) + 1
    return substring(
        "text", (pmod(xxhash64("draw", lit(chars)), num_offsets) + 1).cast("int"), chars
    )


def _compute_full_text_logits(
    classifier: SubwordClassifier, docs: DataFrame, text_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logits and subword count for each text hash, without collecting texts to the driver."""

    def compute_logits(batch: pa.RecordBatch) -> Columns:
        logits, subword_counts = classifier.logits(batch["text"])
        return {
            "draw": batch["draw"],
            "logits": logits.tolist(),
            "subwords": subword_counts,
        }

    hashes_df = broadcast(
        create_literal_df(docs.sparkSession, zip(text_hashes.tolist()), "draw bigint")
    )
    texts = (
        docs.select(xxhash64("text").alias("draw"), "text")
        .join(hashes_df, "draw", "semi")
        .distinct()
    )
    scored = (
        map_texts(
            texts, compute_logits, "draw bigint, logits array<double>, subwords bigint"
        )
        .toArrow()
        .sort_by("draw")
    )
    scored = scored.take(np.searchsorted(scored["draw"].to_numpy(), text_hashes))
    logits, _ = flatten_lists(scored["logits"].combine_chunks())
    return logits.reshape(len(text_hashes), -1), scored["subwords"].to_numpy()


def _predict(
    df: DataFrame, passthrough_cols: list[str], model: LanguageModel
) -> DataFrame:
    schema = build_output_schema(
        df, passthrough_cols, "lang_pred string, score double, rejected boolean"
    )
    return map_texts(
        df.withColumn("has_letter", _has_letter("text")),
        partial(_score_batch, model),
        schema,
    )


def _score_batch(model: LanguageModel, batch: pa.RecordBatch) -> Columns:
    has_letter = batch["has_letter"].to_numpy(False)
    lang_indices = np.full(len(batch), len(model.languages))
    scores = np.zeros(len(batch))
    if model.classifier:
        probabilities = model.classifier.probabilities(batch["text"])[has_letter]
        lang_indices[has_letter], scores[has_letter] = probabilities.argmax(
            axis=1
        ), probabilities.max(axis=1)
    return {
        **dict(zip(batch.column_names, batch.columns)),
        "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(lang_indices),
        "score": scores,
        "rejected": ~has_letter | (scores < model.min_score),
    }
