"""Queries that run each operator with its production settings on a full table in a data directory.

The results summarise operator output, with digests in place of large texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillhouse.llm import settings
from tillhouse.llm.embeddings import find_near_duplicate_vectors
from tillhouse.llm.extraction import (
    extract_main_text,
    fit_extractor,
    generate_synthetic_pages,
)
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.search import quantise, find_top_matches
from tillhouse.llm.secrets import BASE_RULES, find_secrets
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.stages import pack_sequences
from tillhouse.llm.substrings import remove_repeated_passages
from tillhouse.llm.tables import read_documents, read_embeddings, read_pages
from tillhouse.llm.token_counts import length_histogram
from tillhouse.llm.tokenizer import get_tokenizer_path


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint, in hex, and its near-duplicate component."""
    components = find_near_duplicates(
        read_documents(spark, data_dir),
        settings.SHINGLE_WORDS,
        settings.MAX_BIT_DISTANCE,
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each crawled page and its character count."""
    texts = extract_main_text(
        read_pages(spark, data_dir), fit_extractor(generate_synthetic_pages(spark))
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its connected component."""
    return find_near_duplicate_vectors(
        read_embeddings(spark, data_dir), settings.MIN_COSINE
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_sequences(spark, read_documents(spark, data_dir), data_dir).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token length, return the document count, quantile and tokens retained at that context limit."""
    return length_histogram(
        read_documents(spark, data_dir), get_tokenizer_path(settings.TOKENIZER)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_documents(spark, data_dir)
    return plan_mix(
        docs, settings.SOURCE_WEIGHTS, settings.MIX_BUDGET, settings.MAX_EPOCHS
    ).usage()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top neighbours by inner product for each vector whose id is a multiple of `QUERY_STRIDE`."""
    vectors = quantise(read_embeddings(spark, data_dir), settings.VECTOR_SCALE)
    return find_top_matches(
        vectors.filter(col("vec_id") % settings.QUERY_STRIDE == 0),
        vectors,
        settings.NUM_NEIGHBOURS,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir), settings.REPEAT_WORDS
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all secret spans per document, with counts and a digest of the base-rule matches."""
    doc_spans = find_secrets(read_documents(spark, data_dir))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return doc_spans.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
