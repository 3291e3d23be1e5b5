"""Pipeline stages that turn raw documents into training sequences, and their runner.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except packing preserve their input columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from tillhouse.llm import settings
from tillhouse.llm.language import drop_unidentified, fit_language_model
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.secrets import redact_secrets
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.tables import read_documents
from tillhouse.llm.tokenizer import get_tokenizer_path
from tillhouse.sources.storage import Warehouse

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a model on the documents' own labels and drop those whose language it cannot identify.

    Null texts and texts with no letters are dropped. Null labels are allowed, and if there are no
    labels at all, no other documents are dropped. Duplicate rows are treated identically.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates.

    Null and blank texts form one group, as do duplicate rows. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. All rows are kept, and null texts stay null."""
    return _update_char_counts(redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the words.

    Upsampled documents keep their ids. Null and blank texts are dropped, and a null source is
    treated as a separate source.
    """
    return _update_char_counts(
        plan_mix(
            docs, settings.SOURCE_WEIGHTS, settings.MIX_BUDGET, settings.MAX_EPOCHS
        ).apply(docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per chunk with its `ids` and their checksum.

    Every row is packed, including duplicates. A null or empty text yields only the end-of-document token.
    """
    chunks = pack_documents(
        docs,
        get_tokenizer_path(settings.TOKENIZER),
        settings.SEQUENCE_TOKENS,
        settings.END_OF_DOCUMENT_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the stages on the documents in `data_dir`. Each stage writes a Parquet table that the next reads."""
    warehouse = Warehouse.for_job(spark, "corpus")
    df = read_documents(spark, data_dir)
    for name, stage in stages:
        df = warehouse.replace(name, stage(spark, df, data_dir))
    return df


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text`, keeping the existing value where the text is null."""
    return docs.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )
