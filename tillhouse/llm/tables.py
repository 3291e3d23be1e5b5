"""Readers for the corpus tables in a data directory. Each table is a Parquet file or a directory of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, with one row per document: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, with one row per vector: vec_id, embedding and label."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table, with one row per crawled page: page_id, url and html."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")
