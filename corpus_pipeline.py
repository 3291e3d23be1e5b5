"""Pipeline that filters, deduplicates, redacts, mixes and packs raw documents into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import stages

STAGES: list[tuple[str, stages.Stage]] = [
    ("language_id", stages.keep_known_languages),
    ("simhash_near_dedup", stages.keep_one_per_group),
    ("secret_scan", stages.mask_secrets),
    ("source_mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir` and return the packed pieces."""
    return stages.run_stages(spark, STAGES, data_dir)
