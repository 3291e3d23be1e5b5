"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.sources.literals import create_literal_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"

SYLLABLES = {
    "north": "sk ørn hav fjel by gaard vik sund".split(),
    "south": "ción la mi pe ño quí to ra".split(),
    "east": "ра до ми жу ско ве ля ны".split(),
}
EDGE_CASE_TEXTS = (None, "", " \t\n\x0b\x0c\r", "x", "Ünï cödé 𝔸 ﬁ İ\0 ZZ", "12 34 ...")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "fingerprint component_id node row rows size taken target copies before position start length ids pool score "
    "rank kept n_links group high low terms weights scaled spans rejected lang_pred has_letter draw content_key "
    "doc_key unique n_tokens _slice _right_doc_id"
).split()


def prose(rng: Random, num_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in the text."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = prose(rng, 1)
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = None,
    source: str | None = None,
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) rows; lang and source are optional."""
    return create_literal_df(
        spark, [make_document(*row) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.sql(
                f"create view {table} as from read_parquet('{data_dir}/{table}.parquet')"
            )
        return connection.sql(sql).fetchall()
