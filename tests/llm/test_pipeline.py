"""Test each stage of the corpus pipeline. The password in the test data is fake."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from random import Random

import corpus_pipeline
import tillhouse
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)
from tillhouse.llm import __main__ as command_line
from tillhouse.llm import stages
from tillhouse.llm.tables import read_documents
from tillhouse.sources.storage import OUTPUT_DIR_CONF, Warehouse


def test_applies_every_stage_and_preserves_clean_documents(spark, configure, tmp_path):
    rng = Random(0)
    languages = rng.choices(list(SYLLABLES), k=90)
    rows_to_keep = [
        (i, prose(rng, rng.randrange(150, 400), lang), lang, "abc"[i % 3])
        for i, lang in enumerate(languages)
    ]
    rows_to_keep += [
        (90, prose(rng, 20_000), None, None),
        (91, prose(rng, 99) + " password=opensesame", "north", "a"),
    ]
    rows_to_drop = [
        (100, rows_to_keep[0][1], None, "b"),
        (101, rows_to_keep[90][1] + " hav"),
        (102, None),
        (103, "12 34"),
        rows_to_keep[1],
    ]
    rows_to_drop += [(104, "これは知らない言葉です。" * 20), (None, prose(rng, 50))]
    docs_df = with_conflicting_columns(documents(spark, rows_to_keep + rows_to_drop))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    configure(OUTPUT_DIR_CONF, f"{tmp_path}/output")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tables = [
        Warehouse.for_job(spark, "corpus").read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.dtypes == docs_df.dtypes for table in tables)
    identified, deduplicated, redacted, mixed = (table.collect() for table in tables)

    assert Counter(row.doc_id for row in identified) == Counter(
        [*range(92), 100, 101, 1, None]
    )
    assert sorted(row.doc_id for row in deduplicated) == list(range(92))
    expected_texts = {
        doc_id: text.replace("opensesame", "[REDACTED]")
        for doc_id, text, *_ in rows_to_keep
    }
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(
        row.n_chars == len(row.text) and list(row[5:]) == CONFLICTING_COLUMNS
        for row in redacted + mixed
    )

    total_words = sum(len(text.split()) for text in expected_texts.values())
    assert abs(sum(len(row.text.split()) for row in mixed) - 1.5 * total_words) <= 2
    assert set(Counter(row.doc_id for row in mixed if row.source == "a").values()) == {
        2
    }
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_downstream_stages_handle_unfiltered_input(spark):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    assert sorted(
        row.doc_id for row in stages.keep_one_per_group(spark, docs_df, "").collect()
    ) == [0, 3, 4, 5]
    assert stages.mask_secrets(spark, docs_df, "").collect() == docs_df.collect()


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_runs_job_by_name(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "create_session", lambda: spark)
    command_line.main(
        ["secret_spans", "--data", small_dir, "--output", f"{tmp_path}/spans"]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/spans").count()
        == read_documents(spark, small_dir).count()
    )


def test_other_modules_do_not_depend_on_llm_package():
    root = Path(tillhouse.__file__).parent
    other_modules = [
        module for module in root.rglob("*.py") if root / "llm" not in module.parents
    ]
    assert not [
        module for module in other_modules if "tillhouse.llm" in module.read_text()
    ]
