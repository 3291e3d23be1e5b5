"""Test that mixing meets targets computed by iterative redistribution and that the schedule tracks them throughout."""

from __future__ import annotations

import re
from collections import Counter
from itertools import cycle
from random import Random

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.mixing import plan_mix


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(rows, weights=(3, 1, 2), budget=1.5, max_epochs=2):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += count_words(text)
    source_weights = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), cycle(weights))
    )
    capped = {}
    while True:
        remaining_budget, uncapped = (
            budget * sizes.total() - sum(capped.values()),
            source_weights.keys() - capped.keys(),
        )
        shares = {
            source: remaining_budget
            * source_weights[source]
            / sum(map(source_weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return sizes, capped | shares
        capped |= newly_capped


def assert_meets_targets(usage, rows):
    sizes, targets = reference_targets(rows)
    expected = [
        (i, count_words(text), sizes[source], float(targets[source]), source)
        for i, text, _, source in rows
    ]
    assert_same_rows([(*row[:4], row.source) for row in usage], expected)
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 0.5
        )


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    sources = rng.choices(
        ["hot", "Zed", "ﬁ", "𝔸", "b", None], [12, 3, 1, 4, 3, 2], k=300
    )
    rows = [
        (doc_id, prose(rng, rng.randrange(1, 90)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (-doc_id, text, None, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    rows += [
        (900, prose(rng, 20_000), None, "hot"),
        (901, None, None, "empty"),
        (None, "no id", None, "b"),
    ]
    return [*rows, *[rows[0]] * 3, (1, "another text", None, rows[1][3])]


def test_edge_case_rows_meet_targets_regardless_of_partitioning(
    spark, rows, as_if_large
):
    docs_df = with_conflicting_columns(documents(spark, rows))
    mix = plan_mix(docs_df, (3, 1, 2), 1.5, 2, block_words=50)
    usage = mix.usage().collect()
    assert_meets_targets(usage, rows)
    assert_same_rows(
        plan_mix(docs_df.repartition(3), (3, 1, 2), 1.5, 2, block_words=50).schedule,
        mix.schedule,
    )

    mixed_df = mix.apply(docs_df)
    actual_words = Counter()
    planned_words = Counter()
    assert mixed_df.columns == docs_df.columns
    for row in mixed_df.collect():
        assert any(
            text.startswith(row.text)
            for doc_id, text, *_ in rows
            if doc_id == row.doc_id
        )
        actual_words[row.doc_id] += count_words(row.text)
    for row in usage:
        planned_words[row.doc_id] += row.taken
    assert actual_words == planned_words


def test_blocks_have_equal_size_and_every_schedule_prefix_tracks_weights(
    spark, rows, capsys
):
    weights = {"hot": 0.5, "b": 0.3, None: 0.2}
    schedule_df = plan_mix(
        documents(spark, rows), weights, budget=0.1, max_epochs=1, block_words=10
    ).schedule
    words_by_slot, source_by_slot = Counter(), {}
    for piece in sorted(schedule_df.collect(), key=lambda piece: piece[:2]):
        assert (
            piece.offset == words_by_slot[piece.slot]
            and source_by_slot.setdefault(piece.slot, piece.source) == piece.source
        )
        words_by_slot[piece.slot] += piece.length
    assert (
        sum(count != 10 for count in words_by_slot.values())
        <= len(weights)
        < len(words_by_slot) / 100
    )

    block_counts = Counter()
    for source in source_by_slot.values():
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * block_counts.total()) <= 3
            for name, weight in weights.items()
        )
    assert block_counts.keys() == weights.keys()

    schedule_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, "a"), (2, " ", None, None)]])
def test_handles_input_with_no_words(spark, rows):
    assert_meets_targets(
        plan_mix(documents(spark, rows), (3, 1, 2), 1.5, 2).usage().collect(), rows
    )


def test_source_mix_meets_targets_on_realistic_documents(spark, small_dir):
    rows = fetch_sql_rows("select doc_id, text, lang, source from documents", small_dir)
    assert_meets_targets(queries.source_mix(spark, small_dir).collect(), rows)
