"""Test the DFA-based secret scanner against `re`. All credentials here are fake and grant no access."""

from __future__ import annotations

import hashlib
import re
from random import Random

import numpy as np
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
from tillhouse.llm.automaton import LANE, DFA
from tillhouse.llm.secrets import (
    BASE_RULES,
    FORMAT_RULES,
    RULES,
    find_secrets,
    redact_secrets,
)

ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
SAMPLE_SECRETS = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbm90IGEga2V5\n-----END TEST PRIVATE KEY-----",
    "web_token": "eyJub3QiOjF9.eyJyZWFsIjowfQ.c2lnbmF0dXJl",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "0-X" * 6,
    "stripe": "sk_test_" + "X" * 24,
    "bearer": "Bearer " + "X" * 20,
    "url_password": "://nobody:nothing@",
}
FRAGMENTS = [
    *" :=\"'é𝔸\n-",
    *"Token secret PASSWD api_key apikey ſecret AKIA".split(),
    "Z9" * 4,
    "0af" * 4,
    "xy",
]


def reference_spans(text, rules=RULES):
    matches = [
        (match.start(), rule_index, rule.kind, match.end(), match.start("value"))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            f"{rule.lead}(?P<value>{rule.value})", text or "", re.ASCII
        )
        if len(match["value"].encode()) >= rule.min_length
    ]
    return [
        (kind, start, end, value_start)
        for start, _, kind, end, value_start in sorted(matches)
    ]


def test_dfa_is_minimal():
    assert len(DFA.compile(["abb"], anywhere=True).moves) == 4
    assert (
        len(DFA.compile(["(a|b)*abb"]).moves)
        == len(DFA.compile(["(b*a+b)+b|[ab]*abb"]).moves)
        == 5
    )


def test_single_scan_finds_match_end_positions_for_all_patterns():
    patterns = ["ab{2,4}c?", "(?i:AB|ca)+[^a]", "c.*x", r"\d{3}"]
    rng = Random(0)
    data = "".join(
        rng.choices("abc1x\n", [90, 90, 30, 60, 3, 0.3], k=8 * LANE + 5)
    ).encode()
    match_masks = DFA.compile(patterns, anywhere=True).scan(
        np.frombuffer(data, np.uint8)
    )
    for index, pattern in enumerate(patterns):
        suffix_regex = re.compile(rf"(?:{pattern})\Z".encode())
        assert (match_masks >> index & 1).tolist() == [
            bool(suffix_regex.search(data, 0, end + 1)) for end in range(len(data))
        ]


@pytest.mark.parametrize("pattern", ["^a", r"(a)\1", "a+?", "(?=a)b", "a*"])
def test_dfa_rejects_unsupported_patterns(pattern):
    with pytest.raises((re.error, ValueError)):
        DFA.compile([pattern])


def test_find_secrets_handles_edge_cases_and_overlapping_near_matches(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *SAMPLE_SECRETS.values(),
        "secret:token:hidden_by_a_short_match",
        "ends with token=",
        "value_of_the_next_row",
        *["a" * length for length in (23, 24, 12, 12, 5_000)],
        "token" + " " * 5_000 + "=" + " " * 5_000 + "abcdef",
        f"{prose(rng, 200_000)} {ACCESS_KEY} {ACCESS_KEY[:-1]}",
        *["".join(rng.choices(FRAGMENTS, k=120)) for _ in range(300)],
    ]
    rows = [*enumerate(texts), (8, texts[8]), (None, ACCESS_KEY)]
    actual = find_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    assert_same_rows(actual, [(doc_id, reference_spans(text)) for doc_id, text in rows])
    assert {span.kind for row in actual for span in row.spans} == {
        rule.kind for rule in (*BASE_RULES, *FORMAT_RULES)
    }


def test_redaction_replaces_only_secret_values(spark):
    expected_by_input = {
        f'é token = "{"0f" * 20}" and\n{ACCESS_KEY}.': 'é token = "[REDACTED]" and\n[REDACTED].',
        "password=short": "password=short",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = with_conflicting_columns(documents(spark, enumerate(expected_by_input)))
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        redacted_df,
        [
            (row.doc_id, expected_by_input[row.text], *row[2:])
            for row in docs_df.collect()
        ],
    )


def test_handles_empty_input(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_secret_spans_matches_reference_on_realistic_documents(spark, medium_dir):
    def build_expected_row(doc_id, text):
        base_spans, all_spans = (
            [
                f"{kind}:{start}:{end}"
                for kind, start, end, _ in reference_spans(text, rules)
            ]
            for rules in (BASE_RULES, RULES)
        )
        counts = [
            sum(span.startswith(rule.kind) for span in base_spans)
            for rule in BASE_RULES
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
            ",".join(all_spans),
        )

    expected = [
        build_expected_row(*row)
        for row in fetch_sql_rows("select doc_id, text from documents", medium_dir)
    ]
    assert_same_rows(queries.secret_spans(spark, medium_dir), expected)
    assert any(row[-1] for row in expected)
