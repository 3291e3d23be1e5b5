"""Credential detection and redaction, matching all rules in a single pass over the bytes.

The rules are compiled once into DFA transition tables that are serialised with the tasks. The
combined DFA scans the texts backwards and marks every position where a match of any rule starts, at
a per-byte cost independent of the number of rules. Only those few positions are rescanned to find
where each match ends. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillhouse.llm.arrays import flatten_bytes
from tillhouse.llm.automaton import SEPARATOR, DFA
from tillhouse.llm.tasks import Columns, map_texts, build_output_schema

SLICE_BYTES = 1 << 20
PLACEHOLDER = "[REDACTED]"

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule matching a `value` of at least `min_length` bytes after an optional `lead` prefix.

    Matches are leftmost-longest and non-overlapping. The length check runs after matching, so a
    match whose value is too short still suppresses the matches it overlaps.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    Rule("github", r"(gh[oprsu]|github_pat)_\w+", min_length=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", min_length=24),
    Rule("bearer", r"[\w.~+/=-]+", r"Bearer +", 20),
    Rule("url_password", r"[^\s/@]+@", r"://[^\s:/@]+:", 4),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id` and the secret `spans` for each input row, with spans sorted by start, then rule order.

    A span has a `kind`, the `start` and exclusive `end` of the full match in code points, and the
    `value_start` of the secret itself. Spans of different kinds may overlap. Null or empty texts have
    no spans. Rows are independent, so ids may be null or duplicated. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    scan = partial(_scan_batch, _Scanner.of(tuple(rules)))
    return map_texts(
        texts,
        scan,
        build_output_schema(texts, ["doc_id"], _SPANS_SCHEMA),
        slice_bytes=SLICE_BYTES,
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret value in `text` with the placeholder, preserving all rows and columns.

    Overlapping values are merged into one placeholder. Everything else, including null texts, is unchanged.
    """
    nested = docs.select("text", struct("*").withField("text", lit("")).alias("row"))
    redact = partial(_redact_batch, _Scanner.of(tuple(rules)), placeholder.encode())
    redacted = map_texts(nested, redact, nested.schema, slice_bytes=SLICE_BYTES)
    return redacted.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


class _Match(NamedTuple):
    """A rule match, with positions as byte offsets from the start of the text."""

    start: int
    rule: int
    value_start: int
    end: int


@dataclass(frozen=True)
class _Scanner:
    """Compiled DFAs for a rule set. `ends` has the same patterns as `starts`, followed by the `leads` prefixes."""

    rules: tuple[Rule, ...]
    leads: tuple[str, ...]
    starts: DFA
    ends: DFA

    @staticmethod
    @lru_cache(maxsize=8)
    def of(rules: tuple[Rule, ...]) -> _Scanner:
        patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
        prefixes = tuple(rule.lead for rule in rules if rule.lead)
        start_dfa = DFA.compile(patterns, anywhere=True, backwards=True)
        return _Scanner(rules, prefixes, start_dfa, DFA.compile([*patterns, *prefixes]))

    def matches(self, texts: pa.Array) -> dict[int, tuple[bytes, list[_Match]]]:
        """Map the index of each row containing secrets to its text and sorted matches."""
        data, offsets = flatten_bytes(texts)
        data, offsets = np.insert(data, offsets[1:], SEPARATOR), offsets + np.arange(
            len(offsets)
        )
        rule_masks = self.starts.scan(data[::-1])[::-1]
        match_starts = np.flatnonzero(rule_masks)
        raw = data.tobytes()

        row_matches: dict[int, list[_Match]] = {}
        for rule_idx, rule in enumerate(self.rules):
            prefix_idx = (
                len(self.rules) + self.leads.index(rule.lead) if rule.lead else None
            )
            end = 0
            for start in match_starts[
                rule_masks[match_starts] >> rule_idx & 1 == 1
            ].tolist():
                if start < end:
                    continue
                end = self.ends.longest(rule_idx, raw, start, len(raw))
                value_start = (
                    self.ends.longest(prefix_idx, raw, start, end - 1)
                    if prefix_idx
                    else start
                )
                if end - value_start >= rule.min_length:
                    row = int(np.searchsorted(offsets, start, "right")) - 1
                    offset = int(offsets[row])
                    row_matches.setdefault(row, []).append(
                        _Match(
                            start - offset, rule_idx, value_start - offset, end - offset
                        )
                    )
        return {
            row: (raw[offsets[row] : offsets[row + 1] - 1], sorted(row_matches[row]))
            for row in sorted(row_matches)
        }


def _scan_batch(scanner: _Scanner, batch: pa.RecordBatch) -> Columns:
    spans: list[list[tuple]] = [[] for _ in range(len(batch))]
    for row, (text, matches) in scanner.matches(batch["text"]).items():
        continuation_bytes = np.flatnonzero(
            np.frombuffer(text, np.uint8) & 0xC0 == 0x80
        )
        byte_offsets = np.array(
            [(match.start, match.end, match.value_start) for match in matches]
        )
        char_offsets = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        ).tolist()
        spans[row] = [
            (scanner.rules[match.rule].kind, *offsets)
            for match, offsets in zip(matches, char_offsets)
        ]
    return {"doc_id": batch["doc_id"], "spans": spans}


def _redact_batch(
    scanner: _Scanner, placeholder: bytes, batch: pa.RecordBatch
) -> Columns:
    texts = batch["text"].cast(pa.large_binary())
    take_indices, redacted = np.arange(len(batch)), []
    for row, (text, matches) in scanner.matches(texts).items():
        parts, cursor = [], 0
        for value_start, end in sorted(
            (match.value_start, match.end) for match in matches
        ):
            if value_start >= cursor:
                parts += [text[cursor:value_start], placeholder]
            cursor = max(cursor, end)
        take_indices[row] = len(batch) + len(redacted)
        redacted.append(b"".join([*parts, text[cursor:]]))
    texts = pa.concat_arrays([texts, pa.array(redacted, pa.large_binary())]).take(
        take_indices
    )
    return {"text": texts.view(pa.large_string()), "row": batch["row"]}
