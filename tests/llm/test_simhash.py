"""Tests for SimHash deduplication against a brute-force, all-pairs reference implementation."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries, trie
from tillhouse.llm.links import UnionFind
from tillhouse.llm.simhash import find_near_duplicates, prefix_masks


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(rows):
    """Return the document ID, unsigned fingerprint and connected component for each row."""
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in fingerprints}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints, 2)
        if (x ^ y).bit_count() <= 4 and None not in (a, b)
    ]
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [(doc_id, value, labels[doc_id]) for doc_id, value in fingerprints]


def make_clustered_keys(rng, count):
    centres = [rng.getrandbits(64) for _ in range(5)] + [0, 2**64 - 1]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(count)
    ]
    return sorted({rng.choice(centres) ^ mask for mask in flip_masks})


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
def test_trie_join_returns_each_pair_within_hamming_distance_once(monkeypatch, budget):
    monkeypatch.setattr(trie, "FRONTIER", 50)
    keys = make_clustered_keys(Random(budget), 300)
    keys = keys[0::2] + keys[1::2]
    tries = trie.Tries.build(
        np.array(keys, np.uint64), np.array([0, (len(keys) + 1) // 2, len(keys)])
    )
    joined = tries.join(np.array([0, 0, 1]), np.array([0, 1, 1]), budget)
    actual = sorted((min(pair), max(pair)) for pairs in joined for pair in zip(*pairs))
    assert actual == [
        (a, b)
        for a, b in combinations(range(len(keys)), 2)
        if (keys[a] ^ keys[b]).bit_count() <= budget
    ]


@pytest.mark.parametrize(
    "distinct, tries", [(0, 5), (10**6, 5), (10**8, 15), (10**10, 35), (10**15, 126)]
)
def test_near_duplicate_fingerprints_share_a_prefix_at_any_corpus_size(distinct, tries):
    masks, rng = prefix_masks(distinct, 4), Random(0)
    assert len(masks) == tries
    for _ in range(2_000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)


def test_union_find_emits_one_edge_per_non_root_node():
    union_find = UnionFind(np.array([50, 40, 30, 20, 10, 40]))
    union_find.join(np.array([0, 0, 5]), np.array([1, 1, 3]))
    assert list(zip(*union_find.edges())) == [(40, 20), (50, 20)]


def test_handles_edge_cases_transitive_matches_and_split_skewed_group(
    spark, as_if_large
):
    rng = Random(1)
    original = prose(rng, 300)
    chain = [prose(rng, 400)]
    while len(chain) < 40:
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A\tB  C",
        prose(rng, 30_000),
        *[original] * 30,
        *chain,
    ]
    texts += [replace_random_words(rng, original, 1) for _ in range(40)]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -3), (7, texts[10]), (None, "no id at all")]

    actual = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), slice_size=3
    ).collect()
    expected = reference_components(rows)
    assert_same_rows(
        [(doc_id, value % 2**64, component) for doc_id, value, component in actual],
        expected,
    )
    assert (
        len({component for *_, component in expected})
        < len({value for _, value, _ in expected}) / 2
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_on_realistic_documents(spark, small_dir):
    expected = reference_components(
        fetch_sql_rows("select doc_id, text from documents", small_dir)
    )
    expected_hex = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    ]
    assert_same_rows(queries.simhash_components(spark, small_dir), expected_hex)
