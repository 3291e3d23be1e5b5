"""Test that sequence packing preserves exactly the token ids produced by the tokenizer."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries, tokenizer
from tillhouse.llm.differencing import difference
from tillhouse.llm.packing import (
    POOL_SHIFT,
    assemble_sequences,
    fill_windows,
    pack_documents,
)
from tillhouse.llm.settings import TOKENIZER

PATH = tokenizer.get_tokenizer_path(TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(PATH)
FRAGMENTS = [
    *"ab Z'.1é\n\t\0\x1c\x85  　中",
    " ",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def ids_of(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def assert_contiguous(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the lengths by sequence id."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return lengths


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    ids, offsets = tokenizer.encode(PATH, pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_other_tokenizers_fall_back_to_whole_text_encoding():
    path = tokenizer.get_tokenizer_path("word_bpe_49k.json")
    text = "It's a  Test, isn't it?"
    ids, _ = tokenizer.encode(path, pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "ways, sums", [(1, [30]), (2, [14, 16]), (3, [8, 11, 11]), (9, [4, 5, 6, 7, 8])]
)
def test_differencing_matches_textbook_example(ways, sums):
    items = [[(size, (item,))] for item, size in enumerate([8, 7, 6, 5, 4])]
    assert [load for load, _ in difference(items, ways)] == sums


def test_fill_windows_adds_windows_until_none_overflows():
    windows = fill_windows([6, 6, 6, 2], capacity=10, max_padding=0.5)
    assert sorted(sum(piece.length for piece in window) for window in windows) == [
        6,
        6,
        8,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 64), max_size=80), st.integers(1, 64), st.integers(0, 150)
)
def test_windows_contain_every_token_once_with_bounded_padding(
    random_sizes, repeated_size, num_repeats
):
    sizes = random_sizes + [repeated_size] * num_repeats
    windows = fill_windows(sizes, capacity=64, max_padding=0.02)
    tokens = [
        (item, start + pos)
        for window in windows
        for item, start, length in window
        for pos in range(length)
    ]
    assert sorted(tokens) == [
        (item, pos) for item, size in enumerate(sizes) for pos in range(size)
    ]
    assert all(0 < sum(piece.length for piece in window) <= 64 for window in windows)
    assert 64 * len(windows) - sum(sizes) <= max(0.02 * 64 * len(windows), 63)


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, prose(rng, 20_000), *[prose(rng, 9)] * 100]
    texts += [prose(rng, rng.randrange(60)) for _ in range(150)]
    rows = [*enumerate(texts), (9, texts[9]), (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(docs_df, PATH, capacity=60, end_id=70_000, pool_size=500)
    pieces = packed_df.collect()

    packed_tokens = Counter(
        (p.doc_id, p.start + pos, token)
        for p in pieces
        for pos, token in enumerate(unpack_token_ids(p.ids))
    )
    assert packed_tokens == Counter(
        (i, pos, token)
        for i, text in rows
        for pos, token in enumerate([*ids_of(text), 70_000])
    )
    lengths = assert_contiguous(pieces, 60)
    assert_same_rows(
        pack_documents(
            docs_df.repartition(3), PATH, capacity=60, end_id=70_000, pool_size=500
        ),
        pieces,
    )

    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df, 60, pad_id=7).collect()
    }
    assert all(
        sequences[p.sequence_id][p.offset :][: p.length] == unpack_token_ids(p.ids)
        for p in pieces
    )
    assert all(
        ids[lengths[sequence_id] :] == [7] * (60 - lengths[sequence_id])
        for sequence_id, ids in sequences.items()
    )


@pytest.mark.parametrize("broadcast_limit", ["64m", "-1"])
def test_heavily_duplicated_rows_are_distributed_across_pools(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = (
        [(1, "over and over")] * 5_000
        + [(None, None)] * 3_000
        + [(1, "just once"), (2, "twice"), (2, "twice")]
    )
    docs_df = documents(spark, rows).withColumn("copy", lit("clash"))
    pieces = pack_documents(docs_df, PATH, capacity=60, pool_size=200).collect()

    packed_tokens = Counter(
        (p.doc_id, p.start + pos, token)
        for p in pieces
        for pos, token in enumerate(unpack_token_ids(p.ids))
    )
    assert packed_tokens == Counter(
        (i, pos, token)
        for i, text in rows
        for pos, token in enumerate([*ids_of(text), 0])
    )
    assert_contiguous(pieces, 60)
    assert max(Counter(p.sequence_id >> POOL_SHIFT for p in pieces).values()) < 300
    assert Counter(
        pack_documents(
            docs_df.repartition(3), PATH, capacity=60, pool_size=200
        ).collect()
    ) == Counter(pieces)


def test_power_of_two_length_sequence_is_not_padded(spark):
    (sequence,) = assemble_sequences(
        pack_documents(documents(spark, [(1, "a b c")]), PATH)
    ).collect()
    assert unpack_token_ids(sequence.ids) == [*ids_of("a b c"), 0]


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, []), PATH).collect() == []


def test_packed_pieces_preserves_tokens_on_realistic_documents(spark, small_dir):
    tokens_by_doc = {
        doc_id: [*ids_of(text), 0]
        for doc_id, text in fetch_sql_rows(
            "select doc_id, text from documents", small_dir
        )
    }
    pieces = sorted(queries.packed_pieces(spark, small_dir).collect())
    packed_counts = Counter()
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert packed_counts.total() >= 0.98 * 1024 * len(assert_contiguous(pieces, 1024))
