"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing.

Texts are tokenized once and chunked at multiples of the capacity. The only large shuffle
hash-partitions the chunks into pools of bounded size, so long documents and duplicate rows do not
cause task skew, and the result is independent of the input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm import tokenizer
from tillhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from tillhouse.llm.differencing import Subset, difference
from tillhouse.llm.tasks import Columns, map_groups, map_texts, build_output_schema
from tillhouse.operators.joins import LookupPlan, shuffle_partitions
from tillhouse.sources.scratch import materialize

# A sequence id is the pool id shifted left by this many bits, plus the sequence's index in the pool.
POOL_SHIFT = 24
# Rows with the same id and text hash to the same pools. Above this count they are salted with a copy number.
COPIES_PER_POOL = 32
# Salted duplicates are distributed across tasks in batches of this size.
COPIES_PER_RUN = 4096

_CHUNK_SCHEMA = "start bigint, length int, doc_tokens bigint, ids binary"
_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class Piece(NamedTuple):
    """A slice of `length` tokens from an item, starting at offset `skip`."""

    item: int
    skip: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.02,
    pool_size: int = 2048,
) -> DataFrame:
    """Pack each document's token ids, followed by `end_id`, into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, its `start` and `length` in the document, the document's
    `doc_tokens`, the `sequence_id` (unique, not consecutive), the `offset` in that sequence, and the
    `ids` as little-endian unsigned 32-bit integers. Every token belongs to exactly one piece. In each
    pool of up to about `pool_size` pieces, padding is limited to the `max_padding` fraction or one
    sequence, whichever is larger.

    A null or empty text yields only `end_id`. Rows are not deduplicated: each duplicate is packed
    under the same id, which may be null, and pool sizes stay bounded however many there are. Ties are
    broken by id. Other columns are ignored.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError("capacity must be positive, and max_padding a share below 1")
    texts = docs.select("doc_id", "text", lit(None).cast("bigint").alias("copy"))
    # Each token covers at least one byte, so this bounds the chunk count before tokenizing.
    max_doc_chunks = expr(f"zeroifnull(octet_length(text)) div {capacity} + 1")
    id_counts = texts.groupBy("doc_id").agg(
        count("*").alias("rows"), F.sum(max_doc_chunks).alias("pieces")
    )
    is_skewed = col("rows") > COPIES_PER_POOL
    max_chunks, has_skew = id_counts.agg(F.sum("pieces"), bool_or(is_skewed)).first()
    if has_skew:
        texts = _number_copies(
            texts, materialize(id_counts.filter(is_skewed).select("doc_id"))
        )
    width = np.dtype(
        "<u2"
        if max(tokenizer.vocabulary_size(tokenizer_path) - 1, end_id) < 1 << 16
        else "<u4"
    )

    chunk_fn = partial(_tokenize_and_chunk, tokenizer_path, capacity, end_id, width)
    chunks = map_texts(
        texts,
        chunk_fn,
        build_output_schema(texts, ["doc_id", "copy"], _CHUNK_SCHEMA),
        slice_bytes=tokenizer.SLICE_BYTES,
    )
    num_pools = ceil((max_chunks or 1) / pool_size)
    pooled_df = chunks.withColumn(
        "pool", pmod(xxhash64("doc_id", "start", "ids", "copy"), lit(num_pools))
    ).drop("copy")
    pack_fn = partial(_pack_pools, capacity, max_padding, width)
    return map_groups(
        pooled_df,
        ["pool"],
        pack_fn,
        build_output_schema(texts, ["doc_id"], _PIECE_SCHEMA),
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `n_tokens`, piece `offsets` and padded `ids`.

    Sequences are padded to the capacity, except those whose length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        concat(token_ids, padding).alias("ids"),
    )


def fill_windows(
    sizes: Sequence[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Bin-pack items of size at most `capacity` into nearly balanced windows of that capacity.

    Differencing starts from the lower bound on the window count and adds windows whenever one
    overflows. Some inputs cannot be packed without heavy padding, such as many items just over half
    the capacity. Once adding windows would exceed `max_padding`, the overflow is split off instead
    and repacked by differencing.
    """
    full_windows = [
        [Piece(item, 0, size)] for item, size in enumerate(sizes) if size == capacity
    ]
    pieces = [
        Piece(item, 0, size) for item, size in enumerate(sizes) if size < capacity
    ]
    total_tokens = sum(piece.length for piece in pieces)
    num_windows = ceil(total_tokens / capacity)
    max_windows = int(total_tokens / (capacity * (1 - max_padding)))

    def build_singletons(start: int) -> list[list[Subset]]:
        return [
            [(piece.length, (index,))]
            for index, piece in enumerate(pieces[start:], start)
        ]

    windows = difference(build_singletons(0), num_windows)
    while overflow := sum(load - capacity for load, _ in windows if load > capacity):
        if num_windows < max_windows:
            num_windows = min(max_windows, num_windows + ceil(overflow / capacity))
            windows = difference(build_singletons(0), num_windows)
        else:
            overflow_start = len(pieces)
            trimmed = sorted(
                _trim_window(window, pieces, capacity) for window in windows
            )
            windows = difference(
                [trimmed, *build_singletons(overflow_start)], num_windows
            )
    return full_windows + [
        [pieces[index] for index in piece_indices] for _, piece_indices in windows
    ]


def _trim_window(window: Subset, pieces: list[Piece], capacity: int) -> Subset:
    """Trim a window to capacity by splitting its longest pieces, and append the overflow to `pieces`."""
    load = window[0]
    piece_indices = sorted(window[1], key=lambda index: pieces[index].length)
    while load > capacity:
        item, skip, length = pieces[piece_indices[-1]]
        trimmed_length = max(length - (load - capacity), 0)
        pieces[piece_indices[-1]] = Piece(item, skip, trimmed_length)
        pieces.append(Piece(item, skip + trimmed_length, length - trimmed_length))
        load -= length - trimmed_length
        if not trimmed_length:
            piece_indices.pop()
    return load, tuple(piece_indices)


def _number_copies(texts: DataFrame, skewed_ids: DataFrame) -> DataFrame:
    """Salt duplicates of the materialized `skewed_ids` with a `copy` number by counting and regenerating them."""
    plan = LookupPlan.choose(texts, skewed_ids, "doc_id")
    unskewed_df, skewed_df = (
        plan.join(texts, skewed_ids, how, null_safe=["doc_id"])
        for how in ("anti", "semi")
    )
    copy_batches = (
        skewed_df.groupBy("doc_id", "text")
        .agg(count("*").alias("copies"))
        .withColumn("run", explode(expr(f"sequence(0, copies - 1, {COPIES_PER_RUN})")))
        .repartition(shuffle_partitions(texts.sparkSession), "doc_id", "text", "run")
    )
    copy_numbers = explode(
        expr(f"sequence(run, least(run + {COPIES_PER_RUN}, copies) - 1)")
    )
    return unskewed_df.unionByName(
        copy_batches.select("doc_id", "text", copy_numbers.alias("copy"))
    )


def _tokenize_and_chunk(
    path: str, capacity: int, end_id: int, width: np.dtype, batch: pa.RecordBatch
) -> Columns:
    token_ids, offsets = tokenizer.encode(path, batch["text"])
    token_ids = np.insert(token_ids.astype(width), offsets[1:], end_id)
    doc_tokens = np.diff(offsets) + 1
    chunk_counts = -(-doc_tokens // capacity)
    doc_indices = segment_ids(chunk_counts)
    start = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
    length = np.minimum(doc_tokens[doc_indices] - start, capacity)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "copy": batch["copy"].take(doc_indices),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_indices],
        "ids": to_binary_array(token_ids, sizes_to_offsets(length)),
    }


def _pack_pools(
    capacity: int,
    max_padding: float,
    width: np.dtype,
    batch: pa.RecordBatch,
    bounds: np.ndarray,
) -> Columns:
    order = pc.sort_indices(
        batch,
        [
            (key, "ascending")
            for key in ("pool", "doc_id", "start", "doc_tokens", "ids")
        ],
    )
    order = order.to_numpy()
    sizes = batch["length"].to_numpy()[order].tolist()
    pool_ids = batch["pool"].to_numpy()

    assignments = []
    for pool_start, pool_end in zip(bounds, bounds[1:]):
        for window_index, window in enumerate(
            fill_windows(sizes[pool_start:pool_end], capacity, max_padding)
        ):
            sequence_id = (int(pool_ids[pool_start]) << POOL_SHIFT) + window_index
            offset = 0
            for item, skip, length in sorted(window):
                assignments.append(
                    (pool_start + item, skip, length, sequence_id, offset)
                )
                offset += length
    item, skip, length, sequence_id, offset = np.array(assignments, np.int64).T

    chunk_indices = order[item]
    data, byte_offsets = flatten_bytes(batch["ids"])
    token_ids = data.view(width)
    starts = byte_offsets[chunk_indices] // width.itemsize + skip
    parts = [
        token_ids[start:end]
        for start, end in zip(starts.tolist(), (starts + length).tolist())
    ]
    return {
        "doc_id": batch["doc_id"].take(chunk_indices),
        "start": batch["start"].to_numpy()[chunk_indices] + skip,
        "length": length,
        "doc_tokens": batch["doc_tokens"].take(chunk_indices),
        "sequence_id": sequence_id,
        "offset": offset,
        "ids": to_binary_array(
            np.concatenate(parts, dtype="<u4"), sizes_to_offsets(length)
        ),
    }
