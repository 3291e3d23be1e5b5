"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

Comparing all windows would shuffle one row per word. Instead, recompression assigns each window an
anchor, a high-level symbol shared by identical windows, and consecutive windows with the same anchor
are shuffled as one *segment*. The checks then run from cheapest to most expensive:

1. If a segment's content occurs more than once, all its windows are duplicates.
2. If no other segment has the same anchor, all its windows are unique.
3. Individual windows are compared only where different segments share an anchor, at the ends of a repeat.

All counts use partial aggregation, and unique rows carry their own location. Even a passage shared by
a third of the corpus therefore produces one row per task and is never joined back to its occurrences.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    first,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import (
    flatten_lists,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_run_offsets,
)
from tillhouse.llm.recompression import select_window_anchors
from tillhouse.llm.tasks import Columns, map_texts, build_output_schema
from tillhouse.llm.words import Words
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

# Five-word sequences recur by chance in a large corpus; seven-word sequences rarely do.
ANCHOR_WORDS = 7
# Maximum words parsed at once. Anchors depend only on their window, so longer texts are parsed in chunks.
PARSE_WORDS = 1 << 17
# Composite key that distinguishes documents even when their ids are null or duplicated.
DOCUMENT_KEYS = ["doc_key", "text_key"]

_SEGMENT_SCHEMA = "doc_key bigint, text_key int, first int, windows int, anchor bigint, content bigint"
_WINDOW_SCHEMA = (
    "doc_key bigint, text_key int, first int, copies int, high bigint, low bigint"
)
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, text string"


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once.

    Repeats within a document count, and all occurrences are removed. Returns one row per input row:
    `doc_id`, `n_words`, `n_removed`, the `removed` ranges of word positions (0-based, end exclusive)
    and the `text` of the remaining words, joined by single spaces. Passages are compared by their
    128-bit hashes.

    A null or blank text has no words and yields an empty string; a text shorter than the window is
    kept in full. Every row counts as an occurrence, so duplicate rows repeat each other's passages.
    Ids may be null or duplicated, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    doc_key = coalesce(col("doc_id").cast("bigint"), xxhash64("text"))
    texts = docs.select(
        doc_key.alias("doc_key"), F.hash("text").alias("text_key"), "doc_id", "text"
    )
    segments = _deduplicate_segments(texts, window)

    # Both joins reuse this shuffle, so the texts are shuffled only once.
    texts = texts.repartition(*DOCUMENT_KEYS)
    ambiguous = _collect_per_document(
        segments.filter("contested"), "stretches", struct("first", "windows", "copies")
    )
    windows = map_texts(
        texts.join(ambiguous, DOCUMENT_KEYS),
        partial(_hash_windows, window),
        _WINDOW_SCHEMA,
    )
    unique_windows = (
        _count_copies(windows, ["high", "low"])
        .filter("copies = 1")
        .withColumn("windows", lit(1))
    )

    range_columns = [*DOCUMENT_KEYS, "first", "windows"]
    unique_ranges = (
        segments.filter("NOT contested")
        .select(*range_columns)
        .union(unique_windows.select(*range_columns))
    )
    # Encode each range as a bigint: the lists are long, and integers are faster to collect than structs.
    # The encoding is lossless because no segment has more than `window` windows.
    unique_ranges = _collect_per_document(
        unique_ranges,
        "unique",
        col("first").cast("bigint") * window + col("windows") - 1,
    )
    annotated = texts.join(unique_ranges, DOCUMENT_KEYS, "left")
    return map_texts(
        annotated,
        partial(_remove_repeated_words, window),
        build_output_schema(texts, ["doc_id"], _RESULT_SCHEMA),
    )


def _deduplicate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return one occurrence of each segment that is unique or shares its anchor with a different one (`contested`)."""
    segments = map_texts(
        texts.drop("doc_id"), partial(_extract_segments, window), _SEGMENT_SCHEMA
    )
    distinct_segments = _count_copies(
        segments.withColumn("copies", lit(1)), ["anchor", "content", "windows"]
    )
    distinct_segments = materialize(distinct_segments.drop("content"))
    shared_anchors = (
        distinct_segments.groupBy("anchor")
        .agg((count("*") > 1).alias("contested"))
        .filter("contested")
    )
    flagged = lookup_join(
        distinct_segments, materialize(shared_anchors), "anchor", "left"
    ).fillna(False, ["contested"])
    return materialize(flagged.filter("contested OR copies = 1").drop("anchor"))


def _count_copies(occurrences: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return each group's total `copies`, capped at 2, and the location of an arbitrary occurrence."""
    return occurrences.groupBy(*group_keys).agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
        *[first(column).alias(column) for column in (*DOCUMENT_KEYS, "first")],
    )


def _collect_per_document(
    df: DataFrame, output_column: str, element: Column
) -> DataFrame:
    """Collect `element` into one list per document. The list size is bounded by the document's word count."""
    return (
        df.repartition(*DOCUMENT_KEYS)
        .groupBy(*DOCUMENT_KEYS)
        .agg(collect_list(element).alias(output_column))
    )


def _extract_segments(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    hashes = words.hashes()
    anchors = np.empty_like(hashes)
    positions = np.empty(len(words), np.int64)
    for start in range(0, len(words), PARSE_WORDS):
        chunk = slice(start, start + PARSE_WORDS)
        chunk_anchors, chunk_positions = select_window_anchors(
            hashes[start : chunk.stop + window], window, ANCHOR_WORDS
        )
        anchors[chunk], positions[chunk] = (
            chunk_anchors[:PARSE_WORDS],
            start + chunk_positions[:PARSE_WORDS],
        )

    windows_per_doc = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.bounds[:-1], windows_per_doc)
    doc_idx = segment_ids(windows_per_doc)
    anchors = anchors[starts]
    # Windows that share the same anchor occurrence are distinct, so a segment has no internal duplicates.
    bounds = find_run_offsets(anchors, positions[starts])
    first_windows = bounds[:-1]
    window_counts = np.diff(bounds)
    return {
        **{key: batch[key].take(doc_idx[first_windows]) for key in DOCUMENT_KEYS},
        "first": starts[first_windows] - words.bounds[doc_idx[first_windows]],
        "windows": window_counts,
        "anchor": anchors[first_windows].view(np.int64),
        "content": words.phrase_hashes(
            starts[first_windows], window_counts + window - 1
        ).view(np.int64),
    }


def _hash_windows(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    doc_idx, segments = _flatten_struct_lists(batch["stretches"])
    doc_idx, starts = np.repeat(doc_idx, segments["windows"]), concat_ranges(
        segments["first"], segments["windows"]
    )
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            words.phrases(words.bounds[doc_idx] + starts, window),
        )
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return {
        **{key: batch[key].take(doc_idx) for key in DOCUMENT_KEYS},
        "first": starts,
        "copies": np.repeat(segments["copies"], segments["windows"]),
        "high": high,
        "low": low,
    }


def _remove_repeated_words(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    unique_ranges, sizes = flatten_lists(batch["unique"])
    repeated = np.zeros(len(words), bool)
    repeated[
        concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    ] = True
    repeated[
        concat_ranges(
            words.bounds[segment_ids(sizes)] + unique_ranges // window,
            unique_ranges % window + 1,
        )
    ] = False

    cumulative_repeats = np.cumsum(repeated)
    removed = (
        cumulative_repeats
        > np.concatenate([np.zeros(window, np.int64), cumulative_repeats])[: len(words)]
    )
    doc_idx = segment_ids(words.counts)
    bounds = find_run_offsets(doc_idx, removed)
    starts = bounds[:-1][removed[bounds[:-1]]]
    ends = bounds[1:][removed[bounds[:-1]]]
    doc_offsets = words.bounds[doc_idx[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_offsets(removed)[words.bounds]),
        "removed": pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds), spans
        ),
        "text": words.joined(~removed),
    }


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of structs, returning each entry's parent row index and one array per field."""
    entries = lists.flatten()
    fields = {
        field.name: entries.field(field.name).to_numpy() for field in entries.type
    }
    return segment_ids(lists.value_lengths().fill_null(0).to_numpy()), fields
