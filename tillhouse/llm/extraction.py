"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model scores every block element and text node as main text based on its subtree's text density,
attribute tokens, depth and siblings. The scores are then decoded under the DOM's tree constraints,
so dropping an element also drops its descendants. The model is a few kilobytes and is serialised
with each task; pages are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tillhouse.llm.arrays import flatten_lists, mix64
from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.dom import DomTrees
from tillhouse.llm.dom_features import NodeArrays
from tillhouse.llm.practice_pages import practice_page
from tillhouse.llm.tasks import Columns, map_batches, map_texts, build_output_schema


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 5_000, first_seed: int = 0
) -> DataFrame:
    """Generate synthetic `html` in varied layouts with its main `text`, as a substitute for real labelled pages."""
    return map_batches(
        spark.range(first_seed, first_seed + num_pages),
        _generate_page_batches,
        "html string, text string",
    )


def fit_extractor(
    labelled_pages: DataFrame, sample_pages: int = 5_000, sample_nodes: int = 80_000
) -> BoostedTrees:
    """Train the model on pages whose `html` is labelled with its main `text`, one block per line.

    Tasks parse and label about `sample_pages` pages, and the trees are fitted on at most
    `sample_nodes` of their nodes; both are sampled by hash. Raises ValueError if no page has both columns set.
    """
    pages = labelled_pages.select(
        "html", "text", xxhash64("html").alias("draw")
    ).dropna()
    pages = pages.filter(
        pmod("draw", lit(max(pages.count(), 1))) < sample_pages
    ).distinct()
    nodes = map_texts(
        pages,
        _build_training_examples,
        "draw bigint, label boolean, features array<float>",
        "html",
    )
    sample = nodes.orderBy("draw", "label").limit(sample_nodes).toArrow()
    if not sample.num_rows:
        raise ValueError("There are no labelled pages to learn from.")
    features = flatten_lists(sample["features"].combine_chunks())[0].reshape(
        sample.num_rows, -1
    )
    return BoostedTrees.fit(
        np.ascontiguousarray(features.T), sample["label"].to_numpy()
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from the full `html` of each input row.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines in document order; `<br>` ends a block. Scripts, styles and comments are always
    excluded. Malformed markup is parsed on a best-effort basis. A null or empty page, or one without main
    text, yields an empty string. Rows are independent, so ids may be null or duplicated. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    return map_texts(
        pages,
        partial(_extract_batch, model),
        build_output_schema(pages, ["page_id", "url"], "text string"),
        "html",
    )


def _generate_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        yield dict(
            zip(("html", "text"), zip(*map(practice_page, batch["id"].to_pylist())))
        )


def _parse_pages(pages: pa.Array) -> NodeArrays:
    html_bytes = pages.cast(pa.large_binary()).fill_null(b"").to_numpy(False)
    return NodeArrays(
        DomTrees.parse(html.decode("utf-8-sig", "replace") for html in html_bytes)
    )


def _build_training_examples(batch: pa.RecordBatch) -> Columns:
    nodes = _parse_pages(batch["html"])
    main_blocks = [set(text.split("\n")) - {""} for text in batch["text"].to_pylist()]
    is_main = np.array(
        [
            block in main_blocks[page]
            for block, page in zip(nodes.trees.text, nodes.page)
        ]
    )
    features = nodes.features()
    index_in_page = np.arange(len(is_main)) - nodes.roots[nodes.page]
    return {
        "draw": mix64(
            (batch["draw"].to_numpy()[nodes.page] + index_in_page).view(np.uint64)
        ).view(np.int64),
        "label": nodes.subtree_sums(is_main) > 0,
        "features": pa.ListArray.from_arrays(
            np.arange(len(is_main) + 1) * len(features), features.T.ravel()
        ),
    }


def _extract_batch(model: BoostedTrees, batch: pa.RecordBatch) -> Columns:
    nodes = _parse_pages(batch["html"])
    selected = np.flatnonzero(
        nodes.decode(model.logits(nodes.features())) & (nodes.own_chars > 0)
    )
    blocks = np.split(
        np.array(nodes.trees.text, object)[selected],
        np.searchsorted(selected, nodes.roots[1:]),
    )
    return {
        "page_id": batch["page_id"],
        "url": batch["url"],
        "text": list(map("\n".join, blocks)),
    }
