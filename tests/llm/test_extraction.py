"""Test HTML extraction on hand-written pages and on layouts not seen in training. All pages are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import fetch_sql_rows, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.dom import DomTrees
from tillhouse.llm.dom_features import NodeArrays
from tillhouse.llm.extraction import (
    extract_main_text,
    fit_extractor,
    generate_synthetic_pages,
)
from tillhouse.sources.literals import create_literal_df

PAGE_SCHEMA = "page_id bigint, url string, html string"

FIRST_PARAGRAPH = "The harbour froze in January, for the first time in forty years, and the ferry stayed at its berth."
SECOND_PARAGRAPH = "By March the ice had gone. The crew, who had spent the winter mending nets, sailed on the first calm day."
MAIN_TEXT = f"A cold winter\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
TITLE = "<h1>A cold winter</h1>"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("Home", "World", "Sport", "About")
    )
    + "</ul>"
)
READER_COMMENT = "<p>I remember that winter well, and I think the paper should have said more about the fishermen.</p>"

LAYOUTS = {
    "semantic": f"<header><h1>The Bugle</h1><p>News since 1900</p></header><nav>{NAV_LINKS}</nav><main><article>{TITLE}"
    f"{BODY}</article><aside>{READER_COMMENT}</aside></main><footer>{READER_COMMENT}</footer>",
    "named": f'<div id="topNav">{NAV_LINKS}</div><div class="cookie-bar">We use cookies. <button>Fine</button></div>'
    f'<div class="post">{TITLE}{BODY}</div><div class="col sidebar">{READER_COMMENT}</div><div id=footer>Imprint</div>',
    "unnamed": f"<div>{NAV_LINKS}</div><div>{TITLE}{BODY}</div><div>{NAV_LINKS}All rights reserved</div>",
    "interrupted": f'<article>{TITLE}<p>{FIRST_PARAGRAPH}</p><div class="ad">{READER_COMMENT}</div><p>{SECOND_PARAGRAPH}</p>'
    f"<form><p>Get our letter</p><input><button>Go</button></form></article>",
    "discussed": f'<nav>{NAV_LINKS}</nav><article>{TITLE}{BODY}<section id="comments"><h3>Replies</h3>'
    f"{f'<article>{READER_COMMENT}</article>' * 12}</section></article>",
    "wrapped": f'<form><div class="has-sidebar"><nav>{NAV_LINKS}</nav><article><header>{TITLE}</header>{BODY}</article>',
    "tabled": f"<table><tr><td>{NAV_LINKS}<td>{TITLE}{BODY}</table>",
    "flat": f'<div class="nav">{NAV_LINKS}</div>{TITLE}{BODY}<div class="footer">{READER_COMMENT}</div>',
    "bare": TITLE + BODY,
    "qualified": f'<nav>{NAV_LINKS}</nav><article class="post has-comments tag-social">{TITLE}<div class="text no-ads">'
    f'{BODY}</div></article><div class="sidebar-content">{READER_COMMENT}</div>',
    "headed": f"<nav>{NAV_LINKS}</nav><div>{TITLE}</div><div><article>{BODY}</article><aside>{READER_COMMENT}</aside></div>",
    "outweighed": f"<aside>{READER_COMMENT * 9}</aside><section>{TITLE}{BODY}</section>"
    f'<div class="discussion">{READER_COMMENT * 30}</div><footer>{READER_COMMENT * 4}</footer>',
    "prefixed": f'<div class="story">{TITLE}<div class="story__body"><p>{FIRST_PARAGRAPH}</p><div class="story__ad">{READER_COMMENT}'
    f'</div><p>{SECOND_PARAGRAPH}</p></div><div class="story__share">{NAV_LINKS}</div></div>',
    "carded": f"<nav>{NAV_LINKS}</nav><main><article>{TITLE}{BODY}</article><section>"
    + f'<article class="card"><h3><a href="/next">The thaw comes</a></h3>{READER_COMMENT}</article>'
    * 4,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<P>a <b>bo</b>ld\n\t move<P>next<br/>line", ["a bold move", "next", "line"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1D538;&nbsp;&copy &#" + "9" * 5_000,
            ["<p> &amp; é𝔸 © \ufffd"],
        ),
        (
            '<title>t</title><script>s="</p>"</SCRIPT ><style>p{}</style><!-- <p>c -->x<script>open',
            ["x"],
        ),
        (
            '<p title="a > b">1 < 2 <img alt="<3"> and 3 > 2<svg/>!</i></div>',
            ["1 < 2 and 3 > 2!"],
        ),
        ("<!DOCTYPE html><?xml?><p>cut <a href=", ["cut"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ('<div data-tip="' + "<p>tip</p>" * 5_000 + '">text</div>', ["text"]),
        (
            "<div data-tip='" + '<p class="tip">tip</p>' * 5_000 + "'>text</div>",
            ["text"],
        ),
        ("<p title=\"open>one<p title='open>two", ["one", "two"]),
    ],
    ids=[
        "inline",
        "references",
        "unshown",
        "angles",
        "cut off",
        "deep",
        "long value",
        "single quotes",
        "unclosed",
    ],
)
def test_parses_text_blocks_from_malformed_html(markup, blocks):
    assert [text for text in DomTrees.parse([markup]).text if text] == blocks


def test_boosted_trees_learn_feature_interactions():
    features = np.random.default_rng(0).random((4, 6_000), np.float32)
    labels = (features[0] > 0.5) ^ (features[1] > 0.25)
    model = BoostedTrees.fit(np.ascontiguousarray(features[:, :4_000]), labels[:4_000])
    assert ((model.logits(features[:, 4_000:]) > 0) == labels[4_000:]).mean() > 0.95


def test_decode_returns_highest_scoring_consistent_labelling():
    nodes = NodeArrays(
        DomTrees.parse(["<div><p>a</p><div>b<p>c</p></div><p></p></div>d"])
    )
    num_nodes = len(nodes.depth)
    valid_labellings = [
        np.array(labels)
        for labels in product([False, True], repeat=num_nodes)
        if ((nodes.subtree_sums(labels * nodes.own_chars) > 0) == labels).all()
    ]
    for logits in np.random.default_rng(0).normal(size=(200, num_nodes)):
        assert (
            nodes.decode(logits) == max(valid_labellings, key=logits.__matmul__)
        ).all()


def test_extracts_main_text_across_layouts_and_edge_cases(spark, model):
    expected = {markup: MAIN_TEXT for markup in LAYOUTS.values()} | {
        f"<div>{NAV_LINKS}</div><div>{BODY}</div><div>Imprint</div>": f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
        None: "",
        "": "",
        f"<nav>{NAV_LINKS}</nav><footer>Imprint</footer>": "",
        f"<nav>{NAV_LINKS}</nav><article>{TITLE}{BODY * 5_000}": MAIN_TEXT
        + f"\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}" * 4_999,
    }
    rows = [(page_id, None, markup) for page_id, markup in enumerate(expected)] + [
        (None, "u", "")
    ] * 2
    pages_df = with_conflicting_columns(
        create_literal_df(spark, rows, PAGE_SCHEMA)
    ).selectExpr("*", "1 as text")
    result_df = extract_main_text(pages_df, model)
    assert_same_rows(
        result_df, [(page_id, url, expected[markup]) for page_id, url, markup in rows]
    )
    assert (
        extract_main_text(create_literal_df(spark, [], PAGE_SCHEMA), model).collect()
        == []
    )


def test_precision_and_recall_on_held_out_pages(spark, model):
    pages_df = generate_synthetic_pages(spark, 300, first_seed=10**6).selectExpr(
        "0 as page_id", "text as url", "html"
    )
    correct_chars = extracted_chars = expected_chars = 0
    for _, expected, text in extract_main_text(pages_df, model).collect():
        correct_chars += sum(
            map(len, set(expected.split("\n")) & set(text.split("\n")))
        )
        extracted_chars = extracted_chars + len(text.replace("\n", ""))
        expected_chars = expected_chars + len(expected.replace("\n", ""))
    assert (
        correct_chars >= 0.97 * extracted_chars
        and correct_chars >= 0.98 * expected_chars
    )


def test_page_texts_extracts_articles_from_realistic_pages(spark, medium_dir):
    def extract_article(markup):
        parts = re.split(
            r"</?\w+>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = [
        (page_id, url, extract_article(markup))
        for page_id, url, markup in fetch_sql_rows("from pages", medium_dir)
    ]
    assert_same_rows(
        queries.page_texts(spark, medium_dir), [(*page, len(page[2])) for page in pages]
    )
