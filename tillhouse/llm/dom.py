"""Parse HTML pages into block-level DOM trees, tolerating malformed markup.

Block elements are the internal nodes of a page's tree, and the text runs between them are its leaves.
Inline markup only contributes to a leaf's statistics. Non-rendered content produces no nodes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

TEXT_NODE = "#text"
ROOT_NODE = "#page"
# As in browsers, elements nested beyond this depth become siblings.
MAX_DEPTH = 256

# Element categories from the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_SKIPPED_TAGS = "script style title textarea noscript template iframe object svg canvas audio video".split()
# Elements with optional end tags, mapped to the open elements that their start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "option": {"option"},
}

# A quoted value extends to its closing quote. If it is unterminated, the tag ends at the next ">".
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|({'|'.join(_SKIPPED_TAGS)})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    rf"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
# These references are not valid code points, and Python refuses to parse very long integers.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass
class DomTrees:
    """The DOM nodes of multiple pages as parallel lists in document order. Root nodes have parent -1."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    attributes: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    linked_chars: list[int] = field(default_factory=list)

    @classmethod
    def parse(cls, pages: Iterable[str]) -> DomTrees:
        trees = cls()
        for html in pages:
            trees._read(html)
        return trees

    def _read(self, html: str) -> None:
        stack: list[int] = []
        stack.append(self._add(stack, ROOT_NODE))
        open_tags = [ROOT_NODE]
        text_buffer = []
        linked_chars = 0
        in_link = False
        parts = [
            *_MARKUP_PATTERN.split(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html)),
            None,
            "",
            "br",
            "",
        ]
        for text, closing, tag, attributes in zip(
            parts[0::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                text_buffer.append(text)
                linked_chars += len(text.strip()) if in_link else 0
            tag = tag and tag.lower()
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
            if tag not in _BLOCK_TAGS and tag not in _BREAK_TAGS:
                continue

            if text_buffer and (
                block := " ".join("".join(map(unescape, text_buffer)).split())
            ):
                self._add(
                    stack,
                    TEXT_NODE,
                    text=block,
                    linked_chars=min(linked_chars, len(block)),
                )
            text_buffer, linked_chars = [], 0
            if closing and tag in open_tags:
                tag_index = len(open_tags) - 1 - open_tags[::-1].index(tag)
                del open_tags[tag_index:], stack[tag_index:]
                in_link = False
            elif not closing and tag in _BLOCK_TAGS:
                while (
                    open_tags[-1] == "p"
                    or open_tags[-1] in _IMPLIED_END_TAGS.get(tag, ())
                    or len(stack) >= MAX_DEPTH
                ):
                    del open_tags[-1], stack[-1]
                stack.append(self._add(stack, tag, attributes))
                open_tags.append(tag)

    def _add(
        self,
        stack: list[int],
        tag: str,
        attributes: str = "",
        text: str = "",
        linked_chars: int = 0,
    ) -> int:
        self.parent.append(stack[-1] if stack else -1)
        self.depth.append(len(stack))
        self.tag.append(tag)
        self.attributes.append(attributes)
        self.text.append(text)
        self.linked_chars.append(linked_chars)
        return len(self.parent) - 1
