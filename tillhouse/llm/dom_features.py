"""Feature extraction for DOM nodes and tree-constrained decoding of classifier scores."""

from __future__ import annotations

import re
from functools import cached_property, lru_cache, reduce
from operator import or_

import numpy as np

from tillhouse.llm.arrays import find_run_offsets, mix64
from tillhouse.llm.dom import TEXT_NODE, DomTrees

# HTML tags grouped by their role in a page.
TAG_GROUPS = {
    "text": TEXT_NODE,
    "landmark": "article main",
    "furniture": "aside dialog footer menu nav",
    "header": "header",
    "form": "form",
    "control": "button fieldset label legend option select",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "prose": "blockquote p pre",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td tfoot th thead tr",
}
# Common tokens in class names, ids and roles, grouped by the kind of section they indicate.
TOKEN_GROUPS = {
    "content": "article articlebody blog body content entry main page post primary prose story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination tags toolbar topbar",
    "frame": "banner bottom colophon contentinfo copyright foot footer head header legal masthead top",
    "side": "aside complementary more popular rail recommended related secondary side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies disclaimer gdpr hidden modal notice notification overlay paywall popup",
    "advert": "ad ads adslot advert advertisement advertising promo promotion sponsor sponsored",
    "prompt": "form login newsletter search share sharing signup social subscribe",
    "comments": "comment commentlist comments discussion feedback replies reply respond responses thread",
}
GROUPS = [*TAG_GROUPS, *TOKEN_GROUPS]

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Names like `has-comments`, `tag-social`, `text-center` or `ads-off` describe a state, topic or style, not a section.
_QUALIFIER_PATTERN = re.compile(
    r"(?<![a-z0-9])(?:has|with|without|no|tag|category|text)[-_](?!body|cloud|content|links|list|menu|nav)[\w-]++"
    r"|(?<![a-z0-9])[a-z0-9]++[-_](?:enabled|disabled|on|off)(?![\w-])",
    re.IGNORECASE,
)
_HIDDEN_PATTERN = re.compile(r"\shidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TAG_BITS = {
    tag: 1 << GROUPS.index(group)
    for group, tags in TAG_GROUPS.items()
    for tag in tags.split()
}
_TOKEN_BITS = {
    token: 1 << GROUPS.index(group)
    for group, tokens in TOKEN_GROUPS.items()
    for token in tokens.split()
}


class NodeArrays:
    """The DOM trees of multiple pages as arrays, processed one depth level at a time."""

    def __init__(self, trees: DomTrees) -> None:
        self.trees = trees
        self.depth = np.array(trees.depth)
        self.roots = np.flatnonzero(self.depth == 0)
        self.page = np.cumsum(self.depth == 0) - 1
        self.parent = np.where(
            self.depth == 0, np.arange(len(self.depth)), trees.parent
        )
        self.own_chars = np.fromiter(map(len, trees.text), float)

    def features(self) -> np.ndarray:
        """Return the feature matrix, with shape (features, nodes)."""
        parent, root = self.parent, self.roots[self.page]
        bits = np.fromiter(
            map(_group_bits, self.trees.tag, self.trees.attributes), np.int64
        )
        masks = {group: bits >> i & 1 == 1 for i, group in enumerate(GROUPS)}

        own_unlinked = self.own_chars - self.trees.linked_chars
        chars, unlinked, blocks = map(
            self.subtree_sums, (self.own_chars, own_unlinked, masks["text"])
        )
        link_density = 1 - unlinked / np.maximum(chars, 1)
        text_ratio = unlinked / np.maximum(unlinked[root], 1)
        density = [
            chars,
            blocks,
            chars / np.maximum(blocks, 1),
            chars / self.subtree_sums(np.ones(len(bits))),
        ]

        # `wrapper` is the outermost ancestor that adds no other text (or the node itself); `container` is its parent.
        wrapper = self._inherited(
            np.where(
                (blocks[parent] > blocks) | (self.depth == 0), np.arange(len(bits)), -1
            )
        )
        container = parent[wrapper]
        is_prose = masks["prose"] | masks["title"] | masks["heading"]
        prose_chars = self.subtree_sums(own_unlinked * is_prose[parent])
        has_title = self.subtree_sums(masks["title"]) > 0
        next_text = np.minimum.accumulate(
            np.where(masks["text"], np.arange(len(bits)), len(bits) - 1)[::-1]
        )[::-1]
        leading_heading = (2 * masks["title"] + masks["heading"])[parent[next_text]] * (
            blocks > 0
        )
        context_features = [
            values[nodes]
            for values in (
                link_density,
                text_ratio,
                has_title,
                leading_heading,
                prose_chars / np.maximum(unlinked, 1),
            )
            for nodes in (wrapper, container, container[container])
        ]
        return np.array(
            [
                *masks.values(),
                *self._around_body(own_unlinked, wrapper, container),
                *self._hints(masks, text_ratio),
                *density,
                *context_features,
                *(
                    values[wrapper]
                    for values in (
                        is_prose,
                        masks["text"],
                        *self._siblings(chars, link_density),
                    )
                ),
                _group_sums(self._paths, np.ones(len(bits)))[container],
                _group_sums(self._paths, unlinked) / np.maximum(unlinked[root], 1),
                _group_sums(parent, has_title & (blocks == 1))[wrapper],
                self.depth,
                self._before(own_unlinked) / np.maximum(unlinked[root], 1),
                self._before(masks["title"]) > 0,
                has_title[root],
            ],
            np.float32,
        )

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Return the most likely mask of main-text nodes that is consistent with the tree.

        A node can be selected only if its parent is, and an element only if at least one child is.
        A bottom-up pass finds each subtree's best score given that its root is selected; a top-down pass selects.
        """
        scores = logits.astype(float)
        max_child_score = np.where(self.own_chars > 0, 0, -np.inf)
        positive_child_sum = np.zeros(len(scores))
        for level in reversed(self._levels):
            scores[level] += np.where(
                max_child_score[level] > 0,
                positive_child_sum[level],
                max_child_score[level],
            )
            np.maximum.at(max_child_score, self.parent[level], scores[level])
            np.add.at(
                positive_child_sum, self.parent[level], np.maximum(scores[level], 0)
            )
        selected = scores > 0
        for level in self._levels[1:]:
            parents = self.parent[level]
            best_scores = np.full(len(scores), -np.inf)
            np.maximum.at(best_scores, parents, scores[level])
            selected[level] = selected[parents] & (
                selected[level] | (scores[level] == best_scores[parents])
            )
        return selected

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for level in reversed(self._levels[1:]):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    @cached_property
    def _levels(self) -> list[np.ndarray]:
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, find_run_offsets(self.depth[order])[1:-1])

    @cached_property
    def _paths(self) -> np.ndarray:
        """Root-to-node path hashes, equal within a page for paths with the same tags and attributes."""
        key_ids: dict[tuple, int] = {}
        keys = zip(self.page.tolist(), self.trees.tag, self.trees.attributes)
        path_hashes = mix64(
            np.array(
                [key_ids.setdefault(key, len(key_ids) + 1) for key in keys], np.uint64
            )
        )
        for level in self._levels[1:]:
            path_hashes[level] = mix64(
                path_hashes[self.parent[level]] * np.uint64(3) + path_hashes[level]
            )
        return path_hashes

    def _inherited(self, values: np.ndarray) -> np.ndarray:
        """Fill missing (negative) values from the nearest ancestor that has a value."""
        values = values.copy()
        for level in self._levels[1:]:
            missing = level[values[level] < 0]
            values[missing] = values[self.parent[missing]]
        return values

    def _before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of `values` within each page."""
        sums = np.cumsum(values) - values
        return sums - sums[self.roots][self.page]

    def _around_body(
        self, own_unlinked: np.ndarray, wrapper: np.ndarray, container: np.ndarray
    ) -> list[np.ndarray]:
        """Return features relative to the likely article body: the container directly holding most unlinked text."""
        direct_chars = np.bincount(container, own_unlinked, len(container))
        max_direct_chars = np.maximum.reduceat(direct_chars, self.roots)[self.page]
        is_body = (direct_chars == max_direct_chars) & (direct_chars > 0)
        has_body = self.subtree_sums(is_body) > 0
        return [
            direct_chars[container] / np.maximum(max_direct_chars, 1),
            *(has_body[nodes] for nodes in (wrapper, container, container[container])),
            self._inherited(np.where(is_body, 1, -1)),
            self._before(is_body) > 0,
        ]

    def _hints(
        self, masks: dict[str, np.ndarray], text_ratio: np.ndarray
    ) -> list[np.ndarray]:
        """Return features relative to elements whose markup indicates content or boilerplate."""
        boilerplate = np.logical_or.reduce(
            [
                masks[group]
                for group in ("furniture", "control", *list(TOKEN_GROUPS)[1:])
            ]
        )
        features = []
        for mask in (
            boilerplate,
            masks["header"],
            masks["form"],
            masks["landmark"],
            masks["content"] & ~boilerplate,
        ):
            has_match = self.subtree_sums(mask) > 0
            features += [
                self._inherited(np.where(mask, text_ratio, -1)),
                has_match,
                has_match[self.roots][self.page],
            ]
        # An element that looks like boilerplate but contains the title or a landmark is only there for layout.
        is_layout = self.subtree_sums(masks["title"] | masks["landmark"]) > 0
        for mask in (
            masks["comments"],
            masks["furniture"],
            boilerplate & ~is_layout,
            boilerplate & ~masks["content"],
        ):
            features.append(self._inherited(np.where(mask, text_ratio, -1)))
        return [
            *features,
            self._inherited(
                np.where(boilerplate & ~is_layout & ~masks["content"], 1, -1)
            ),
        ]

    def _siblings(
        self, chars: np.ndarray, link_density: np.ndarray
    ) -> list[np.ndarray]:
        """Return features describing each node's siblings."""
        sibling_group = np.where(self.depth == 0, -1 - self.page, self.parent)
        order = np.argsort(sibling_group, kind="stable")
        adjacent = sibling_group[order[1:]] == sibling_group[order[:-1]]
        prev_siblings = order[:-1][adjacent]
        next_siblings = order[1:][adjacent]
        group_size = np.bincount(self.parent, self.depth > 0)[self.parent]
        path_keys = self._paths + self.parent.astype(np.uint64)
        char_ratios = [
            count / np.maximum(chars[self.parent], 1)
            for count in (chars, _group_sums(path_keys, chars))
        ]
        features = [
            group_size,
            _group_sums(path_keys, np.ones(len(path_keys))),
            *char_ratios,
        ]
        for nodes, siblings in (
            (next_siblings, prev_siblings),
            (prev_siblings, next_siblings),
        ):
            for values in (
                chars[siblings],
                link_density[siblings],
                path_keys[siblings] == path_keys[nodes],
            ):
                features.append(np.full(len(path_keys), -1.0))
                features[-1][nodes] = values
        return features


def _group_sums(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each node, the sum of `values` over its group."""
    group_ids = np.unique(groups, return_inverse=True)[1]
    return np.bincount(group_ids, values)[group_ids]


@lru_cache(maxsize=1 << 12)
def _group_bits(tag: str, attributes: str) -> int:
    """Return a bitmask of the element's tag group and the token groups found in its attributes."""
    names = _QUALIFIER_PATTERN.sub(
        " ", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    )
    hidden = ["hidden"] * bool(_HIDDEN_PATTERN.search(attributes))
    return reduce(or_, map(_name_bits, names.split() + hidden), _TAG_BITS.get(tag, 0))


def _name_bits(name: str) -> int:
    """Return a name's token group bitmask. Other groups override content, as in `article-ad` or `sidebar-content`."""
    bits = sum(
        {_TOKEN_BITS.get(token.lower(), 0) for token in _TOKEN_PATTERN.findall(name)}
    )
    return bits & ~_TOKEN_BITS["content"] or bits
