"""Synthetic labelled pages for training a content extractor when no labelled crawl is available.

Each page embeds a generated article in boilerplate (menus, adverts, notices and comments), so the
ground-truth text is known. Like real sites, layouts use semantic elements, descriptive class names,
or neither. The words are placeholders, since the extractor uses text length rather than meaning.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from random import Random

from tillhouse.llm.dom_features import TOKEN_GROUPS

# Generic class names that carry no signal about an element's content.
_NEUTRAL_CLASS_NAMES = "box col container inner row wrap".split()


def practice_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text. Every text block on the page is unique."""
    generator = _PageGenerator(Random(seed))
    return generator.html(), "\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, rng: Random) -> None:
        self.main_blocks: list[str] = []
        self._random, self._blocks = rng, 0
        # Per-site rates of semantic elements, descriptive class names, links and boilerplate, plus paragraph length.
        self._semantic, self._telling = rng.choice(
            [(1, 1), (1, 0.8), (0.9, 0), (0, 1), (0.5, 0.7), *[(0, 0)] * 2]
        )
        self._linking = rng.choice([0, 0, 0.15, 0.7])
        self._clutter = rng.choice([0.1, 0.35, 0.5])
        # Without informative markup, only a longer article can be distinguished from boilerplate.
        self._is_marked = max(self._semantic, self._telling) > 0.8
        self._wordiness = rng.choice(
            [4, 25, 50, 50, 90, 200] if self._is_marked else [60, 90, 200]
        )
        # With informative markup, sidebars, footers and comments may be many times longer than the article.
        self._chatter = rng.choice([1, 1, 3]) if self._is_marked else 1

    def html(self) -> str:
        top = self._some(self._header, self._menu, chance=0.75) + self._some(
            self._notice, self._advert, self._form
        )
        nest_boilerplate = self._chance(0.3)
        boilerplate = self._some(
            self._comments, self._teasers, self._form, self._advert
        )
        title, article = self._article(boilerplate if nest_boilerplate else "")
        main_column = article + ("" if nest_boilerplate else boilerplate)
        if self._chance(0.4):
            main_column = self._box(main_column, "content", "main")
        columns = [
            main_column,
            *(self._sidebar() for _ in range(self._random.choice([0, 0, 1, 1, 2]))),
        ]
        self._random.shuffle(columns)
        if self._chance(0.08):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        bottom = self._some(self._footer, chance=0.85) + self._some(
            self._notice, chance=0.15
        )
        if self._chance(0.04):
            return title + main_column
        return self._wrapped(top + title + self._wrapped("".join(columns)) + bottom)

    def _article(self, trailing_html: str) -> tuple[str, str]:
        """Return the title to place above all columns (empty if none) and the rest of the article."""
        tag = self._random.choice(["p"] * 6 + ["div", "div", "br"])
        title = (
            self._main(self._random.choice(["h1"] * 4 + ["h2", tag]), 12)
            if self._chance(0.8)
            else ""
        )
        page_title = ""
        if title.startswith("<h1>") and self._chance(0.1):
            page_title, title = self._box(title, None), ""
        elif title and self._chance(0.1):
            title = self._box(title, "frame", "header")
        parts = [self._main(tag, self._wordiness)]
        for _ in range(
            self._random.choice([0, 0, 1, 2, 3, 5, 8, 12, 25]) + (not self._is_marked)
        ):
            parts.append(self._interlude() if self._chance(0.2) else "")
            parts.append(self._main(tag, self._wordiness if self._chance(0.85) else 3))
        if self._chance(0.15):
            parts = [
                self._box("".join(parts[i : i + 5]), None, "section")
                for i in range(0, len(parts), 5)
            ]
        body = (
            self._box("".join(parts), "content")
            if self._chance(0.3)
            else "".join(parts)
        )
        if self._chance(0.1):
            return page_title, title + body + trailing_html
        trailing_html = (
            self._some(self._share, self._footer, chance=0.1) + trailing_html
        )
        return page_title, self._box(title + body + trailing_html, "content", "article")

    def _interlude(self) -> str:
        """Generate a main-content or boilerplate element to insert between article paragraphs."""
        return self._random.choice(
            [
                lambda: self._main("h2", 8),
                lambda: self._main("h3", 8),
                lambda: self._main("pre", 30),
                lambda: f"<blockquote>{self._main('p', 40)}</blockquote>",
                lambda: f"<ul>{self._several(lambda: self._main('li', 15), 5)}</ul>",
                lambda: f"<table><tr>{self._several(lambda: self._main('td', 4), 6)}</table>",
                lambda: f"<figure><img>{self._main('figcaption', 15)}</figure>",
                self._advert,
                self._advert,
                self._random.choice(
                    [self._share, self._teasers, self._form, self._notice]
                ),
            ]
        )()

    def _header(self) -> str:
        site_name = self._other(
            self._random.choice(["div", "div", "p", "h1"]), 4, linked=self._chance(0.5)
        )
        return self._box(
            site_name
            + self._some(lambda: self._other("p", 15), self._menu, self._form),
            "frame",
            "header",
        )

    def _menu(self) -> str:
        links = self._links(2)
        return (
            f"<p>{links}</p>"
            if "<ul>" not in links and self._chance(0.3)
            else self._box(links, "menu", "nav")
        )

    def _share(self) -> str:
        return self._box(self._links(2), "prompt")

    def _teasers(self) -> str:
        def render_card() -> str:
            return f'<{tag} class="card">{self._other("h3", 10, linked=True)}{self._other("p", 40)}</{tag}>'

        tag = "article" if self._chance(self._semantic) else "div"
        entries = (
            self._several(render_card, 5) if self._chance(0.3) else self._links(10)
        )
        class_group, container_tag = (
            (None, "section") if self._chance(0.2) else ("side", "aside")
        )
        return self._box(self._heading() + entries, class_group, container_tag)

    def _heading(self) -> str:
        return self._some(
            lambda: self._other(self._random.choice(["h2", "h3"]), 3), chance=0.6
        )

    def _sidebar(self) -> str:
        first_widget = self._random.choice([self._teasers, self._blurb])()
        return self._box(
            first_widget + self._some(self._blurb, self._menu, self._advert),
            "side",
            "aside",
        )

    def _notice(self) -> str:
        return self._box(
            self._blurb() + self._some(lambda: self._other("button", 2)), "notice"
        )

    def _advert(self) -> str:
        return self._box(
            self._other(
                self._random.choice(["br", "br", "p"]), 30, linked=self._chance(0.4)
            ),
            "advert",
        )

    def _form(self) -> str:
        fields = self._some(self._blurb, lambda: self._other("label", 4))
        return self._box(
            f"<form>{fields}<input>{self._other('button', 2)}</form>", "prompt"
        )

    def _footer(self) -> str:
        return self._box(
            self._some(lambda: self._links(2)) + self._blurb(), "frame", "footer"
        )

    def _comments(self) -> str:
        has_author = self._chance(0.7)
        linked = self._chance(0.5)
        tag = self._random.choice(["div", "div", "li", "article"])
        body_only = self._chance(0.2)
        author_tag = self._random.choice(["div", "br"])
        render_body = partial(
            self._other, self._random.choice(["p", "p", "div"]), 70 * self._chatter
        )

        def render_comment() -> str:
            author = self._other(author_tag, 3, linked=linked) if has_author else ""
            return self._box(author + render_body(), "comments", tag)

        entries = self._several(
            render_body if body_only else render_comment, 4 + 3 * self._chatter
        )
        if tag == "li" and not body_only:
            entries = f"<ol>{entries}</ol>"
        return self._box(self._heading() + entries, "comments", "section")

    def _blurb(self) -> str:
        tag = self._random.choice(["p", "p", "br"])
        max_words = self._random.choice([12, 30, 70]) * self._chatter
        return self._several(lambda: self._other(tag, max_words), 2 * self._chatter - 1)

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._several(
                lambda: f'<a href="/">{self._filler(max_words)}</a> | ', 7
            )
        return f"<ul>{self._several(lambda: self._other('li', max_words, linked=True), 6)}</ul>"

    def _main(self, tag: str, max_words: int) -> str:
        self.main_blocks.append(text := self._filler(max_words))
        return self._element(tag, self._partly_linked(text))

    def _other(self, tag: str, max_words: int, linked: bool = False) -> str:
        text = self._filler(max_words)
        return self._element(
            tag, f'<a href="/">{text}</a>' if linked else self._partly_linked(text)
        )

    def _partly_linked(self, text: str) -> str:
        link_length = (
            int(0.6 * len(text) * self._random.random() ** 2)
            if self._chance(self._linking)
            else 0
        )
        return f'<a href="/">{text[:link_length]}</a>{text[link_length:]}'

    def _element(self, tag: str, content: str) -> str:
        return f"{content}<br>" if tag == "br" else f"<{tag}>{content}</{tag}>"

    def _box(
        self, content: str, class_group: str | None, semantic_tag: str = "div"
    ) -> str:
        tag = semantic_tag if self._chance(self._semantic) else "div"
        class_names = (
            TOKEN_GROUPS[class_group].split()
            if class_group and self._chance(self._telling)
            else _NEUTRAL_CLASS_NAMES
        )
        has_class = self._chance(0.4) or (
            tag in ("div", "section", "li") and class_names is not _NEUTRAL_CLASS_NAMES
        )
        classes = [self._random.choice(class_names)]
        # Add noise: content sometimes also gets a boilerplate class name, and vice versa.
        if (
            class_group
            and class_names is not _NEUTRAL_CLASS_NAMES
            and self._chance(0.06)
        ):
            noise_group = (
                self._random.choice(["side", "prompt", "comments"])
                if class_group == "content"
                else "content"
            )
            classes.append(self._random.choice(TOKEN_GROUPS[noise_group].split()))
        attributes = f' class="{" ".join(classes)}"' if has_class else ""
        return f"<{tag}{attributes}>{content}</{tag}>"

    def _wrapped(self, content: str) -> str:
        """Wrap content in layout elements, occasionally with misleading class names such as `has-sidebar`."""
        for _ in range(self._random.choice([0, 0, 0, 1, 1, 3])):
            content = self._box(
                content,
                self._random.choice([None] * 8 + ["content", "content", "side"]),
            )
        return f"<form>{content}</form>" if self._chance(0.02) else content

    def _filler(self, max_words: int) -> str:
        self._blocks += 1
        return f"{self._blocks}{' words' * self._random.randrange(max_words)}"

    def _several(self, render: Callable[[], str], max_count: int) -> str:
        return "".join(render() for _ in range(self._random.randint(1, max_count)))

    def _some(self, *renderers: Callable[[], str], chance: float | None = None) -> str:
        return "".join(
            render() for render in renderers if self._chance(chance or self._clutter)
        )

    def _chance(self, chance: float) -> bool:
        return self._random.random() < chance
