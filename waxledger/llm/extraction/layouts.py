"""Synthetic training pages for users who have no annotated pages of their own.

The model uses only the structure of a page, not its words, so common layouts filled with
placeholder text train it as well as real pages do. A page marks its sections with semantic tags,
descriptive class names, both or neither.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from waxledger.llm.extraction.dom import HINT_KEYWORDS

_PLACEHOLDERS = (
    "lorem ipsum dolor sit amet, elit sed do tempor. ut labore et magna aliqua.".split()
)
_NEUTRAL_NAMES = "container wrapper row col inner box page grid block x1 c27".split()
_MISLEADING_NAMES = ["with-sidebar", "has-ads", "nav-closed", "comments-open"]


def generate_example_pages(n_pages: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate synthetic ``(html, main_text)`` pairs."""
    return [
        _PageGenerator(random.Random(f"{seed}/{index}")).build()
        for index in range(n_pages)
    ]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._tag_rate = rng.choice([0, 0, 0.6, 1, 1])
        self._name_rate = rng.choice([0, 0.6, 1, 1])
        self._clutter = rng.uniform(0.2, 0.9)
        self._paragraph = rng.choice(["p", "p", "p", "p", "div"])
        self._main_text: list[str] = []
        self._n_texts = 0

    def build(self) -> tuple[str, str]:
        before = self._some(self._notice, self._header, self._menu, self._advert)
        main_column = self._article() + self._some(
            self._links, self._comments, self._form
        )
        columns = [self._wrapped(main_column), self._some(self._sidebar)]
        self._chance.shuffle(columns)
        after = self._some(self._advert, self._footer, self._footer, self._notice)
        if self._maybe(0.08):
            columns = [self._in_table(columns)]
        body = self._wrapped(before + self._wrapped("".join(columns)) + after)
        if self._maybe(0.03):
            body = _render_tag("form", body)
        return f"<html><body>{body}</body></html>", "\n".join(self._main_text)

    def _in_table(self, columns: list[str]) -> str:
        rows = [
            [self._words(1, 8)],
            [self._link_list(3), *columns],
            [self._words(3, 30)],
        ]
        cells = ("".join(_render_tag("td", cell) for cell in row) for row in rows)
        return _render_tag("table", "".join(_render_tag("tr", row) for row in cells))

    def _article(self) -> str:
        title_tag = self._chance.choice(["h1"] * 7 + ["h2"])
        title = _render_tag(title_tag, self._kept(1, 12)) if self._maybe(0.9) else ""
        if self._maybe(0.25):
            title = self._part("header", "header", title)
        extras = [
            self._heading,
            self._list,
            self._table,
            self._quote,
            self._figure,
            self._insert,
        ]
        extra_rate = self._chance.choice([0, 0.2, 0.5])
        blocks, use_line_breaks = [], self._maybe(0.08)
        for _ in range(self._chance.choice([1, 1, 2, 3, 5, 8, 12, 30])):
            text = self._linked(self._kept(1, 300))
            blocks.append(
                f"{text}<br>" if use_line_breaks else _render_tag(self._paragraph, text)
            )
            if self._maybe(extra_rate):
                blocks.append(self._chance.choice(extras)())
        if self._maybe(0.2):
            sections = [
                "".join(blocks[start : start + 3]) for start in range(0, len(blocks), 3)
            ]
            blocks = [self._part("section", "content", section) for section in sections]
        body = "".join(blocks)
        if self._maybe(0.3):
            body = self._part("div", "content", body)
        boilerplate = (
            self._some(self._links, self._footer, self._comments)
            if self._maybe(0.3)
            else ""
        )
        tag = self._chance.choice(["article", "article", "main"])
        return self._part(tag, "content", title + body + boilerplate)

    def _heading(self) -> str:
        return _render_tag("h2", self._kept(1, 9))

    def _list(self) -> str:
        return _render_tag(
            "ul", self._several(2, 6, lambda: _render_tag("li", self._kept(1, 25)))
        )

    def _table(self) -> str:
        def render_row() -> str:
            return _render_tag(
                "tr", self._several(3, 3, lambda: _render_tag("td", self._kept(1, 6)))
            )

        return _render_tag("table", self._several(2, 4, render_row))

    def _quote(self) -> str:
        text = self._kept(4, 60)
        return _render_tag(
            "blockquote", _render_tag("p", text) if self._maybe(0.5) else text
        )

    def _figure(self) -> str:
        return _render_tag(
            "figure", "<img>" + _render_tag("figcaption", self._kept(3, 20))
        )

    def _insert(self) -> str:
        return self._chance.choice(
            [self._advert, self._links, self._form, self._notice]
        )()

    def _header(self) -> str:
        site_name = _render_tag(
            self._chance.choice(["div", "div", "p", "h1"]), self._link(1, 3)
        )
        tagline = _render_tag("p", self._words(3, 14)) if self._maybe(0.4) else ""
        return self._part(
            "header", "header", site_name + tagline + self._some(self._menu)
        )

    def _menu(self) -> str:
        return self._part("nav", "menu", self._link_list(3))

    def _links(self) -> str:
        heading = _render_tag("h3", self._words(1, 4)) if self._maybe(0.6) else ""
        hint = self._chance.choice(["sidebar", "sharing"])
        return self._part("aside", hint, heading + self._link_list(10))

    def _advert(self) -> str:
        text = self._link(2, 20) if self._maybe(0.4) else self._words(2, 40)
        return self._message("advert", text)

    def _notice(self) -> str:
        text = self._words(6, 60) + (self._link(1, 3) if self._maybe(0.6) else "")
        return self._message("notice", text)

    def _message(self, hint: str, text: str) -> str:
        if self._maybe(0.2 * self._name_rate):
            return _render_tag(
                "p", text, self._chance.choice(HINT_KEYWORDS[hint].split())
            )
        tag = self._chance.choice(["div", "div", "div", "aside", "section"])
        return self._part(
            tag, hint, _render_tag("p", text) if self._maybe(0.4) else text
        )

    def _form(self) -> str:
        tag = self._chance.choice(["p", "div", "label"])
        return _render_tag(
            "form",
            self._several(
                1, 3, lambda: _render_tag(tag, self._words(1, 25) + "<input>")
            ),
        )

    def _sidebar(self) -> str:
        def render_teaser() -> str:
            return _render_tag(
                "div",
                _render_tag("h3", self._link(1, 8))
                + _render_tag("p", self._words(8, 80)),
            )

        return self._part(
            "aside", "sidebar", self._several(0, 3, render_teaser) + self._links()
        )

    def _comments(self) -> str:
        tag = self._chance.choice(["div", "div", "li", "article"])
        has_author = self._maybe(0.8)

        def render_comment() -> str:
            if tag == "div" and not has_author:
                return self._message("comments", self._words(4, 200))
            author = (
                _render_tag("div", self._chance.choice([self._link, self._words])(1, 4))
                * has_author
            )
            body = self._several(
                1, 2, lambda: _render_tag(self._paragraph, self._words(4, 200))
            )
            return self._part(tag, "comments", author + body)

        heading = _render_tag("h3", self._words(1, 3)) if self._maybe(0.7) else ""
        return self._part(
            "section", "comments", heading + self._several(1, 6, render_comment)
        )

    def _footer(self) -> str:
        text = self._words(3, 50)
        small_print = _render_tag(self._paragraph, text) if self._maybe(0.5) else text
        return self._part(
            "footer", "footer", self._link_list(3) * self._maybe(0.5) + small_print
        )

    def _part(self, tag: str, hint: str, inner_html: str) -> str:
        use_hint = self._maybe(self._name_rate)
        css_class = self._chance.choice(
            HINT_KEYWORDS[hint].split() if use_hint else _NEUTRAL_NAMES
        )
        if self._maybe(self._tag_rate) and tag != "div":
            return _render_tag(
                tag,
                inner_html,
                css_class if hint == "comments" or self._maybe(0.5) else "",
            )
        return _render_tag("div", inner_html, css_class)

    def _wrapped(self, inner_html: str) -> str:
        while self._maybe(0.35):
            css_classes = (
                _MISLEADING_NAMES
                if self._maybe(0.1)
                else [*_NEUTRAL_NAMES, "content", "main"]
            )
            tag = "main" if self._maybe(0.15 * self._tag_rate) else "div"
            inner_html = _render_tag(tag, inner_html, self._chance.choice(css_classes))
        return inner_html

    def _link_list(self, max_words: int) -> str:
        if self._maybe(0.3):
            return self._several(2, 7, lambda: self._link(1, max_words) + " | ")
        return _render_tag(
            "ul",
            self._several(1, 7, lambda: _render_tag("li", self._link(1, max_words))),
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f' <a href="#">{self._words(min_words, max_words)}</a>'

    def _linked(self, text: str) -> str:
        words = text.split()
        if len(words) < 6 or self._maybe(0.75):
            return text
        return f'<a href="#">{" ".join(words[:3])}</a> {" ".join(words[3:])}'

    def _kept(self, min_words: int, max_words: int) -> str:
        self._main_text.append(self._words(min_words, max_words))
        return self._main_text[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate placeholder text, biased toward short lengths. The first word makes it unique."""
        self._n_texts += 1
        count = round(
            min_words * (max_words / min_words) ** self._chance.random() ** 0.6
        )
        return " ".join(
            [f"w{self._n_texts}", *self._chance.choices(_PLACEHOLDERS, k=count - 1)]
        )

    def _some(self, *renderers: Callable[[], str]) -> str:
        return "".join(render() for render in renderers if self._maybe(self._clutter))

    def _several(
        self, min_count: int, max_count: int, render: Callable[[], str]
    ) -> str:
        return "".join(
            render() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability


def _render_tag(name: str, inner_html: str, css_class: str = "") -> str:
    return f'<{name} class="{css_class}">{inner_html}</{name}>'
