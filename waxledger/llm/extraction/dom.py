"""Parse the block-level structure of HTML pages into flat arrays.

Nodes are the block elements that contain visible text, and the *text blocks* between their tags.
Inline markup is flattened into its block. Nodes are listed in document order (preorder).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

# Block elements grouped by semantic role. The first kind is the text block.
TAGS_BY_KIND = {
    "text": "",
    "box": "div center details address hgroup fieldset",
    "section": "section",
    "article": "article main",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend",
    "paragraph": "p pre blockquote",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table tr",
    "cell": "td th caption",
    "figure": "figure figcaption",
    "header": "header",
    "furniture": "nav menu aside footer dialog",
    "form": "form",
}

# Keywords matched in class, id, role and itemprop attributes, grouped by category.
HINT_KEYWORDS = {
    "content": "article body content entry main post prose story text",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "advert": "ad ads adsense advert advertisement adverts banner promo sponsor sponsored",
    "notice": "alert consent cookie cookies gdpr modal newsletter notice popup signup subscribe",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "head header masthead top topbar",
    "sharing": "byline meta share sharing social tags",
}

_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(TAGS_BY_KIND.values()) for tag in tags.split()
}
_HINT_BIT_BY_WORD = {
    word: 1 << bit
    for bit, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TRUNCATED_TAG = re.compile(r"<[A-Za-z/!?]")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Open elements that each start tag implicitly closes. Every block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(frozen=True)
class DomForest:
    """The DOM nodes of a batch of pages. Each page has a root, which is its own parent."""

    parents: np.ndarray
    kinds: np.ndarray
    hints: np.ndarray
    link_chars: np.ndarray
    texts: list[str]
    roots: np.ndarray

    @classmethod
    def parse(cls, pages: Iterable[str]) -> DomForest:
        """Parse HTML, tolerating unclosed, unmatched and truncated tags as a browser would."""
        nodes: list[tuple[int, int, int, int, str]] = []
        roots = []
        for html in pages:
            roots.append(len(nodes))
            parser = _DomParser(nodes)
            parser.feed(html)
            parser.close()
        *numeric_fields, texts = zip(*nodes)
        return cls(*map(np.array, numeric_fields), list(texts), np.array(roots))

    def pages(self) -> np.ndarray:
        """Return the page index of each node."""
        return self.roots.searchsorted(np.arange(len(self.parents)), "right") - 1


@dataclass
class _Element:
    tag: str
    hints: int
    is_unseen: bool
    node: int | None = None


class _DomParser(HTMLParser):
    """Parser that appends a page's nodes to a list, skipping elements that contain no text."""

    def __init__(self, nodes: list):
        super().__init__()
        self._nodes = nodes
        self._open = [_Element("", 0, False, len(nodes))]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0
        nodes.append((len(nodes), _KIND_BY_TAG["div"], 0, 0, ""))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _KIND_BY_TAG or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        while tag in _KIND_BY_TAG and self._open[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._pop()
        attributes = dict(attrs)
        if tag == "a":
            self._in_link = "href" in attributes
        is_hidden = (
            self._open[-1].is_unseen
            or tag in _IGNORED_TAGS
            or _is_hidden(tag, attributes)
        )
        if is_hidden or tag in _KIND_BY_TAG:
            self._open.append(_Element(tag, _compute_hint_mask(attributes), is_hidden))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _KIND_BY_TAG:
            self._end_block()
        if tag == "a" or tag in _KIND_BY_TAG:
            self._in_link = False
        while self._n_open[tag] and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def close(self) -> None:
        """Finish parsing the page, discarding any truncated trailing tag or comment."""
        if _TRUNCATED_TAG.match(self.rawdata):
            self.reset()
        super().close()
        self._end_block()

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._n_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        if text:
            self._nodes.append(
                (self._parent(), 0, 0, min(self._link_chars, len(text)), text)
            )
        self._pieces, self._link_chars = [], 0

    def _parent(self) -> int:
        """Create any missing nodes for open, visible elements and return the innermost's index."""
        depth = len(self._open) - 1
        while self._open[depth].node is None:
            depth -= 1
        parent = self._open[depth].node
        for element in self._open[depth + 1 :]:
            if not element.is_unseen:
                self._nodes.append(
                    (parent, _KIND_BY_TAG[element.tag], element.hints, 0, "")
                )
                parent = element.node = len(self._nodes) - 1
        return parent


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    """Check if attributes hide an element. ``html`` and ``body`` are exempt: scripts unhide them."""
    if not attributes or tag in ("html", "body"):
        return False
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _compute_hint_mask(attributes: dict[str, str | None]) -> int:
    """Return a bitmask of the keyword categories matched in an element's hint attributes."""
    if not attributes:
        return 0
    names = " ".join(attributes.get(attribute) or "" for attribute in _HINT_ATTRIBUTES)
    return sum(
        {_HINT_BIT_BY_WORD.get(word.lower(), 0) for word in _NAME_PART.findall(names)}
    )
