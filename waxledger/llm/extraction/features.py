"""DOM node features: subtree statistics, attribute keywords, depth, siblings and ancestors."""

from __future__ import annotations

import numpy as np

from waxledger.llm.arrays import lengths_to_offsets, mark_run_starts
from waxledger.llm.extraction.dom import HINT_KEYWORDS, TAGS_BY_KIND, DomForest

_KIND_INDEX = {name: index for index, name in enumerate(TAGS_BY_KIND)}
_BOILERPLATE_HINTS = [
    name for name in HINT_KEYWORDS if name not in ("content", "header")
]


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return a feature matrix of shape ``(n_features, n_nodes)``."""
    tree = TreeAggregator(forest.parents)
    parents = forest.parents
    kinds = forest.kinds
    root = forest.roots[forest.pages()]
    is_kind = {name: kinds == index for name, index in _KIND_INDEX.items()}
    has_hint = {
        name: forest.hints >> bit & 1 > 0 for bit, name in enumerate(HINT_KEYWORDS)
    }
    is_boilerplate = np.any([has_hint[name] for name in _BOILERPLATE_HINTS], axis=0)

    node_chars = np.array([len(text) for text in forest.texts])
    punctuation_counts = np.array(
        [text.count(".") + text.count(",") for text in forest.texts]
    )
    non_link_chars = node_chars - forest.link_chars
    chars = np.maximum(tree.below(node_chars), 1)
    paragraph_chars = tree.below(non_link_chars * is_kind["paragraph"][parents])
    child_chars = np.bincount(parents[parents], non_link_chars, len(parents))
    n_blocks = tree.below(is_kind["text"])
    n_titles = tree.below(is_kind["title"])
    titles_before = lengths_to_offsets(is_kind["title"])[:-1]
    chars_before = lengths_to_offsets(node_chars)[:-1]
    subtree_features = [
        chars,
        n_blocks,
        n_titles,
        chars / tree.below(np.ones_like(kinds)),
        chars / chars[root],
        child_chars / chars[root],
        paragraph_chars / chars,
        paragraph_chars / np.maximum(paragraph_chars[root], 1),
        tree.below(forest.link_chars) / chars,
        tree.below(punctuation_counts) / chars,
    ]
    position_features = [
        tree.above(np.ones_like(kinds)),
        (chars_before - chars_before[root]) / chars[root],
        titles_before - titles_before[root],
        n_titles[root],
        tree.below(is_kind["article"]),
        tree.below(is_kind["article"])[root],
        tree.above(n_titles == 0),
    ]
    # Skip wrappers that contain the title: their names may describe other content ("with-sidebar").
    ancestor_features = [
        tree.above(is_boilerplate & (n_titles == 0)),
        tree.above(
            (is_boilerplate | is_kind["furniture"] | is_kind["form"]) & (n_titles == 0)
        ),
        tree.above(child_chars) / chars[root],
        tree.above(has_hint["content"]),
        tree.above(has_hint["header"]),
        *[
            tree.above(is_kind[name])
            for name in ("article", "header", "furniture", "form")
        ],
    ]
    features = [
        *is_kind.values(),
        *has_hint.values(),
        *subtree_features,
        *[feature[parents] for feature in (kinds, *subtree_features)],
        *position_features,
        *_compute_sibling_features(parents, kinds, chars),
        *ancestor_features,
    ]
    return np.array(features, np.float32)


class TreeAggregator:
    """Computes subtree and ancestor sums over a forest whose nodes are listed in preorder."""

    def __init__(self, parents: np.ndarray):
        last_descendant = np.arange(len(parents))
        np.maximum.at(last_descendant, parents, np.arange(len(parents)))
        while not np.array_equal(
            updated := last_descendant[last_descendant], last_descendant
        ):
            last_descendant = updated
        self._ends = last_descendant + 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self._ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self._ends, values, len(values) + 1)[:-1])


def _compute_sibling_features(
    parents: np.ndarray, kinds: np.ndarray, chars: np.ndarray
) -> list[np.ndarray]:
    """Compute each node's child and sibling counts, sibling similarity and sibling position."""
    is_child = parents != np.arange(len(parents))

    def sum_by_parent(values: np.ndarray) -> np.ndarray:
        return np.bincount(parents, values * is_child, len(parents))

    n_children = sum_by_parent(np.ones_like(chars))
    n_siblings = np.maximum(n_children[parents], 1)
    mean = np.maximum(sum_by_parent(chars)[parents], 1) / n_siblings
    relative_std = (
        np.sqrt(sum_by_parent((chars - mean) ** 2)[parents] / n_siblings) / mean
    )
    group_key = parents * len(TAGS_BY_KIND) + kinds
    n_same_kind = np.bincount(group_key, is_child)[group_key]
    order = np.argsort(parents, kind="stable")
    n_preceding = np.cumsum(is_child[order]) - is_child[order]
    rank = np.empty_like(order)
    rank[order] = n_preceding - np.maximum.accumulate(
        n_preceding * mark_run_starts(parents[order])
    )
    return [
        n_children,
        n_siblings,
        n_same_kind,
        chars / mean,
        relative_std,
        rank,
        n_siblings - rank,
    ]
