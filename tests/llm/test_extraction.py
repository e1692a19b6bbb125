"""Tests for HTML parsing, boosted trees, decoding and main text extraction on synthetic pages."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import make_df, collect_rows
from tests.llm.corpora import random_text, read_table_rows
from waxledger.llm import queries
from waxledger.llm.extraction.boosting import BoostingTrainer
from waxledger.llm.extraction.dom import DomForest
from waxledger.llm.extraction.features import TreeAggregator, compute_node_features
from waxledger.llm.extraction.layouts import generate_example_pages
from waxledger.llm.extraction.main_text import decode, fit_extractor, predict_main_texts

ARTICLE_BLOCKS = [
    "Pressing plant reopens",
    "After ten quiet years, the presses by the harbour run again. The owners expect to fill their"
    " order books by spring, and have hired forty people to that end.",
    "Demand keeps rising",
    "Small labels wait up to nine months for a run of records, and many of them welcome the news.",
]
READER_COMMENT = (
    "I worked there for years, and I must say that I never thought I would see this day. "
    * 3
)
LAYOUTS = {
    "semantic": """
        <header><h1><a href=/>Daily Groove</a></h1><nav><a href=/a>News</a></nav></header>
        <div class=cookie-notice>We use cookies to improve your visit. <button>OK</button></div>
        <main><article><h1>{0}</h1><p>{1}<div class=ad>Buy turntables now, while stocks last.</div>
        <h2>{2}</h2><p>{3}<form><label>Your address</label><input></form></article>
        <section id=comments><article><p>{opinion}</article></section></main>
        <aside><p>{opinion}</aside><footer>All rights reserved.</footer>""",
    "named": """
        <div id=topBar><ul><li><a href=/a>News</a><li><a href=/b>Shop</a></ul></div>
        <div class="page with-sidebar"><div class=post><h1>{0}</h1><div class=entry-content>
        <p>{1}</p><h2>{2}</h2><p>{3}</p></div><div class=share><a href=/s>Share this</a></div>
        <div class=commentList><div><b>Ann</b><p>{opinion}</p></div></div></div>
        <div class=sidebar><p>{opinion}</p></div></div><div class=site-footer>Imprint</div>""",
    "unnamed": """
        <div><a href=/a>News</a> | <a href=/b>Shop</a> | <a href=/c>About</a></div>
        <div><div><h1>{0}</h1><p>{1}</p><h2>{2}</h2><p>{3}</p></div>
        <div><ul><li><a href=/1>Rare sleeves</a><li><a href=/2>Cleaning tips</a></ul></div></div>
        <div>All rights reserved.</div>""",
}
MARKUP = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<li>",
    "<b hidden>",
    "</b>",
    "<svg>",
    "<br>",
    "x",
    "<",
]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p> a\n b&nbsp;<b>c</b>d<p>&lt;e&gt; &amp;amp; &#x1F600;",
            ["a b cd", "<e> &amp; 😀"],
        ),
        ("<title>t</title><script>'</p>x'</script><style>y</style><!-- z -->a", ["a"]),
        ("a<div>b</div>c<br>d</span></p>e", ["a", "b", "c", "d", "e"]),
        ("<div hidden><div>x</div>y</div>a<i style='display: none'>z</i>b", ["ab"]),
        ("<p>a < b<a href='cut off", ["a < b"]),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e",
            ["a", "b", "c", "d", "e"],
        ),
    ],
)
def test_parses_html_into_visible_text_blocks(markup, blocks):
    assert [text for text in DomForest.parse([markup]).texts if text] == blocks


@given(st.lists(st.lists(st.sampled_from(MARKUP)).map("".join), min_size=1))
@settings(deadline=None)
def test_arbitrary_html_pages_parse_into_independent_trees(pages):
    forest = DomForest.parse(pages)
    ancestor_matrix = np.eye(len(forest.parents), dtype=int)
    for node, parent in enumerate(forest.parents):
        ancestor_matrix[node] |= ancestor_matrix[parent]
    aggregator = TreeAggregator(forest.parents)
    values = np.arange(len(ancestor_matrix))

    assert np.array_equal(aggregator.below(values), values @ ancestor_matrix)
    assert np.array_equal(aggregator.above(values), ancestor_matrix @ values)
    per_page_features = np.hstack(
        [compute_node_features(DomForest.parse([page])) for page in pages]
    )
    assert np.array_equal(compute_node_features(forest), per_page_features)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4, 3000))
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    model = BoostingTrainer(n_trees=20, depth=3, feature_share=1).fit(
        features[:, :2000], labels[:2000]
    )
    assert ((model.log_odds(features[:, 2000:]) > 0) == labels[2000:]).mean() > 0.96


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_optimal_consistent_labeling(seed):
    rng = np.random.default_rng(seed)
    parents = np.array([0, *[rng.integers(node) for node in range(1, 8)]])
    log_odds = rng.normal(size=8)

    def is_consistent(mask: np.ndarray) -> bool:
        return all(
            mask[node] == mask[1:][parents[1:] == node].any() for node in set(parents)
        )

    candidates = filter(is_consistent, map(np.array, product([False, True], repeat=8)))
    assert np.array_equal(decode(parents, log_odds), max(candidates, key=log_odds.dot))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(extractor, layout):
    page = LAYOUTS[layout].format(*ARTICLE_BLOCKS, opinion=READER_COMMENT)
    assert predict_main_texts([page], extractor)[0].split("\n") == ARTICLE_BLOCKS


def test_block_precision_and_recall_on_unseen_pages(extractor):
    pages, expected_texts = zip(*generate_example_pages(200, seed=77))
    actual, expected = (
        {
            (page_id, line)
            for page_id, text in enumerate(texts)
            for line in text.split("\n")
        }
        for texts in (predict_main_texts(pages, extractor), expected_texts)
    )
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_extractor_learns_from_custom_annotations(spark):
    def make_example(seed: int) -> tuple[str, str]:
        aside = random_text(seed, 5 + seed % 9)
        return (
            f"<article><p>{random_text(-seed, 50 + seed)}</article><aside>{aside}</aside>",
            aside,
        )

    examples = [*map(make_example, range(1, 40)), (None, None)]
    model = fit_extractor(
        make_df(spark, examples, "html string, text string"),
        BoostingTrainer(n_trees=10),
    )
    assert predict_main_texts([make_example(99)[0]], model) == [make_example(99)[1]]


def test_extracts_article_from_every_corpus_page(spark, medium_dir):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p|br)>", re.search(r"(?s)<article>(.*)</article>", markup)[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        return "\n".join(filter(None, lines))

    pages = read_table_rows(medium_dir, "pages", "page_id", "url", "html")
    expected = [
        (i, url, extract_article(markup), len(extract_article(markup)))
        for i, url, markup in pages
    ]
    assert sorted(collect_rows(queries.page_texts(spark, medium_dir))) == sorted(
        expected
    )
