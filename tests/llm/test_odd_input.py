"""Edge cases: nulls, empty and long texts, ties, duplicate rows, column conflicts and empty tables.

All texts, labels and URLs are synthetic.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tests.helpers import make_arrow_table, bag, make_df, collect_rows
from tests.llm.corpora import random_text
from waxledger.llm import recipe
from waxledger.llm.corpus import read_table
from waxledger.llm.exact_dedup import copy_groups
from waxledger.llm.extraction.main_text import extract_main_text
from waxledger.llm.fingerprints import IMatch
from waxledger.llm.mixing import plan_mix, cyclic_weights
from waxledger.llm.near_dedup import near_copy_groups
from waxledger.llm.quality import fit_quality
from waxledger.llm.substring_dedup import remove_repeats
from waxledger.llm.toxicity import fit_toxicity
from waxledger.llm.url_filter import PropagationConfig, classify_urls

TEXT = random_text(1, 60)
LONG = random_text(2, 400_000, vocabulary=10**6)
DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \n", None),
    (4, TEXT, "a"),
    (4, TEXT, "a"),
    (5, TEXT, None),
    (6, LONG, ""),
    (None, TEXT, "a"),
]
LABELS = [
    (2, 0, 0),
    (4, 1, 1),
    (4, 1, 1),
    (5, None, None),
    (6, 1, 0),
    (None, 0, 1),
    (99, 0, 1),
]
ARTICLE = f"<article><h1>Title</h1><p>{TEXT}</p></article>"
PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://a.org/", ARTICLE),
    (3, "http://a.org/", ARTICLE),
    (
        4,
        "http://" + "a." * 50_000 + "com/de/",
        "<div>" * 5000 + ARTICLE.replace(TEXT, LONG),
    ),
    (None, "http://a.net", "<a href=" * 1000),
]
CONFLICTING_COLUMNS = (
    "row place score label grade kept size copies rank weight target digest text_sha256 keep_id "
    "start length ids words term component source_key source_hash host path rule verdict _slice"
).split()


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("own") for name in [*CONFLICTING_COLUMNS, "odd. name"]}
    )


@pytest.fixture(scope="module")
def docs(spark):
    df = make_df(spark, DOCUMENTS, "doc_id bigint, text string, source string")
    return with_conflicting_columns(df)


@pytest.fixture(scope="module")
def results(spark, docs, extractor, tmp_path_factory):
    """Run every operator and stage on edge-case and empty inputs as small concurrent jobs."""
    labels_dir = tmp_path_factory.mktemp("labels")
    label_schema = "doc_id bigint, quality int, toxic int"
    pq.write_table(
        make_arrow_table(LABELS, label_schema), labels_dir / "labels.parquet"
    )
    labels = with_conflicting_columns(read_table(spark, str(labels_dir), "labels"))
    pages = with_conflicting_columns(
        make_df(spark, PAGES, "page_id bigint, url string, html string")
    )
    rules = recipe.create_url_rules_df(spark)
    propagation_config = PropagationConfig(iterations=2)

    document_jobs = {
        "mix": lambda df: plan_mix(df, cyclic_weights([1])),
        "repeats": remove_repeats,
        "toxicity": lambda df: fit_toxicity(df, labels).score(df),
        "grades": lambda df: fit_quality(df, recipe.ratings(labels), [0, 1, 2]).score(
            df, 1
        ),
        "copies": copy_groups,
        "near_copies": near_copy_groups,
        "fingerprints": lambda df: IMatch().fingerprints(df, IMatch().lexicon(df)),
        **{
            name: lambda df, stage=stage: stage(spark, df, str(labels_dir))
            for name, stage in STAGES
        },
    }
    page_jobs = {
        "main_text": lambda df: extract_main_text(df, extractor),
        "urls": lambda df: classify_urls(df, rules, propagation=propagation_config),
    }
    with ThreadPoolExecutor(4) as pool:
        futures = {
            (name, has_rows): pool.submit(lambda job, df: job(df).toArrow(), job, df)
            for jobs, input_df in ((document_jobs, docs), (page_jobs, pages))
            for name, job in jobs.items()
            for has_rows, df in ((True, input_df), (False, input_df.limit(0)))
        }
        yield futures


def values(results, name: str, *columns: str) -> Counter:
    return bag(results[name, True].result().select(columns))


def test_empty_input_returns_empty_output_with_same_columns(results):
    for name in {name for name, _ in results}:
        empty = results[name, False].result()
        non_empty = results[name, True].result()
        assert (empty.num_rows, empty.column_names) == (0, non_empty.column_names), name


def test_mixing(results):
    assert values(results, "mix", "doc_id", "source", "size", "copies") == bag(
        [(1, "a", 0, 3), (2, "a", 0, 3), (4, "a", 120, 3)]
        + [(3, None, 0, 3), (5, None, 60, 3), (6, "", 400_000, 1)]
    )


def test_substring_dedup(results):
    assert values(results, "repeats", "doc_id", "text", "n_removed") == bag(
        [
            (1, "", 0),
            (2, "", 0),
            (3, "", 0),
            (4, TEXT, 0),
            (4, TEXT, 0),
            (5, "", 60),
            (6, LONG, 0),
        ]
    )


def test_exact_dedup(results):
    assert values(results, "copies", "doc_id", "keep_id", "group_size") == bag(
        [(1, 2, 2), (2, 2, 2), (3, 3, 1), (4, 5, 3), (4, 5, 3), (5, 5, 3), (6, 6, 1)]
    )


def test_near_dedup(results):
    assert values(
        results, "near_copies", "doc_id", "n_shingles", "component_id"
    ) == bag(
        [
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 56, 4),
            (4, 56, 4),
            (5, 56, 4),
            (6, 399_996, 6),
        ]
    )


def test_fingerprints(results):
    actual = values(results, "fingerprints", "doc_id", "fingerprint")
    by_id = dict(actual.elements())
    assert actual.total() == len(by_id) == 6
    assert (by_id[1], by_id[4]) == (by_id[2], by_id[5]) and len(
        set(by_id.values())
    ) == 4


def test_toxicity(results):
    actual = values(results, "toxicity", "doc_id", "score")
    scores = dict(actual.elements())
    assert actual.total() == len(DOCUMENTS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[1] == scores[2] == scores[3] and scores[4] == scores[5] == scores[None]
    )


def test_quality(results):
    assert values(results, "grades", "doc_id", "kept") == bag(
        (doc_id, text in (TEXT, LONG)) for doc_id, text, _ in DOCUMENTS
    )
    assert values(results, "grades", "expected_grade", "tail_probability")[0, 0] == 3


def test_packing(results):
    chunks = results["packing", True].result()
    n_tokens = dict(collect_rows(chunks.select(["doc_id", "doc_tokens"])))
    packed_lengths = dict(
        collect_rows(chunks.group_by("doc_id").aggregate([("length", "sum")]))
    )

    assert packed_lengths == {
        1: 1,
        2: 1,
        3: 1,
        4: 2 * n_tokens[5],
        5: n_tokens[5],
        6: n_tokens[6],
    }
    assert n_tokens[6] > 400_000
    assert len(values(results, "packing", "sequence_id")) == chunks.num_rows


def test_extraction(results):
    article = f"Title\n{TEXT}"
    assert values(results, "main_text", "page_id", "text") == bag(
        [
            (1, ""),
            (2, ""),
            (3, article),
            (3, article),
            (4, f"Title\n{LONG}"),
            (None, ""),
        ]
    )


def test_url_filter(results):
    assert values(results, "urls", "page_id", "rule", "verdict") == bag(
        [(1, None, "allow"), (2, None, "allow"), (None, None, "allow")]
        + [(3, "org/", "allow"), (3, "org/", "allow"), (4, "com/de/", "block")]
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality", [4, 4, 5, 6, None]),
        ("exact_dedup", [2, 3, 5, 6]),
        ("near_dedup", [1, 2, 3, 4, 4, 6]),
        ("mixing", [1, 2, 3, 4, 4, 5] * 3 + [6]),
    ],
)
def test_stages_preserve_input_columns_and_values(results, docs, stage, kept):
    rows_by_id = {row[0]: row for row in collect_rows(docs)}
    result = results[stage, True].result()
    assert result.column_names == docs.columns
    assert bag(result) == bag(rows_by_id[doc_id] for doc_id in kept)
