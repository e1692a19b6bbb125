"""Tests for I-Match lexicon selection, fingerprint invariance and fingerprint similarity."""

from __future__ import annotations

import math
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, get_final_plan, make_df, collect_rows
from tests.llm.corpora import make_documents_df, replace_random_words, random_text
from waxledger.llm.fingerprints import IMatch
from waxledger.operators import joins

SCHEME = IMatch()
TEXTS = [f"the of {random_text(seed, 200, 3000)} rare{seed}" for seed in range(200)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return SCHEME.lexicon(make_documents_df(spark, enumerate(TEXTS)))


def compute_similarities(
    spark, lexicon, pairs: list[tuple[str | None, str | None]]
) -> list[float]:
    docs = make_documents_df(spark, enumerate(text for pair in pairs for text in pair))
    fingerprints = [
        row[2] for row in sorted(collect_rows(SCHEME.fingerprints(docs, lexicon)))
    ]
    pairs_df = make_df(
        spark, zip(fingerprints[0::2], fingerprints[1::2]), "one string, other string"
    )
    return [
        value
        for (value,) in collect_rows(pairs_df.select(SCHEME.likeness("one", "other")))
    ]


def test_lexicon_selects_terms_within_idf_range(spark, lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in set(text.split()))
    expected_terms = [
        (term,)
        for term, n in doc_freqs.items()
        if 0.2 <= math.log(200 / n, 200) <= 0.85
    ]

    assert {("the",), ("rare1",)}.isdisjoint(expected_terms)
    even_hash = F.shiftleft(F.xxhash64("term"), 1)
    assert bag(lexicon) == bag(
        make_df(spark, expected_terms, "term string").select(even_hash)
    )


def test_fingerprint_ignores_order_case_duplicates_and_non_lexicon_terms(
    spark, lexicon
):
    perturbed_text = ", ".join(reversed(TEXTS[0].upper().split() * 2)) + " the unheard"
    pairs = [
        (TEXTS[0], perturbed_text),
        (None, ""),
        ("the", "the"),
        ("the", "of"),
        ("", "?"),
    ]
    assert compute_similarities(spark, lexicon, pairs) == [1, 1, 1, 0, 0]


def test_similarity_approximates_term_overlap(spark, lexicon):
    def splice_with_next(n: int) -> str:
        return " ".join(TEXTS[n].split()[:100] + TEXTS[n + 1].split()[:100])

    pairs = [
        (TEXTS[n], other)
        for n in range(40)
        for other in (
            replace_random_words(TEXTS[n], 10, n),
            splice_with_next(n),
            TEXTS[n + 1],
        )
    ]
    scores = compute_similarities(spark, lexicon, pairs)
    assert [mean(scores[offset::3]) for offset in range(3)] == pytest.approx(
        [0.95, 0.35, 0.03], abs=0.1
    )


def test_sort_merge_join_matches_broadcast_join_without_python_udfs(
    spark, lexicon, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    docs = make_documents_df(spark, enumerate(TEXTS))
    sort_merge_df = SCHEME.fingerprints(docs, SCHEME.lexicon(docs).hint("merge"))
    plan = get_final_plan(sort_merge_df)

    assert "SortMergeJoin" in plan and "Python" not in plan and "InArrow" not in plan
    assert bag(sort_merge_df) == bag(SCHEME.fingerprints(docs, lexicon))
