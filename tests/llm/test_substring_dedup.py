"""Tests for the shingle prefilter, the partitioned suffix tree and duplicate span removal."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import make_df, collect_rows
from tests.llm.brute_force import deduplicate_spans, word_ngrams, words_of
from tests.llm.corpora import make_documents_df, replace_random_words, random_text
from waxledger.llm.sieve import find_candidate_shingles
from waxledger.llm.substring_dedup import remove_repeats
from waxledger.llm.suffix_trees import find_hot_prefixes, find_deep_nodes


@pytest.fixture(scope="module")
def documents() -> list[tuple[int, str]]:
    """Build a corpus with chance repeats from a tiny vocabulary, boilerplate and near duplicates."""
    rng = Random(5)
    boilerplate = random_text("notice", 20)
    base = random_text("base", 150)
    texts = [random_text(seed, rng.randrange(60), vocabulary=3) for seed in range(40)]
    texts += [
        f"{random_text(seed, 30)}\n{boilerplate}\t{random_text(-seed, seed % 4)}"
        for seed in range(100, 190)
    ]
    texts += [replace_random_words(base, seed % 4, seed) for seed in range(30)] + [
        "la " * 200,
        "la " * 30,
    ]
    return list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@given(st.lists(st.tuples(*[st.integers(0, 2)] * 3)))
@settings(deadline=None)
def test_deep_nodes_group_identical_paths(paths):
    paths_by_node = defaultdict(list)
    for leaf, node in zip(*find_deep_nodes(np.array(paths, np.int32).reshape(-1, 3))):
        paths_by_node[node].append(paths[leaf])
    expected = [[path] * count for path, count in Counter(paths).items() if count > 1]
    assert sorted(paths_by_node.values()) == sorted(expected)


def test_hot_prefixes_are_extended_until_below_threshold(spark):
    passages_df = make_df(
        spark, [(f"of the u{n} v{n}",) for n in range(100)], "text string"
    )
    assert len(find_hot_prefixes(passages_df, n_suffixes=100, depth=4, share=0.1)) == 2


def test_prefilter_finds_all_shared_shingles_with_few_false_positives(spark, documents):
    occurrences = defaultdict(set)
    for doc_id, text in documents:
        for start, shingle in enumerate(word_ngrams(words_of(text), 6)):
            occurrences[shingle].add((doc_id, start))
    shared = {
        pos
        for positions in occurrences.values()
        if len(dict(positions)) > 1
        for pos in positions
    }

    candidates = set(
        collect_rows(find_candidate_shingles(make_documents_df(spark, documents), 6))
    )
    assert shared <= candidates and len(candidates - shared) <= 2


@pytest.mark.parametrize(
    ("min_words", "group_words"), [(1, 50), (5, 300), (13, 1 << 20)]
)
def test_removal_matches_brute_force(spark, documents, min_words, group_words):
    result = collect_rows(
        remove_repeats(make_documents_df(spark, documents), min_words, group_words)
    )
    expected = deduplicate_spans(documents, min_words)

    assert {doc_id: words_of(text) for doc_id, text, *_ in result} == expected
    for doc_id, _, n_words, n_removed, spans in result:
        assert (
            n_words - len(expected[doc_id])
            == n_removed
            == sum(end - start for start, end in spans)
        )


def test_removes_maximal_spans_found_in_original_text_and_preserves_whitespace(spark):
    texts = [
        "a b c d",
        "x\na b c d e f\n\ny\tb c d z",
        "d e f",
        "p q r p q r",
        "c d e 1 c d e",
    ]
    result_df = remove_repeats(make_documents_df(spark, enumerate(texts)), min_words=3)
    assert sorted(collect_rows(result_df.select("doc_id", "text", "spans"))) == [
        (0, "a b c d", ()),
        (1, "x\ne f\n\ny\tz", ((1, 5), (8, 11))),
        (2, "", ((0, 3),)),
        (3, "p q r p q r", ()),
        (4, "1 ", ((0, 3), (4, 7))),
    ]
