"""Brute-force reference implementations of the corpus operators. Documents are (id, text) pairs."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from itertools import combinations

Documents = list[tuple[int, str | None]]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def deduplicate_spans(documents: Documents, n: int) -> dict[int, list[str]]:
    """Return each document's words, excluding those covered by an n-gram of an earlier document."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(dict(documents).items()):
        words = words_of(text)
        ngrams = word_ngrams(words, n)
        covered = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(n)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in covered
        ]
        seen.update(ngrams)
    return deduplicated


def make_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = words_of((text or "").translate(_LOWER))
    return set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()


def find_near_duplicate_groups(
    documents: Documents, shingle_size: int
) -> list[tuple[int, int, int, bool]]:
    """Compare all pairs that share a shingle and cluster those with Jaccard similarity >= 0.8."""
    shingle_sets = {
        doc_id: make_shingles(text, shingle_size) for doc_id, text in documents
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    parents = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    candidate_groups = {tuple(ids) for ids in inverted_index.values()}
    for left, right in {
        pair for ids in candidate_groups for pair in combinations(ids, 2)
    }:
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if 100 * n_shared >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ):
            min_root, max_root = sorted([find_root(left), find_root(right)])
            parents[max_root] = min_root
    return [
        (i, len(shingle_sets[i]), find_root(i), find_root(i) == i) for i, _ in documents
    ]
