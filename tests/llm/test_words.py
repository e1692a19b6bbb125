"""Tests for the array helpers shared across tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import word_ngrams, words_of
from waxledger.llm.arrays import to_binary_array, from_binary_array, chunk_by_bytes
from waxledger.llm.words import EncodedTexts, hash_shingles

TEXTS = st.lists(
    st.text("ab \t\n\x0b\x0c\r\x1c\x85\xa0\u2003😀", max_size=30), min_size=1
)


@given(TEXTS)
@settings(deadline=None)
def test_splits_on_ascii_whitespace_only(texts):
    encoded = EncodedTexts.of(pa.array(["cut off", *texts])[1:])
    decoded = np.array(encoded.vocabulary.to_pylist(), object)[encoded.codes]
    assert [*map(list, np.split(decoded, encoded.bounds[1:-1]))] == [
        *map(words_of, texts)
    ]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_hashes_match_iff_words_match(texts, width):
    encoded = EncodedTexts.of(pa.array(texts))
    hashes = hash_shingles(encoded.hashes(), encoded.windows(width)[1], width).tolist()
    shingles = [
        shingle for text in texts for shingle in word_ngrams(words_of(text), width)
    ]
    assert (
        len(set(zip(hashes, shingles, strict=True)))
        == len(set(hashes))
        == len(set(shingles))
    )


def test_chunks_cover_all_rows_without_splitting_texts():
    texts = pa.array(["ab", "", "c" * 50, "de", "f"])
    assert chunk_by_bytes(texts, 10) == [slice(0, 3), slice(3, 5)]
    assert chunk_by_bytes(texts[:0]) == []


def test_binary_array_round_trip():
    values, offsets = from_binary_array(
        to_binary_array(np.arange(5), np.array([0, 2, 2, 5])), np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([0, 1, 2, 3, 4], [0, 2, 2, 5])
