"""Vectorized tokenization, dictionary encoding and shingle hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waxledger.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_strings,
    mix,
    concat_ranges,
)


@dataclass(frozen=True)
class EncodedTexts:
    """Dictionary-encoded texts: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedTexts:
        """Split texts on ASCII whitespace and encode the words. Texts must not be null."""
        token_lists = pc.ascii_split_whitespace(texts)
        words = token_lists.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        if not is_non_empty.all():
            words = words.filter(is_non_empty)
            offsets = lengths_to_offsets(is_non_empty)[offsets]
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and offset in ``codes`` of each ``width``-word sliding window."""
        n_windows = np.maximum(self.counts() - width + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), concat_ranges(
            self.bounds[:-1], n_windows
        )


def hash_shingles(
    word_hashes: np.ndarray, start_offsets: np.ndarray, width: int
) -> np.ndarray:
    """Compute a 64-bit hash of the ``width``-word shingle at each start offset."""
    combined = word_hashes[start_offsets]
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += word_hashes[offset:][start_offsets]
    return mix(combined)
