"""Shingle sets, MinHash signatures, and sequential Bayesian verification of candidate pairs.

Two sets match at each signature position with probability equal to their Jaccard similarity.
Candidates are compared one batch of values at a time, and are pruned as soon as the posterior
probability of reaching the threshold is negligible. The remaining candidates are verified on their
full sets (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity
search", 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waxledger.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix,
    concat_ranges,
    mark_run_starts,
)
from waxledger.llm.words import EncodedTexts, hash_shingles


@dataclass(frozen=True)
class MinHash:
    """A MinHash LSH scheme with a similarity threshold and a bounded false negative rate.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Its shingle set holds the
    64-bit hashes of all n-grams of ``shingle_words`` words. A shorter text has one shingle, and a
    text without words has none. A pair at the ``threshold`` is missed with probability at most
    ``miss_probability``, split evenly between banding and pruning.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 5
    batch_size: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    @property
    def n_bands(self) -> int:
        """The minimum number of LSH bands that meets the false negative bound at the threshold."""
        band_miss_probability = 1 - self.threshold**self.band_rows
        return math.ceil(math.log(self.miss_probability / 2, band_miss_probability))

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_rows

    def shingles(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as flat values and offsets."""
        words = EncodedTexts.of(pc.ascii_lower(batch))
        counts = words.counts()
        padding = np.where(counts > 0, np.maximum(self.shingle_words - counts, 0), 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        n_windows = np.maximum(counts + padding - self.shingle_words + 1, 0)
        starts = concat_ranges(lengths_to_offsets(counts + padding)[:-1], n_windows)
        hashes = hash_shingles(padded, starts, self.shingle_words)
        bounds = lengths_to_offsets(n_windows)
        for shingles in np.split(hashes, bounds[1:-1]):
            shingles.sort()
        is_first = mark_run_starts(hashes)
        is_first[bounds[:-1][n_windows > 0]] = True
        return hashes[is_first], lengths_to_offsets(is_first)[bounds]

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each set's minima under ``n_hashes`` permutations, or zeros for an empty set."""
        multipliers = (
            np.random.default_rng(self.seed).integers(1 << 32, size=self.n_hashes) | 1
        )
        values = shingles.astype(np.uint32)
        nonempty = np.flatnonzero(np.diff(bounds))
        signatures = np.zeros((len(bounds) - 1, self.n_hashes), np.uint32)
        for column, multiplier in enumerate(multipliers.astype(np.uint32)):
            signatures[nonempty, column] = np.minimum.reduceat(
                values * multiplier, bounds[nonempty]
            )
        return signatures

    def pruning_schedule(self) -> list[tuple[slice, int]]:
        """Return each signature batch's slice and the cumulative matches needed to pass it.

        A pair at the threshold is pruned with probability at most the posterior bound divided by
        ``1 - threshold``, so the per-batch bounds sum to the false negative budget for pruning.
        """
        starts = range(0, self.n_hashes, self.batch_size)
        posterior_bound = self.miss_probability / 2 * (1 - self.threshold) / len(starts)
        schedule = []
        for start in starts:
            stop = min(start + self.batch_size, self.n_hashes)
            should_prune = (
                compute_threshold_posterior(self.threshold, stop) < posterior_bound
            )
            schedule.append((slice(start, stop), int(should_prune.sum())))
        return schedule


def compute_threshold_posterior(threshold: float, n_compared: int) -> np.ndarray:
    """Return ``P(similarity >= threshold)`` for 0 to ``n_compared`` matches, given a uniform prior.

    The posterior after ``m`` matches in ``n`` comparisons is Beta(m + 1, n - m + 1), whose upper
    tail equals the binomial probability of at most ``m`` successes in ``n + 1`` trials.
    """
    hits = np.arange(n_compared + 1)
    misses = n_compared + 1 - hits
    log_binomial = np.concatenate([[0], np.cumsum(np.log(misses[:-1] / hits[1:]))])
    return np.cumsum(
        np.exp(log_binomial + hits * np.log(threshold) + misses * np.log1p(-threshold))
    )


class SimilarityVerifier:
    """Finds near-duplicates among a bounded number of non-empty shingle sets."""

    def __init__(
        self,
        scheme: MinHash,
        signatures: np.ndarray,
        shingles: np.ndarray,
        bounds: np.ndarray,
    ):
        self._signatures = signatures
        self._shingles = shingles
        self._bounds = bounds
        self._sizes = np.diff(bounds)
        self._schedule = scheme.pruning_schedule()
        self._threshold = Fraction(scheme.threshold).limit_denominator(1_000_000)
        self._bands = np.zeros((len(signatures), scheme.n_bands), np.uint64)
        for row in range(scheme.band_rows):
            self._bands = mix(
                self._bands * GOLDEN_GAMMA + signatures[:, row :: scheme.band_rows]
            )

    def merge(self, components: np.ndarray) -> np.ndarray:
        """Merge the components of near-duplicate sets, keeping the smallest label.

        Sets already in the same component are not compared, so a group of true near-duplicates
        takes about one exact comparison per member.
        """
        components = components.copy()
        for index in range(1, len(components)):
            unmerged = np.flatnonzero(components[:index] != components[index])
            candidates = unmerged[
                (self._bands[unmerged] == self._bands[index]).any(axis=1)
            ]
            pending = self.survivors(index, candidates)
            batch_size = 1
            while len(pending):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                labels = components[
                    np.append(batch[self.are_linked(index, batch)], index)
                ]
                components[np.isin(components, labels)] = labels.min()
                pending = pending[components[pending] != components[index]]
                batch_size *= 8
        return components

    def survivors(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass signature pruning, sorted by descending match count."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in self._schedule:
            is_match = (
                self._signatures[candidates, batch] == self._signatures[index, batch]
            )
            matches += is_match.sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates[np.argsort(-matches, kind="stable")]

    def are_linked(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Check which candidates meet the Jaccard threshold, using full sets and integer arithmetic."""
        query_shingles = self._shingles[self._bounds[index] : self._bounds[index + 1]]
        sizes = self._sizes[candidates]
        candidate_shingles = self._shingles[
            concat_ranges(self._bounds[candidates], sizes)
        ]
        in_both = (
            query_shingles.take(
                query_shingles.searchsorted(candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            in_both, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union_sizes = len(query_shingles) + sizes - intersection_sizes
        return (
            intersection_sizes * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )
