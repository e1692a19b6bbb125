"""Quality grades from an ordinal cumulative-link model over hashed text features.

All grades share one weight vector, which produces a score for each text. Ordered thresholds map the
score to grades: ``P(grade > k) = sigmoid(score - threshold[k])`` (McCullagh, "Regression models for
ordinal data", 1980). This guarantees that a text's tail probabilities are monotonic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.llm.arrays import hash_strings, mix, offsets_to_parent_indices
from waxledger.llm.linear import (
    MAX_EXAMPLES,
    SparseFeatures,
    FeatureRow,
    Weights,
    fit_averaged,
    logistic,
    margin,
    sigmoid,
)
from waxledger.llm.words import EncodedTexts, hash_shingles

# A word shape collapses each run of lowercase letters, uppercase letters or digits to one symbol.
_WORD_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "0"))


@dataclass(frozen=True)
class StyleFeaturizer:
    """Extract hashed features: distinct words, word shapes, shape bigrams and word repeat gaps.

    Each value is ``sqrt(feature count / word count)``, so texts of all lengths are comparable.
    """

    bits: int = 18

    def __call__(self, batch: pa.Array) -> SparseFeatures:
        words = EncodedTexts.of(batch)
        row_indices = offsets_to_parent_indices(words.bounds)
        vocab_shapes = words.vocabulary
        for pattern, replacement in _WORD_SHAPE_RULES:
            vocab_shapes = pc.replace_substring_regex(
                vocab_shapes, pattern, replacement
            )
        shape_hashes = hash_strings(vocab_shapes, seed=1)[words.codes]
        bigram_row_indices, bigram_starts = words.windows(2)
        bigram_hashes = hash_shingles(shape_hashes, bigram_starts, 2)
        gaps = _compute_repeat_gaps(words, row_indices)
        counts = SparseFeatures.counted(
            np.concatenate(
                [row_indices[gaps == 0], row_indices, bigram_row_indices, row_indices]
            ),
            np.concatenate(
                [words.hashes()[gaps == 0], shape_hashes, bigram_hashes, mix(gaps)]
            ),
            len(batch),
            self.bits,
        )
        frequencies = (
            counts.values / words.counts()[offsets_to_parent_indices(counts.bounds)]
        )
        return replace(counts, values=np.sqrt(frequencies, dtype=np.float32))


@dataclass(frozen=True)
class CumulativeLogitLearner:
    """Fit a cumulative logit model by maximum likelihood, using stochastic gradient descent.

    Small training sets run for more than ``epochs`` epochs to reach about ``min_steps`` updates.
    """

    rate: float = 0.3
    l2: float = 1e-4
    epochs: int = 4
    min_steps: int = 10_000
    seed: int = 0

    def fit(
        self, rows: list[FeatureRow], labels: np.ndarray, n_grades: int, bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shared weights and ascending thresholds. Labels are 0-based grade indices.

        Thresholds are parameterized as the first threshold followed by the log of each gap, so
        they stay ordered after every update.
        """
        weights = np.zeros(1 << bits)
        spacing = np.zeros(n_grades - 1)
        rng = np.random.default_rng(self.seed)
        n_epochs = max(self.epochs, self.min_steps // max(len(rows), 1))
        for epoch in range(n_epochs):
            lr = self.rate * (1 - epoch / n_epochs) ** 2
            for i in rng.permutation(len(rows)):
                indices, values = rows[i]
                row_weights = weights[indices]
                score_grad, spacing_grad = compute_gradients(
                    row_weights @ values, spacing, labels[i]
                )
                weights[indices] = row_weights - lr * (
                    score_grad * values + self.l2 * row_weights
                )
                spacing -= (
                    lr
                    * spacing_grad
                    / np.maximum(_compute_threshold_derivatives(spacing), 1) ** 2
                )
        return weights, spacing_to_thresholds(spacing)


def spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    """Convert ``spacing`` (the first threshold, then log gaps) to ascending thresholds."""
    return spacing[0] + np.cumsum(_compute_threshold_derivatives(spacing)) - 1


def compute_gradients(
    score: float, spacing: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the gradients of one example's negative log-likelihood w.r.t. score and spacing."""
    edges = np.concatenate([[-np.inf], spacing_to_thresholds(spacing), [np.inf]])
    lower_cdf = sigmoid(edges[label] - score)
    upper_cdf = sigmoid(edges[label + 1] - score)
    gap_term = 1 / np.expm1(edges[label + 1] - edges[label])
    edge_grad = np.zeros(len(edges))
    edge_grad[label], edge_grad[label + 1] = (
        lower_cdf + gap_term,
        upper_cdf - 1 - gap_term,
    )
    grad_suffix_sums = np.cumsum(edge_grad[-2:0:-1])[::-1]
    return 1 - lower_cdf - upper_cdf, grad_suffix_sums * _compute_threshold_derivatives(
        spacing
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted ordinal model whose intercepts are the thresholds between ascending ``grades``."""

    style: StyleFeaturizer
    grades: tuple[int, ...]
    weights: Weights

    def score(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

        The tail probability is ``P(grade >= min_grade)``, and ``kept`` is true when it is at least
        ``min_probability``. Scores depend only on the full text, so identical texts score the same.
        Null or blank texts get the lowest grade with probability 1. Duplicate rows and rows with a
        null id are scored normally, other columns are ignored, and empty input gives empty output.
        """
        score = F.col("score")
        steps = zip(np.diff(self.grades).tolist(), self.grades[1:])
        expected = sum(
            (step * self._tail(score, grade) for step, grade in steps), self.grades[0]
        )
        return (
            docs.select("doc_id", self._score(docs).alias("score"))
            .select(
                "doc_id",
                expected.alias("expected_grade"),
                self._tail(score, min_grade).alias("tail_probability"),
            )
            .withColumn("kept", F.col("tail_probability") >= min_probability)
        )

    def select(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Return the rows that ``score`` marks as kept, with all columns and without a shuffle."""
        return docs.filter(self._tail(self._score(docs), min_grade) >= min_probability)

    def _score(self, docs: DataFrame) -> Column:
        raw_score = margin(docs.sparkSession, self.weights, self.style, self.style.bits)
        return F.when(F.col("text").rlike(r"\S"), raw_score).otherwise(float("-inf"))

    def _tail(self, score: Column, grade: int) -> Column:
        rank = self.grades.index(grade)
        return (
            logistic(score - float(self.weights.intercepts[rank - 1]))
            if rank
            else F.lit(1.0)
        )


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grades: Sequence[int],
    featurizer: StyleFeaturizer = StyleFeaturizer(),
    learner: CumulativeLogitLearner = CumulativeLogitLearner(),
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a model to ``ratings.grade`` on a seeded sample of at most ``max_examples`` documents.

    ``grades`` lists the valid grades. Null or invalid ratings are ignored, and a document with
    several ratings uses the highest. With no training examples, every non-blank text scores 0
    and has the lowest grade with probability 0.5.
    """
    scale = tuple(sorted(set(grades)))
    if len(scale) < 2:
        raise ValueError("a scale needs at least two grades")
    rank = F.nullif(F.array_position(F.lit(list(scale)), F.col("grade")), F.lit(0)) - 1
    weights = fit_averaged(
        docs,
        ratings.select("doc_id", rank.alias("label")),
        featurizer,
        lambda rows, labels: learner.fit(rows, labels, len(scale), featurizer.bits),
        max_examples,
        learner.seed,
    )
    return QualityModel(featurizer, scale, weights)


def _compute_threshold_derivatives(spacing: np.ndarray) -> np.ndarray:
    """Return, for each ``i``, the derivative of thresholds ``i`` and up w.r.t. ``spacing[i]``."""
    return np.concatenate([[1.0], np.exp(spacing[1:])])


def _compute_repeat_gaps(words: EncodedTexts, row_indices: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its prior occurrence in its text, or 0."""
    order = np.argsort(words.codes, kind="stable")
    prev, curr = order[:-1], order[1:]
    is_repeat = (words.codes[prev] == words.codes[curr]) & (
        row_indices[prev] == row_indices[curr]
    )
    gap_buckets = np.zeros(len(order), np.uint64)
    gap_buckets[curr[is_repeat]] = np.frexp((curr - prev)[is_repeat])[1]
    return gap_buckets
