"""Toxicity scores from FTRL-proximal logistic regression over hashed n-grams and skip-grams.

Per-feature learning rates let the model learn a rare toxic term from a few examples, and the L1
penalty leaves nearly all other weights at exactly zero (McMahan et al., "Ad click prediction: a
view from the trenches", 2013).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.llm.arrays import GOLDEN_GAMMA, mix, offsets_to_parent_indices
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

_SMOOTHING = 5


@dataclass(frozen=True)
class NgramFeaturizer:
    """Extract lowercased word n-grams and skip-grams, hashed to ``bits`` bits.

    A skip-gram is a pair of words with 1 to ``max_skip`` words between them. Features are binary
    and not normalized by length, so that a long text cannot dilute a toxic term.
    """

    max_words: int = 2
    max_skip: int = 1
    bits: int = 22

    def __call__(self, batch: pa.Array) -> SparseFeatures:
        words = EncodedTexts.of(
            pc.replace_substring_regex(pc.utf8_lower(batch), r"[^\pL\pM\pN ]+", " ")
        )
        word_hashes = words.hashes()
        row_indices = [offsets_to_parent_indices(words.bounds)]
        hashes = [word_hashes]
        for width in range(2, self.max_words + 1):
            window_rows, starts = words.windows(width)
            row_indices.append(window_rows)
            hashes.append(hash_shingles(word_hashes, starts, width))
        for skip in range(1, self.max_skip + 1):
            window_rows, starts = words.windows(skip + 2)
            first = word_hashes[starts]
            second = word_hashes[starts + skip + 1]
            row_indices.append(window_rows)
            hashes.append(mix((first + np.uint64(skip)) * GOLDEN_GAMMA + second))
        counts = SparseFeatures.counted(
            np.concatenate(row_indices), np.concatenate(hashes), len(batch), self.bits
        )
        return replace(counts, values=np.ones(len(counts.values), np.int8))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal with a per-feature learning rate of ``alpha / (beta + L2 norm of gradients)``.

    Each step drops a random ``dropout`` fraction of the features. Otherwise the strongest toxic
    term in a text would explain its label, and the others would never be learned.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    dropout: float = 0.4
    epochs: int = 6
    seed: int = 0

    def fit(
        self, rows: list[FeatureRow], labels: np.ndarray, bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and intercept fitted to binary feature rows and 0/1 labels."""
        log_count_ratio = _LogCountRatio(rows, labels, bits)
        intercept_index = 1 << bits
        linear_acc, squared_grad_acc = np.zeros((2, intercept_index + 1), np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for i in rng.permutation(len(rows)):
                indices, label = rows[i][0], int(labels[i])
                sampled = indices[rng.random(len(indices)) >= self.dropout]
                active = np.append(sampled, intercept_index)
                values = np.append(log_count_ratio(sampled, label), 1)
                z = linear_acc[active]
                n = squared_grad_acc[active]
                weights = self._weights(z, n)
                gradient = (sigmoid(weights @ values) - label) * values
                new_n = n + gradient**2
                linear_acc[active] = (
                    z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
                )
                squared_grad_acc[active] = new_n
        weights = self._weights(linear_acc, squared_grad_acc)
        nonzero_indices = np.flatnonzero(weights[:intercept_index])
        weights[nonzero_indices] *= log_count_ratio(nonzero_indices)
        return weights[:intercept_index], weights[intercept_index:].astype(float)

    def _weights(
        self, linear_acc: np.ndarray, squared_grad_acc: np.ndarray
    ) -> np.ndarray:
        """Compute the closed-form proximal step. A weight is zero unless ``|linear_acc| > l1``."""
        soft_thresholded = linear_acc - np.clip(linear_acc, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_grad_acc)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier: sparse weights and the featurizer they were trained with."""

    grams: NgramFeaturizer
    weights: Weights

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``).

        Scores depend only on the full text, so identical texts score the same. Null or empty texts
        are scored on the intercept alone. Duplicate rows and rows with a null id are scored
        normally, other columns are ignored, and empty input gives empty output.
        """
        raw_score = margin(docs.sparkSession, self.weights, self.grams, self.grams.bits)
        score = logistic(raw_score + float(self.weights.intercepts[0]))
        return docs.select("doc_id", score.alias("score")).withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    featurizer: NgramFeaturizer = NgramFeaturizer(),
    learner: Ftrl = Ftrl(),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model to ``labels.toxic`` on a seeded sample of at most ``max_examples`` documents.

    Labels are 0 or 1. Null labels are ignored, and a document with both labels is treated as toxic.
    With no training examples, all weights are zero and every text scores 0.5.
    """
    weights = fit_averaged(
        docs,
        labels.select(
            "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
        ),
        featurizer,
        lambda rows, targets: learner.fit(rows, targets, featurizer.bits),
        max_examples,
        learner.seed,
    )
    return ToxicityModel(featurizer, weights)


class _LogCountRatio:
    """Compute the value of a present feature: the log ratio of its rates in the two classes.

    This downweights the thousands of neutral features in a long text (Wang and Manning, "Baselines
    and bigrams", 2012). Each example is excluded from its own counts to avoid label leakage, which
    would make all its rare words look predictive.
    """

    def __init__(self, rows: list[FeatureRow], labels: np.ndarray, bits: int):
        self._counts = np.zeros((2, 1 << bits), np.float32)
        for (indices, _), label in zip(rows, labels):
            self._counts[label, indices] += 1
        self._toxic_share = (int(labels.sum()) + 1) / (len(labels) + 2)

    def __call__(
        self, indices: np.ndarray, example_label: int | None = None
    ) -> np.ndarray:
        clean = (self._counts[0, indices] - (example_label == 0)) / (
            1 - self._toxic_share
        )
        toxic = (self._counts[1, indices] - (example_label == 1)) / self._toxic_share
        return np.log((toxic + _SMOOTHING) / (clean + _SMOOTHING))
