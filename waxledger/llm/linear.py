"""Shared utilities for linear text classifiers: sparse features, weights and sharded training.

A model is fitted on a seeded sample of at most ``max_examples`` labelled documents. The sample is
partitioned into shards of bounded size, each task fits one shard, and the weights are averaged
(Zinkevich et al., "Parallelized stochastic gradient descent", 2010).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    mark_run_starts,
    chunk_by_bytes,
)
from waxledger.llm.corpus import null_to_empty, materialize_with_metric, texts
from waxledger.llm.tasks import limit_arrow_batches, release_memory

MAX_EXAMPLES = 50_000
SHARD_BYTES = 16 << 20


@dataclass(frozen=True)
class SparseFeatures:
    """Sparse feature vectors for a batch of texts, stored as flat ``indices`` and ``values``."""

    indices: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counted(
        cls, text_indices: np.ndarray, hashes: np.ndarray, n_texts: int, bits: int
    ) -> SparseFeatures:
        """Count feature occurrences per text, truncating hashes to their top ``bits`` bits."""
        keys = np.sort(
            text_indices << bits | (hashes >> np.uint64(64 - bits)).astype(np.int64)
        )
        run_starts = np.flatnonzero(mark_run_starts(keys))
        unique_keys = keys[run_starts]
        return cls(
            indices=(unique_keys & ((1 << bits) - 1)).astype(np.int32),
            values=np.diff(run_starts, append=len(keys)).astype(np.float32),
            bounds=lengths_to_offsets(
                np.bincount(unique_keys >> bits, minlength=n_texts)
            ),
        )

    def rows(self) -> list[FeatureRow]:
        """Return an ``(indices, values)`` pair for each text."""
        split_points = self.bounds[1:-1]
        return list(
            zip(
                np.split(self.indices, split_points),
                np.split(self.values, split_points),
            )
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each feature vector with ``weights``."""
        products = weights[self.indices] * self.values
        return np.bincount(
            offsets_to_parent_indices(self.bounds), products, len(self.bounds) - 1
        ).astype(float)


@dataclass(frozen=True)
class Weights:
    """A model's non-zero weights and ``intercepts``."""

    indices: np.ndarray
    values: np.ndarray
    intercepts: np.ndarray


FeatureRow = tuple[np.ndarray, np.ndarray]
Featurizer = Callable[[pa.Array], SparseFeatures]
Learner = Callable[[list[FeatureRow], np.ndarray], tuple[np.ndarray, np.ndarray]]


def fit_averaged(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Featurizer,
    train: Learner,
    max_examples: int,
    seed: int,
) -> Weights:
    """Fit a model on each shard of a sample of labelled documents and average the weights.

    ``train`` takes a shard's feature rows and labels, and returns dense weights and intercepts.
    Null labels are ignored. If a document has multiple labels, the maximum is used.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("label").alias("label"))
        .join(texts(docs), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_examples)
    )
    examples, n_bytes = materialize_with_metric(
        texts(docs).join(F.broadcast(sampled_labels), "doc_id").distinct(),
        F.sum(F.octet_length("text") + 1),
    )
    if not n_bytes:
        return Weights(
            np.zeros(0, np.int32), np.zeros(0, np.float32), train([], np.zeros(0))[1]
        )
    n_shards = math.ceil(n_bytes / SHARD_BYTES)
    limit_arrow_batches(docs.sparkSession)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        batch = shard["text"].combine_chunks()
        rows = [
            row
            for chunk in chunk_by_bytes(batch)
            for row in featurize(batch[chunk]).rows()
        ]
        release_memory()
        weights, intercepts = train(rows, shard["label"].to_numpy())
        nonzero = np.flatnonzero(weights)
        # Store intercepts at negative indices to distinguish them from feature weights.
        index = np.concatenate([np.arange(-len(intercepts), 0), nonzero])
        return pa.table(
            {"index": index, "weight": np.concatenate([intercepts, weights[nonzero]])}
        )

    # Sum as decimals so the result is order-independent. At most one row per feature is collected.
    weight_sums = (
        examples.groupBy(F.pmod(F.hash("doc_id"), F.lit(n_shards)))
        .applyInArrow(fit_shard, "index long, weight double")
        .groupBy("index")
        .agg(
            F.sum(F.col("weight").cast("decimal(24, 12)"))
            .cast("double")
            .alias("weight")
        )
        .toArrow()
        .sort_by("index")
    )
    index = weight_sums["index"].to_numpy()
    mean = weight_sums["weight"].to_numpy() / n_shards
    is_feature = index >= 0
    return Weights(
        index[is_feature].astype(np.int32),
        mean[is_feature].astype(np.float32),
        mean[~is_feature],
    )


def margin(
    spark: SparkSession, weights: Weights, featurize: Featurizer, bits: int
) -> Column:
    """Return the weighted sum of the ``text`` features. Broadcasts at most ``2 ** bits`` weights."""
    limit_arrow_batches(spark)
    broadcast_weights = spark.sparkContext.broadcast((weights.indices, weights.values))

    @F.arrow_udf("double")
    def compute_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense_weights = np.zeros(1 << bits, np.float32)
        dense_weights[broadcast_weights.value[0]] = broadcast_weights.value[1]
        for batch in batches:
            margins = np.zeros(len(batch))
            for chunk in chunk_by_bytes(batch):
                margins[chunk] = featurize(batch[chunk]).dot(dense_weights)
            yield pa.array(margins)
            release_memory()

    return compute_margins(null_to_empty("text"))


def logistic(value: Column) -> Column:
    """Apply the logistic function to a column."""
    return 1 / (1 + F.exp(-value))


def sigmoid(value: float) -> float:
    """Apply the logistic function to a scalar, which may be infinite."""
    return 0.5 + 0.5 * math.tanh(value / 2)
