"""Mix sources to target weights, solving a subset sum problem for each source's token budget.

Each source is repeated in full as many times as its target allows. The remaining budget is
allocated over the source's document length histogram rather than individual documents: mostly by
sampling every length at the same rate, and the rest by a bounded knapsack. A seeded ordering then
selects which documents of each length get an extra copy.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waxledger.llm.corpus import (
    materialize_lookup,
    materialize_to_scratch,
    texts,
    row_struct,
    word_count,
)
from waxledger.operators.joins import join_on
from waxledger.operators.numbering import with_row_numbers

# Reserve this many tokens for the knapsack step, or twice the longest document if that is larger.
KNAPSACK_TOKENS = 1 << 16


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Build ``plan_mix`` weights from a mapping. Unlisted sources get a weight of 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def cyclic_weights(pattern: Sequence[float]) -> Column:
    """Build ``plan_mix`` weights by cycling a pattern over sources in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit([float(weight) for weight in pattern]), rank % len(pattern))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    count_tokens: Callable[[Column], Column] = word_count,
) -> DataFrame:
    """Compute the ``copies`` of each document needed to meet every source's token target.

    The budget is ``budget_share`` times the total token count, as measured by ``count_tokens``. It
    is split across sources by ``weight``, an expression over ``source`` and ``source_size``. Each
    ``target`` is capped at ``max_repeats`` times the source size, and the excess is redistributed
    by weight. A source meets its rounded target exactly if the knapsack finds such a subset, and
    as closely as possible otherwise.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``
    (size times copies). The result depends only on the rows and the seed, which also breaks ties.
    Null text has size 0 and gets one copy per full repeat of its source. Texts are never truncated.
    Null is treated as a separate source. Rows with the same id and source count as one document,
    with their sizes summed. Rows with a null id are dropped, other columns are ignored, and empty
    input returns no rows.
    """
    if budget_share < 0 or max_repeats < 1:
        raise ValueError("expected budget_share >= 0 and max_repeats >= 1")
    sizes = materialize_to_scratch(
        texts(docs, _source_key())
        .groupBy("doc_id", "source_key")
        .agg(F.sum(count_tokens(F.col("text"))).cast("long").alias("size"))
    )
    histogram = materialize_to_scratch(
        sizes.groupBy("source_key", "size").agg(F.count("*").alias("n_docs"))
    )
    targets = _compute_source_targets(histogram, weight, budget_share, max_repeats)
    quotas = (
        histogram.join(targets, "source_key")
        .groupBy("source_key")
        .applyInPandas(
            lambda source_histogram: _compute_quotas(source_histogram, seed),
            "source_key string, size long, source_size long, target double, repeats long, "
            "n_extra long",
        )
    )
    hashed = sizes.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    ranked = with_row_numbers(
        hashed, ["draw", "doc_id"], "rank", per=["source_key", "size"]
    )
    return (
        join_on(ranked, quotas, ["source_key", "size"])
        .withColumn("copies", F.expr("repeats + if(rank <= n_extra, 1, 0)"))
        .select(
            "doc_id",
            _source_name(),
            "size",
            "source_size",
            "target",
            "copies",
            F.expr("size * copies AS taken"),
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row as many times as ``plan_mix`` specifies, preserving all columns."""
    source_hash = F.xxhash64(_source_key()).alias("source_hash")
    copy_counts = materialize_lookup(
        plan.where("copies > 0").select("doc_id", source_hash, "copies")
    )
    return (
        texts(docs, source_hash, row_struct())
        .join(copy_counts, ["doc_id", "source_hash"])
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def allocate_token_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to select to get closest to the token budget.

    All lengths are sampled at about the same rate to avoid bias towards short or long documents.
    The size of the knapsack table depends on the longest document, not on the budget.
    """
    selected = np.zeros_like(counts)
    order = np.random.default_rng(seed).permutation(np.flatnonzero(lengths))
    if budget <= 0 or not len(order):
        return selected
    reserve = max(KNAPSACK_TOKENS, 2 * int(lengths.max()))
    sampling_rate = min(max(budget - reserve, 0) / int(lengths @ counts), 1)
    residual_tokens = 0.0
    for index in order:
        residual_tokens += sampling_rate * counts[index] * lengths[index]
        selected[index] = np.clip(
            round(residual_tokens / lengths[index]), 0, counts[index]
        )
        residual_tokens -= selected[index] * lengths[index]
    remaining = budget - int(lengths @ selected)
    selected[order] += bounded_knapsack(
        lengths[order], (counts - selected)[order], remaining
    )
    return selected


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select up to ``counts`` of each positive length so that the sum is closest to the budget.

    Ties go to the smaller sum. Each count is split into items of 1, 2, 4, ... documents (binary
    splitting), and the dynamic programming table records the item that first reached each sum.
    """
    limit = min(2 * budget, budget + int(lengths.max(initial=0)))
    items = _split_counts(np.minimum(counts, limit // lengths))
    reachable = np.arange(limit + 1) == 0
    backpointers = np.zeros(limit + 1, np.int32)
    for item_index, (index, n_docs) in enumerate(items):
        if reachable[budget]:
            break
        size = n_docs * lengths[index]
        new_sums = np.flatnonzero(reachable[:-size] & ~reachable[size:]) + size
        reachable[new_sums], backpointers[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        index, n_docs = items[backpointers[total]]
        selected[index] += n_docs
        total -= n_docs * lengths[index]
    return selected


def _split_counts(counts: np.ndarray) -> list[tuple[int, int]]:
    """Split counts into (index, partial count) items. Small items come first to diversify lengths."""
    items, remaining, size = [], counts, 1
    while remaining.any():
        parts = np.minimum(remaining, size)
        items += [(index, parts[index]) for index in np.flatnonzero(parts)]
        remaining, size = remaining - parts, 2 * size
    return items


def _compute_quotas(histogram: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Compute a source's full ``repeats`` and the ``n_extra`` documents to add for each size."""
    histogram = histogram.sort_values("size")
    source_size = int(histogram["source_size"].iloc[0])
    target = histogram["target"].iloc[0]
    repeats, budget = divmod(round(target), max(source_size, 1))
    n_extra = allocate_token_budget(
        histogram["size"].to_numpy(), histogram["n_docs"].to_numpy(), budget, seed
    )
    return histogram.drop(columns="n_docs").assign(repeats=repeats, n_extra=n_extra)


def _compute_source_targets(
    histogram: DataFrame, weight: Column, budget_share: float, max_repeats: int
) -> DataFrame:
    """Compute token targets by weighted water-filling. The windows hold only one row per source.

    Sources reach their caps in order of cap per unit weight. Each position in that order gives a
    level (tokens per unit weight) at which the remaining sources use up the budget left after
    capping the preceding ones. The maximum of these levels is the one that uses the full budget.
    """
    sources = (
        histogram.groupBy("source_key")
        .agg(F.expr("sum(size * n_docs) AS source_size"))
        .select("*", _source_name(), (F.col("source_size") * max_repeats).alias("cap"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )
    window = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source_key"
    )
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def subtract_preceding(total: Column, column: str) -> Column:
        return total - F.coalesce(F.sum(column).over(preceding_rows), F.lit(0))

    remaining_tokens = subtract_preceding(
        F.sum("source_size").over(all_rows) * float(budget_share), "cap"
    )
    remaining_weight = subtract_preceding(F.sum("weight").over(all_rows), "weight")
    level = F.when(
        F.col("weight") > 0, F.try_divide(remaining_tokens, remaining_weight)
    ).otherwise(0.0)
    target = F.least(
        F.col("cap").cast("double"), F.col("weight") * F.max("level").over(all_rows)
    )
    return sources.withColumn("level", level).select(
        "source_key", "source_size", target.alias("target")
    )


def _source_key() -> Column:
    """Build a null-safe join key: the source name prefixed with a colon, or "" if it is null."""
    return F.coalesce(F.concat(F.lit(":"), "source"), F.lit("")).alias("source_key")


def _source_name() -> Column:
    return F.expr("substring(nullif(source_key, ''), 2) AS source")
