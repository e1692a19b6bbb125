"""Exact deduplication that avoids shuffle skew from frequent texts.

A Misra-Gries summary finds candidate heavy hitters among the SHA-256 digests. Their group sizes
and ids to keep are then computed exactly and broadcast, so their rows are resolved map-side. Only
the remaining digests are shuffled, and the summary guarantees that each of their groups is small.

Uses only built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waxledger.llm.corpus import (
    materialize_to_scratch,
    materialize_with_metric,
    texts,
    row_struct,
)
from waxledger.operators.frequent import find_frequent_items

HEAVY_HITTER_FRACTION = 1e-4


def copy_groups(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Assign each row to its group of exact duplicates by text.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept`` and
    ``text_sha256``. Texts in at least ``heavy_share`` of the rows use a broadcast join, which
    does not change the result.

    Null text is treated as empty, and rows with a null id are dropped. Repeated rows are counted
    and returned once per occurrence. Other columns are ignored. Empty input gives empty output.
    """
    digests, heavy_hitters = _compute_digests_and_heavy_hitters(docs, heavy_share)
    window = Window.partitionBy("text_sha256")
    frequent = digests.join(heavy_hitters, "text_sha256")
    infrequent = digests.join(heavy_hitters, "text_sha256", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(window),
            "group_size": F.count("*").over(window),
        }
    )
    return frequent.unionByName(infrequent).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and all of its columns.

    Exactly one row per text is kept, even if it is repeated. Nulls are handled as in ``copy_groups``.
    """
    _, heavy_hitters = _compute_digests_and_heavy_hitters(docs, heavy_share)
    row_number = F.row_number().over(
        Window.partitionBy("text_sha256").orderBy(F.desc("doc_id"))
    )
    return (
        texts(docs, row_struct())
        .select("doc_id", "row", _digest())
        .join(heavy_hitters, "text_sha256", "left")
        .filter("keep_id IS NULL OR keep_id = doc_id")
        .withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, n_rows: int, share: float) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for duplicate digests in at least ``share`` of the rows.

    The result is exact and has at most ``1 / share`` rows, from at most ``2 / share`` candidates.
    """
    if not 0 < share <= 1:
        raise ValueError("expected 0 < share <= 1")
    candidates = find_frequent_items(digests, "text_sha256", share, error=share / 2)
    return (
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") >= max(2, math.ceil(share * n_rows)))
    )


def _compute_digests_and_heavy_hitters(
    docs: DataFrame, share: float
) -> tuple[DataFrame, DataFrame]:
    digests, n_rows = materialize_with_metric(
        texts(docs).select("doc_id", _digest()), F.count("*")
    )
    return digests, F.broadcast(
        materialize_to_scratch(find_heavy_hitters(digests, n_rows, share))
    )


def _digest() -> Column:
    return F.sha2("text", 256).alias("text_sha256")
