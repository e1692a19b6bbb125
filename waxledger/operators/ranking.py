"""Deduplication and top-N selection. Every operator reduces each group before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waxledger.operators.joins import join_on, semi_join
from waxledger.runtime.scratch import materialize


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row per key, ordered by the non-key columns ascending with nulls last.

    Unlike ``dropDuplicates``, the result does not depend on row order or partitioning.
    """
    value_cols = [column for column in df.columns if column not in keys]
    if len(value_cols) == 1:
        return df.groupBy(*keys).agg(F.min(value_cols[0]).alias(value_cols[0]))
    ordering = ", ".join(f"`{column}` IS NULL, `{column}`" for column in value_cols)
    deduplicated = df.groupBy(*keys).agg(F.expr(f"min(struct({ordering})) AS _kept"))
    return deduplicated.select(*keys, *[f"_kept.`{column}`" for column in value_cols])


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns."""
    other_cols = [column for column in df.columns if column not in [*keys, *order_by]]
    latest = F.max(F.struct(*order_by, *other_cols)).alias("_kept")
    return df.groupBy(*keys).agg(latest).select(*keys, "_kept.*")


def get_top_rows(df: DataFrame, metric: str, per: Sequence[str] = ()) -> DataFrame:
    """Return all rows with the maximum ``metric`` per group, or overall if ``per`` is empty.

    The input is materialized and read twice because a window would send all ties to one task.
    """
    df = materialize(df)
    max_values = df.groupBy(*per).agg(F.max(metric).alias(metric))
    if not per:
        return df.filter(F.col(metric) == max_values.scalar())
    return semi_join(df, max_values, [*per, metric]).select(*df.columns)


def limit_per_group(
    df: DataFrame, per: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank``.

    For ``n`` up to 1,000, Spark pushes the limit down to each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(F.col("rank") <= n)


def get_top_n_with_ties(
    df: DataFrame, metric: str, per: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, including ties. ``rank`` follows SQL ``RANK``.

    Ranks are computed on the distinct values of ``metric``, so tied rows never have to be
    processed by a single task, however many there are.
    """
    df = materialize(df)
    value_counts = limit_per_group(
        df.groupBy(*per, metric).count(), per, [F.desc(metric)], n
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*per).orderBy(F.desc(metric))
    )
    ranks = value_counts.withColumn(
        "rank", (running_count - F.col("count") + 1).cast("int")
    )
    top_values = materialize(ranks.filter(F.col("rank") <= n).drop("count"))
    return join_on(df, top_values, [*per, metric])
