"""Approximate frequent items (heavy hitters) using Misra-Gries sketches.

Spark's ``approx_top_k`` functions keep a Misra-Gries sketch: a fixed number of counters that are
all decremented when a new value arrives and none is free (Anderson et al., "A high-performance
algorithm for identifying frequent items in data streams", 2017). Merging sketches adds no error.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_BUCKETS = 32

# The count error of a sketch with k counters is at most this factor times n_rows / k.
_ERROR_FACTOR = 3.5


def find_frequent_items(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Find values in at least ``share`` of a column's non-null rows, with an estimated ``count``.

    There are no false negatives. Values up to ``error`` below that share may also appear, and a
    count is off by at most ``error`` times the number of rows. Per-partition sketches are first
    merged into ``NUM_BUCKETS`` buckets, which caps the number of sketches the final task receives.
    """
    if not 0 < error < share <= 1:
        raise ValueError("expected 0 < error < share <= 1")
    # Half of the error budget goes to the sketch, and the other half is a margin for the threshold.
    max_results = math.ceil(1 / (share - error))
    n_counters = max(math.ceil(_ERROR_FACTOR / (error / 2)), max_results)
    items = df.filter(F.isnotnull(column)).select(
        F.col(column).alias("item"),
        (F.spark_partition_id() % NUM_BUCKETS).alias("lane"),
    )
    bucket_sketches = items.groupBy("lane").agg(
        F.count("*").alias("n_rows"),
        F.expr(f"approx_top_k_accumulate(item, {n_counters}) AS summary"),
    )
    merged_sketch = bucket_sketches.groupBy(F.lit(True)).agg(
        F.sum("n_rows").alias("n_rows"),
        F.expr(f"approx_top_k_combine(summary, {n_counters}) AS summary"),
    )
    return (
        merged_sketch.selectExpr(
            "n_rows", f"inline(approx_top_k_estimate(summary, {max_results}))"
        )
        .filter(F.col("count") >= F.col("n_rows") * (share - error / 2))
        .select(F.col("item").alias(column), "count")
    )
