"""Distributed row numbering that avoids sending an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waxledger.operators.joins import join_on
from waxledger.runtime.scratch import materialize


def with_sorted_ids(rows: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a unique, non-negative ID that increases with ``order_by`` and may have gaps.

    The IDs depend on sampled partition bounds, so the result is materialized to keep them stable.
    """
    return materialize(
        rows.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())
    )


def with_row_numbers(
    rows: DataFrame, order_by: Sequence[str], name: str, per: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``. ``per`` columns must not be null.

    Rows are range-partitioned evenly, so a large group is distributed across tasks.
    """
    sorted_df = rows.orderBy(*per, *order_by).withColumns(
        {"_slice": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    return number_across_slices(materialize(sorted_df), per, name)


def number_across_slices(rows: DataFrame, per: Sequence[str], name: str) -> DataFrame:
    """Convert per-partition sequence numbers to 1-based row numbers within each group.

    ``_slice`` orders a group's partitions, and ``_serial`` must be consecutive within each one.
    """
    partition_stats = rows.groupBy(*per, "_slice").agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    # This window is small: it covers one summary row per ``_slice``, not every input row.
    running_count = F.sum("_size").over(Window.partitionBy(*per).orderBy("_slice"))
    offsets = partition_stats.select(
        *per, "_slice", (running_count - F.col("_last")).alias("_shift")
    )
    joined = join_on(rows, materialize(offsets), [*per, "_slice"])
    return joined.withColumn(name, F.expr("_serial + _shift")).drop(
        "_slice", "_serial", "_shift"
    )
