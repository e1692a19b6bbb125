"""Derived views of the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.clock import day_of, time_of_day


def with_date_and_time(entries: DataFrame) -> DataFrame:
    """Split ``changed_at`` into ``change_date`` and ``change_time`` columns."""
    changed_at = F.col("changed_at")
    datetime_cols = {
        "change_date": day_of(changed_at),
        "change_time": time_of_day(changed_at),
    }
    return entries.withColumns(datetime_cols).drop("changed_at")


def rollup_activity(entries: DataFrame) -> DataFrame:
    """Count entries and distinct actors by day, table and operation, with subtotals.

    ``level`` is the number of columns a row is grouped by, from 0 (grand total) to 3.
    """
    group_cols = ["change_date", "table_name", "operation"]
    entries_with_date = entries.withColumn("change_date", day_of(F.col("changed_at")))
    totals = entries_with_date.rollup(*group_cols).agg(
        (len(group_cols) - F.bit_count(F.grouping_id())).alias("level"),
        F.count("*").alias("n_entries"),
        F.count_distinct("actor").alias("n_actors"),
    )
    return totals.select("level", *group_cols, "n_entries", "n_actors")
