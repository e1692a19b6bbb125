"""Audit jobs exposed as queries over a landing directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waxledger.audit import views
from waxledger.plans.opening import create_working_copy
from waxledger.sources.landing import landed_log

MAINTENANCE_ACTOR = "feed_loader"
MAINTENANCE_TIME = datetime(2025, 5, 1)


def dated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log with separate date and time columns."""
    return views.with_date_and_time(landed_log(spark, data_dir, "audit_log"))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up audit activity by day, table and operation, with subtotals and a grand total."""
    return views.rollup_activity(landed_log(spark, data_dir, "audit_log"))
