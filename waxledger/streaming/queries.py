"""Queries that stream a log from the landing folder into a temporary store and read the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from waxledger.plans.opening import create_working_copy
from waxledger.sources.landing import read_log_stream
from waxledger.sources.store import Store
from waxledger.streaming import auditing, ingest, wishes


def ingested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed lines and count the staged and malformed lines per file."""
    job = ingest.feed_ingest(read_log_stream(spark, data_dir, "feed_lines"))
    return ingest.summarize_ingested_files(job.catch_up(Store.temporary(spark)))


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one numbered audit entry per change."""
    job = auditing.audit_trail(read_log_stream(spark, data_dir, "collection_changes"))
    return job.catch_up(Store.temporary(spark)).read(auditing.AUDIT_TRAIL_TABLE)


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count audit entries by hour, table and operation."""
    job = auditing.hourly_counts(read_log_stream(spark, data_dir, "audit_log"))
    return job.catch_up(Store.temporary(spark)).read(auditing.HOURLY_COUNTS_TABLE)


def working_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each actor's audit entries, splitting on gaps of more than 30 minutes."""
    job = auditing.working_sessions(read_log_stream(spark, data_dir, "audit_log"))
    return job.catch_up(Store.temporary(spark)).read(auditing.SESSIONS_TABLE)


def wish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each added copy of an album on another user's wishlist."""
    job = wishes.wish_alerts(read_log_stream(spark, data_dir, "collection_changes"))
    return job.catch_up(create_working_copy(spark, data_dir, ["wishlist"])).read(
        wishes.WISH_ALERTS_TABLE
    )


def fulfilled_wishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match wishlist additions to the same user's purchases of the album within 30 days."""
    job = wishes.fulfilled_wishes(
        read_log_stream(spark, data_dir, "collection_changes")
    )
    return job.catch_up(Store.temporary(spark)).read(wishes.FULFILLED_WISHES_TABLE)


def wish_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten albums added to the most wishlists in each week."""
    job = wishes.wish_chart(read_log_stream(spark, data_dir, "collection_changes"))
    return job.catch_up(Store.temporary(spark)).read(wishes.WISH_CHART_TABLE)
