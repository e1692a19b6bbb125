"""Query entry points that run the integrity jobs on a landing directory.

Jobs that modify rows work on a temporary copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.integrity import feed_checks
from waxledger.operators.joins import union_by_name
from waxledger.plans.opening import create_working_copy
from waxledger.sources.landing import LandedFeeds, landed_log


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows with a null in a column that the catalog requires."""
    return feed_checks.find_missing_values(LandedFeeds(spark, data_dir))


def unreadable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find years and durations that the load cannot parse."""
    return feed_checks.find_unparseable_numbers(LandedFeeds(spark, data_dir))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each feed and report whether their rows conflict."""
    return feed_checks.find_duplicate_keys(LandedFeeds(spark, data_dir))


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no parent row, and count the feed rows affected."""
    return feed_checks.find_foreign_key_violations(LandedFeeds(spark, data_dir))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_log(spark, data_dir, "key_requests")
