"""Sketch-based estimates exposed as queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waxledger.estimates import sketches
from waxledger.plans.opening import open_catalog
from waxledger.sources.landing import LandedFeeds, landed_log


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column: null and empty counts, max length and approximate distinct count."""
    return sketches.profile_feeds(LandedFeeds(spark, data_dir))


def artist_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct collectors who own an album by each artist."""
    return sketches.estimate_artist_owners(open_catalog(spark, data_dir))


def duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of track duration per genre."""
    return sketches.estimate_duration_quantiles(open_catalog(spark, data_dir))


def most_wished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which albums appear in at least 0.1% of the wishlist feed's rows."""
    return sketches.estimate_most_wished(LandedFeeds(spark, data_dir)["wishlist"])


def active_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active actors."""
    return sketches.estimate_active_actors(landed_log(spark, data_dir, "audit_log"))
