"""Queries that run the matching jobs on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans.opening import open_catalog
from waxledger.trading import affinity


def co_owned_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return album pairs sharing at least five owners, with confidence and lift."""
    return affinity.find_co_owned_albums(open_catalog(spark, data_dir))


def similar_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs whose collections have a Jaccard similarity of at least 0.5."""
    return affinity.find_similar_collectors(open_catalog(spark, data_dir))
