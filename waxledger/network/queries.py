"""Query entry points that run the graph jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waxledger.network import collectors, groups
from waxledger.plans.opening import open_catalog
from waxledger.reports.queries import DEFAULT_REPORT_PARAMETERS
from waxledger.sources.landing import LandedFeeds


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are connected through shared email addresses."""
    return groups.find_linked_accounts(LandedFeeds(spark, data_dir)["users"])


def trade_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users reachable from the default wisher via wishes and owners, with hop counts."""
    return collectors.compute_trade_reach(
        open_catalog(spark, data_dir), DEFAULT_REPORT_PARAMETERS.wisher
    )


def trade_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of collectors who could swap albums in trade cycles."""
    return collectors.find_trade_circles(open_catalog(spark, data_dir))


def collector_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score collectors by PageRank, which measures demand for the albums they own."""
    return collectors.compute_influence(open_catalog(spark, data_dir))


def collector_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collectors in the 5-core of the holdings graph."""
    return collectors.find_collector_core(open_catalog(spark, data_dir))


def collector_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communities of collectors with overlapping collections."""
    return collectors.find_collector_communities(open_catalog(spark, data_dir))
