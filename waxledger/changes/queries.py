"""Change-log jobs exposed as queries over a landing directory. Each uses a temporary store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waxledger.changes import history
from waxledger.plans.opening import open_catalog, create_working_copy
from waxledger.schema import COPY_KEY
from waxledger.sources.landing import landed_log
from waxledger.sources.store import Store

SNAPSHOT_TIME = datetime(2025, 3, 1)


def owned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the versioned history of all copies, and return it."""
    draft = Store.temporary(spark).draft()
    versions = history.build_owned_history(
        open_catalog(spark, data_dir), _read_change_log(spark, data_dir)
    )
    draft.replace(history.OWNED_HISTORY, versions)
    return draft.publish().read(history.OWNED_HISTORY)


def owned_at_stocktaking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of all collections as of the start of March 2025."""
    return history.get_snapshot_as_of(owned_history(spark, data_dir), SNAPSHOT_TIME)


def daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of copies on the exchange at the end of each day."""
    return history.compute_daily_inventory(owned_history(spark, data_dir))


def regrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count condition changes for each pair of old and new conditions."""
    return history.count_condition_transitions(owned_history(spark, data_dir))


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_log(spark, data_dir, "collection_changes")
