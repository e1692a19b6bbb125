"""Maintenance jobs exposed as queries on a landing folder. Each runs against a temporary store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waxledger.audit.queries import MAINTENANCE_ACTOR, MAINTENANCE_TIME
from waxledger.plans.load import load
from waxledger.plans.normalize import normalize
from waxledger.plans.opening import publish_tables, create_working_copy
from waxledger.runtime.scratch import temporary_folder, materialize
from waxledger.sources.landing import LandedFeeds, landed_log
from waxledger.sources.store import Store
from waxledger.upkeep.duplicates import compute_album_totals, merge_duplicate_albums
from waxledger.upkeep.erasure import erase_users

_PERSONAL_FEEDS = ("users", "owned", "wishlist")
_PERSONAL_LOGS = ("feed_lines", "collection_changes", "audit_log")


def erasure_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from copies of the catalog, feeds and logs, and return row counts per table."""
    feeds = LandedFeeds(spark, data_dir)
    catalog = normalize(feeds)
    tables = {
        **{name: catalog[name] for name in _PERSONAL_FEEDS},
        **{f"raw_{name}": feeds[name] for name in _PERSONAL_FEEDS},
        **{name: landed_log(spark, data_dir, name) for name in _PERSONAL_LOGS},
    }
    requests = landed_log(spark, data_dir, "key_requests")
    with temporary_folder(spark, "store") as store_dir:
        source_snapshot = publish_tables(Store(spark, store_dir), tables.get, tables)
        return materialize(
            erase_users(source_snapshot, requests, Store.temporary(spark))
        )


def merged_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge albums that differ only in spelling and return the resulting totals per album."""
    return compute_album_totals(
        merge_duplicate_albums(create_working_copy(spark, data_dir))
    )
