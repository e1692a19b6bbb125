"""Catalog access for queries whose only input is a data directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from waxledger.catalog import Catalog
from waxledger.plans.normalize import normalize
from waxledger.runtime.session import map_in_parallel
from waxledger.schema import TABLES, get_foreign_keys
from waxledger.sources.landing import LandedFeeds
from waxledger.sources.store import Snapshot, Store


def open_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Return the published catalog in ``data_dir``, or build one from its landed feeds."""
    snapshot = Store(spark, data_dir).snapshot()
    if all(name in snapshot for name in TABLES):
        return snapshot.catalog()
    return normalize(LandedFeeds(spark, data_dir))


def create_working_copy(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = TABLES
) -> Store:
    """Copy the given catalog tables to a temporary store that a job can modify.

    ``owned`` and ``wishlist`` are validated against the stored copies of their parent tables, so
    the parents are built only once.
    """
    catalog = open_catalog(spark, data_dir)
    draft = Store.temporary(spark).draft()
    names = [*tables]
    parents = {
        fk.parent for child in ("owned", "wishlist") for fk in get_foreign_keys(child)
    }

    def copy_table(name: str) -> None:
        catalog.use_stored(name, draft.replace(name, catalog[name]))

    map_in_parallel(spark, copy_table, [name for name in names if name in parents])
    map_in_parallel(spark, copy_table, [name for name in names if name not in parents])
    return draft.publish().store


def publish_tables(
    store: Store, get_table: Callable[[str], DataFrame], names: Iterable[str]
) -> Snapshot:
    """Write the named tables in parallel and publish them atomically."""
    draft = store.draft()
    map_in_parallel(
        store.spark, lambda name: draft.replace(name, get_table(name)), names
    )
    return draft.publish()
