"""Full load: stage and validate the feeds, then build, check and publish the tables."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from waxledger import __version__
from waxledger.catalog import Catalog
from waxledger.operators.joins import is_large, union_by_name
from waxledger.plans.normalize import build_table, normalize
from waxledger.plans.screening import (
    BAD_OUTCOMES,
    accepted,
    validate_feed,
    build_quarantine_rows,
)
from waxledger.plans.validation import publish_checked
from waxledger.runtime.scratch import materialize
from waxledger.runtime.session import map_in_parallel
from waxledger.schema import FEEDS, LOADED_TABLES, Feed, Table
from waxledger.sources.ledger import drop_ledgers
from waxledger.sources.store import Draft, Snapshot, Store

# Parent tables load before their children. Feeds within a phase load in parallel.
LOAD_PHASES = (("albums", "users"), ("editions",), ("owned", "tracks", "wishlist"))


class DeliveryRejectedError(RuntimeError):
    """Raised when a strict load finds bad rows, listed in ``bad_rows``. Nothing is published."""

    def __init__(self, bad_rows: DataFrame, path: str):
        super().__init__(f"the delivery holds bad rows, which are listed in {path}")
        self.bad_rows = bad_rows


def get_staging_table_name(feed_name: str) -> str:
    """Return the name of the table that stores a feed's raw rows."""
    return f"staging_{feed_name}"


def get_quarantine_table_name(feed_name: str) -> str:
    """Return the name of the table that stores a feed's skipped and bad rows."""
    return f"quarantine_{feed_name}"


def get_feed_tables(feed: Feed) -> list[Table]:
    """Return the target tables of a feed."""
    return [table for table in LOADED_TABLES.values() if table.feed == feed.name]


def load(
    feeds: Mapping[str, DataFrame],
    store: Store,
    strict: bool = False,
    sort_tables: bool = False,
) -> Snapshot:
    """Replace the store's catalog with one built from the six feeds.

    Bad rows are quarantined or, with ``strict``, raise ``DeliveryRejectedError`` before any table
    is written. The new tables are published atomically. An interrupted load resumes when rerun
    with the same feeds, and rerunning a completed load is idempotent.

    ``sort_tables`` costs a shuffle per table, but enables file skipping for filters on user or
    year and reduces the shuffle for aggregations by user or album.
    """
    return publish_checked(draft_load(feeds, store, strict, sort_tables))


def draft_load(
    feeds: Mapping[str, DataFrame],
    store: Store,
    strict: bool = False,
    sort_tables: bool = False,
) -> Draft:
    """Run ``load`` without publishing, so that jobs can add more tables to the same version."""
    if strict:
        _raise_on_bad_rows(feeds, store)
    draft = store.draft()
    drop_ledgers(draft)
    resume_key = _stage_feeds(draft, feeds, "_sorted" if sort_tables else "")

    def load_staged_feed(name: str) -> None:
        feed = FEEDS[name]
        raw_df = draft.read(get_staging_table_name(name))
        outputs = [
            get_quarantine_table_name(name),
            *[table.name for table in get_feed_tables(feed)],
        ]
        if all(store.finished_folder(output, resume_key) for output in outputs):
            # The completed output folders are reused as is, so only the schema is needed.
            raw_df = raw_df.limit(0)
        load_feed(
            draft,
            feed,
            raw_df,
            draft.catalog(),
            get_feed_tables(feed),
            resume_key,
            sort_tables,
        )

    for phase in LOAD_PHASES:
        map_in_parallel(store.spark, load_staged_feed, phase)
    return draft


def load_feed(
    draft: Draft,
    feed: Feed,
    raw_df: DataFrame,
    parents: Catalog,
    tables: Iterable[Table],
    resume_key: str | None = None,
    sort_tables: bool = False,
) -> None:
    """Validate a feed once, then write its quarantine table and the given target tables."""
    validated_df = validate_feed(feed, raw_df, parents, find_repeats=True)
    # Key lookups have already run for a large feed, so rereading it is cheaper than caching it.
    if not is_large(raw_df):
        validated_df.persist()
    outputs = {
        get_quarantine_table_name(feed.name): build_quarantine_rows(feed, validated_df)
    }
    for table in tables:
        draft.create(table.name, table.types)
        table_df = build_table(table, accepted(validated_df), parents)
        outputs[table.name] = (
            table_df.orderBy(*table.layout) if sort_tables else table_df
        )
    try:
        map_in_parallel(
            draft.store.spark,
            lambda name: draft.replace(name, outputs[name], resume_key),
            outputs,
        )
    finally:
        validated_df.unpersist()


def read_quarantined_rows(snapshot: Snapshot) -> DataFrame:
    """Return the quarantined rows of all feeds as ``feed``, ``outcome`` and ``fields``."""
    return _union_quarantines(
        lambda feed: snapshot.read(get_quarantine_table_name(feed.name))
    )


def _union_quarantines(get_quarantine: Callable[[Feed], DataFrame]) -> DataFrame:
    return union_by_name(
        get_quarantine(feed).select(
            "feed", "outcome", F.array(*feed.public).alias("fields")
        )
        for feed in FEEDS.values()
    )


def _raise_on_bad_rows(feeds: Mapping[str, DataFrame], store: Store) -> None:
    parents = normalize(feeds)
    rejected = _union_quarantines(
        lambda feed: build_quarantine_rows(
            feed, validate_feed(feed, feeds[feed.name], parents)
        )
    )
    bad_rows = materialize(rejected.filter(F.col("outcome").isin(BAD_OUTCOMES)))
    if not bad_rows.isEmpty():
        folder = store.write_folder("refused_rows", bad_rows, "attempt")
        raise DeliveryRejectedError(bad_rows, f"{store.root}/{folder}")


def _stage_feeds(draft: Draft, feeds: Mapping[str, DataFrame], key_suffix: str) -> str:
    """Write the feeds to staging tables and return the load's resume key.

    A store's first load computes the fingerprint during the write. Later loads need a separate
    scan to compute it up front, because the same feeds may already be staged.
    """
    store = draft.store
    raw_feeds = {
        name: feeds[name].select(*feed.columns) for name, feed in FEEDS.items()
    }

    def compute_checksum(name: str) -> dict:
        return (
            raw_feeds[name].agg(*_build_checksum_columns(FEEDS[name])).first().asDict()
        )

    def stage(name: str) -> None:
        draft.replace(get_staging_table_name(name), raw_feeds[name], resume_key)

    def stage_with_checksum(name: str) -> dict:
        observation = Observation()
        draft.replace(
            get_staging_table_name(name),
            raw_feeds[name].observe(observation, *_build_checksum_columns(FEEDS[name])),
        )
        return observation.get

    if any(store.has_folders(get_staging_table_name(name)) for name in FEEDS):
        resume_key = (
            _compute_fingerprint(map_in_parallel(store.spark, compute_checksum, FEEDS))
            + key_suffix
        )
        map_in_parallel(store.spark, stage, FEEDS)
    else:
        resume_key = (
            _compute_fingerprint(
                map_in_parallel(store.spark, stage_with_checksum, FEEDS)
            )
            + key_suffix
        )
        for name in FEEDS:
            draft.set_resume_key(get_staging_table_name(name), resume_key)
    return resume_key


def _build_checksum_columns(feed: Feed) -> list[Column]:
    """Build the aggregate expressions for an order-independent checksum of a feed."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(*feed.columns, *map(F.isnull, feed.columns))
    return [
        F.count("*").alias("n_rows"),
        F.sum(row_hash.cast("decimal(38)")).alias("hash_sum"),
    ]


def _compute_fingerprint(checksums: Iterable[Mapping]) -> str:
    """Hash all feed checksums with the package version, which identifies the load rules."""
    feed_checksums = sorted(
        (name, checksum["n_rows"], checksum["hash_sum"])
        for name, checksum in zip(FEEDS, checksums)
        if checksum["n_rows"]
    )
    return hashlib.sha256(repr((__version__, feed_checksums)).encode()).hexdigest()[:24]
