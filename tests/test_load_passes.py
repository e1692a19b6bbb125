"""Test how often a load scans its feeds, and that fewer scans produce the same tables."""

from __future__ import annotations

import pytest

from tests.helpers import (
    bag,
    list_scanned_paths,
    publish,
    write_landing,
)
from tests.shop import CLEAN_FEEDS, ECHO_CD, ECHO_VINYL, make_sample_feeds
from waxledger.operators import joins
from waxledger.plans.load import draft_load, load
from waxledger.plans.normalize import build_table, normalize
from waxledger.plans.screening import accepted, validate_feed, build_quarantine_rows
from waxledger.runtime.scratch import materialize
from waxledger.schema import FEEDS, TABLES
from waxledger.sources.landing import LandedFeeds


@pytest.fixture(autouse=True)
def every_stored_table_is_large(monkeypatch):
    monkeypatch.setattr(joins, "LARGE_BYTES", 0)


def test_feed_is_read_once_and_validated_from_staging(spark, store, tmp_path):
    landing_dir = write_landing(
        tmp_path / "in", {f"raw_{name}": CLEAN_FEEDS[name] for name in FEEDS}
    )
    scanned_paths = list_scanned_paths(
        lambda: draft_load(LandedFeeds(spark, landing_dir), store)
    )

    for name in FEEDS:
        assert sum(f"/raw_{name}." in path for path in scanned_paths) == 1
    assert sum("/staging_owned/" in path for path in scanned_paths) <= 5
    assert sum("/staging_tracks/" in path for path in scanned_paths) <= 3
    assert (
        list_scanned_paths(lambda: draft_load(LandedFeeds(spark, landing_dir), store))
        == []
    )


def test_duplicates_and_rejected_rows_are_detected_in_one_pass(spark):
    # Synthetic ownership rows, most of them intentionally invalid.
    rejected_rows = [
        ("skipped_unknown", None, "Echo", "1971", "1971", "Here", "Vinyl", "M"),
        ("skipped_unknown", "ghost", "Echo", "oops", "1971", "Here", "Vinyl", "M"),
        ("bad_null", "ann", "Echo", "1971", "1971", None, "Vinyl", "M"),
        ("bad_number", "ann", "Echo", "1971", "", "Here", "Vinyl", "M"),
        ("bad_parent", "ann", "", "1971", "1971", "Here", "Vinyl", "M"),
    ] * 2
    duplicate_rows = [
        ("ann", "Echo", "01971", "+1971", "Here", "Vinyl", c) for c in ("EX", None)
    ]
    unique_row = ("bo", "Echo", "1971", "1990", "Here", "CD", None)
    feed = FEEDS["owned"]
    feeds = make_sample_feeds(
        spark, owned=[unique_row, *duplicate_rows, *[row[1:] for row in rejected_rows]]
    )
    raw_df = materialize(feeds["owned"])
    parent_tables = normalize(feeds)

    validated = validate_feed(feed, raw_df, parent_tables, find_repeats=True)
    quarantine_df = build_quarantine_rows(feed, validated)
    assert bag(quarantine_df.drop("feed")) == bag(rejected_rows)
    assert set(quarantine_df.inputFiles()).isdisjoint(raw_df.inputFiles())
    owned_df = build_table(TABLES["owned"], accepted(validated), parent_tables)
    assert bag(owned_df) == bag([("ann", *ECHO_VINYL, "EX"), ("bo", *ECHO_CD, None)])
