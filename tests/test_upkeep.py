"""Tests for audited maintenance, album merging, erasure and SQL views. Users and passwords are fake."""

from __future__ import annotations

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.helpers import bag, publish, collect_rows
from tests.shop import ECHO_VINYL, make_sample_feeds
from waxledger.plans.normalize import normalize
from waxledger.upkeep.duplicates import MERGED_ALBUMS_TABLE, merge_duplicate_albums

JANUARY = datetime(2025, 1, 9)
MAY = datetime(2025, 5, 1)


def make_key_request(request_id, table, old_key, new_key=()):
    key_values = [
        value
        for key in (old_key, new_key)
        for value in (*key, *[None] * (5 - len(key)))
    ]
    return (request_id, table, "UPDATE" if new_key else "DELETE", *key_values)


def test_duplicate_albums_merge_into_variant_with_most_copies(spark, store):
    feeds = make_sample_feeds(
        spark,
        albums=[
            ("3", " ECHO", "1971", "9", "Tribute", None, "['Rock', 'Dub']", "cover")
        ],
        tracks=[("3", "Intro", "2:00")],
        editions=[("3", "1971", "Here", "Vinyl")],
        owned=[
            ("ann", " ECHO", "1971", "1971", "Here", "Vinyl", "EX"),
            ("bo", "Echo", "1971", "1971", "Here", "Vinyl", None),
        ],
    )
    publish(store, normalize(feeds))
    merged = merge_duplicate_albums(store)

    assert collect_rows(merged.read(MERGED_ALBUMS_TABLE)) == [
        (" ECHO", 1971, "Echo", 1971)
    ]
    assert ("Echo", 1971, None, "The Zeds") in bag(merged.read("albums"))
    assert ("Intro", "Echo", 1971, timedelta(minutes=2)) in bag(merged.read("tracks"))
    assert bag(merged.read("owned")) == bag(
        [("ann", *ECHO_VINYL, "EX"), ("bo", *ECHO_VINYL, None)]
    )
    assert merge_duplicate_albums(store) == merged
