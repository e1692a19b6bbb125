"""Test the load job: deduplication, quarantine, and the state readers see after a failure."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import bag, publish, collect_rows
from tests.shop import ECHO_VINYL, make_sample_feeds
from waxledger.plans.load import DeliveryRejectedError, load, read_quarantined_rows
from waxledger.plans.normalize import normalize
from waxledger.schema import TABLES
from waxledger.sources.landing import LandedFeeds
from waxledger.sources.store import Store


@pytest.fixture(scope="module")
def loaded(spark, odd_dir):
    return load(LandedFeeds(spark, odd_dir), Store.temporary(spark))


def test_quarantined_rows_exclude_passwords(loaded):
    users = [
        fields
        for feed, _, fields in collect_rows(read_quarantined_rows(loaded))
        if feed == "users"
    ]
    assert users
    assert "pw-" not in str(users)


def test_normalize_ignores_row_order_and_duplicates(spark, odd_dir, loaded):
    feeds = LandedFeeds(spark, odd_dir)
    catalog = normalize(
        {name: df.union(df).repartition(3) for name, df in feeds.items()}
    )
    for name in TABLES:
        assert bag(catalog[name]) == bag(loaded.read(name))


def test_source_albums_with_same_title_and_year_are_merged(spark):
    albums = [
        ("3", "Echo", "01971", "9", "Tribute", None, None, "cover"),
        ("4", "Echo ", "1971", "7", "The Zeds", None, None, None),
    ]
    tracks = [("3", "Intro", "1:02:03"), ("3", "Bonus", "75:61")]
    catalog = normalize(make_sample_feeds(spark, albums=albums, tracks=tracks))

    assert bag(catalog.albums.filter("release_year = 1971")) == bag(
        [("Echo", 1971, "cover", "Tribute"), ("Echo ", 1971, None, "The Zeds")]
    )
    merged_tracks_df = catalog.tracks.filter("album_title = 'Echo'")
    assert bag(merged_tracks_df.select("track_title", "duration")) == bag(
        [("Intro", timedelta(seconds=62)), ("Bonus", timedelta(seconds=4561))]
    )


def test_deduplication_keeps_alphabetically_first_condition_not_best_grade(spark):
    copies = [
        ("ann", "Echo", "1971", "+1971", "Here", "Vinyl", c) for c in ("M", "EX", None)
    ]
    catalog = normalize(make_sample_feeds(spark, owned=copies))
    assert bag(catalog.owned) == bag([("ann", *ECHO_VINYL, "EX")])


def test_strict_load_ignores_skipped_rows(spark, store):
    skipped_rows = {
        "wishlist": [("stranger", "Echo", "oops")],
        "tracks": [("1", "", "7")],
    }
    assert (
        load(make_sample_feeds(spark, **skipped_rows), store, strict=True)
        .read("wishlist")
        .count()
        == 2
    )


def test_strict_load_rejects_entire_delivery_and_reports_all_bad_rows(spark, store):
    feeds = make_sample_feeds(
        spark,
        users=[("Di Dale", "di", None, "pw-di")],
        tracks=[("1", "Intro", "7")],
        wishlist=[("ann", "Unheard Of", "1971")],
    )
    with pytest.raises(DeliveryRejectedError) as exc_info:
        load(feeds, store, strict=True)

    assert [entry.name for entry in Path(store.root).iterdir()] == ["refused_rows"]
    assert bag(exc_info.value.bad_rows) == bag(
        [
            ("users", "bad_null", ("Di Dale", "di", None)),
            ("tracks", "bad_number", ("1", "Intro", "7")),
            ("wishlist", "bad_parent", ("ann", "Unheard Of", "1971")),
        ]
    )


class PartialWriteStore(Store):
    """Store that fails while writing ``editions``, leaving an incomplete table directory."""

    def write_folder(self, table, df, prefix):
        if table == "editions":
            Path(self.root, table, f"{prefix}-torn").mkdir(parents=True)
            raise OSError("disk full")
        return super().write_folder(table, df, prefix)
