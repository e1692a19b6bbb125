"""Test that the standard reports share table scans. All user data is synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.helpers import bag, make_catalog, list_scanned_paths, publish
from tests.shop import ECHO_CD, ECHO_VINYL, make_sample_feeds
from waxledger.reports import suite
from waxledger.reports.suite import STANDARD_REPORTS, ReportParameters
from waxledger.sources.feed_files import write_feeds

UNDATED_EDITION = ("", 0, "Vinyl", 1980, "Here")


def test_reports_share_large_table_scans(spark, store, tmp_path):
    feeds_dir = str(tmp_path / "feeds")
    params = ReportParameters("Ann Ash", "Bo Birch", "%Ash")
    write_feeds(spark, make_sample_feeds(spark), feeds_dir)
    scanned_paths = list_scanned_paths(
        lambda: suite.load_and_report(spark, feeds_dir, store.root, params)
    )

    assert sum(f"{store.root}/tracks/" in path for path in scanned_paths) == 1
    assert sum(f"{store.root}/owned/" in path for path in scanned_paths) == 2


@pytest.mark.parametrize(
    ("owner", "wisher", "name_like"),
    [
        ("Ann Ash", "Cy Cedar", "B%"),
        ("", "Nobody", "%"),
        ("Nobody", "Nobody", "Nobody"),
    ],
)
def test_suite_results_match_standalone_reports(spark, store, owner, wisher, name_like):
    full_names = {
        "a1": "Ann Ash",
        "a2": "Ann Ash",
        "bo": "Bo",
        "cy": "Cy Cedar",
        "x": "",
        "y": None,
    }
    copies = [(*ECHO_VINYL, None), (*ECHO_CD, "M"), (*UNDATED_EDITION, "NM")]
    owned = [
        (user, *copy) for user in ("a1", "a2", "bo", "x", "y", None) for copy in copies
    ]
    minute = timedelta(minutes=1)
    catalog = make_catalog(
        spark,
        albums=[("Echo", 1971, None, "The Zeds"), ("", 0, None, "Solo")],
        genres=[("Echo", 1971, "Electronic")],
        tracks=[
            ("Intro", "Echo", 1971, minute),
            ("End", "Echo", 1971, None),
            ("A", "", 0, minute),
        ],
        editions=[ECHO_VINYL, ECHO_CD, UNDATED_EDITION],
        users=[(user, name, "", "") for user, name in full_names.items()],
        owned=[*owned, owned[0], ("cy", *UNDATED_EDITION, "M")],
        wishlist=[("Echo", 1971, "cy"), ("", 0, "a1"), ("", 0, "a2")],
    )
    params = ReportParameters(
        owner, wisher, name_like, more_tracks_than=1, more_editions_than=1
    )
    stored_catalog = publish(store, catalog).catalog()
    draft = store.draft()
    suite.add_reports_to_draft(draft, params)

    for name, report in STANDARD_REPORTS.items():
        assert bag(draft.read(name)) == bag(report(stored_catalog, params))
