"""Test summaries and data quality checks on a dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.helpers import bag, make_log_df, collect_rows, write_landing
from tests.shop import CLEAN_FEEDS, make_sample_feeds
from waxledger.browse.listings import first_pressings
from waxledger.insights import collecting, quality
from waxledger.insights.titles import match_unknown_albums
from waxledger.plans.normalize import normalize


@pytest.fixture(scope="module")
def catalog(spark):
    """Ann owns two copies of Echo and wants Drift. Bo and Cy want Echo, which Cy already owns."""
    owned = [
        (user, "Echo", "1971", "1990", "Here", "CD", None) for user in ("ann", "cy")
    ]
    return normalize(
        make_sample_feeds(spark, owned=owned, wishlist=[("cy", "Echo", "1971")])
    )


def test_demand_excludes_existing_owners(catalog):
    assert bag(collecting.compute_supply_and_demand(catalog)) == bag(
        [("Echo", 1971, 2, 3, 2, 2, 1, 0.5), ("Drift", 1999, 0, 0, 0, 1, 1, None)]
    )


def test_collection_profile_counts_distinct_albums(catalog):
    assert sorted(collect_rows(collecting.build_collection_profiles(catalog))) == [
        ("ann", 2, 1, 1, 187, 1, "Pop"),
        ("bo", 0, 0, 0, 0, 1, None),
        ("cy", 1, 1, 1, 187, 1, "Pop"),
    ]


def test_cube_distinguishes_null_condition_from_rollup_total(catalog):
    by_condition_df = collecting.build_ownership_cube(catalog).filter("rolled_up >= 6")
    assert bag(by_condition_df.drop("format", "country")) == bag(
        [(6, "VG", 1, 1), (6, None, 2, 2), (7, None, 3, 2)]
    )


def test_unlisted_editions_include_those_of_unknown_albums(spark):
    owned = [
        ("ann", "Echo", "1971", "1972", "Here", "Vinyl", "M"),
        *[
            (user, "Lost", "1980", "0", "Here", "CD", None)
            for user in ("ann", "bo", "bo", "ghost")
        ],
    ]
    assert sorted(
        collect_rows(
            quality.find_unlisted_editions(make_sample_feeds(spark, owned=owned))
        )
    ) == [
        ("Echo", 1971, "Vinyl", 1972, "Here", 1, 1, True),
        ("Lost", 1980, "CD", 0, "Here", 2, 0, False),
    ]


def test_first_pressings_include_albums_with_only_undated_editions(spark, tmp_path):
    tables = {f"raw_{name}": rows for name, rows in CLEAN_FEEDS.items()}
    undated = [
        ("1", "0", "Here", "CD"),
        ("2", "0", "Here", "Vinyl"),
        ("2", "0", "Here", "CD"),
    ]
    landing_dir = write_landing(
        tmp_path, tables | {"raw_editions": tables["raw_editions"] + undated}
    )
    assert sorted(collect_rows(first_pressings(spark, landing_dir))) == [
        ("Drift", 1999, 0, "CD", "Here"),
        ("Echo", 1971, 1971, "Vinyl", "Here"),
    ]


def test_merge_conflicts_report_discarded_artist(spark):
    conflicting_row = ("3", "Echo", "01971", "9", "Tribute", None, None, None)
    conflicts_df = quality.find_merge_conflicts(
        make_sample_feeds(spark, albums=[conflicting_row, conflicting_row])
    )
    assert collect_rows(conflicts_df) == [("Echo", 1971, "The Zeds", "Tribute", 2)]


def test_duplicate_file_detection_ignores_header_but_not_line_order(spark):
    files = {3: ["head", "a", "b"], 2: ["HEAD", "a", "b"], 1: ["head", "b", "a"]}
    lines = [
        (file_id, "users", datetime(2025, 1, 9 - file_id), line_no, line)
        for file_id, file_lines in files.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    duplicates_df = quality.find_duplicate_files(
        make_log_df(spark, "feed_lines", lines)
    )
    assert collect_rows(
        duplicates_df.select("file_id", "n_records", "first_file_id")
    ) == [(2, 2, 3)]


def test_fuzzy_title_match_requires_half_token_overlap_and_same_year(spark):
    titles = ["the blue café", "The Blue Café", "the blue room", "the red door"]
    albums = [(None, title, "1980", None, "Solo", None, None, None) for title in titles]
    unknown_titles = [
        "CAFÉ  blue the",
        "CAFÉ  blue the",
        "the door is red",
        "the end",
        " ",
    ]
    wishlist = [(None, title, "1980") for title in unknown_titles] + [
        ("ann", "the red door", "1981")
    ]

    assert bag(
        match_unknown_albums(make_sample_feeds(spark, albums=albums, wishlist=wishlist))
    ) == bag(
        [
            ("CAFÉ  blue the", 1980, 2, 3, "The Blue Café", 1.0),
            ("the door is red", 1980, 1, 1, "the red door", 0.75),
            ("the end", 1980, 1, 0, None, None),
            (" ", 1980, 1, 0, None, None),
            ("the red door", 1981, 1, 0, None, None),
        ]
    )
