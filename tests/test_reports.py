"""Test individual reports against hand-computed results, and the job that runs them all."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest

from tests.helpers import (
    bag,
    make_catalog,
    make_exchange_catalog,
    get_final_plan,
    collect_rows,
)
from waxledger.plans.opening import create_working_copy
from waxledger.reports import albums, collectors
from waxledger.reports.queries import DEFAULT_REPORT_PARAMETERS
from waxledger.reports.suite import load_and_report


def copy(user, title, year, edition_year=2001):
    return (user, title, year, "Vinyl", edition_year, "Here", None)


def tracks(title, year, *minutes):
    return [
        (f"Track {n}", title, year, timedelta(minutes=m)) for n, m in enumerate(minutes)
    ]


def test_track_count_threshold_is_exclusive(spark):
    rows = (
        tracks("Five", 1999, *[1] * 5)
        + tracks("Six", 1999, *[1] * 6)
        + tracks("?", 0, *[1] * 9)
    )
    assert bag(albums.track_counts(make_catalog(spark, tracks=rows), 5)) == bag(
        [("Six", 1999, 6)]
    )


def test_longest_albums_keeps_ties_and_excludes_unknown_years(spark):
    rows = tracks("A", 1999, 10, 20) + tracks("B", 2005, 30) + tracks("C", 0, 99)
    longest_df = albums.longest_albums(make_catalog(spark, tracks=rows))
    assert bag(longest_df) == bag([("A", 1999, 1800), ("B", 2005, 1800)])


def test_titles_sort_by_code_point(spark):
    titles = ["B", "b", "á", "～", "\U0001f3b5"]
    catalog = make_catalog(
        spark, tracks=[tracks(title, 1999, 1)[0] for title in reversed(titles)]
    )
    assert [
        row[0] for row in collect_rows(albums.album_durations(catalog, 2000))
    ] == titles


def test_undated_copies_are_counted_but_excluded_from_year_stats(spark):
    owned = [copy("ann", "A", year) for year in (2000, 2001, 0)] + [copy("bo", "A", 0)]
    stats_df = collectors.collection_stats(make_catalog(spark, owned=owned))
    assert bag(stats_df) == bag([("ann", 3, 2000, 2001, 2001)])


def test_longest_per_user_sums_duration_across_copies(spark):
    catalog = make_catalog(
        spark,
        tracks=tracks("Short", 0, 30) + tracks("Long", 0, 50),
        owned=[
            copy("ann", "Short", 0),
            copy("ann", "Short", 0, 2002),
            copy("ann", "Long", 0),
        ],
    )
    assert bag(collectors.longest_per_user(catalog)) == bag([("ann", "Short", 0, 3600)])


def test_only_trade_matches_filters_by_wishlisted_album(spark):
    catalog = make_catalog(
        spark,
        users=[(name, name.title(), "", "") for name in ("ann", "bo", "cy")],
        editions=[copy("", "A", 1999, year)[1:6] for year in (2001, 2002, 2003)],
        owned=[copy("ann", "A", 1999, 2001), copy("ann", "A", 1999, 2002)],
        wishlist=[("Other", 1999, "bo")],
    )
    assert bag(collectors.owned_if_wishing(catalog, "Ann", "Bo")) == bag(
        [("A", 1999)] * 6
    )
    assert collectors.owned_if_wishing(catalog, "Ann", "Cy").isEmpty()
    assert collectors.trade_matches(catalog, "Ann", "Bo").isEmpty()


def test_top_collectors_keeps_ties(spark):
    catalog = make_exchange_catalog(spark, {"ann": "AA", "bo": "AB", "cy": "A"}, {})
    assert bag(collectors.top_collectors(catalog)) == bag([("ann", 2), ("bo", 2)])


def test_reports_on_stored_tables_use_predicate_pushdown(spark, odd_dir):
    catalog = (
        create_working_copy(spark, odd_dir, ["users", "owned", "tracks"])
        .snapshot()
        .catalog()
    )

    plan = get_final_plan(
        collectors.owned_by_format(catalog, DEFAULT_REPORT_PARAMETERS.owner, "Vinyl")
    )
    assert "EqualTo(format,Vinyl)" in plan
    assert "ShuffleQueryStage" not in plan
    plan = get_final_plan(albums.album_durations(catalog, 2000))
    assert "LessThan(release_year,2000)" in plan
    assert "track_title" not in plan
