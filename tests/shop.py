"""Small, valid sample feeds for tests to extend. All users and passwords are synthetic."""

from __future__ import annotations

from tests.helpers import make_feeds

CLEAN_FEEDS = {
    "albums": [
        ("1", "Echo", "1971", "7", "The Zeds", None, "['Rock', 'Pop']", None),
        ("2", "Drift", "1999", "8", "Solo", None, "['Jazz']", None),
    ],
    "tracks": [("1", "Intro", "3:07"), ("2", "Outro", "1:00")],
    "editions": [("1", "1971", "Here", "Vinyl"), ("1", "1990", "Here", "CD")],
    "users": [
        ("Ann Ash", "ann", "ann@example.org", "pw-ann"),
        ("Bo Birch", "bo", "bo@example.org", "pw-bo"),
        ("Cy Cedar", "cy", "cy@example.org", "pw-cy"),
    ],
    "owned": [("ann", "Echo", "1971", "1971", "Here", "Vinyl", "VG")],
    "wishlist": [("bo", "Echo", "1971"), ("ann", "Drift", "1999")],
}

ECHO_VINYL = ("Echo", 1971, "Vinyl", 1971, "Here")
ECHO_CD = ("Echo", 1971, "CD", 1990, "Here")


def make_sample_feeds(spark, **extra_rows):
    """Build the clean sample feeds, appending any extra rows passed by feed name."""
    rows_by_feed = {
        name: rows + extra_rows.get(name, []) for name, rows in CLEAN_FEEDS.items()
    }
    return make_feeds(spark, **rows_by_feed)
