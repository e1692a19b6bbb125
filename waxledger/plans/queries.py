"""Load jobs as queries on a landing folder. Each writes to a temporary store and reads it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.functions.values import interval_to_seconds
from waxledger.operators.joins import union_by_name
from waxledger.plans.load import load, load_feed, read_quarantined_rows
from waxledger.plans.normalize import normalize, trimmed_genres
from waxledger.plans.opening import open_catalog, create_working_copy
from waxledger.runtime.scratch import new_scratch_path
from waxledger.schema import FEEDS, INSERT, PASSWORD_COLUMN, TABLES, UPDATE, USER_KEY
from waxledger.sources.feed_files import read_feed, write_feed
from waxledger.sources.landing import LandedFeeds, landed_log
from waxledger.sources.store import Store

TRACK_FILE_HEADER = ["id", "name", "length"]


def exported_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the track feed as delimited files and read them back."""
    folder = new_scratch_path(spark, "tracks")
    write_feed(LandedFeeds(spark, data_dir)["tracks"], folder, TRACK_FILE_HEADER)
    return read_feed(spark, folder, FEEDS["tracks"].columns)


def load_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one artist per name in the album feed, keeping the address that sorts first."""
    return _load_table(spark, data_dir, "artists")


def load_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load albums, deduplicated by title and release year across source IDs."""
    return _load_table(spark, data_dir, "albums")


def load_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per album and genre list entry, without trimming."""
    return _load_table(spark, data_dir, "genres")


def load_genres_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per album and genre, trimming names and dropping empty ones."""
    return trimmed_genres(open_catalog(spark, data_dir).genres)


def load_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one track per album and title, keeping the shortest duration, in seconds."""
    tracks = _load_table(spark, data_dir, "tracks")
    return tracks.withColumn("duration_seconds", interval_to_seconds()).drop("duration")


def load_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct editions of each album."""
    return _load_table(spark, data_dir, "editions")


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one complete account per user name. The password is stored but not returned."""
    return _load_table(spark, data_dir, "users").drop(PASSWORD_COLUMN)


def load_owned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog editions owned by each registered user, with one condition per copy."""
    return _load_table(spark, data_dir, "owned")


def load_wishlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog albums on each registered user's wishlist."""
    return _load_table(spark, data_dir, "wishlist")


def _load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Publish a table along with its feed's quarantined rows, then read the table back."""
    feeds = LandedFeeds(spark, data_dir)
    table = TABLES[name]
    draft = Store.temporary(spark).draft()
    load_feed(draft, FEEDS[table.feed], feeds[table.feed], normalize(feeds), [table])
    return draft.publish().read(name)
