"""Row-level catalog queries using filters, joins to parent tables, subqueries and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.functions.values import interval_to_seconds, is_known_year
from waxledger.operators.joins import join_on, semi_join
from waxledger.operators.ranking import deduplicate_by_key, get_top_rows
from waxledger.plans.opening import open_catalog
from waxledger.reports.albums import compute_playing_times, with_artist
from waxledger.reports.collectors import get_rows_for_person
from waxledger.reports.queries import DEFAULT_REPORT_PARAMETERS
from waxledger.schema import (
    ALBUM_KEY,
    ARTIST_KEY,
    COPY_KEY,
    EDITION_KEY,
    CONDITION_GRADES,
    USER_KEY,
)


def pressings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edition's title, country and year; editions differing only in format repeat."""
    return open_catalog(spark, data_dir).editions.selectExpr(
        "album_title AS title", "country AS pressed_in", "edition_year AS pressed_year"
    )


def mint_vinyl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vinyl copies in mint condition."""
    is_mint_vinyl = (F.col("format") == DEFAULT_REPORT_PARAMETERS.format_name) & (
        F.col("condition") == CONDITION_GRADES[0]
    )
    return open_catalog(spark, data_dir).owned.filter(is_mint_vinyl).select(*COPY_KEY)


def top_grade_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mint and near-mint copies."""
    return open_catalog(spark, data_dir).owned.filter(
        F.col("condition").isin(*DEFAULT_REPORT_PARAMETERS.conditions)
    )


def back_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the albums with a known release year before 2000."""
    is_before_cutoff = is_known_year() & (
        F.col("release_year") < DEFAULT_REPORT_PARAMETERS.released_before
    )
    return open_catalog(spark, data_dir).albums.filter(is_before_cutoff)


def albums_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the albums released from 1970 to 1972, inclusive."""
    in_range = F.col("release_year").between(
        DEFAULT_REPORT_PARAMETERS.first_year, DEFAULT_REPORT_PARAMETERS.last_year
    )
    return open_catalog(spark, data_dir).albums.filter(in_range)


def users_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose full name matches the default LIKE pattern, with or without accents."""
    users = open_catalog(spark, data_dir).users
    return users.filter(
        F.col("full_name").like(DEFAULT_REPORT_PARAMETERS.name_like)
    ).select(*USER_KEY, "full_name")


def chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all albums sorted by release year descending, then by title."""
    return open_catalog(spark, data_dir).albums.orderBy(
        F.desc("release_year"), "album_title"
    )


def album_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each album with its cover URL and artist URL."""
    catalog = open_catalog(spark, data_dir)
    albums_with_artist = join_on(catalog.albums, catalog.artists, ARTIST_KEY)
    return albums_with_artist.select(*ALBUM_KEY, *ARTIST_KEY, "cover_url", "artist_url")


def track_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track with its album's artist."""
    catalog = open_catalog(spark, data_dir)
    return with_artist(catalog.tracks, catalog).select(
        "track_title", *ALBUM_KEY, *ARTIST_KEY
    )


def copy_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each copy with its owner's full name, its artist and the artist URL."""
    catalog = open_catalog(spark, data_dir)
    albums_with_artist = join_on(catalog.albums, catalog.artists, ARTIST_KEY)
    copies = join_on(
        join_on(catalog.owned, catalog.users, USER_KEY), albums_with_artist, ALBUM_KEY
    )
    return copies.select("full_name", *COPY_KEY, *ARTIST_KEY, "artist_url")


def other_pressings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the default owner's copies to every edition of the same album, to plan upgrades."""
    catalog = open_catalog(spark, data_dir)
    rename_map = {
        column: f"listed_{column}" for column in EDITION_KEY if column not in ALBUM_KEY
    }
    copies = get_rows_for_person(catalog, "owned", DEFAULT_REPORT_PARAMETERS.owner)
    pairs = join_on(copies, catalog.editions.withColumnsRenamed(rename_map), ALBUM_KEY)
    return pairs.select(*COPY_KEY, *rename_map.values())


def active_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who own at least one copy."""
    catalog = open_catalog(spark, data_dir)
    owners = catalog.owned.select(*USER_KEY).distinct()
    return semi_join(catalog.users, owners, USER_KEY).select(*USER_KEY, "full_name")


def tracks_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's duration with the total duration of its album."""
    catalog = open_catalog(spark, data_dir)
    tracks = join_on(catalog.tracks, compute_playing_times(catalog), ALBUM_KEY)
    seconds = interval_to_seconds().alias("duration_seconds")
    return tracks.select("track_title", *ALBUM_KEY, seconds, "total_seconds")


def stock_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default owner's copies, or no rows if the default wisher's wishlist is empty."""
    catalog = open_catalog(spark, data_dir)
    has_wishlist_items = get_rows_for_person(
        catalog, "wishlist", DEFAULT_REPORT_PARAMETERS.wisher
    ).exists()
    return get_rows_for_person(
        catalog, "owned", DEFAULT_REPORT_PARAMETERS.owner
    ).filter(has_wishlist_items)


def newest_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the albums from the catalog's latest release year."""
    albums = open_catalog(spark, data_dir).albums
    return albums.filter(
        F.col("release_year") == albums.agg(F.max("release_year")).scalar()
    )


def latest_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the albums from each artist's latest release year."""
    albums = open_catalog(spark, data_dir).albums
    same_artist = F.col("peer.artist_name") == F.col("album.artist_name").outer()
    latest_year = (
        albums.alias("peer").filter(same_artist).select(F.max("peer.release_year"))
    )
    return albums.alias("album").filter(F.col("release_year") == latest_year.scalar())


def first_pressings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each album's first edition, ordered by year (unknown last), format and country."""
    editions = open_catalog(spark, data_dir).editions
    is_year_unknown = (~is_known_year("edition_year")).alias("undated")
    candidates = editions.select(
        *ALBUM_KEY, is_year_unknown, "edition_year", "format", "country"
    )
    return deduplicate_by_key(candidates, ALBUM_KEY).drop("undated")


def longest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest track of each album, including ties."""
    tracks = open_catalog(spark, data_dir).tracks
    durations = tracks.select(
        *ALBUM_KEY, "track_title", interval_to_seconds().alias("duration_seconds")
    )
    return get_top_rows(durations, "duration_seconds", per=ALBUM_KEY)
