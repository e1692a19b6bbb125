"""Reports on albums, their tracks and editions, and their artists.

Child tables include the album key, so a parent is joined only when its other columns are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.catalog import Catalog
from waxledger.functions.values import interval_to_seconds, is_known_year
from waxledger.operators.joins import join_on, semi_join
from waxledger.operators.ranking import get_top_rows
from waxledger.plans.normalize import trimmed_genres
from waxledger.schema import ALBUM_KEY, ARTIST_KEY


def track_figures(catalog: Catalog) -> DataFrame:
    """Aggregate ``n_tracks`` and ``total_seconds`` for every album that has tracks."""
    return catalog.tracks.groupBy(*ALBUM_KEY).agg(
        F.count("*").alias("n_tracks"),
        F.sum(interval_to_seconds()).alias("total_seconds"),
    )


def compute_playing_times(catalog: Catalog) -> DataFrame:
    """Return ``total_seconds`` for every album that has tracks."""
    return catalog.summary(track_figures).select(*ALBUM_KEY, "total_seconds")


def count_tracks_per_album(catalog: Catalog) -> DataFrame:
    """Return ``n_tracks`` for every album that has tracks."""
    return catalog.summary(track_figures).select(*ALBUM_KEY, "n_tracks")


def edition_totals(catalog: Catalog) -> DataFrame:
    """Return ``n_editions`` for every album that has editions."""
    return catalog.editions.groupBy(*ALBUM_KEY).agg(F.count("*").alias("n_editions"))


def with_artist(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``artist_name`` by joining on the album key."""
    return join_on(df, catalog.albums.select(*ALBUM_KEY, *ARTIST_KEY), ALBUM_KEY)


def track_counts(catalog: Catalog, threshold: int) -> DataFrame:
    """Return albums with a known year and more than ``threshold`` tracks, most tracks first."""
    counts_df = count_tracks_per_album(catalog).filter(
        is_known_year() & (F.col("n_tracks") > threshold)
    )
    return counts_df.orderBy(F.desc("n_tracks"), *ALBUM_KEY)


def longest_albums(catalog: Catalog) -> DataFrame:
    """Return the longest albums among those with a known release year, including ties."""
    return get_top_rows(
        compute_playing_times(catalog).filter(is_known_year()), "total_seconds"
    )


def album_durations(catalog: Catalog, cutoff_year: int) -> DataFrame:
    """Return durations of albums with a known release year before ``cutoff_year``, oldest first."""
    durations_df = compute_playing_times(catalog).filter(
        is_known_year() & (F.col("release_year") < cutoff_year)
    )
    return durations_df.orderBy("release_year", "album_title")


def editions_in_range(catalog: Catalog, first_year: int, last_year: int) -> DataFrame:
    """Return all editions of albums released in an inclusive year range, oldest first."""
    in_range = is_known_year() & F.col("release_year").between(first_year, last_year)
    edition_columns = ["format", "edition_year", "country"]
    editions_df = with_artist(catalog.editions.filter(in_range), catalog)
    return editions_df.select(*ALBUM_KEY, *ARTIST_KEY, *edition_columns).orderBy(
        "release_year", "album_title", *edition_columns
    )


def genre_artists(catalog: Catalog, genre: str) -> DataFrame:
    """Return the artist of each album whose stored genre matches exactly, one row per album.

    Stored genres are untrimmed, so this finds the albums whose list starts with the genre.
    """
    return _get_artists_by_genre(catalog, catalog.genres, genre)


def distinct_genre_artists(catalog: Catalog, genre: str) -> DataFrame:
    """Return the distinct artists of albums with this genre anywhere in their genre list."""
    return _get_artists_by_genre(
        catalog, trimmed_genres(catalog.genres), genre
    ).distinct()


def artist_editions(catalog: Catalog, threshold: int) -> DataFrame:
    """Return artists with more than ``threshold`` editions across all their albums."""
    album_counts_df = with_artist(catalog.summary(edition_totals), catalog)
    artist_counts_df = album_counts_df.groupBy(*ARTIST_KEY).agg(
        F.sum("n_editions").alias("n_editions")
    )
    return artist_counts_df.filter(F.col("n_editions") > threshold)


def _get_artists_by_genre(
    catalog: Catalog, genres_df: DataFrame, genre: str
) -> DataFrame:
    return semi_join(
        catalog.albums, genres_df.filter(F.col("genre") == genre), ALBUM_KEY
    ).select(*ARTIST_KEY)
