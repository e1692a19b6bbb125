"""Summaries of albums and artists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waxledger.catalog import Catalog
from waxledger.functions.values import (
    interval_to_seconds,
    is_known_year,
    nullify_unknown_year,
)
from waxledger.operators.joins import join_on
from waxledger.operators.ranking import get_top_n_with_ties
from waxledger.plans.normalize import trimmed_genres
from waxledger.reports.albums import edition_totals, count_tracks_per_album
from waxledger.reports.collectors import shelves
from waxledger.schema import ALBUM_KEY, ARTIST_KEY


def album_pages(catalog: Catalog) -> DataFrame:
    """Build one nested record per album: artist, cover, and sorted genres, tracks and editions.

    Each array is aggregated separately to one row per album before joining, to avoid join fan-out.
    """
    track = F.struct("track_title", interval_to_seconds().alias("duration_seconds"))
    edition = F.struct("edition_year", "format", "country")
    genres = (
        trimmed_genres(catalog.genres)
        .groupBy(*ALBUM_KEY)
        .agg(_collect_sorted_list("genre", "genres"))
    )
    tracks = catalog.tracks.groupBy(*ALBUM_KEY).agg(
        _collect_sorted_list(track, "tracks"),
        F.sum(interval_to_seconds()).alias("total_seconds"),
    )
    editions = catalog.editions.groupBy(*ALBUM_KEY).agg(
        _collect_sorted_list(edition, "editions")
    )
    pages = catalog.albums
    for details in (genres, tracks, editions):
        pages = pages.join(details, ALBUM_KEY, "left")
    array_cols = [
        F.coalesce(name, F.array()).alias(name)
        for name in ("genres", "tracks", "editions")
    ]
    return pages.select(
        *ALBUM_KEY, *ARTIST_KEY, "cover_url", *array_cols, "total_seconds"
    )


def build_artist_summary(catalog: Catalog) -> DataFrame:
    """Count albums, tracks and editions per artist.

    Also returns the first and last known release years and the longest gap between releases.
    """
    count_cols = ["n_albums", "n_tracks", "n_editions"]
    albums = (
        catalog.albums.withColumn("n_albums", F.lit(1))
        .join(count_tracks_per_album(catalog), ALBUM_KEY, "left")
        .join(edition_totals(catalog), ALBUM_KEY, "left")
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    # Pre-aggregate so the window processes one row per artist and year, regardless of album count.
    yearly_totals = albums.groupBy(
        *ARTIST_KEY, nullify_unknown_year().alias("year")
    ).agg(*sum_exprs)
    gap = F.col("year") - F.lag("year").over(
        Window.partitionBy(*ARTIST_KEY).orderBy("year")
    )
    year_bounds = [F.min("year").alias("first_year"), F.max("year").alias("last_year")]
    artist_stats = (
        yearly_totals.withColumn("gap", gap)
        .groupBy(*ARTIST_KEY)
        .agg(*sum_exprs, *year_bounds, F.max("gap").alias("longest_gap"))
    )
    return (
        catalog.artists.select(*ARTIST_KEY)
        .join(artist_stats, ARTIST_KEY, "left")
        .fillna(0, count_cols)
    )


def rank_albums_by_genre(catalog: Catalog, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` albums by owner count per genre and decade. Ties can add extra rows."""
    owner_counts = (
        shelves(catalog)
        .filter(is_known_year())
        .groupBy(*ALBUM_KEY)
        .agg(F.count("*").alias("n_owners"))
    )
    genre_albums = join_on(
        trimmed_genres(catalog.genres), owner_counts, ALBUM_KEY
    ).withColumn("decade", F.expr("release_year - release_year % 10"))
    ranked = get_top_n_with_ties(genre_albums, "n_owners", ["genre", "decade"], top_n)
    return ranked.select("genre", "decade", *ALBUM_KEY, "n_owners", "rank")


def _collect_sorted_list(column: Column | str, alias: str) -> Column:
    return F.sort_array(F.collect_list(column)).alias(alias)
