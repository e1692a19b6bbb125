"""Aggregate metrics for the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.functions.values import interval_to_seconds, is_known_year, rounded_mean
from waxledger.operators.ranking import get_top_rows
from waxledger.plans.opening import open_catalog
from waxledger.reports.albums import edition_totals
from waxledger.reports.queries import DEFAULT_REPORT_PARAMETERS
from waxledger.schema import ALBUM_KEY, ARTIST_KEY


def markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct country and format pairs across all editions."""
    return open_catalog(spark, data_dir).editions.select("country", "format").distinct()


def copies_per_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all copies and copies with a non-null condition for each format."""
    per_format = open_catalog(spark, data_dir).owned.groupBy("format")
    return per_format.agg(
        F.count("*").alias("n_copies"), F.count("condition").alias("n_graded")
    )


def album_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total duration of each album that has tracks, regardless of release year."""
    per_album = open_catalog(spark, data_dir).tracks.groupBy(*ALBUM_KEY)
    durations = per_album.agg(F.sum("duration").alias("length"))
    return durations.select(
        *ALBUM_KEY, interval_to_seconds("length").alias("total_seconds")
    )


def years_in_print(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last known edition year of each album."""
    editions_with_year = open_catalog(spark, data_dir).editions.filter(
        is_known_year("edition_year")
    )
    return editions_with_year.groupBy(*ALBUM_KEY).agg(
        F.min("edition_year").alias("first_year"),
        F.max("edition_year").alias("last_year"),
    )


def artist_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded mean release year per artist, ignoring unknown years."""
    albums_with_year = open_catalog(spark, data_dir).albums.filter(is_known_year())
    return albums_with_year.groupBy(*ARTIST_KEY).agg(
        F.avg("release_year").alias("mean_year")
    )


def market_heydays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean known edition year per country and format, rounded half up to an integer."""
    editions_with_year = open_catalog(spark, data_dir).editions.filter(
        is_known_year("edition_year")
    )
    mean_year = rounded_mean(F.col("edition_year")).cast("int").alias("mean_year")
    return editions_with_year.groupBy("country", "format").agg(mean_year)


def longest_track_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum track duration in seconds, or null if there are no tracks."""
    return open_catalog(spark, data_dir).tracks.agg(
        F.max(interval_to_seconds()).alias("max_seconds")
    )


def often_reissued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the albums with more than five editions."""
    totals = edition_totals(open_catalog(spark, data_dir))
    return totals.filter(
        F.col("n_editions") > DEFAULT_REPORT_PARAMETERS.more_editions_than
    )


def most_wanted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the album on the most wishlists, including ties."""
    per_album = open_catalog(spark, data_dir).wishlist.groupBy(*ALBUM_KEY)
    return get_top_rows(per_album.agg(F.count("*").alias("n_wishers")), "n_wishers")
