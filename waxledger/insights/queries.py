"""Query entry points that run the insight reports on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waxledger.insights import collecting, discography, quality, titles
from waxledger.plans.opening import open_catalog
from waxledger.sources.landing import LandedFeeds, landed_log


def album_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested record per album with its artist, genres, tracks and editions."""
    return discography.album_pages(open_catalog(spark, data_dir))


def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's albums, tracks, editions and active years."""
    return discography.build_artist_summary(open_catalog(spark, data_dir))


def genre_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten albums by owner count for each genre and decade."""
    return discography.rank_albums_by_genre(open_catalog(spark, data_dir))


def supply_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare owner and wishlist counts per album to identify scarce albums."""
    return collecting.compute_supply_and_demand(open_catalog(spark, data_dir))


def discography_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each artist's discography each collector owns."""
    return collecting.compute_discography_completion(open_catalog(spark, data_dir))


def collection_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per user: collection size, playing time, wishlist size and top genre."""
    return collecting.build_collection_profiles(open_catalog(spark, data_dir))


def ownership_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count copies and owners for every combination of format, country and condition."""
    return collecting.build_ownership_cube(open_catalog(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate albums whose titles differ only in case, spacing or Unicode form."""
    return quality.find_spelling_variants(open_catalog(spark, data_dir))


def editions_before_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find albums with an edition that predates their release year."""
    return quality.find_editions_before_release(open_catalog(spark, data_dir))


def unregistered_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered user names whose rows the load drops, with candidate account matches."""
    return quality.find_unregistered_users(LandedFeeds(spark, data_dir))


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist credits dropped when the load deduplicates albums by title and year."""
    return quality.find_merge_conflicts(LandedFeeds(spark, data_dir))


def unlisted_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owned editions that are missing from the catalog, with their owner counts."""
    return quality.find_unlisted_editions(LandedFeeds(spark, data_dir))


def repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate feed files that were resent under a different file id."""
    return quality.find_duplicate_files(landed_log(spark, data_dir, "feed_lines"))


def unknown_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owned or wishlisted titles missing from the catalog, with their closest catalog match."""
    return titles.match_unknown_albums(LandedFeeds(spark, data_dir))
