"""Query entry points that run the reports on a data directory with the default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans.opening import open_catalog, create_working_copy
from waxledger.reports import albums, collectors, export
from waxledger.reports.suite import ReportParameters
from waxledger.runtime.scratch import new_scratch_path

DEFAULT_REPORT_PARAMETERS = ReportParameters(
    owner="Ondrel Vázmira Quélmez",
    wisher="Ysolvia Brénzal Tóvrez",
    name_like="%Qu_lmez V_zmira%",
)


def track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return albums with more than five tracks, most tracks first."""
    return albums.track_counts(
        open_catalog(spark, data_dir), DEFAULT_REPORT_PARAMETERS.more_tracks_than
    )


def longest_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the albums with the longest total duration."""
    return albums.longest_albums(open_catalog(spark, data_dir))


def editions_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the editions of albums released from 1970 to 1972, with their artist."""
    catalog = open_catalog(spark, data_dir)
    return albums.editions_in_range(
        catalog,
        DEFAULT_REPORT_PARAMETERS.first_year,
        DEFAULT_REPORT_PARAMETERS.last_year,
    )


def genre_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist of every album whose genre list starts with Electronic."""
    return albums.genre_artists(
        open_catalog(spark, data_dir), DEFAULT_REPORT_PARAMETERS.genre
    )


def distinct_genre_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct artists with an Electronic album."""
    return albums.distinct_genre_artists(
        open_catalog(spark, data_dir), DEFAULT_REPORT_PARAMETERS.genre
    )


def album_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total duration of each album released before 2000."""
    return albums.album_durations(
        open_catalog(spark, data_dir), DEFAULT_REPORT_PARAMETERS.released_before
    )


def artist_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists with more than five editions."""
    return albums.artist_editions(
        open_catalog(spark, data_dir), DEFAULT_REPORT_PARAMETERS.more_editions_than
    )


def owned_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default owner's vinyl copies."""
    return collectors.owned_by_format(
        open_catalog(spark, data_dir),
        DEFAULT_REPORT_PARAMETERS.owner,
        DEFAULT_REPORT_PARAMETERS.format_name,
    )


def longest_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's albums with the longest duration, summed over all owned copies."""
    return collectors.longest_per_user(open_catalog(spark, data_dir))


def wishlist_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles and artists on the default owner's wishlist."""
    return collectors.wishlist_artists(
        open_catalog(spark, data_dir), DEFAULT_REPORT_PARAMETERS.owner
    )


def owned_if_wishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default owner's albums if the default wisher's wishlist is non-empty."""
    return collectors.owned_if_wishing(
        open_catalog(spark, data_dir),
        DEFAULT_REPORT_PARAMETERS.owner,
        DEFAULT_REPORT_PARAMETERS.wisher,
    )


def trade_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default owner's editions of albums on the default wisher's wishlist."""
    return collectors.trade_matches(
        open_catalog(spark, data_dir),
        DEFAULT_REPORT_PARAMETERS.owner,
        DEFAULT_REPORT_PARAMETERS.wisher,
    )


def owned_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mint and near-mint copies owned by users whose name matches the default pattern."""
    catalog = open_catalog(spark, data_dir)
    return collectors.owned_by_condition(
        catalog,
        DEFAULT_REPORT_PARAMETERS.name_like,
        DEFAULT_REPORT_PARAMETERS.conditions,
    )


def collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's copy count and min, max and mean release year."""
    return collectors.collection_stats(open_catalog(spark, data_dir))


def top_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users who own the most copies."""
    return collectors.top_collectors(open_catalog(spark, data_dir))


def exported_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the twelve reports as delimited text and read all records back."""
    catalog = create_working_copy(spark, data_dir).snapshot().catalog()
    export_dir = new_scratch_path(spark, "reports")
    return export.read_export(
        spark,
        export_dir,
        export.export_reports(catalog, DEFAULT_REPORT_PARAMETERS, export_dir),
    )
