"""Preview how the load parses feed values by showing raw and parsed values side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.functions import values
from waxledger.sources.landing import LandedFeeds


def complete_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track feed rows that have both a title and a duration."""
    tracks = LandedFeeds(spark, data_dir)["tracks"]
    return tracks.filter((F.col("track_title") != "") & F.isnotnull("duration"))


def year_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw edition year with its parsed value (null if unparseable)."""
    value_counts = _spellings(spark, data_dir, "editions", "edition_year")
    return value_counts.withColumn("year", values.to_int(F.col("edition_year")))


def duration_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw duration with its minutes and seconds substrings."""
    minutes, seconds = values.split_duration(F.col("duration"))
    value_counts = _spellings(spark, data_dir, "tracks", "duration")
    return value_counts.withColumns({"minutes_text": minutes, "seconds_text": seconds})


def duration_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw duration with its parsed value in seconds (null if unparseable)."""
    seconds = values.parse_duration(F.col("duration")).cast("long")
    return _spellings(spark, data_dir, "tracks", "duration").withColumn(
        "duration_seconds", seconds
    )


def stripped_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw genre list before and after stripping its punctuation."""
    stripped = values.strip_genre_list(F.col("genres"))
    return _spellings(spark, data_dir, "albums", "genres").withColumn(
        "stripped", stripped
    )


def genre_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each distinct raw genre list into one row per genre."""
    genre = F.explode(values.split_genres(F.col("genres")))
    return _spellings(spark, data_dir, "albums", "genres").withColumn("genre", genre)


def _spellings(spark: SparkSession, data_dir: str, feed: str, column: str) -> DataFrame:
    """Return each distinct value of a feed column, including null, with its count as ``n_rows``."""
    return (
        LandedFeeds(spark, data_dir)[feed]
        .groupBy(column)
        .agg(F.count("*").alias("n_rows"))
    )
