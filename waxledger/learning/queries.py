"""Query entry points that run the machine learning jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waxledger.learning import genre, recommendations, release_year, segments
from waxledger.plans.opening import open_catalog


def recommended_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten album recommendations for every collector."""
    return recommendations.recommend_albums(open_catalog(spark, data_dir))


def predicted_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a release year for every album."""
    return release_year.predict_release_years(open_catalog(spark, data_dir))


def predicted_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely genre for every album."""
    return genre.predict_genres(open_catalog(spark, data_dir))


def collector_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster collectors into eight segments by genre distribution."""
    return segments.cluster_collectors(open_catalog(spark, data_dir))
