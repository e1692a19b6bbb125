"""Approximate distinct counts, quantiles and frequent items using bounded-size sketches.

Each task pre-aggregates its own rows, so only the sketches are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.catalog import Catalog
from waxledger.functions.clock import day_of
from waxledger.functions.values import interval_to_seconds, to_int
from waxledger.operators.frequent import find_frequent_items
from waxledger.operators.joins import join_on, union_by_name
from waxledger.plans.normalize import trimmed_genres
from waxledger.reports.albums import with_artist
from waxledger.schema import ALBUM_KEY, ARTIST_KEY, FEEDS

# HyperLogLog with 2**14 registers has a standard error of 0.8%; small sets use less memory.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_BITS)


def profile_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, empty-string and distinct counts and the max length of each feed column.

    The password column is excluded. Only ``n_distinct`` is approximate. Each feed is read once.
    """
    profiles = union_by_name(
        feeds[name].select(
            F.lit(name).alias("feed"),
            F.array(*map(_profile_column, feed.public)).alias("columns"),
        )
        for name, feed in FEEDS.items()
    )
    return profiles.select("feed", F.inline("columns"))


def estimate_artist_owners(catalog: Catalog) -> DataFrame:
    """Return the exact ``n_copies`` owned and approximate distinct ``n_owners`` per artist."""
    return (
        with_artist(catalog.owned, catalog)
        .groupBy(*ARTIST_KEY)
        .agg(
            F.count("*").alias("n_copies"),
            F.hll_sketch_estimate(distinct_sketch("user_name")).alias("n_owners"),
        )
    )


def estimate_duration_quantiles(
    catalog: Catalog, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return exact ``n_tracks`` and approximate duration percentiles (seconds) per trimmed genre."""
    tracks = join_on(catalog.tracks, trimmed_genres(catalog.genres), ALBUM_KEY)
    fractions = [percentile / 100 for percentile in percentiles]
    summary = tracks.groupBy("genre").agg(
        F.count("*").alias("n_tracks"),
        F.percentile_approx(interval_to_seconds(), fractions, _QUANTILE_ACCURACY).alias(
            "seconds"
        ),
    )
    quantiles = [
        f"seconds[{i}] AS p{percentile}_seconds"
        for i, percentile in enumerate(percentiles)
    ]
    return summary.selectExpr("genre", "n_tracks", *quantiles)


def estimate_most_wished(
    raw_wishlist: DataFrame, min_support: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find frequently wishlisted albums and estimate their ``n_wishes``.

    Every album on at least a ``min_support`` fraction of the parseable wishlist rows is returned.
    Albums up to ``error`` below that threshold may appear as false positives. Each count is off
    by at most ``error`` times the number of rows.
    """
    year = to_int(F.col("release_year")).cast("string")
    albums = raw_wishlist.select(
        F.concat(year, F.lit(":"), "album_title").alias("album")
    )
    return (
        find_frequent_items(albums, "album", min_support, error)
        .select(F.split("album", ":", 2).alias("parts"), "count")
        .selectExpr(
            "parts[1] AS album_title",
            "int(parts[0]) AS release_year",
            "count AS n_wishes",
        )
    )


def estimate_active_actors(
    entries: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count entries and estimate distinct actors over trailing windows for each day with entries.

    One sketch is built per day; longer windows are unions of the daily sketches.
    """
    daily_sketches = entries.groupBy(day_of(F.col("changed_at")).alias("day")).agg(
        F.count("*").alias("n_entries"), distinct_sketch("actor").alias("actors")
    )
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
    )

    def estimate_actors(n_days: int) -> Column:
        merged_sketch = F.hll_union_agg(F.when(F.col("age") < n_days, F.col("actors")))
        return F.hll_sketch_estimate(merged_sketch).alias(f"actors_{n_days}d")

    daily_stats = exploded.groupBy(F.date_add("day", "age").alias("change_date")).agg(
        F.expr("max(n_entries) FILTER (WHERE age = 0) AS n_entries"),
        *map(estimate_actors, window_days),
    )
    return daily_stats.dropna(subset=["n_entries"])


def _profile_column(column: str) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull(column)).alias("n_null"),
        F.count_if(F.col(column) == "").alias("n_empty"),
        F.max(F.length(column)).alias("max_chars"),
        F.hll_sketch_estimate(distinct_sketch(column)).alias("n_distinct"),
    )
