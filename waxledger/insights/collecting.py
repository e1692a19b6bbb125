"""Ownership and wishlist summaries by user, album and copy attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.catalog import Catalog
from waxledger.operators.joins import join_on, repartition_for_fanout, union_by_name
from waxledger.plans.normalize import trimmed_genres
from waxledger.reports.albums import edition_totals, compute_playing_times, with_artist
from waxledger.reports.collectors import shelves
from waxledger.runtime.scratch import materialize
from waxledger.schema import ALBUM_KEY, ARTIST_KEY, USER_KEY


def build_user_album_interactions(catalog: Catalog) -> DataFrame:
    """Return one row per user and owned or wishlisted album, with ``n_copies`` and ``wished``."""
    interactions = union_by_name(
        df.select(*USER_KEY, *ALBUM_KEY, F.lit(wished).alias("wished"))
        for df, wished in ((catalog.owned, False), (catalog.wishlist, True))
    )
    return interactions.groupBy(*USER_KEY, *ALBUM_KEY).agg(
        F.count_if(~F.col("wished")).alias("n_copies"),
        F.bool_or("wished").alias("wished"),
    )


def genre_counts(user_albums: DataFrame, catalog: Catalog) -> DataFrame:
    """Count owned albums per user and trimmed genre as ``n_albums``."""
    user_album_genres = join_on(user_albums, trimmed_genres(catalog.genres), ALBUM_KEY)
    return user_album_genres.groupBy(*USER_KEY, "genre").agg(
        F.count("*").alias("n_albums")
    )


def compute_supply_and_demand(catalog: Catalog) -> DataFrame:
    """Count editions, copies, owners, wishlisting users and unmet demand per album.

    ``n_unmet`` counts wishlisting users who own no copy; ``demand_ratio`` is that count per owner.
    """
    interaction_counts = (
        build_user_album_interactions(catalog)
        .groupBy(*ALBUM_KEY)
        .agg(
            F.sum("n_copies").alias("n_copies"),
            F.expr("count_if(n_copies > 0) AS n_owners"),
            F.expr("count_if(wished) AS n_wishers"),
            F.expr("count_if(wished AND n_copies = 0) AS n_unmet"),
        )
    )
    return (
        catalog.albums.select(*ALBUM_KEY)
        .join(edition_totals(catalog), ALBUM_KEY, "left")
        .join(interaction_counts, ALBUM_KEY, "left")
        .fillna(0)
        .withColumn("demand_ratio", F.try_divide("n_unmet", "n_owners"))
    )


def compute_discography_completion(catalog: Catalog) -> DataFrame:
    """Count total, owned and wishlist-only albums for each artist in each user's collection."""
    user_artist_counts = (
        with_artist(build_user_album_interactions(catalog), catalog)
        .groupBy(*USER_KEY, *ARTIST_KEY)
        .agg(
            F.expr("count_if(n_copies > 0) AS n_owned"),
            F.expr("count_if(n_copies = 0) AS n_wished"),
        )
        .filter("n_owned > 0")
    )
    album_counts = catalog.albums.groupBy(*ARTIST_KEY).agg(
        F.count("*").alias("n_albums")
    )
    return join_on(user_artist_counts, album_counts, ARTIST_KEY).selectExpr(
        *USER_KEY,
        *ARTIST_KEY,
        "n_albums",
        "n_owned",
        "n_wished",
        "n_owned = n_albums AS complete",
    )


def build_collection_profiles(catalog: Catalog) -> DataFrame:
    """Summarize each user's copies, albums, artists, playing time, wishlist size and top genre.

    An album counts once towards playing time and genres, however many copies the user has.
    """
    user_albums = materialize(shelves(catalog))
    album_details = catalog.albums.join(
        compute_playing_times(catalog), ALBUM_KEY, "left"
    )
    collection_totals = (
        join_on(user_albums, album_details, ALBUM_KEY)
        .groupBy(*USER_KEY)
        .agg(
            F.sum("n_copies").alias("n_editions"),
            F.count("*").alias("n_albums"),
            F.count_distinct(*ARTIST_KEY).alias("n_artists"),
            F.sum("total_seconds").alias("total_seconds"),
        )
    )
    wishlist_counts = catalog.wishlist.groupBy(*USER_KEY).agg(
        F.count("*").alias("n_wishes")
    )
    top_genre_expr = F.min_by("genre", F.struct(-F.col("n_albums"), "genre")).alias(
        "top_genre"
    )
    top_genres = (
        genre_counts(user_albums, catalog).groupBy(*USER_KEY).agg(top_genre_expr)
    )
    profiles = catalog.users.select(*USER_KEY)
    for summary in (collection_totals, wishlist_counts, top_genres):
        profiles = profiles.join(summary, USER_KEY, "left")
    return profiles.fillna(0)


def build_ownership_cube(catalog: Catalog) -> DataFrame:
    """Count copies and distinct owners by format, country and condition, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: format (4), country (2), condition (1).
    """
    dimensions = ["format", "country", "condition"]
    user_counts = catalog.owned.groupBy(*dimensions, *USER_KEY).count()
    dim_bits = zip(dimensions, (4, 2, 1))
    dim_exprs = [
        f"if((rolled_up & {bit}) = 0, {dim}, null) AS {dim}" for dim, bit in dim_bits
    ]
    # Partition by user so owners are counted within each partition and only totals are shuffled.
    user_cube = (
        repartition_for_fanout(user_counts, USER_KEY)
        .withColumn("rolled_up", F.expr("explode(sequence(0, 7))"))
        .selectExpr(*USER_KEY, "rolled_up", *dim_exprs, "count")
        .groupBy(*USER_KEY, "rolled_up", *dimensions)
        .agg(F.sum("count").alias("n_copies"))
    )
    return user_cube.groupBy("rolled_up", *dimensions).agg(
        F.sum("n_copies").alias("n_copies"), F.count("*").alias("n_owners")
    )
