"""Reports on user collections and wishlists.

Users are looked up by full name, which is not unique. All matching users are included, and the
results are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.catalog import Catalog
from waxledger.functions.values import is_known_year, nullify_unknown_year, rounded_mean
from waxledger.operators.joins import join_on, semi_join
from waxledger.operators.ranking import get_top_rows
from waxledger.reports.albums import edition_totals, compute_playing_times, with_artist
from waxledger.runtime.scratch import materialize
from waxledger.schema import ALBUM_KEY, ARTIST_KEY, EDITION_KEY, USER_KEY


def filter_users(catalog: Catalog, predicate: Column) -> DataFrame:
    """Return the key and full name of the users matching ``predicate``.

    The result is materialized. Otherwise Spark estimates it at the size of the full users table
    and starts shuffling ``owned`` and ``wishlist`` before it detects that it could broadcast it.
    """
    return materialize(catalog.users.filter(predicate).select(*USER_KEY, "full_name"))


def get_rows_for_person(catalog: Catalog, table: str, full_name: str) -> DataFrame:
    """Return the ``owned`` or ``wishlist`` rows of all users with exactly this full name."""
    return catalog.of_users(
        table, filter_users(catalog, F.col("full_name") == full_name)
    )


def shelves(catalog: Catalog) -> DataFrame:
    """Count owned copies per user and album as ``n_copies``."""
    return catalog.owned.groupBy(*USER_KEY, *ALBUM_KEY).agg(
        F.count("*").alias("n_copies")
    )


def owned_by_format(catalog: Catalog, full_name: str, format_name: str) -> DataFrame:
    """Return a person's copies in the given format, excluding unknown edition years."""
    owned_df = get_rows_for_person(catalog, "owned", full_name)
    return owned_df.filter(
        (F.col("format") == format_name) & is_known_year("edition_year")
    ).select("format", "album_title", "country", "edition_year")


def owned_by_condition(
    catalog: Catalog, name_like: str, conditions: Sequence[str]
) -> DataFrame:
    """Return copies in the given conditions owned by users whose name matches a LIKE pattern.

    Copies with an unknown release year or edition year are excluded.
    """
    owners_df = filter_users(catalog, F.col("full_name").like(name_like))
    owned_df = catalog.of_users("owned", owners_df).filter(
        F.col("condition").isin(*conditions)
        & is_known_year()
        & is_known_year("edition_year")
    )
    return join_on(owned_df, owners_df, USER_KEY).select(
        "full_name", *EDITION_KEY, "condition"
    )


def wishlist_artists(catalog: Catalog, full_name: str) -> DataFrame:
    """Return the title and artist of each album on a person's wishlist."""
    wishlist_df = get_rows_for_person(catalog, "wishlist", full_name)
    return with_artist(wishlist_df, catalog).select("album_title", *ARTIST_KEY)


def owned_if_wishing(catalog: Catalog, owner_name: str, wisher_name: str) -> DataFrame:
    """Return the owner's albums with a known year if the wisher's wishlist is non-empty.

    Each copy is listed once for every edition of its album. Use ``trade_matches`` to match owned
    copies against the wishlist.
    """
    owned_df = get_rows_for_person(catalog, "owned", owner_name).filter(is_known_year())
    return (
        join_on(owned_df, catalog.summary(edition_totals), ALBUM_KEY)
        .select(*ALBUM_KEY, F.explode(F.expr("sequence(1, n_editions)")))
        .select(*ALBUM_KEY)
        .filter(get_rows_for_person(catalog, "wishlist", wisher_name).exists())
    )


def trade_matches(catalog: Catalog, owner_name: str, wisher_name: str) -> DataFrame:
    """Return the owner's editions of albums on the wisher's wishlist with a known release year."""
    owned_df = get_rows_for_person(catalog, "owned", owner_name).filter(is_known_year())
    wishlist_keys_df = (
        get_rows_for_person(catalog, "wishlist", wisher_name)
        .select(*ALBUM_KEY)
        .distinct()
    )
    return semi_join(owned_df, wishlist_keys_df, ALBUM_KEY).select(*EDITION_KEY)


def longest_per_user(catalog: Catalog) -> DataFrame:
    """Return each user's albums with the longest duration, summed over all owned copies."""
    durations_df = join_on(
        shelves(catalog), compute_playing_times(catalog), ALBUM_KEY
    ).selectExpr(*USER_KEY, *ALBUM_KEY, "n_copies * total_seconds AS total_seconds")
    return get_top_rows(durations_df, "total_seconds", per=USER_KEY).orderBy(
        *USER_KEY, *ALBUM_KEY
    )


def collection_figures(catalog: Catalog) -> DataFrame:
    """Compute ``collection_stats`` for all owners, with null years if a user has no known year."""
    year = nullify_unknown_year()
    return catalog.owned.groupBy(*USER_KEY).agg(
        F.count("*").alias("n_editions"),
        F.min(year).alias("oldest_year"),
        F.max(year).alias("newest_year"),
        rounded_mean(year).cast("int").alias("mean_year"),
    )


def collection_stats(catalog: Catalog) -> DataFrame:
    """Return each user's copy count and the min, max and mean of their known release years.

    Users who own no copies with a known release year are excluded.
    """
    return catalog.summary(collection_figures).dropna(subset=["oldest_year"])


def top_collectors(catalog: Catalog) -> DataFrame:
    """Return the users who own the most copies, including ties."""
    counts_df = catalog.summary(collection_figures).select(*USER_KEY, "n_editions")
    return get_top_rows(counts_df, "n_editions")
