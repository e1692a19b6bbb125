"""Read-only data quality checks for issues that do not violate a constraint."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.catalog import Catalog
from waxledger.functions.text import comparable_title, name_stem
from waxledger.functions.values import is_known_year
from waxledger.operators.joins import flag_matches, join_on, semi_join, union_by_name
from waxledger.plans.normalize import normalize
from waxledger.plans.screening import BAD_PARENT, filter_accepted_rows, validate_feed
from waxledger.reports.albums import with_artist
from waxledger.runtime.scratch import materialize
from waxledger.schema import ALBUM_KEY, EDITION_KEY, FEEDS, USER_KEY


def find_spelling_variants(catalog: Catalog) -> DataFrame:
    """Find albums from the same year whose titles differ only in case, spacing or Unicode form.

    ``group_title`` is the group's lexicographically smallest title and ``n_variants`` its size.
    """
    group_key = ["compared", "release_year"]
    titles = materialize(
        catalog.albums.select(
            *ALBUM_KEY, comparable_title(F.col("album_title")).alias("compared")
        )
    )
    groups = titles.groupBy(*group_key).agg(
        F.min("album_title").alias("group_title"), F.count("*").alias("n_variants")
    )
    variants = join_on(titles, groups.filter("n_variants > 1"), group_key)
    return variants.select(*ALBUM_KEY, "group_title", "n_variants")


def find_editions_before_release(catalog: Catalog) -> DataFrame:
    """Find albums with a known edition year before their release year, and the earliest such year."""
    is_early = is_known_year("edition_year") & (
        F.col("edition_year") < F.col("release_year")
    )
    edition_stats = catalog.editions.groupBy(*ALBUM_KEY).agg(
        F.min(F.when(is_early, F.col("edition_year"))).alias("first_edition_year"),
        F.count_if(is_early).alias("n_early"),
        F.count("*").alias("n_editions"),
    )
    return edition_stats.filter("n_early > 0")


def find_merge_conflicts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find albums whose source rows have conflicting artists, of which the load keeps only one.

    These are often different albums that happen to share a title and year.
    """
    catalog = normalize(feeds)
    source_artists = (
        filter_accepted_rows(FEEDS["albums"], feeds["albums"], catalog)
        .groupBy(*ALBUM_KEY, F.col("artist_name").alias("dropped_artist"))
        .agg(F.count("*").alias("n_rows"))
    )
    conflicts = with_artist(source_artists, catalog).filter(
        "dropped_artist != artist_name"
    )
    return conflicts.selectExpr(
        *ALBUM_KEY, "artist_name AS kept_artist", "dropped_artist", "n_rows"
    )


def find_unlisted_editions(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find editions that registered users own but that are missing from the catalog.

    The load rejects those copies. ``n_owners`` counts the users who report owning the edition.
    ``n_other_years`` counts catalog editions that differ from it only by year, which would
    suggest a data entry error rather than a gap in the catalog. ``album_listed`` is false when
    the album itself is missing.
    """
    catalog = normalize(feeds)
    rejected = validate_feed(FEEDS["owned"], feeds["owned"], catalog).filter(
        F.col("outcome") == BAD_PARENT
    )
    owner_counts = rejected.groupBy(*EDITION_KEY).agg(
        F.count_distinct(*USER_KEY).alias("n_owners")
    )
    join_key = [*ALBUM_KEY, "format", "country"]
    edition_counts = catalog.editions.groupBy(*join_key).count()
    flagged = flag_matches(owner_counts, catalog.albums, ALBUM_KEY, "album_listed")
    return join_on(flagged, edition_counts, join_key, "left").selectExpr(
        *EDITION_KEY, "n_owners", "coalesce(count, 0) AS n_other_years", "album_listed"
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find feed files whose records duplicate those of an earlier file, line for line.

    Files are compared by record count and two sums of line hashes, to avoid collecting their lines.
    """
    fingerprint_cols = ["feed", "n_records", "sum_0", "sum_1"]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(salt), "line_no", "line").cast("decimal(38)")).alias(
            f"sum_{salt}"
        )
        for salt in range(2)
    ]
    files = materialize(
        lines.filter("line_no > 1")
        .groupBy("file_id", "feed")
        .agg(
            F.min("sent_at").alias("sent_at"),
            F.count("*").alias("n_records"),
            *hash_sums,
        )
    )
    first_file_id = F.min_by("file_id", F.struct("sent_at", "file_id")).alias(
        "first_file_id"
    )
    matched_files = join_on(
        files, files.groupBy(*fingerprint_cols).agg(first_file_id), fingerprint_cols
    )
    return matched_files.filter("file_id != first_file_id").select(
        "file_id", "feed", "sent_at", "n_records", "first_file_id"
    )


def find_unregistered_users(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find unregistered user names in the owned and wishlist feeds and count their dropped rows.

    ``candidates`` lists the registered names that differ only in case and trailing digits.
    """
    user_refs = union_by_name(
        feeds[name].select(*USER_KEY, F.lit(name).alias("feed"))
        for name in ("users", "owned", "wishlist")
    )
    user_counts = (
        user_refs.dropna()
        .groupBy(*USER_KEY)
        .agg(
            F.expr("bool_or(feed = 'users') AS registered"),
            F.expr("count_if(feed = 'owned') AS n_owned_rows"),
            F.expr("count_if(feed = 'wishlist') AS n_wish_rows"),
        )
    )
    users = materialize(user_counts.withColumn("stem", name_stem(F.col("user_name"))))
    unregistered = users.filter("NOT registered")
    # Semi-join first so candidate lists are built only for stems that appear in the result.
    candidates = (
        semi_join(
            users.filter("registered"), unregistered.select("stem").distinct(), ["stem"]
        )
        .groupBy("stem")
        .agg(F.sort_array(F.collect_list("user_name")).alias("candidates"))
    )
    return join_on(unregistered, candidates, ["stem"], "left").selectExpr(
        *USER_KEY,
        "n_owned_rows",
        "n_wish_rows",
        "coalesce(candidates, array()) AS candidates",
    )
