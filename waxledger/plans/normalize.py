"""Build the catalog tables from the accepted feed rows.

Deduplication keeps the row with the lowest values for each key, so the result does not depend on
row order or on the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.catalog import Catalog, encode_user_item_ids
from waxledger.functions.values import split_genres
from waxledger.operators.constraints import flag_possible_duplicates
from waxledger.operators.joins import is_large, join_on
from waxledger.operators.ranking import deduplicate_by_key
from waxledger.plans.screening import (
    POSSIBLE_DUPLICATE_COLUMN,
    accepted,
    filter_accepted_rows,
    validate_feed,
    filter_well_formed_rows,
)
from waxledger.runtime.scratch import materialize
from waxledger.schema import (
    ALBUM_KEY,
    ALBUM_IDS,
    EDITION_KEY,
    FEEDS,
    LOADED_TABLES,
    SOURCE_ID_KEY,
    Table,
)

# Tables with many rows per parent, wide keys and few duplicates.
_LARGE_TABLES = ("tracks", "owned", "wishlist")


def normalize(feeds: Mapping[str, DataFrame]) -> Catalog:
    """Return a lazily evaluated catalog over the feeds. Only large feeds need scratch space."""
    return _FeedCatalog(feeds)


class _FeedCatalog(Catalog):
    def __init__(self, feeds: Mapping[str, DataFrame]):
        super().__init__(self._build)
        self._feeds = feeds

    def of_users(self, name: str, users: DataFrame) -> DataFrame:
        """Validate the feed against only the given users, to avoid shuffling other users' rows."""
        parents = Catalog(lambda table: users if table == "users" else self[table])
        return _deduplicate_table(
            LOADED_TABLES[name],
            filter_accepted_rows(FEEDS[name], self._feeds[name], parents),
        )

    def numbered_links(
        self, name: str, users: DataFrame, albums: DataFrame
    ) -> DataFrame:
        """Encode the feed as user and item IDs. The ID lookup joins also drop orphan rows."""
        well_formed_df = filter_well_formed_rows(FEEDS[name], self._feeds[name])
        if name == "owned":
            editions = join_on(self.editions, albums, ALBUM_KEY)
            return encode_user_item_ids(
                well_formed_df, users, editions, EDITION_KEY
            ).distinct()
        return encode_user_item_ids(well_formed_df, users, albums, ALBUM_KEY).distinct()

    def _build(self, name: str) -> DataFrame:
        table = LOADED_TABLES[name]
        feed = FEEDS[table.feed]
        raw_df = self._feeds[table.feed]
        if name in ("owned", "wishlist") and is_large(raw_df):
            return build_table(table, accepted(validate_feed(feed, raw_df, self)), self)
        return build_table(table, filter_accepted_rows(feed, raw_df, self), self)


def build_table(table: Table, accepted_df: DataFrame, parents: Catalog) -> DataFrame:
    """Build a deduplicated table from the typed, accepted rows of its feed.

    For high-volume tables with large inputs, only possible duplicates are shuffled. They are
    flagged here unless validation has already flagged them.
    """
    candidates = _build_candidate_rows(table, accepted_df, parents)
    if POSSIBLE_DUPLICATE_COLUMN not in accepted_df.columns:
        if table.name not in _LARGE_TABLES or not is_large(accepted_df):
            return _deduplicate_table(table, candidates)
        materialized_df = materialize(candidates.select(*table.columns), dense=True)
        candidates = flag_possible_duplicates(
            materialized_df, table.key, POSSIBLE_DUPLICATE_COLUMN
        )
    unique_df = candidates.filter(~F.col(POSSIBLE_DUPLICATE_COLUMN)).select(
        *table.columns
    )
    return unique_df.union(
        _deduplicate_table(table, candidates.filter(POSSIBLE_DUPLICATE_COLUMN))
    )


def trimmed_genres(genres: DataFrame) -> DataFrame:
    """Trim genre names and drop empty ones, so that genres match regardless of list position.

    The ``genres`` table preserves the space after each comma in the source list.
    """
    return (
        genres.select(*ALBUM_KEY, F.trim("genre").alias("genre"))
        .filter("genre != ''")
        .distinct()
    )


def _deduplicate_table(table: Table, candidates: DataFrame) -> DataFrame:
    df = candidates.select(*table.columns)
    return deduplicate_by_key(df, table.key) if table.values else df.distinct()


def _build_candidate_rows(table: Table, df: DataFrame, parents: Catalog) -> DataFrame:
    """Transform feed rows into rows for the target table, without deduplicating."""
    if table.name == "genres":
        return df.withColumn("genre", F.explode(split_genres(F.col("genres"))))
    if table.name in ("tracks", "editions"):
        return join_on(df, parents[ALBUM_IDS.name], SOURCE_ID_KEY)
    if table == ALBUM_IDS:
        return df.dropna(subset=SOURCE_ID_KEY)
    return df
