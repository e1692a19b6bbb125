"""A single interface to the eight catalog tables, independent of their data source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from waxledger.operators.joins import join_on, semi_join
from waxledger.schema import ALBUM_KEY, USER_KEY

SummaryBuilder = Callable[["Catalog"], DataFrame]


class Catalog:
    """Catalog tables by name. Tables are resolved lazily, so unused ones cost nothing.

    Jobs assume unique keys and referential integrity. Both hold for a catalog normalised
    from feeds and for every published catalog.
    """

    def __init__(self, resolve: Callable[[str], DataFrame]):
        self._resolve = resolve
        self._tables: dict[str, DataFrame] = {}
        self._summaries: dict[SummaryBuilder, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._resolve(name)
        return self._tables[name]

    def use_stored(self, name: str, df: DataFrame) -> None:
        """Register a materialized copy of a table, so later reads do not recompute it."""
        self._tables[name] = df

    def summary(self, builder: SummaryBuilder) -> DataFrame:
        """Return the materialized summary if one is registered, otherwise build it."""
        return self._summaries[builder] if builder in self._summaries else builder(self)

    def use_summary(self, builder: SummaryBuilder, df: DataFrame) -> None:
        """Register a materialized result for later ``summary`` calls with this builder."""
        self._summaries[builder] = df

    def of_users(self, name: str, users: DataFrame) -> DataFrame:
        """Filter ``owned`` or ``wishlist`` to ``users``, which must be distinct catalog users."""
        return semi_join(self[name], users, USER_KEY)

    def numbered_links(
        self, name: str, user_ids: DataFrame, album_ids: DataFrame
    ) -> DataFrame:
        """Return the distinct (user ID, album ID) pairs in ``owned`` or ``wishlist``.

        ``user_ids`` and ``album_ids`` must contain each catalog key once, with its numeric ID.
        """
        id_pairs = encode_user_item_ids(self[name], user_ids, album_ids, ALBUM_KEY)
        return id_pairs.distinct() if name == "owned" else id_pairs

    @property
    def artists(self) -> DataFrame:
        return self["artists"]

    @property
    def albums(self) -> DataFrame:
        return self["albums"]

    @property
    def genres(self) -> DataFrame:
        return self["genres"]

    @property
    def tracks(self) -> DataFrame:
        return self["tracks"]

    @property
    def editions(self) -> DataFrame:
        return self["editions"]

    @property
    def users(self) -> DataFrame:
        return self["users"]

    @property
    def owned(self) -> DataFrame:
        return self["owned"]

    @property
    def wishlist(self) -> DataFrame:
        return self["wishlist"]


def encode_user_item_ids(
    df: DataFrame, user_ids: DataFrame, item_ids: DataFrame, item_key: list[str]
) -> DataFrame:
    """Map user and item keys to numeric IDs. The wide item key joins first to shuffle it only once."""
    df = join_on(df.select(*USER_KEY, *item_key), item_ids, item_key).drop(*item_key)
    return join_on(df, user_ids, USER_KEY).drop(*USER_KEY)
