"""The data model: input feeds, catalog tables, their keys and the schemas of post-load logs."""

from __future__ import annotations

from dataclasses import dataclass, field

ARTIST_KEY = ["artist_name"]
USER_KEY = ["user_name"]
ALBUM_KEY = ["album_title", "release_year"]
EDITION_KEY = [*ALBUM_KEY, "format", "edition_year", "country"]
COPY_KEY = [*USER_KEY, *EDITION_KEY]
WISH_KEY = [*ALBUM_KEY, *USER_KEY]
SOURCE_ID_KEY = ["album_id"]

PASSWORD_COLUMN = "password"

# Types of non-string catalog columns. A column name has the same type in every table.
_COLUMN_TYPES = {
    "release_year": "int",
    "edition_year": "int",
    "duration": "interval day to second",
}


@dataclass(frozen=True)
class Feed:
    """The schema of a delimited feed. Columns are in file order and are all nullable strings."""

    name: str
    columns: list[str]
    key: list[str]
    optional: list[str] = field(default_factory=list)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]

    @property
    def numeric(self) -> list[str]:
        """The columns parsed as years or durations during a load."""
        return [column for column in self.columns if column in _COLUMN_TYPES]

    @property
    def public(self) -> list[str]:
        """The columns that may appear in query results and quarantine tables."""
        return [column for column in self.columns if column != PASSWORD_COLUMN]


@dataclass(frozen=True)
class Table:
    """A typed table definition with its primary key and source feed."""

    name: str
    feed: str
    key: list[str]
    values: list[str] = field(default_factory=list)
    optional: list[str] = field(default_factory=list)

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.values]

    @property
    def layout(self) -> list[str]:
        """The sort order for large tables: user, year, title, then the remaining key columns."""
        leading_columns = [
            column for column in (*USER_KEY, *reversed(ALBUM_KEY)) if column in self.key
        ]
        return [
            *leading_columns,
            *[column for column in self.key if column not in leading_columns],
        ]

    @property
    def types(self) -> dict[str, str]:
        return {column: _COLUMN_TYPES.get(column, "string") for column in self.columns}

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]


@dataclass(frozen=True)
class ForeignKey:
    """A reference from a child table to its parent's primary key, using the same column names.

    Deleting a referenced parent is always blocked (ON DELETE RESTRICT). Parent key updates
    propagate to the child if ``cascades`` is set (ON UPDATE CASCADE) and are blocked otherwise.
    """

    child: str
    parent: str
    cascades: bool = True

    @property
    def columns(self) -> list[str]:
        return TABLES[self.parent].key


FEEDS = {
    feed.name: feed
    for feed in (
        Feed(
            "albums",
            [
                "album_id",
                *ALBUM_KEY,
                "artist_id",
                "artist_name",
                "artist_url",
                "genres",
                "cover_url",
            ],
            key=ALBUM_KEY,
            optional=["album_id", "artist_id", "artist_url", "genres", "cover_url"],
        ),
        Feed(
            "tracks",
            ["album_id", "track_title", "duration"],
            key=["album_id", "track_title"],
            optional=["album_id"],
        ),
        Feed(
            "editions",
            ["album_id", "edition_year", "country", "format"],
            key=["album_id", "edition_year", "country", "format"],
            optional=["album_id"],
        ),
        Feed(
            "users", ["full_name", "user_name", "email", PASSWORD_COLUMN], key=USER_KEY
        ),
        Feed(
            "owned",
            [*USER_KEY, *ALBUM_KEY, "edition_year", "country", "format", "condition"],
            key=[*USER_KEY, *ALBUM_KEY, "edition_year", "country", "format"],
            optional=["condition"],
        ),
        Feed("wishlist", [*USER_KEY, *ALBUM_KEY], key=[*USER_KEY, *ALBUM_KEY]),
    )
}

TABLES = {
    table.name: table
    for table in (
        Table("artists", "albums", ARTIST_KEY, ["artist_url"], optional=["artist_url"]),
        Table(
            "albums",
            "albums",
            ALBUM_KEY,
            ["cover_url", "artist_name"],
            optional=["cover_url"],
        ),
        Table("genres", "albums", [*ALBUM_KEY, "genre"]),
        Table("tracks", "tracks", ["track_title", *ALBUM_KEY], ["duration"]),
        Table("editions", "editions", EDITION_KEY),
        Table("users", "users", USER_KEY, ["full_name", "email", PASSWORD_COLUMN]),
        Table("owned", "owned", COPY_KEY, ["condition"], optional=["condition"]),
        Table("wishlist", "wishlist", WISH_KEY),
    )
}

# Tracks and editions reference their album by source id. This lookup table maps those ids to album
# keys; it is stored alongside the catalog so that later loads can resolve them too.
ALBUM_IDS = Table("album_ids", "albums", [*SOURCE_ID_KEY, *ALBUM_KEY])

LOADED_TABLES = {**TABLES, ALBUM_IDS.name: ALBUM_IDS}

FOREIGN_KEYS = (
    ForeignKey("albums", "artists"),
    ForeignKey("tracks", "albums"),
    ForeignKey("editions", "albums", cascades=False),
    ForeignKey("owned", "users"),
    ForeignKey("owned", "editions"),
    ForeignKey("wishlist", "users"),
    ForeignKey("wishlist", "albums"),
)

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

# Condition grades for an owned copy, from best to worst.
CONDITION_GRADES = ["M", "NM", "EX", "VG+", "VG", "G", "F"]

LOG_SCHEMAS = {
    "feed_lines": "file_id bigint, feed string, sent_at timestamp_ntz, line_no bigint, line string",
    "collection_changes": (
        "change_id bigint, changed_at timestamp_ntz, actor string, table_name string, "
        "operation string, user_name string, album_title string, release_year int, "
        "format string, edition_year int, country string, condition string"
    ),
    "key_requests": (
        "request_id bigint, table_name string, operation string, "
        "old_name string, old_release_year int, old_format string, old_edition_year int, "
        "old_country string, "
        "new_name string, new_release_year int, new_format string, new_edition_year int, "
        "new_country string"
    ),
    "audit_log": (
        "audit_id bigint, table_name string, operation string, actor string, "
        "changed_at timestamp_ntz"
    ),
}


def get_referencing_foreign_keys(table: str) -> list[ForeignKey]:
    """Return the foreign keys that reference ``table``."""
    return [fk for fk in FOREIGN_KEYS if fk.parent == table]


def get_foreign_keys(table: str) -> list[ForeignKey]:
    """Return the foreign keys defined on ``table``."""
    return [fk for fk in FOREIGN_KEYS if fk.child == table]
