"""Generate a small landing dataset with many edge cases.

All data, including the accounts, passwords and malformed lines, is synthetic. Values are
sampled from short lists so that key collisions and ties are common.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from waxledger.reports.queries import DEFAULT_REPORT_PARAMETERS
from waxledger.schema import FEEDS

COMBINING_ACCENT = "\N{COMBINING ACUTE ACCENT}"
MALFORMED_HEADER = '\N{BYTE ORDER MARK}head"er'

TITLES = [
    *[
        "Echo",
        "Echo ",
        "echo",
        " ECHO",
        "Café  Noir",
        f"Cafe{COMBINING_ACCENT} Noir",
        "",
        "NULL",
        "007",
    ],
    *[
        '12" Mix',
        "a;b",
        "back\\",
        "two\nlines",
        "\U0001f3b5",
        "～",
        "Zed",
        "b",
        "B",
        "á",
    ],
]
YEARS = [
    "1970",
    "1971",
    "01971",
    " 1972",
    "+1999",
    "2000\t",
    "0",
    "-5",
    "1969",
    "2147483647",
]
BAD_YEARS = ["", "19??", "1987.0", "2147483648", "１９", "1971\x00", "\x1f1971", "- 1"]
DURATIONS = [
    "3:07",
    "3:07",
    "75:61",
    "1:02:03",
    " 2:+5 ",
    "0:00",
    "-1:30",
    "2147483647:59",
]
BAD_DURATIONS = ["", "7", "4:", ":30", "3.45", "1:2x", "2147483648:0"]
GENRE_LISTS = [
    *[
        "['Electronic']",
        "['Rock', 'Electronic']",
        "['Electronic', 'Pop', 'Pop']",
        "[]",
        "",
    ],
    *[
        "['Folk, World, & Country']",
        "Rock,electronic",
        "[\"Kid's Songs\", 'Funk / Soul']",
    ],
]
ARTISTS = ["Abba Cab", "abba cab", "", "The Zeds", "Örn", "Solo"]
FORMATS = ["Vinyl", "Vinyl", "CD", "vinyl", "Vinyl "]
COUNTRIES = ["Here", "There, Isles of", ""]
CONDITIONS = ["M", "NM", "EX", "VG+", "VG", "G", "F", "nm", "", None]
FULL_NAMES = [
    DEFAULT_REPORT_PARAMETERS.owner,
    DEFAULT_REPORT_PARAMETERS.wisher,
    "Ana Quélmez Vazmira",
    f"Bo Que{COMBINING_ACCENT}lmez Vazmira",
    "",
]
USER_NAMES = [
    "ann",
    "Ann",
    "ann1",
    "ann22",
    "",
    "7",
    "émile",
    f"e{COMBINING_ACCENT}mile",
    "bo ",
    "bo",
]
USER_NAMES += [f"user_{letter}" for letter in "abcdefghij"]
UNKNOWN_NAMES = ["ann3", "ANN", "42", "nobody", "ann1\n"]

# North American daylight saving time starts a few hours after this timestamp.
START = datetime(2025, 3, 8, 23)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every landing table, keyed by table name."""
    generator = _RowGenerator(Random(seed))
    feeds = {
        f"raw_{name}": generator.feed(name, size)
        for name, size in generator.FEED_SIZES.items()
    }
    return {
        **feeds,
        "feed_lines": generator.feed_lines(),
        "collection_changes": generator.collection_changes(),
        "key_requests": generator.key_requests(),
        "audit_log": generator.audit_log(),
    }


class _RowGenerator:
    FEED_SIZES = {
        "albums": 90,
        "tracks": 400,
        "editions": 120,
        "users": 45,
        "owned": 600,
        "wishlist": 170,
    }

    def __init__(self, rng: Random):
        self.random, pick = rng, rng.choice
        self.pick = pick
        self.albums = [(str(n % 36), pick(TITLES), pick(YEARS)) for n in range(44)]
        self.editions = [
            (
                pick(self.albums[: pick([4, 24])]),
                pick(YEARS),
                pick(COUNTRIES),
                pick(FORMATS),
            )
            for _ in range(60)
        ]

    def feed(self, name: str, size: int) -> list[tuple]:
        rows = [self._with_nulls(getattr(self, f"_{name}_row")()) for _ in range(size)]
        return rows + self.random.sample(rows, size // 10)

    def feed_lines(self) -> list[tuple]:
        self.albums += [(str(n), self.pick(TITLES), "2020") for n in (1, 2, 90, 91)]
        lines = [
            (1, "owned", START, 1, "only;a;header"),
            (2, "labels", START, 2, "x;y"),
        ]
        for file_id, name in enumerate([*FEEDS] * 2, start=3):
            sent_at = START - timedelta(days=self.random.randrange(2))
            records = [MALFORMED_HEADER, *map(self._line, self.feed(name, 25))]
            lines += [
                (file_id, name, sent_at, n, line)
                for n, line in enumerate(records, start=1)
            ]
        return lines

    def collection_changes(self) -> list[tuple]:
        rows = []
        for change_id in range(-3, 500):
            (_, title, year), edition_year, country, medium = self.pick(
                self.editions[:14]
            )
            user = self.pick(USER_NAMES[:8] + UNKNOWN_NAMES[:1])
            key = (user, title, int(year), medium, int(edition_year), country)
            changed_at = START + timedelta(days=self.pick([0, 1, 2, 9, 30, 31, 61]))
            changed_at += timedelta(microseconds=self.pick([0, 0, 1]))
            actor = self.pick(["ann", "ann", "", "\U0001f3b5" * 100, "x" * 101])
            table = self.pick(["owned"] * 6 + ["wishlist"] * 5 + ["Owned"])
            operation = self.pick(
                ["INSERT"] * 5 + ["UPDATE", "DELETE"] * 2 + ["insert"]
            )
            values = (*self._with_nulls(key), self.pick(CONDITIONS))
            rows.append((change_id, changed_at, actor, table, operation, *values))
        return rows + self.random.sample(rows, 60)

    def key_requests(self) -> list[tuple]:
        rows = []
        for request_id in range(500):
            table = self.pick(["artists", *["users"] * 3, *["albums", "editions"] * 7])
            operation = self.pick([*["DELETE"] * 5, *["UPDATE"] * 2, "delete"])
            old_key = self._key(table)
            new_key = list(self._key(table))
            if self.random.random() < 0.6:
                new_key[4 if table == "editions" else 0] = (
                    f"new {self.random.randrange(25)}"
                )
            rows.append(
                (request_id, table, operation, *self._with_nulls((*old_key, *new_key)))
            )
        return rows + [(1000 + n, *row[1:]) for n, row in enumerate(rows[:40])]

    def audit_log(self) -> list[tuple]:
        def random_timestamp() -> datetime:
            day_offset = timedelta(days=self.pick([0, 0, 0, 6, 7, 29, 30, -25_000]))
            minutes = self.pick([10, 30]) * self.random.randrange(14)
            return (
                START
                + day_offset
                + timedelta(minutes=minutes, microseconds=self.pick([0, 0, 0, 120]))
            )

        tables = ["owned", "users", ""]
        operations = ["INSERT", "DELETE", "delete"]
        return [
            (
                3 * n,
                self.pick(tables),
                self.pick(operations),
                self.pick(USER_NAMES[:5]),
                random_timestamp(),
            )
            for n in range(300)
        ]

    def _albums_row(self) -> tuple:
        album_id, title, year = self.pick(self.albums)
        url, cover = (self.pick([None, "", "a", "b"]) for _ in range(2))
        artist = ("0", self.pick(ARTISTS), url)
        return (
            album_id,
            title,
            self._year(year),
            *artist,
            self.pick(GENRE_LISTS),
            cover,
        )

    def _tracks_row(self) -> tuple:
        album_id = self.pick([self.pick(self.albums[:30])[0]] * 19 + ["90", " 1"])
        return (
            album_id,
            self.pick([*TITLES, " "]),
            self.pick(DURATIONS * 5 + BAD_DURATIONS),
        )

    def _editions_row(self) -> tuple:
        album, edition_year, country, medium = self.pick(self.editions)
        return (
            self.pick([album[0]] * 19 + ["91"]),
            self._year(edition_year),
            country,
            medium,
        )

    def _users_row(self) -> tuple:
        email = self.pick(
            ["", " ", "A{}@example.org ", "a{}@example.org", "a{}@example.org"]
        )
        email = email.format(self.random.randrange(20))
        user_index = self.random.randrange(len(USER_NAMES))
        full_name = self.pick([FULL_NAMES[user_index % len(FULL_NAMES)]] * 5 + ["Zoe"])
        return (full_name, USER_NAMES[user_index], email, self.pick(["pw-1", "pw-2"]))

    def _owned_row(self) -> tuple:
        (_, title, year), edition_year, country, medium = self.pick(self.editions[:54])
        user = self.pick(USER_NAMES[:-2] * 3 + UNKNOWN_NAMES)
        years = (self._year(year), self._year(edition_year))
        return (user, title, *years, country, medium, self.pick(CONDITIONS))

    def _wishlist_row(self) -> tuple:
        _, title, year = self.pick(self.albums[:38])
        return (self.pick(USER_NAMES[:-2] * 3 + UNKNOWN_NAMES), title, self._year(year))

    def _key(self, table: str) -> tuple:
        album, edition_year, country, medium = self.pick(self.editions)
        _, title, year = self.pick(self.albums) if table == "albums" else album
        name = self.pick({"users": USER_NAMES, "artists": ARTISTS}.get(table, [title]))
        return (name, int(year), medium, int(edition_year), country)

    def _year(self, year: str) -> str:
        return self.pick(BAD_YEARS) if self.random.random() < 0.05 else year

    def _with_nulls(self, row: tuple) -> tuple:
        return tuple(None if self.random.random() < 0.02 else value for value in row)

    def _line(self, row: tuple) -> str:
        def format_field(value: str | None) -> str:
            if value is None:
                return "NULL"
            return self.pick(
                [value, '"' + value.replace('"', '""') + '"', f'{value}""']
            )

        line = ";".join(map(format_field, row)).replace("\n", " ")
        return self.pick([line] * 12 + [line + ";", line + '"', ""])
