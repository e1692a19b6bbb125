"""Expressions that parse feed strings into years, durations and genres.

Unparseable input yields null instead of an error. Spark may evaluate a cast on rows that a later
join discards, so invalid rows must be rejected by the load rather than by the expression.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_FRAGMENT = r"\s*+[+-]?[0-9]++\s*+"
_INTEGER_PATTERN = rf"\A{_INTEGER_FRAGMENT}\z"
_DURATION_PATTERN = rf"\A{_INTEGER_FRAGMENT}:{_INTEGER_FRAGMENT}(?::|\z)"

# Characters removed from a genre list before it is split on commas.
_GENRE_PUNCTUATION = "[]&/'"


def to_int(text: Column) -> Column:
    """Parse ASCII digits, with optional sign and surrounding whitespace, as a 32-bit integer."""
    number = text.try_cast("int")
    # The cast alone would also accept control characters. A four-byte, four-digit value cannot
    # contain any, so this fast path skips the regex for nearly every year.
    is_four_digit_year = (F.octet_length(text) == 4) & (number >= 1000)
    return F.when(is_four_digit_year | text.rlike(_INTEGER_PATTERN), number)


def split_duration(text: Column) -> tuple[Column, Column]:
    """Return the first two colon-separated parts of a duration; missing parts are empty strings."""
    colon = F.lit(":")
    return F.split_part(text, colon, F.lit(1)), F.split_part(text, colon, F.lit(2))


def parse_duration(text: Column) -> Column:
    """Parse ``minutes:seconds`` as an interval. Either may exceed 59; extra parts are ignored."""
    minutes, seconds = (part.try_cast("int") for part in split_duration(text))
    return F.when(
        text.rlike(_DURATION_PATTERN), F.make_dt_interval(mins=minutes, secs=seconds)
    )


def parse_numeric_column(column: str) -> Column:
    """Parse a numeric feed column as a duration or a year, depending on its name."""
    parse = parse_duration if column == "duration" else to_int
    return parse(F.col(column))


def interval_to_seconds(duration_col: str = "duration") -> Column:
    """Convert an interval column to whole seconds."""
    return F.col(duration_col).cast("long")


def strip_genre_list(text: Column) -> Column:
    """A genre list such as ``['Rock', 'Pop']`` without its punctuation, commas excepted."""
    return F.translate(text, _GENRE_PUNCTUATION, "")


def split_genres(text: Column) -> Column:
    """Split a genre list without trimming; items after the first usually have a leading space."""
    return F.split(strip_genre_list(text), ",")


def is_known_year(year_col: str = "release_year") -> Column:
    """Check whether a year is known. Years are key columns, so unknown is 0 rather than null."""
    return F.col(year_col) > 0


def nullify_unknown_year(year_col: str = "release_year") -> Column:
    """Replace unknown years with null so that aggregates ignore them."""
    return F.when(is_known_year(year_col), F.col(year_col))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether at least one of the columns is null."""
    return F.expr(" OR ".join(f"`{column}` IS NULL" for column in columns))


def rounded_mean(value: Column) -> Column:
    """Aggregate non-negative integers to their mean, rounded half up with no floating-point error."""
    count = F.count(value)
    return F.when(
        count > 0, F.call_function("div", F.sum(value) * 2 + count, count * 2)
    )
