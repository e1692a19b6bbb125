"""Validation rules that assign an outcome to each feed row.

A row is skipped when it is out of scope (its album id or user is unknown, or it is a track
without title or duration) and bad when it is in scope but cannot be stored. Only bad rows make a
strict load fail.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.catalog import Catalog
from waxledger.functions.values import any_null, parse_numeric_column
from waxledger.operators.constraints import flag_possible_duplicates
from waxledger.operators.joins import (
    flag_bloom_matches,
    flag_matches,
    is_large,
    semi_join,
    union_by_name,
)
from waxledger.runtime.scratch import materialize
from waxledger.schema import (
    ALBUM_KEY,
    ALBUM_IDS,
    EDITION_KEY,
    SOURCE_ID_KEY,
    USER_KEY,
    Feed,
)

ACCEPTED = "accepted"
SKIPPED_UNKNOWN = "skipped_unknown"
SKIPPED_INCOMPLETE = "skipped_incomplete"
BAD_NULL = "bad_null"
BAD_NUMBER = "bad_number"
BAD_PARENT = "bad_parent"
BAD_OUTCOMES = [BAD_NULL, BAD_NUMBER, BAD_PARENT]

# The first matching outcome takes precedence.
_OUTCOME_PRECEDENCE = [SKIPPED_UNKNOWN, SKIPPED_INCOMPLETE, *BAD_OUTCOMES]

POSSIBLE_DUPLICATE_COLUMN = "may_repeat"

# Child feeds whose rows already contain the primary key of their target table.
_KEYED_FEEDS = ("owned", "wishlist")


@dataclass(frozen=True)
class ReferenceCheck:
    """A referential integrity check on feed columns, with the outcome for rows that fail it."""

    feed: str
    parent: str
    columns: list[str]
    outcome: str

    def targets(self, catalog: Catalog) -> DataFrame:
        """Return the distinct parent keys that the columns may reference."""
        if self.columns == SOURCE_ID_KEY:
            return catalog[ALBUM_IDS.name].select(*SOURCE_ID_KEY).distinct()
        return catalog[self.parent].select(*self.columns)


REFERENCE_CHECKS = (
    ReferenceCheck("tracks", "albums", SOURCE_ID_KEY, SKIPPED_UNKNOWN),
    ReferenceCheck("editions", "albums", SOURCE_ID_KEY, SKIPPED_UNKNOWN),
    ReferenceCheck("owned", "users", USER_KEY, SKIPPED_UNKNOWN),
    ReferenceCheck("owned", "editions", EDITION_KEY, BAD_PARENT),
    ReferenceCheck("wishlist", "users", USER_KEY, SKIPPED_UNKNOWN),
    ReferenceCheck("wishlist", "albums", ALBUM_KEY, BAD_PARENT),
)


def cast_feed_columns(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Parse year and duration columns, keeping the raw strings in ``NAME_text``."""
    text_columns = [
        F.col(column).alias(_get_text_column_name(feed, column))
        for column in feed.columns
    ]
    return raw_df.select(
        *text_columns,
        *[parse_numeric_column(column).alias(column) for column in feed.numeric],
    )


def validate_feed(
    feed: Feed, raw_df: DataFrame, parents: Catalog, find_repeats: bool = False
) -> DataFrame:
    """Return every feed row with typed columns and its validation ``outcome``.

    For a large feed, potentially invalid rows are materialized. All others are known to be
    accepted, so selecting rejected rows does not rescan the feed. With ``find_repeats``, the same
    pass flags ``owned`` and ``wishlist`` rows with possible duplicate keys in ``may_repeat``.
    """
    df, checks = cast_feed_columns(feed, raw_df), _get_reference_checks(feed)
    if not checks or not is_large(df):
        for check in checks:
            df = flag_matches(df, check.targets(parents), check.columns, check.outcome)
            df = df.withColumn(check.outcome, ~F.col(check.outcome))
        return _with_outcome(feed, df)

    orphan_keys = [(check, _find_orphan_keys(df, check, parents)) for check in checks]
    flags = [check.outcome for check in checks]
    suspect_conditions = [*_build_row_rules(feed).values(), *map(F.col, flags)]
    if find_repeats and feed.name in _KEYED_FEEDS:
        df = flag_possible_duplicates(
            df, feed.key, POSSIBLE_DUPLICATE_COLUMN, stored=True
        )
        suspect_conditions.append(F.col(POSSIBLE_DUPLICATE_COLUMN))
    for check, keys_df in orphan_keys:
        df = flag_bloom_matches(df, keys_df, check.columns, check.outcome)
    is_suspect = reduce(or_, suspect_conditions)
    suspect_df = materialize(df.filter(is_suspect), dense=True)

    # Literal columns let Spark prune the feed scan when a filter on them folds to false.
    valid_df = (
        df.filter(~is_suspect).drop(*flags).withColumn("outcome", F.lit(ACCEPTED))
    )
    if POSSIBLE_DUPLICATE_COLUMN in valid_df.columns:
        valid_df = valid_df.withColumn(POSSIBLE_DUPLICATE_COLUMN, F.lit(False))
    return union_by_name(
        [valid_df, _with_outcome(feed, _flag_orphan_rows(suspect_df, orphan_keys))]
    )


def filter_accepted_rows(feed: Feed, raw_df: DataFrame, parents: Catalog) -> DataFrame:
    """Return the typed rows used to build tables, without tracking rejected rows.

    Filters and semi-joins are easier for Spark to optimise than ``validate_feed``. Source ids are
    not checked here because building the table joins on them anyway.
    """
    df = filter_well_formed_rows(feed, raw_df)
    for check in _get_reference_checks(feed):
        if check.columns != SOURCE_ID_KEY:
            df = semi_join(df, check.targets(parents), check.columns)
    return df


def filter_well_formed_rows(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the typed rows that pass the row-level rules, without checking references."""
    df = cast_feed_columns(feed, raw_df)
    for is_invalid in _build_row_rules(feed).values():
        df = df.filter(~is_invalid)
    return df


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the validated rows that are accepted into the catalog."""
    return validated_df.filter(F.col("outcome") == ACCEPTED)


def restore_raw_columns(feed: Feed, validated_df: DataFrame) -> DataFrame:
    """Project validated rows back to the feed's raw string columns, keeping ``outcome``."""
    text_exprs = [
        f"{_get_text_column_name(feed, column)} AS {column}" for column in feed.columns
    ]
    return validated_df.selectExpr("outcome", *text_exprs)


def build_quarantine_rows(feed: Feed, validated_df: DataFrame) -> DataFrame:
    """Return skipped and bad rows in raw form, with ``feed`` and ``outcome`` but no password."""
    rejected_df = restore_raw_columns(feed, validated_df).filter(
        F.col("outcome") != ACCEPTED
    )
    return rejected_df.select(F.lit(feed.name).alias("feed"), "outcome", *feed.public)


def _find_orphan_keys(
    df: DataFrame, check: ReferenceCheck, parents: Catalog
) -> DataFrame:
    """Materialize the distinct foreign key values that have no matching parent."""
    keys_df = df.select(*check.columns).distinct()
    return materialize(keys_df.join(check.targets(parents), check.columns, "left_anti"))


def _flag_orphan_rows(
    df: DataFrame, orphan_keys: list[tuple[ReferenceCheck, DataFrame]]
) -> DataFrame:
    """Recompute each check's flag with an exact match to clear Bloom filter false positives.

    Only flagged rows are shuffled.
    """
    flags = [check.outcome for check, _ in orphan_keys]
    is_flagged = F.expr(" OR ".join(flags))
    flagged_df = df.filter(is_flagged).drop(*flags)
    for check, keys_df in orphan_keys:
        flagged_df = flag_matches(flagged_df, keys_df, check.columns, check.outcome)
        flagged_df = flagged_df.withColumn(
            check.outcome, F.col(check.outcome) | any_null(check.columns)
        )
    return union_by_name([df.filter(~is_flagged), materialize(flagged_df, dense=True)])


def _with_outcome(feed: Feed, df: DataFrame) -> DataFrame:
    """Add ``outcome`` to typed rows. Expects a flag per reference check, named after its outcome."""
    flags = [check.outcome for check in _get_reference_checks(feed)]
    rules = _build_row_rules(feed) | {flag: F.col(flag) for flag in flags}
    outcome_exprs = [
        F.when(rules[outcome], outcome)
        for outcome in _OUTCOME_PRECEDENCE
        if outcome in rules
    ]
    return df.withColumn("outcome", F.coalesce(*outcome_exprs, F.lit(ACCEPTED))).drop(
        *flags
    )


def _build_row_rules(feed: Feed) -> dict[str, Column]:
    """Map each row-level outcome to the condition that triggers it on a typed row."""
    rules = {
        BAD_NULL: any_null(
            _get_text_column_name(feed, column) for column in feed.required
        )
    }
    if feed.numeric:
        rules[BAD_NUMBER] = any_null(feed.numeric)
    if feed.name == "tracks":
        rules[SKIPPED_INCOMPLETE] = rules.pop(BAD_NULL) | (F.col("track_title") == "")
    return rules


def _get_reference_checks(feed: Feed) -> list[ReferenceCheck]:
    return [check for check in REFERENCE_CHECKS if check.feed == feed.name]


def _get_text_column_name(feed: Feed, column: str) -> str:
    return f"{column}_text" if column in feed.numeric else column
