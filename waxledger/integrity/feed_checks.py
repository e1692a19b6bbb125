"""Integrity checks on the raw feeds. They cover every row, including those a load would skip."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.functions.values import parse_numeric_column
from waxledger.operators.constraints import (
    duplicate_keys,
    find_null_violations,
    find_orphan_keys,
)
from waxledger.operators.joins import union_by_name
from waxledger.plans.normalize import normalize
from waxledger.plans.screening import REFERENCE_CHECKS, cast_feed_columns
from waxledger.schema import FEEDS


def find_missing_values(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``feed``, ``null_columns`` and ``fields`` for rows with a null in a required column."""
    return union_by_name(
        find_null_violations(feeds[name], feed.required).select(
            F.lit(name).alias("feed"),
            "null_columns",
            _to_string_array(feed.public).alias("fields"),
        )
        for name, feed in FEEDS.items()
    )


def find_unparseable_numbers(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find year and duration values that the load cannot parse, with ``n_rows`` for each value."""
    unparseable = union_by_name(
        feeds[name]
        .filter(F.isnotnull(column) & parse_numeric_column(column).isNull())
        .selectExpr(
            f"'{name}' AS feed", f"'{column}' AS column_name", f"{column} AS value"
        )
        for name, feed in FEEDS.items()
        for column in feed.numeric
    )
    return unparseable.groupBy(*unparseable.columns).agg(F.count("*").alias("n_rows"))


def find_duplicate_keys(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate keys in each feed; ``n_variants`` is 1 if all of a key's rows are identical."""
    return union_by_name(
        duplicate_keys(feeds[name], feed.key).select(
            F.lit(name).alias("feed"),
            _to_string_array(feed.key).alias("key_values"),
            "n_rows",
            "n_variants",
        )
        for name, feed in FEEDS.items()
    )


def find_foreign_key_violations(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find referenced album ids, users, albums and editions that the loaded catalog would lack."""
    catalog = normalize(feeds)
    return union_by_name(
        find_orphan_keys(
            cast_feed_columns(FEEDS[check.feed], feeds[check.feed]),
            check.targets(catalog),
            check.columns,
        ).select(
            F.lit(f"{check.feed}_{check.parent}").alias("relation"),
            _to_string_array(check.columns).alias("key_values"),
            "n_rows",
        )
        for check in REFERENCE_CHECKS
    )


def _to_string_array(columns: Sequence[str]) -> Column:
    return F.array(*[F.col(column).cast("string") for column in columns])
