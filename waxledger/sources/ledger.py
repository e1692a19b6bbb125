"""Idempotent merges of late-arriving and duplicate changes.

A table's ledger stores the position of the latest change to each key, including deleted keys. A
change is applied only if its position is later, so the result is the same however the changes are
batched, ordered or replayed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.joins import join_on, apply_bloom_filter
from waxledger.operators.ranking import keep_latest
from waxledger.runtime.scratch import materialized
from waxledger.runtime.session import map_in_parallel
from waxledger.schema import TABLES
from waxledger.sources.store import Draft

_LEDGER_PREFIX = "ledger_"


def get_ledger_table_name(target: str) -> str:
    """Return the name of the ledger table that tracks the changes applied to ``target``."""
    return f"{_LEDGER_PREFIX}{target}"


def drop_ledgers(draft: Draft) -> None:
    """Drop all ledger tables. Required whenever the data tables are rebuilt from scratch."""
    for name in draft.base.tables:
        if name.startswith(_LEDGER_PREFIX):
            draft.drop(name)


def propagate_key_changes(
    draft: Draft, table: str, key_changes: DataFrame, column_mapping: Mapping[str, str]
) -> None:
    """Copy a table's ledger entries from their old keys to their new keys.

    ``key_changes`` has one row per old value of the changed key columns, and ``column_mapping``
    maps those columns to the ones holding the new values. The old entries are retained so that
    replaying a log does not reinsert an old key.
    """
    ledger_table = get_ledger_table_name(table)
    if ledger_table not in draft:
        return
    ledger_df = draft.read(ledger_table)
    key = TABLES[table].key
    rekeyed_df = join_on(ledger_df, key_changes, list(column_mapping)).select(
        *[
            F.col(column_mapping.get(column, column)).alias(column)
            for column in ledger_df.columns
        ]
    )
    position_columns = [column for column in ledger_df.columns if column not in key]
    draft.replace(
        ledger_table, keep_latest(ledger_df.union(rekeyed_df), key, position_columns)
    )


def merge_newer(
    draft: Draft,
    table: str,
    changes: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> None:
    """Apply the latest change per key with ``Draft.merge`` if it is newer than the ledger entry."""
    spark = draft.store.spark
    ledger_table = get_ledger_table_name(table)
    draft.create(ledger_table, dict(changes.select(*key, *order_by).dtypes))

    latest = keep_latest(changes, key, order_by)
    position = F.struct(*order_by)
    applied = apply_bloom_filter(draft.read(ledger_table), changes, key).select(
        *key, position.alias("seen")
    )
    is_newer = F.isnull("seen") | (position > F.col("seen"))
    with materialized(
        spark, latest.join(applied, list(key), "left").filter(is_newer)
    ) as newer_df:
        patches = {
            table: newer_df,
            ledger_table: newer_df.withColumn("deleted", F.lit(False)),
        }
        map_in_parallel(
            spark, lambda name: draft.merge(name, patches[name], key), patches
        )
