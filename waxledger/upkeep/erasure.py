"""Erase the personal data of users who have closed their accounts.

A store retains its earlier versions, so rows cannot be permanently deleted in place. Erasure
instead writes a new store whose first version is the old store's latest version without those
users. The exchange operator then switches to the new store and discards the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.integrity.requests import requests_for
from waxledger.operators.joins import flag_matches, union_by_name, unmatched
from waxledger.plans.validation import publish_checked
from waxledger.reports.suite import STANDARD_REPORTS
from waxledger.runtime.scratch import materialize
from waxledger.runtime.session import map_in_parallel
from waxledger.schema import DELETE, USER_KEY
from waxledger.sources.feed_lines import user_of_line
from waxledger.sources.store import Snapshot, Store
from waxledger.streaming.job import LAST_BATCH_PREFIX

ERASED_ACTOR = "erased"

_NAME_COLUMNS = ("user_name", "new_user_name")


def erase_users(source: Snapshot, requests: DataFrame, target: Store) -> DataFrame:
    """Copy all tables to an empty store, excluding users with a deletion request.

    Rows and feed lines that reference these users are removed, including from quarantine and ledger
    tables, and matching ``actor`` values are masked as ``erased``. Stored reports are not copied
    because they contain full names. Streaming progress is also dropped, as stream state may hold names.

    Returns ``n_before``, ``n_removed``, ``n_masked`` and ``n_after`` per ``table_name``.
    """
    if target.latest_version():
        raise ValueError(
            f"{target.root} is not empty, and its versions might hold erased rows"
        )
    user_names = materialize(
        requests_for(requests, "users", DELETE).select(*USER_KEY).dropna().distinct()
    )
    draft = target.draft()
    draft.marks = {
        mark: value
        for mark, value in source.marks.items()
        if not mark.startswith(LAST_BATCH_PREFIX)
    }

    def erase_from_table(table_name: str) -> DataFrame:
        before = source.read(table_name)
        remaining = _apply_erasure(before, user_names)
        after = draft.replace(table_name, remaining.select(*before.columns))
        dfs_by_metric = {
            "n_before": before,
            "n_masked": remaining.filter("masked"),
            "n_after": after,
        }
        counts = union_by_name(
            df.select(F.count("*").alias(metric))
            for metric, df in dfs_by_metric.items()
        )
        return counts.withColumn("table_name", F.lit(table_name))

    table_names = [name for name in source.tables if name not in STANDARD_REPORTS]
    counts = union_by_name(map_in_parallel(target.spark, erase_from_table, table_names))
    publish_checked(draft)
    return counts.groupBy("table_name").agg(
        F.max("n_before").alias("n_before"),
        F.expr("max(n_before) - max(n_after) AS n_removed"),
        F.max("n_masked").alias("n_masked"),
        F.max("n_after").alias("n_after"),
    )


def _apply_erasure(df: DataFrame, user_names: DataFrame) -> DataFrame:
    """Drop rows belonging to ``user_names``, mask matching actors and add a ``masked`` flag."""
    if "line" in df.columns:
        df = df.withColumn("user_name", user_of_line())
    for column in _NAME_COLUMNS:
        if column in df.columns:
            df = unmatched(df, user_names.toDF(column), [column])
    if "actor" not in df.columns:
        return df.withColumn("masked", F.lit(False))
    flagged = flag_matches(df, user_names.toDF("actor"), ["actor"], "masked")
    return flagged.withColumn("actor", F.expr(f"if(masked, '{ERASED_ACTOR}', actor)"))
