"""SCD Type 2 history of owned copies, for point-in-time queries on collections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waxledger.catalog import Catalog
from waxledger.changes.merge import CHANGE_ORDER, counted, screen_changes
from waxledger.functions.clock import day_of, wall_clock
from waxledger.operators.joins import union_by_name
from waxledger.operators.numbering import with_row_numbers
from waxledger.runtime.scratch import materialize
from waxledger.schema import COPY_KEY, DELETE

OWNED_HISTORY = "owned_history"


def build_owned_history(catalog: Catalog, changes: DataFrame) -> DataFrame:
    """Build one row per copy and ``version``, valid over ``[valid_from, valid_to)``.

    Version 0 is the catalog row and has a null ``valid_from``. A copy's changes are numbered
    from 1, and each closes the previous version; a DELETE does not open a new one. A null
    ``valid_to`` marks the current version.
    """
    valid_changes = counted(
        screen_changes(changes, catalog, "owned"), "owned"
    ).distinct()
    # Materialize, because Spark takes minutes to plan a filter over the seven-column row-number join.
    versioned_changes = materialize(
        with_row_numbers(valid_changes, CHANGE_ORDER, "version", per=COPY_KEY)
    )
    initial_versions = catalog.owned.withColumn("version", F.lit(0).cast("long"))
    new_versions = versioned_changes.filter(F.col("operation") != DELETE).selectExpr(
        *COPY_KEY, "version", "condition", "changed_at AS valid_from"
    )
    # Join on the version number instead of using lead(), which needs a copy's changes in one task.
    end_times = versioned_changes.selectExpr(
        *COPY_KEY, "version - 1 AS version", "changed_at AS valid_to"
    )
    return union_by_name([initial_versions, new_versions]).join(
        end_times, [*COPY_KEY, "version"], "left"
    )


def get_snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ``owned`` table as of a timestamp, including changes made at exactly that time."""
    as_of_ts = wall_clock(as_of)
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_ts)
    has_not_ended = F.isnull("valid_to") | (F.col("valid_to") > as_of_ts)
    return history.filter(has_started & has_not_ended).select(*COPY_KEY, "condition")


def compute_daily_inventory(history: DataFrame) -> DataFrame:
    """Compute daily ``net_change`` and closing ``n_copies`` from the first change to the last."""
    increments = history.select(
        day_of(F.col("valid_from")).alias("day"), F.lit(1).alias("step")
    )
    decrements = history.dropna(subset=["valid_to"]).select(
        day_of(F.col("valid_to")), F.lit(-1)
    )
    deltas = materialize(
        increments.union(decrements).groupBy("day").agg(F.sum("step").alias("step"))
    )
    date_spine = deltas.selectExpr(
        "explode(sequence(min(day), max(day))) AS day", "0L AS step"
    )
    daily_changes = (
        deltas.union(date_spine).groupBy("day").agg(F.sum("step").alias("net_change"))
    )
    # The unpartitioned window has only one row per day. Initial copies have a null day and sort first.
    running_total = F.sum("net_change").over(Window.orderBy(F.asc_nulls_first("day")))
    return daily_changes.withColumn("n_copies", running_total).dropna(subset=["day"])


def count_condition_transitions(history: DataFrame) -> DataFrame:
    """Count condition changes between consecutive versions of a copy, by old and new condition."""
    previous_versions = history.dropna(subset=["valid_to"]).selectExpr(
        *COPY_KEY, "version + 1 AS version", "condition AS old_condition"
    )
    next_versions = history.filter("version > 0").selectExpr(
        *COPY_KEY, "version", "condition AS new_condition"
    )
    return (
        previous_versions.join(next_versions, [*COPY_KEY, "version"])
        .filter("old_condition IS DISTINCT FROM new_condition")
        .groupBy("old_condition", "new_condition")
        .agg(F.count("*").alias("n_regrades"))
    )
