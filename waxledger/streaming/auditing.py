"""Streaming jobs that write audit entries and aggregate the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waxledger.audit.entries import ENTRY_TEXTS, append_entries, refusal_reason
from waxledger.functions.clock import slot_start
from waxledger.operators.joins import join_on, union_by_name
from waxledger.sources.store import Draft
from waxledger.streaming.job import StreamJob

AUDIT_TRAIL_TABLE = "audit_trail"
AUDIT_QUARANTINE_TABLE = "quarantine_audit_trail"
HOURLY_COUNTS_TABLE = "audit_hourly"
SESSIONS_TABLE = "audit_sessions"

_NUM_ID_BUCKETS = 4096
_SESSION_KEY = ["actor", "started_at"]


def audit_trail(changes: DataFrame) -> StreamJob:
    """Build a job that appends one numbered audit entry per change and quarantines invalid ones."""
    entries = changes.select("change_id", *ENTRY_TEXTS, "changed_at")

    def append_batch(draft: Draft, batch: DataFrame) -> None:
        # Entries are hashed into buckets and numbered in parallel, so IDs are unique but have gaps.
        bucket = F.pmod(F.xxhash64("change_id"), F.lit(_NUM_ID_BUCKETS))
        row_num = (
            F.row_number()
            .over(Window.partitionBy(bucket).orderBy("change_id"))
            .cast("long")
        )
        entry_num = (row_num - 1) * _NUM_ID_BUCKETS + bucket + 1
        append_entries(
            draft, AUDIT_TRAIL_TABLE, batch.filter("reason IS NULL"), entry_num
        )
        draft.append(AUDIT_QUARANTINE_TABLE, batch.filter("reason IS NOT NULL"))

    validated = entries.dropDuplicates(["change_id"]).withColumn(
        "reason", refusal_reason()
    )
    tables = {
        AUDIT_TRAIL_TABLE: {"audit_id": "bigint", **dict(entries.dtypes)},
        AUDIT_QUARANTINE_TABLE: dict(validated.dtypes),
    }
    return StreamJob(AUDIT_TRAIL_TABLE, validated, append_batch, tables)


def hourly_counts(entries: DataFrame) -> StreamJob:
    """Build a job that upserts entry counts and latest timestamps by hour, table and operation."""
    key = ["hour_start", "table_name", "operation"]
    counts = (
        entries.withColumn("hour_start", slot_start(F.col("changed_at"), minutes=60))
        .groupBy(*key)
        .agg(F.count("*").alias("n_entries"), F.max("changed_at").alias("last_at"))
    )

    def upsert_counts(draft: Draft, batch: DataFrame) -> None:
        draft.merge(HOURLY_COUNTS_TABLE, batch.withColumn("deleted", F.lit(False)), key)

    return StreamJob(
        HOURLY_COUNTS_TABLE,
        counts,
        upsert_counts,
        {HOURLY_COUNTS_TABLE: dict(counts.dtypes)},
        "update",
    )


def working_sessions(entries: DataFrame, gap_minutes: int = 30) -> StreamJob:
    """Build a job that sessionizes each actor's entries, splitting on gaps over ``gap_minutes``.

    Spark's session windows emit a session only after a watermark closes it. This job uses the
    stored table as its state instead, so a late entry can still extend a session or merge two.
    """
    intervals = entries.selectExpr(
        "actor",
        "changed_at AS started_at",
        "changed_at AS ended_at",
        "1L AS n_entries",
        "bigint(operation = 'DELETE') AS n_deletes",
    )

    def upsert_sessions(draft: Draft, batch: DataFrame) -> None:
        cutoff = F.min("started_at") - F.make_dt_interval(mins=F.lit(gap_minutes))
        cutoffs = batch.groupBy("actor").agg(cutoff.alias("reach"))
        affected = join_on(draft.read(SESSIONS_TABLE), cutoffs, ["actor"]).filter(
            "ended_at >= reach"
        )
        merged = _merge_sessions(
            union_by_name([affected.drop("reach"), batch]), gap_minutes
        )
        # A stored session whose key is missing from the result was merged into another; delete it.
        changes = merged.join(affected.select(*_SESSION_KEY), _SESSION_KEY, "full")
        draft.merge(
            SESSIONS_TABLE,
            changes.withColumn("deleted", F.isnull("ended_at")),
            _SESSION_KEY,
        )

    return StreamJob(
        SESSIONS_TABLE,
        intervals,
        upsert_sessions,
        {SESSIONS_TABLE: dict(intervals.dtypes)},
    )


def _merge_sessions(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each actor's intervals that are at most ``gap_minutes`` apart.

    Intervals that start in the same gap-sized time bucket always belong to one session. They are
    pre-aggregated, so the window has at most one row per bucket, however active the actor is.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_entries").alias("n_entries"),
        F.sum("n_deletes").alias("n_deletes"),
    ]
    time_bucket = slot_start(F.col("started_at"), gap_minutes).alias("slot")
    actor_window = Window.partitionBy("actor").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        actor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    return (
        intervals.groupBy("actor", time_bucket)
        .agg(*aggregations)
        .withColumn("after_pause", F.col("started_at") > previous_end + gap)
        .withColumn("session", F.count_if("after_pause").over(actor_window))
        .groupBy("actor", "session")
        .agg(*aggregations)
        .drop("session")
    )
