"""Streaming jobs that ingest feed lines and collection changes into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.changes.merge import merge_changes
from waxledger.functions.delimited import FIELD_COUNT, OK, OPEN_QUOTE
from waxledger.plans.deliveries import LINE_QUARANTINE
from waxledger.plans.load import get_staging_table_name
from waxledger.runtime.session import map_in_parallel
from waxledger.schema import FEEDS
from waxledger.sources.feed_lines import delivered_rows, parse_lines, malformed_lines
from waxledger.sources.store import Draft, Snapshot
from waxledger.streaming.job import StreamJob

INGESTED_LINES_TABLE = "ingested_lines"

_FILE_KEY = ["file_id", "feed"]
_COUNTED_STATUSES = {
    "n_staged": OK,
    "n_open_quote": OPEN_QUOTE,
    "n_field_count": FIELD_COUNT,
}


def feed_ingest(lines: DataFrame) -> StreamJob:
    """Build a job that appends valid lines to feed staging tables and quarantines the rest."""

    def stage_batch(draft: Draft, batch: DataFrame) -> None:
        outputs = _build_ingest_outputs(batch)
        map_in_parallel(
            draft.store.spark, lambda name: draft.append(name, outputs[name]), outputs
        )

    parsed_lines = parse_lines(lines)
    tables = {
        name: dict(df.dtypes)
        for name, df in _build_ingest_outputs(parsed_lines).items()
    }
    return StreamJob("feed_ingest", parsed_lines, stage_batch, tables)


def summarize_ingested_files(snapshot: Snapshot) -> DataFrame:
    """Count the lines per file that ``feed_ingest`` has staged and rejected so far."""
    totals = [
        F.sum(F.when(F.col("status") == status, F.col("count")).otherwise(0)).alias(
            name
        )
        for name, status in _COUNTED_STATUSES.items()
    ]
    return snapshot.read(INGESTED_LINES_TABLE).groupBy(*_FILE_KEY).agg(*totals)


def owned_merge(changes: DataFrame) -> StreamJob:
    """Build a job that merges changes into ``owned``.

    The store must already contain the ``owned``, ``users`` and ``editions`` tables.
    """

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        merge_changes(draft, batch, "owned")

    return StreamJob(
        "owned_merge", changes.filter("table_name = 'owned'"), merge_batch, tables={}
    )


def _build_ingest_outputs(parsed_df: DataFrame) -> dict[str, DataFrame]:
    staged = {
        get_staging_table_name(name): delivered_rows(parsed_df, feed).select(
            *feed.columns
        )
        for name, feed in FEEDS.items()
    }
    counts = parsed_df.groupBy(*_FILE_KEY, "status").count()
    return {
        **staged,
        LINE_QUARANTINE: malformed_lines(parsed_df),
        INGESTED_LINES_TABLE: counts,
    }
