"""Tests for incremental loads into a stored catalog. Accounts and passwords are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.helpers import make_log_df, publish, run_reference_sql, write_landing
from tests.odd_rows import generate_edge_case_tables
from tests.shop import make_sample_feeds
from waxledger.plans.normalize import normalize


def make_feed_lines(spark, file_id, feed, *records, day=1):
    lines = enumerate(["header", *records], start=1)
    rows = [
        (file_id, feed, datetime(2025, 1, day), line_no, line)
        for line_no, line in lines
    ]
    return make_log_df(spark, "feed_lines", rows)


def write_landing_with_deliveries(source_dir, output_dir) -> str:
    tables = generate_edge_case_tables()
    for record in run_reference_sql(source_dir, "delivered_records").to_pylist():
        if record["status"] == "ok":
            tables[f"raw_{record['feed']}"].append(record["fields"])
    return write_landing(output_dir, tables)


def test_appended_since_reads_only_new_files(spark, store):
    base_snapshot = publish(
        store, normalize(make_sample_feeds(spark)), ["artists", "users"]
    )
    draft = store.draft()
    appended_df = draft.append("artists", base_snapshot.read("artists").limit(1))

    delta = draft.appended_since(base_snapshot, ["artists", "users"])
    assert delta.read("artists").inputFiles() == appended_df.inputFiles()
    assert delta.read("users").count() == 0

    draft.compact("users")
    with pytest.raises(ValueError, match="users"):
        draft.appended_since(base_snapshot, ["users"])
