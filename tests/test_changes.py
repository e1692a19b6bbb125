"""Tests for ownership history built from change logs, and its snapshots and metrics."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.helpers import make_log_df, publish, collect_rows
from tests.shop import ECHO_VINYL, make_sample_feeds
from waxledger.changes.history import (
    get_snapshot_as_of,
    build_owned_history,
    compute_daily_inventory,
    count_condition_transitions,
)
from waxledger.plans.normalize import normalize

MAY = datetime(2025, 5, 1)


@pytest.fixture
def shop(spark, store):
    publish(store, normalize(make_sample_feeds(spark)), ["users", "editions", "owned"])
    return store


def make_change_row(
    change_id, day, operation, user="ann", edition=ECHO_VINYL, condition=None
):
    return (
        change_id,
        datetime(2025, 1, day),
        user,
        "owned",
        operation,
        user,
        *edition,
        condition,
    )


def test_history_supports_point_in_time_reads(spark):
    update_row = make_change_row(3, 2, "UPDATE", condition="G")
    delete_row = make_change_row(2, 4, "DELETE")
    log_df = make_log_df(
        spark,
        "collection_changes",
        [update_row, delete_row, make_change_row(1, 6, "INSERT")],
    )
    history_df = build_owned_history(normalize(make_sample_feeds(spark)), log_df)

    def get_conditions_as_of(day):
        return [
            row[-1]
            for row in collect_rows(
                get_snapshot_as_of(history_df, datetime(2025, 1, day))
            )
        ]

    assert [get_conditions_as_of(day) for day in (1, 2, 5, 6)] == [
        ["VG"],
        ["G"],
        [],
        [None],
    ]


def test_inventory_fills_date_gaps_and_transitions_ignore_unchanged_conditions(spark):
    changes = [
        make_change_row(1, 2, "INSERT", "bo", condition="M"),
        make_change_row(2, 2, "UPDATE", "bo", condition="M"),
        make_change_row(3, 4, "UPDATE", condition="G"),
        make_change_row(4, 5, "DELETE"),
    ]
    log_df = make_log_df(spark, "collection_changes", changes)
    history_df = build_owned_history(normalize(make_sample_feeds(spark)), log_df)

    inventory = [
        (day.day, *metrics)
        for day, *metrics in sorted(collect_rows(compute_daily_inventory(history_df)))
    ]
    assert inventory == [(2, 1, 2), (3, 0, 2), (4, 0, 2), (5, -1, 1)]
    assert collect_rows(count_condition_transitions(history_df)) == [("VG", "G", 1)]
