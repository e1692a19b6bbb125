"""Test the query plans of user-specific reports and the export of all reports."""

from __future__ import annotations

import pytest

from tests.helpers import get_final_plan, settings
from waxledger.browse import listings
from waxledger.reports import queries

SORTED_REPORTS = {
    "report_track_counts",
    "report_editions_in_range",
    "report_album_durations",
}
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "4k",
    "spark.sql.maxMetadataStringLength": "1000",
}


def get_operators_above_scans(plan: str, file_name: str) -> list[list[str]]:
    """Return the operator path from each scan of ``file_name`` up to the root of the plan."""
    paths, stack = [], []
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        stack = [entry for entry in stack if entry[0] < depth] + [(depth, operator)]
        if "FileScan" in operator and file_name in operator:
            paths.append([operator for _, operator in reversed(stack)])
    return paths


@pytest.mark.parametrize(
    "query",
    [
        queries.owned_by_format,
        queries.owned_by_condition,
        queries.wishlist_artists,
        queries.owned_if_wishing,
        queries.trade_matches,
        listings.other_pressings,
        listings.stock_list,
    ],
)
def test_rows_are_filtered_by_user_before_first_shuffle(spark, medium_dir, query):
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_final_plan(query(spark, medium_dir))

    paths = get_operators_above_scans(plan, "raw_owned") + get_operators_above_scans(
        plan, "raw_wishlist"
    )
    assert paths
    for path in paths:
        first_join_or_exchange = next(
            op for op in path if "Join" in op or "Exchange" in op
        )
        assert (
            "BroadcastHashJoin" in first_join_or_exchange
            and "user_name" in first_join_or_exchange
        )
