"""Tests that corpus queries with reference SQL return the same rows and types as that SQL."""

from __future__ import annotations

import duckdb
import pytest

from tests.helpers import bag
from waxledger.llm import queries
from waxledger.plain_sql import statement


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.near_copies, queries.removed_repeats]
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement(query.__name__)).to_arrow_table()
    actual = query(spark, medium_dir).toArrow()

    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows and bag(actual) == bag(expected)
