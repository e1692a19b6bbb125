"""Tests for the size and compression of files written during a load."""

from __future__ import annotations

from tests.helpers import bag, make_df
from waxledger.runtime.folder import get_file_size
from waxledger.sources.feed_files import read_feed, write_feed

N_ROWS = 50_000


def total_file_bytes(df) -> int:
    return sum(get_file_size(df.sparkSession, file) for file in df.inputFiles())


def test_line_positions_use_minimal_scratch_space(spark, tmp_path):
    df = spark.range(N_ROWS).selectExpr("string(id % 2) AS side")
    write_feed(df, str(tmp_path / "feed"))
    result_df = read_feed(spark, str(tmp_path / "feed"), ["side"])
    assert bag(result_df) == bag(df)
    assert total_file_bytes(result_df) < N_ROWS


def test_store_compresses_unique_strings(spark, store):
    # Each synthetic title is 32 hexadecimal digits.
    df = spark.range(N_ROWS).selectExpr("md5(string(id)) AS title")
    stored_df = store.draft().replace("titles", df)
    assert bag(stored_df) == bag(df)
    assert total_file_bytes(stored_df) < 24 * N_ROWS


def test_gzipped_feed_round_trip(spark, tmp_path):
    values = [None, "", "NULL", "a;b", 'say "hi"', "two\nlines", "end\r", " ü "]
    rows = [(first, second) for first in values for second in values] * 200
    feed_dir = tmp_path / "feed"
    write_feed(
        make_df(spark, rows, "a string, b string"), str(feed_dir), compression="gzip"
    )
    assert bag(read_feed(spark, str(feed_dir), ["a", "b"])) == bag(rows)
    assert sum(file.stat().st_size for file in feed_dir.glob("part-*")) < len(rows)
