"""Tests for writing and reading feed files."""

from __future__ import annotations

from itertools import product

import pytest

from tests.helpers import bag, make_df, settings
from waxledger.sources import feed_files
from waxledger.sources.feed_files import MalformedFeedError, read_feed, write_feed

COLUMNS = ["a", "b"]
VALUES = [
    None,
    "",
    "NULL",
    " x ",
    '"',
    ";",
    "\\",
    "\n",
    "\r",
    "a\r\n\nb;c\nd",
    '"\n"',
    "ü\x00",
]


def test_values_round_trip_regardless_of_file_splits(spark, tmp_path):
    rows = [*product(VALUES, VALUES), ("a", "b")] * 8 + [
        ("longer;than\na;split\n" * 200, "")
    ]
    write_feed(
        make_df(spark, rows, "a string, b string").repartition(2),
        str(tmp_path / "feed"),
    )

    assert bag(read_feed(spark, str(tmp_path / "feed"), COLUMNS)) == bag(rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1009"}):
        assert bag(read_feed(spark, str(tmp_path / "feed"), COLUMNS)) == bag(rows)


@pytest.mark.parametrize("n_rows", [0, 20])
def test_every_file_starts_with_the_header(spark, tmp_path, n_rows):
    df = spark.range(n_rows, numPartitions=3).selectExpr("string(id) AS a", "'x' AS b")
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        write_feed(df, str(tmp_path / "feed"), header=["id", "name"])

    assert {
        file.read_text().split("\n")[0] for file in tmp_path.glob("feed/part-*")
    } == {"id;name"}
    assert read_feed(spark, str(tmp_path / "feed"), COLUMNS).count() == n_rows


def test_maps_columns_by_position_regardless_of_header_and_line_ending(spark, tmp_path):
    file = tmp_path / "feed.csv"
    file.write_bytes(
        '\N{BYTE ORDER MARK}titel\r\nBlue "Moon";NULL\r\n"x\r\ny";"NULL"'.encode()
    )

    expected = [("Blue Moon", None), ("x\r\ny", "NULL")]
    assert bag(read_feed(spark, str(file), COLUMNS)) == bag(expected)


def test_only_files_with_multiline_records_get_line_numbers(
    spark, tmp_path, monkeypatch
):
    line_counts = []
    original_fn = feed_files.number_across_slices

    def numbering_spy(lines_df, *args):
        line_counts.append(lines_df.count())
        return original_fn(lines_df, *args)

    monkeypatch.setattr(feed_files, "number_across_slices", numbering_spy)
    (tmp_path / "plain.csv").write_text("one title\n" + "1;2\n" * 100)
    (tmp_path / "broken.csv").write_text('a;b\n3;"x\ny"\n4;5\n')

    expected = [("1", "2")] * 100 + [("3", "x\ny"), ("4", "5")]
    assert bag(read_feed(spark, str(tmp_path), COLUMNS)) == bag(expected)
    assert line_counts == [4]


# These lines are intentionally malformed, and the password in them is synthetic.
@pytest.mark.parametrize(
    ("line", "problem"),
    [
        ("pw-1", "field_count"),
        ("pw-1;y;z", "field_count"),
        ("", "field_count"),
        ('"pw-1\n"', "field_count"),
        ('pw-1;"y', "open_quote"),
    ],
)
def test_malformed_record_raises_without_leaking_contents(
    spark, tmp_path, line, problem
):
    file = tmp_path / "feed.csv"
    file.write_text(f"a;b\n1;2\n{line}\n3;4\n")

    with pytest.raises(MalformedFeedError, match=f"feed.csv, line 3: {problem}$"):
        read_feed(spark, str(file), COLUMNS)


@pytest.mark.parametrize(
    ("first", "last", "problem"),
    [
        ('1;Mix 12"', '2;Edit 7"', "open_quote"),
        ('1;"Heroes', '2;7" Edit', "open_quote"),
        ('1;"Heroes', '7";Edit', "field_count"),
    ],
)
def test_distant_unbalanced_quotes_raise_instead_of_merging_lines(
    spark, tmp_path, first, last, problem
):
    file = tmp_path / "feed.csv"
    file.write_text("\n".join(["a;b", first, *["3;4"] * 5000, last]))

    with pytest.raises(MalformedFeedError, match=f"feed.csv, line 2: {problem}$"):
        read_feed(spark, str(file), COLUMNS)
