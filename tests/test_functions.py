"""Unit tests for column expressions."""

from __future__ import annotations

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import make_df, collect_rows
from tests.odd_rows import COMBINING_ACCENT
from waxledger.functions import text, values


def evaluate_expression(spark, expression, inputs, data_type="string") -> dict:
    df = make_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(
        collect_rows(df.select("value", expression(F.col("value")).alias("result")))
    )


def test_to_int_accepts_only_ascii_32_bit_integers(spark):
    valid_cases = {
        "1999": 1999,
        "01999": 1999,
        " +1999\t\n": 1999,
        "-0": 0,
        "-2147483648": -(2**31),
    }
    invalid_inputs = [
        "",
        " ",
        "1987.0",
        "1e3",
        "19 99",
        "2147483648",
        "１９",
        "7\x00",
        "\x7f7",
        None,
    ]
    expected = {**valid_cases, **dict.fromkeys(invalid_inputs), "0" * 40 + "7": 7}
    assert evaluate_expression(spark, values.to_int, expected) == expected


def test_parse_duration_reads_first_two_parts_as_32_bit_integers(spark):
    expected = {"3:07": 187, "75:61": 4561, "1:02:03": 62, "1:02:x": 62, " -1:+30": -30}
    expected["2147483647:2147483647"] = 61 * (2**31 - 1)
    expected.update(dict.fromkeys(["", "7", "4:", ":30", "3.45", "1:2147483648", None]))
    assert (
        evaluate_expression(
            spark, lambda v: values.parse_duration(v).cast("long"), expected
        )
        == expected
    )


def test_genre_lists_are_split_without_trimming(spark):
    expected = {
        "['Funk / Soul', 'Folk, World, & Country']": (
            "Funk  Soul",
            " Folk",
            " World",
            "  Country",
        ),
        '["Kid\'s"]': ('"Kids"',),
        "[]": ("",),
        "a,": ("a", ""),
        None: None,
    }
    assert evaluate_expression(spark, values.split_genres, expected) == expected


@pytest.mark.parametrize(
    ("years", "expected"),
    [([2000, 2001], 2001), ([2000, 2000, 2001], 2000), ([None], None)],
)
def test_mean_is_rounded_half_up_once(spark, years, expected):
    df = make_df(spark, [(year,) for year in years], "year int")
    assert df.agg(values.rounded_mean(F.col("year"))).first()[0] == expected


def test_comparable_title_normalizes_case_spaces_and_unicode(spark):
    expected = {
        f"  CAFE{COMBINING_ACCENT}   Noir ": "café noir",
        "ΟΔΟΣ": "οδος",
        "A\t b": "a\t b",
        None: None,
    }
    assert evaluate_expression(spark, text.comparable_title, expected) == expected


def test_name_stem_lowercases_and_strips_only_trailing_ascii_digits(spark):
    expected = {
        "Ann22": "ann",
        "a1b": "a1b",
        "ann1\n": "ann1\n",
        "ann１": "ann１",
        "42": None,
    }
    assert evaluate_expression(spark, text.name_stem, expected) == expected


def parse_record_by_char(record: str) -> tuple | None:
    fields = []
    value = ""
    was_quoted = False
    in_quotes = False
    position = 0
    record += ";"
    while position < len(record):
        character = record[position]
        if in_quotes and record.startswith('""', position):
            value, position = value + '"', position + 1
        elif character == '"':
            was_quoted, in_quotes = True, not in_quotes
        elif character == ";" and not in_quotes:
            fields.append(None if value == "NULL" and not was_quoted else value)
            value, was_quoted = "", False
        else:
            value += character
        position += 1
    return None if in_quotes else tuple(fields)


field_values = (
    st.none() | st.just("NULL") | st.text('";\\ \r\n\x00xé', max_size=6) | st.text()
)
