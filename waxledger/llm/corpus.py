"""Helpers to read documents, pass through extra columns and materialize intermediate results."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.operators.joins import broadcast_if_small
from waxledger.runtime.scratch import (
    freeing_shuffles,
    materialize,
    materialize_measuring,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols``, dropping rows with null ids."""
    return docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("text").alias("text"),
        *extra_cols,
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return F.struct("*").alias("row")


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and free its upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def materialize_with_metric(df: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Like ``materialize_to_scratch``, but also return an aggregate computed during the write."""
    with freeing_shuffles(df.sparkSession):
        return materialize_measuring(df, aggregate)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table to join with texts: broadcast if small, else shuffled."""
    return broadcast_if_small(*materialize_with_metric(df, F.count("*")))
