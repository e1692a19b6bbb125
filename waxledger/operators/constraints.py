"""Set-based checks for constraint violations, since Parquet does not enforce constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.values import any_null
from waxledger.operators.joins import flag_bloom_matches, unmatched
from waxledger.runtime.scratch import materialize_measuring


def find_null_violations(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return rows with a null in a required column, listing those columns in ``null_columns``."""
    null_cols = F.array_compact(
        F.array(*[F.when(F.isnull(column), column) for column in required_cols])
    )
    return df.filter(any_null(required_cols)).withColumn("null_columns", null_cols)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their total (``n_rows``) and distinct (``n_variants``) row counts.

    Keys containing a null are skipped; ``find_null_violations`` reports those.
    """
    variants = df.dropna(subset=list(keys)).groupBy(*df.columns).count()
    key_counts = variants.groupBy(*keys).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_variants")
    )
    return key_counts.filter("n_rows > 1")


def flag_possible_duplicates(
    df: DataFrame, keys: Sequence[str], flag_col: str, stored: bool = False
) -> DataFrame:
    """Add a boolean column that flags every duplicate key, with occasional false positives.

    The input is scanned twice, and only key hashes are shuffled. With ``stored``, the duplicate
    hashes are materialized eagerly, for a result that several jobs will read. If there are none,
    the flag is a literal false, so filtering on it skips the scan.
    """
    hashed = df.withColumn("_digest", F.xxhash64(*keys))
    # Nearly all hashes are unique, so partial aggregation before the shuffle would waste memory.
    hash_counts = (
        hashed.select("_digest").repartition("_digest").groupBy("_digest").count()
    )
    duplicate_hashes = hash_counts.filter("count > 1").select("_digest")
    if stored:
        duplicate_hashes, n_duplicates = materialize_measuring(
            duplicate_hashes, F.count("*")
        )
        if not n_duplicates:
            return df.withColumn(flag_col, F.lit(False))
    return flag_bloom_matches(hashed, duplicate_hashes, ["_digest"], flag_col).drop(
        "_digest"
    )


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``child`` keys missing from ``parent``, with their row counts in ``n_rows``.

    Keys containing a null are skipped; ``find_null_violations`` reports those.
    """
    child_keys = (
        child.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("n_rows"))
    )
    return unmatched(child_keys, parent, keys)
