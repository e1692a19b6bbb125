"""Catalog extracts, each written to its own temporary store as if for a downstream consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.functions.values import is_known_year
from waxledger.plans.opening import open_catalog, create_working_copy
from waxledger.reports.queries import DEFAULT_REPORT_PARAMETERS
from waxledger.schema import TABLES
from waxledger.sources.store import Store


def artist_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the catalog tables, preserving existing artists, and return the artists with a URL."""
    draft = create_working_copy(spark, data_dir, ["artists"]).draft()
    for name, table in TABLES.items():
        draft.create(name, table.types)
    return draft.publish().read("artists").dropna(subset=["artist_url"])


def vinyl_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the vinyl editions into a typed table, and read it back."""
    editions = open_catalog(spark, data_dir).editions
    draft = Store.temporary(spark).draft()
    draft.create("editions", TABLES["editions"].types)
    draft.append(
        "editions",
        editions.filter(F.col("format") == DEFAULT_REPORT_PARAMETERS.format_name),
    )
    return draft.publish().read("editions")


def undated_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored albums with an unknown release year."""
    return (
        create_working_copy(spark, data_dir, ["albums"])
        .snapshot()
        .read("albums")
        .filter(~is_known_year())
    )
