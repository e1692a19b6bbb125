"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of an iterative job and gives
the optimiser accurate size statistics for join planning. All data is written to a per-application
subdirectory that is deleted when the application exits.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from waxledger.runtime.folder import Folder

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_create_scratch_root(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Eagerly write a DataFrame to scratch Parquet files and read it back.

    ``dense`` trades write time for smaller files, which pays off for short strings and increasing
    numbers.
    """
    return _write_and_read(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, "rows"), dense
    )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame until the context exits, so long-running jobs do not leak files."""
    with temporary_folder(spark, "batch") as temp_dir:
        yield _write_and_read(spark, rows, f"{temp_dir}/rows")


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a scratch directory and deletes it on exit."""
    return Folder(
        spark, _create_scratch_root(spark, get_checkpoint_dir(spark))
    ).borrowed_child(prefix)


def materialize_measuring(
    rows: DataFrame, aggregate: Column, dense: bool = False
) -> tuple[DataFrame, Any]:
    """Like ``materialize``, but also return an aggregate value observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, aggregate.alias("value")), dense
    )
    return materialized_df, observation.get["value"]


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up each query's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, keeping only the latest checkpoint."""

    def __init__(self) -> None:
        self._remove_latest: Callable[[], None] = lambda: None

    def store(self, rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
        """Checkpoint the next state like ``materialize_measuring``, then delete the previous one."""
        spark = rows.sparkSession
        observation = Observation()
        scratch_root = Folder(
            spark, _create_scratch_root(spark, get_checkpoint_dir(spark))
        )
        state_dir, cleanup = scratch_root.new_removable_child("state")
        observed_df = rows.observe(observation, aggregate.alias("value"))
        materialized_df = _write_and_read(spark, observed_df, f"{state_dir}/rows")
        self._remove_latest()
        self._remove_latest = cleanup
        return materialized_df, observation.get["value"]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_CONF_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waxledger-"))
    return sc.getCheckpointDir()


def _write_and_read(
    spark: SparkSession, rows: DataFrame, path: str, dense: bool = False
) -> DataFrame:
    rows.write.options(**(_COMPACT_WRITE_OPTIONS if dense else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@cache
def _create_scratch_root(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).new_temporary_child("waxledger")
