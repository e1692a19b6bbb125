"""Helpers for passing text to Python workers in Arrow batches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waxledger.llm.arrays import CHUNK_BYTES, chunk_by_bytes

ARROW_BATCH_BYTES = 4 << 20

_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_chunks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> DataFrame:
    """Apply ``transform`` to chunks of whole rows with about ``chunk_bytes`` in ``column``."""
    limit_arrow_batches(df.sparkSession)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunk_by_bytes(batch[column], chunk_bytes):
                yield transform(batch[chunk_slice])
            release_memory()

    return df.mapInArrow(transform_batches, schema)


def get_balanced_group_count(spark: SparkSession, min_groups: float) -> int:
    """Round ``min_groups`` up to a positive multiple of the shuffle partition count."""
    n_partitions = _get_shuffle_partitions(spark)
    return n_partitions * max(math.ceil(min_groups / n_partitions), 1)


def map_groups(
    df: DataFrame, transform: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``transform`` to each ``group``, partitioned round-robin by id to avoid hash skew."""
    partitioned = df.repartitionById(_get_shuffle_partitions(df.sparkSession), "group")
    return partitioned.groupBy("group").applyInArrow(transform, schema)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size limit on the session, unless one is already configured.

    Spark's default suits short rows. With documents, the JVM and Python copies of a batch use
    hundreds of megabytes of off-heap memory per task.
    """
    if spark.conf.get(_ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory to the OS so that it does not accumulate across batches."""
    pa.default_memory_pool().release_unused()


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
