"""Read staged feeds and logs from the landing folder, each a ``NAME.parquet`` file or folder."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from waxledger.schema import FEEDS, LOG_SCHEMAS

DEFAULT_BATCH_BYTES = 64 * 1024**3


class LandedFeeds(Mapping[str, DataFrame]):
    """Mapping of the six feed names to string-typed DataFrames, read lazily from ``raw_NAME``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        reader = self._spark.read.schema(FEEDS[name].ddl)
        return reader.parquet(f"{self._data_dir}/raw_{name}.parquet")

    def __iter__(self) -> Iterator[str]:
        return iter(FEEDS)

    def __len__(self) -> int:
        return len(FEEDS)


def landed_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the logs in ``LOG_SCHEMAS`` in full as a batch DataFrame."""
    return spark.read.schema(LOG_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_log_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a log as a file stream, with about ``batch_bytes`` of input per micro-batch."""
    # The file source rejects a path to a single file, but accepts a glob pattern that matches one.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(LOG_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(pattern)
