"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from waxledger import plain_sql
from waxledger.catalog import Catalog
from waxledger.runtime.session import map_in_parallel
from waxledger.schema import FEEDS, LOG_SCHEMAS, TABLES
from waxledger.sources.store import Snapshot, Store

LANDING_SCHEMAS = {
    **{f"raw_{name}": feed.ddl for name, feed in FEEDS.items()},
    **LOG_SCHEMAS,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "interval day to second": pa.duration("us"),
}


def make_arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    columns = [column.strip().split(" ", 1) for column in ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def make_feeds(spark: SparkSession, **rows: list[tuple]) -> dict[str, DataFrame]:
    """Build a DataFrame for each of the six feeds; omitted feeds are empty."""
    return {
        name: make_df(spark, rows.get(name, []), feed.ddl)
        for name, feed in FEEDS.items()
    }


def make_log_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, LOG_SCHEMAS[name])


def make_catalog(spark: SparkSession, **rows: Iterable[tuple]) -> Catalog:
    """Build a catalog from typed rows; omitted tables are empty."""

    def resolve_table(name: str) -> DataFrame:
        ddl = ", ".join(
            f"{column} {dtype}" for column, dtype in TABLES[name].types.items()
        )
        return make_df(spark, rows.get(name, []), ddl)

    return Catalog(resolve_table)


def make_exchange_catalog(
    spark: SparkSession,
    collections: Mapping[str, Iterable[str]],
    wishlists: Mapping[str, Iterable[str]],
) -> Catalog:
    """Build a catalog from users' owned and wishlisted titles. Repeat an owned title to add a copy."""
    owned = [
        (user, title, 2000, "Vinyl", 2000 + copy_index, "Here", "VG")
        for user, titles in collections.items()
        for title, n_copies in Counter(titles).items()
        for copy_index in range(n_copies)
    ]
    wishlist = [
        (title, 2000, user) for user, titles in wishlists.items() for title in titles
    ]
    titles = {row[1] for row in owned} | {row[0] for row in wishlist}
    return make_catalog(
        spark,
        albums=[(title, 2000, None, "Anyone") for title in sorted(titles)],
        users=[
            (user, user.upper(), "", "") for user in sorted({*collections, *wishlists})
        ],
        owned=owned,
        wishlist=wishlist,
    )


def publish(store: Store, catalog: Catalog, tables: Iterable[str] = TABLES) -> Snapshot:
    draft = store.draft()
    map_in_parallel(
        store.spark, lambda name: draft.replace(name, catalog[name]), tables
    )
    return draft.publish()


def write_landing(landing_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write the landing tables as Parquet files; omitted tables are empty."""
    landing_dir.mkdir(exist_ok=True)
    for name, ddl in LANDING_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), landing_dir / f"{name}.parquet"
        )
    return str(landing_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named `plain_sql` statement in DuckDB and return its result."""
    return run_sql(data_dir, plain_sql.statement(name))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order as hashable tuples, rounding floats to 12 significant digits."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        _to_hashable(row)
        for row in zip(*[column.to_pylist() for column in table.columns])
    ]


def bag(result: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, ignoring order but counting duplicates."""
    return Counter(
        collect_rows(result) if isinstance(result, DataFrame | pa.Table) else result
    )


def get_final_plan(result: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job with automatic broadcast joins disabled and return its total shuffle file size."""
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for local_dir in disk_block_manager.localDirsString():
            for file in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size
        return sizes

    sizes_before = get_shuffle_file_sizes()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in sizes_before
    )


def list_scanned_paths(job: Callable[[], object]) -> list[str]:
    """Run a job and return the root paths of each Parquet scan in the plans of its writes."""
    scanned_paths = []
    original_write = DataFrameWriter.parquet

    def record_scans_and_write(writer, *args, **options):
        leaves = writer._df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                scanned_paths.append(
                    leaf.relation().location().rootPaths().mkString(",")
                )
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", record_scans_and_write):
        job()
    return scanned_paths


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
