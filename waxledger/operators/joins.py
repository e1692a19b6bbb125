"""Skew-tolerant equi-joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.runtime.folder import get_file_size
from waxledger.runtime.scratch import materialize

TILE_ROWS = 256

# Broadcasting this many rows of a few numeric columns takes about 50 MB.
BROADCAST_ROWS = 1_000_000

# Up to this input size, shuffling a table is faster than the extra jobs needed to avoid it.
LARGE_BYTES = 4 << 20


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` so that Spark can split a skewed key of ``left`` across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    the join's own shuffle and nothing downstream relies on its partitioning. An aggregation on the
    join key, before or after the join, silently disables this. Adding the key hash to the join
    condition forces a dedicated shuffle, so the split always applies. Spark can still broadcast a
    small side.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    mismatched = [key for key in keys if left_types[key] != right_types[key]]
    if mismatched:
        raise TypeError(
            f"join keys must have the same type on both sides: {mismatched}"
        )
    left_keys, right_keys = (
        {key: f"_{side}_{key}" for key in keys} for side in ("left", "right")
    )
    left = left.select(*[F.col(key).alias(left_keys[key]) for key in keys], "*").drop(
        *keys
    )
    # Storing the hash as a column would add eight incompressible bytes to every shuffled row.
    hash_condition = F.xxhash64(*left_keys.values()) == F.xxhash64(*right_keys.values())
    key_conditions = [F.col(left_keys[key]) == F.col(right_keys[key]) for key in keys]
    joined = left.join(
        right.withColumnsRenamed(right_keys), [hash_condition, *key_conditions], how
    )
    return joined.drop(*right_keys.values()).withColumnsRenamed(
        {left_keys[key]: key for key in keys}
    )


def is_large(rows: DataFrame) -> bool:
    """Return whether the input files are large enough to justify extra scans to avoid a shuffle."""
    file_sizes = (get_file_size(rows.sparkSession, file) for file in rows.inputFiles())
    return any(total > LARGE_BYTES for total in accumulate(file_sizes))


def flag_bloom_matches(
    rows: DataFrame, small_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag rows whose key may exist in ``small_df``, without shuffling ``rows``.

    The keys are broadcast as a Bloom filter of bounded size. There are no false negatives, but the
    false positive rate rises as the filter fills.
    """
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = F.expr(f"pmod({hash_sql}, {BROADCAST_ROWS})")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {n}) & 63))" for n in (40, 46, 52)
    )
    bloom_filter = small_df.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({mask_sql}) AS _bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.expr(f"(({mask_sql}) & ~coalesce(_bits, 0L)) = 0")
    return probed.withColumn(flag_col, might_match).drop("_word", "_bits")


def apply_bloom_filter(
    rows: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table by the join keys of ``small_df``. Non-matching rows may remain."""
    if not is_large(rows):
        return rows
    return (
        flag_bloom_matches(rows, small_df, keys, "_likely")
        .filter("_likely")
        .drop("_likely")
    )


def bloom_join(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``join_on``, shuffling only the rows of a large table that pass a Bloom filter.

    Both sides may be read twice.
    """
    if not is_large(large_df):
        return join_on(large_df, small_df, keys, how)
    flagged = flag_bloom_matches(large_df, small_df, keys, "_likely")
    joined = join_on(flagged.filter("_likely").drop("_likely"), small_df, keys, how)
    if how in ("inner", "left_semi"):
        return joined
    return union_by_name([joined, flagged.filter("NOT _likely").drop("_likely")])


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other``, which should have unique keys."""
    return join_on(rows, other.select(*keys), keys, "left_semi")


def unmatched(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is missing from ``other``, which should have unique keys."""
    return join_on(rows, other.select(*keys), keys, "left_anti")


def flag_matches(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag rows whose key exists in ``other``, which must have unique keys."""
    joined = join_on(
        rows, other.select(*keys, F.lit(True).alias(flag_col)), keys, "left"
    )
    return joined.withColumn(flag_col, F.isnotnull(flag_col))


def filter_by_batch_keys(
    large_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose key exists in a batch.

    An outer or anti-join cannot broadcast its preserved side, so a direct lookup of the batch
    would shuffle the whole table. Prefiltering the table costs a scan but shuffles little data.
    """
    return bloom_join(large_df, batch_df.select(*keys).distinct(), keys, "left_semi")


def anti_join_batch(
    batch_df: DataFrame, large_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is missing from a large table. The batch is read twice."""
    return unmatched(batch_df, filter_by_batch_keys(large_df, batch_df, keys), keys)


def broadcast_if_small(narrow_df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if the known row count is at most ``BROADCAST_ROWS``."""
    return F.broadcast(narrow_df) if n_rows <= BROADCAST_ROWS else narrow_df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_fanout(
    rows: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions before a fan-out step.

    AQE sizes partitions by their input and would coalesce that step into a few tasks. Use
    ``at_most`` to cap the partition count when the workload is known to be small.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(min(n_partitions, at_most or n_partitions), *keys)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys on both sides.

    The matches of a skewed key are split into tiles of about ``tile_rows`` by ``tile_rows``
    distinct rows, which are distributed across all tasks. Both inputs are read twice.
    """
    grids = materialize(_compute_tile_grids(left, right, keys, tile_rows))
    salted_keys = [*keys, "_row", "_column"]

    def assign_tiles(df: DataFrame, row_salt: Column, column_salt: Column) -> DataFrame:
        with_grid = join_on(df, grids, keys, "left").fillna(1, ["_height", "_width"])
        return repartition_for_fanout(
            with_grid.select(
                *df.columns, row_salt.alias("_row"), column_salt.alias("_column")
            ),
            salted_keys,
        )

    left_tiles = assign_tiles(
        left, _hash_salt("_height", left), _explode_salts("_width")
    )
    right_tiles = assign_tiles(
        right, _explode_salts("_height"), _hash_salt("_width", right)
    )
    return left_tiles.join(right_tiles.hint("merge"), salted_keys).drop(
        "_row", "_column"
    )


def _compute_tile_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Return the grid ``_height`` and ``_width``, in tiles, for keys that need multiple tiles."""
    combined = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    grids = combined.groupBy(*keys).agg(
        F.expr(f"count_if(is_left) div {tile_rows} + 1 AS _height"),
        F.expr(f"count_if(NOT is_left) div {tile_rows} + 1 AS _width"),
    )
    return grids.filter("_height > 1 OR _width > 1")


def _hash_salt(salt_count_col: str, rows: DataFrame) -> Column:
    return F.pmod(F.xxhash64(*rows.columns), salt_count_col)


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.expr(f"sequence(0, {salt_count_col} - 1)"))
