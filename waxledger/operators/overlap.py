"""Exact set overlap and set similarity self-joins.

The input is a materialized table of distinct (``set``, ``item``) rows, both of type long. A naive
self-join on ``item`` would be quadratic in the highest item frequency. Both joins here use a
prefix filter instead (Chaudhuri, Ganti and Kaushik, 2006): with items ordered by ascending
frequency, two sets with enough overlap must share one of their rarer items, so a set's most
frequent items need not generate candidates. No qualifying pair is missed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.operators.joins import join_on, semi_join, tiled_join
from waxledger.operators.numbering import with_row_numbers
from waxledger.operators.pair_counts import find_frequent_pairs
from waxledger.operators.ranking import limit_per_group
from waxledger.runtime.scratch import materialize


def find_overlapping_sets(members: DataFrame, min_shared: int) -> DataFrame:
    """Return all pairs ``set_a`` < ``set_b`` with overlap ``n_shared`` >= ``min_shared``."""
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2, or every common item pairs all its sets"
        )
    n_heavy = min_shared - 1
    entries = materialize(_with_heavy_items(members, n_heavy), dense=True)
    # The join emits one row per shared item that is light in at least one set. Items that are heavy
    # in both sets are counted from the two short ``heavy`` arrays instead.
    cooccurrences = tiled_join(
        _add_column_suffix(entries.filter("light"), "x"),
        _add_column_suffix(entries, "y"),
        ["item"],
    ).filter("NOT light_y OR set_x < set_y")
    heavy_overlap_sql = " + ".join(
        f"int(array_contains(heavy_y, heavy_x[{i}]))" for i in range(n_heavy)
    )
    # Partition each pair by its smaller set so that very large sets do not cause skew.
    x_is_smaller = (
        "magnitude_x < magnitude_y OR (magnitude_x = magnitude_y AND set_x < set_y)"
    )
    pairs = cooccurrences.selectExpr(
        f"if({x_is_smaller}, set_x, set_y) AS first",
        f"if({x_is_smaller}, set_y, set_x) AS second",
        f"{heavy_overlap_sql} AS bonus",
    )
    frequent_pairs = find_frequent_pairs(
        pairs, _count_cooccurrences(entries), min_shared
    )
    return frequent_pairs.toDF("set_x", "set_y", "n_shared").select(
        *_ordered_pair_columns(), "n_shared"
    )


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return all pairs of sets whose Jaccard ``similarity`` is at least ``threshold``.

    Sets with fewer than ``min_size`` items are excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sizes = (
        members.groupBy("set")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    with_sizes = join_on(_with_frequency(members), sizes, ["set"])
    entries = materialize(
        with_row_numbers(with_sizes, ["frequency", "item"], "position", per=["set"])
    )

    probes = join_on(
        _add_column_suffix(members, "x"),
        _find_similarity_candidates(entries, threshold),
        ["set_x"],
    )
    pairs = (
        semi_join(probes, _add_column_suffix(members, "y"), ["set_y", "item"])
        .groupBy(*_ordered_pair_columns(), "both_sizes")
        .agg(F.count("*").alias("n_shared"))
    )
    intersection_size = F.col("n_shared")
    union_size = F.expr("both_sizes - n_shared")
    return pairs.filter(
        _meets_threshold(intersection_size, threshold, union_size)
    ).select(
        "set_a",
        "set_b",
        "n_shared",
        (intersection_size / union_size).alias("similarity"),
    )


def _find_similarity_candidates(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a superset of the similar pairs, each with the smaller set as ``set_x``.

    Uses positional filtering: the two rarest shared items must appear early enough in both sets
    for the required overlap to be reachable (Xiao, Wang, Lin and Yu, 2008; Wang, Li and Feng, 2012).
    """
    # Two sets are similar if and only if their overlap reaches this fraction of their summed sizes.
    min_overlap_ratio = threshold / (1 + threshold)
    # Upper bound on the overlap if this is the second shared item.
    entries = entries.selectExpr("set", "item", "size", "size - position + 2 AS room")
    max_overlap = F.col("room")
    size = F.col("size")
    total_size = F.col("both_sizes")
    smaller_prefixes = _add_column_suffix(
        entries.filter(_meets_threshold(max_overlap, 2 * min_overlap_ratio, size)), "x"
    )
    larger_prefixes = _add_column_suffix(
        entries.filter(_meets_threshold(max_overlap, threshold, size)), "y"
    )
    return materialize(
        tiled_join(smaller_prefixes, larger_prefixes, ["item"])
        .filter("size_x < size_y OR (size_x = size_y AND set_x < set_y)")
        .withColumn("both_sizes", F.expr("size_x + size_y"))
        .filter(
            _meets_threshold(F.least("room_x", "room_y"), min_overlap_ratio, total_size)
        )
        .groupBy("set_x", "set_y", "both_sizes")
        .count()
        .filter(
            (F.col("count") >= 2)
            | _meets_threshold(F.col("count"), min_overlap_ratio, total_size)
        )
    )


def _count_cooccurrences(entries: DataFrame) -> int:
    """Count the shared items that are light in at least one set, across all pairs of sets."""
    item_counts = entries.groupBy("item").agg(
        F.count("*").alias("n"), F.count_if("light").alias("m")
    )
    return item_counts.agg(F.expr("sum(m * (2 * n - m - 1) div 2)")).first()[0] or 0


def _with_frequency(members: DataFrame) -> DataFrame:
    return join_on(
        members, members.groupBy("item").agg(F.count("*").alias("frequency")), ["item"]
    )


def _with_heavy_items(members: DataFrame, n_heavy: int) -> DataFrame:
    """Add each set's most frequent items as the ``heavy`` array and flag the rest as ``light``.

    Sets with no light items are dropped. ``magnitude`` is log2 of the set size, rounded down.
    """
    top_items = limit_per_group(
        _with_frequency(members), ["set"], [F.desc("frequency"), "item"], n_heavy + 1
    )
    heavy_items = top_items.groupBy("set").agg(
        F.expr(f"collect_list(item) FILTER (WHERE rank <= {n_heavy}) AS heavy"),
        F.expr(f"max(rank) > {n_heavy} AS has_light"),
    )
    sizes = members.groupBy("set").agg(F.expr("int(log2(count(*))) AS magnitude"))
    heavy_items = heavy_items.filter("has_light").drop("has_light").join(sizes, "set")
    joined = join_on(members, heavy_items, ["set"])
    return joined.withColumn("light", F.expr("NOT array_contains(heavy, item)"))


def _add_column_suffix(entries: DataFrame, suffix: str) -> DataFrame:
    """Suffix every column except the join key ``item`` to prepare one side of a self-join."""
    return entries.toDF(
        *[c if c == "item" else f"{c}_{suffix}" for c in entries.columns]
    )


def _ordered_pair_columns() -> list[Column]:
    return [
        F.least("set_x", "set_y").alias("set_a"),
        F.greatest("set_x", "set_y").alias("set_b"),
    ]


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    """Test ``count >= threshold * total`` using integer arithmetic."""
    return count * threshold.denominator >= total * threshold.numerator
