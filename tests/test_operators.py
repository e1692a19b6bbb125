"""Test the generic operators for correctness and skew handling."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import bag, get_final_plan, make_df, collect_rows, settings
from waxledger.operators.constraints import (
    duplicate_keys,
    find_null_violations,
    find_orphan_keys,
)
from waxledger.operators.joins import anti_join_batch, flag_matches, join_on, tiled_join
from waxledger.operators.numbering import with_row_numbers, with_sorted_ids
from waxledger.operators.ranking import (
    limit_per_group,
    keep_latest,
    deduplicate_by_key,
    get_top_n_with_ties,
    get_top_rows,
)

# Lower the thresholds so Spark treats the test data as tables too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_df(spark, n_rows):
    """Return a DataFrame in which half of the rows have key 0."""
    ids_df = spark.range(n_rows, numPartitions=8)
    return ids_df.selectExpr("if(id % 2 = 0, 0, id) AS k", "xxhash64(id) AS v")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    skewed_df = make_skewed_df(spark, 40_000)
    parent_df = skewed_df.filter("k % 3 = 0").groupBy("k").count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("k").max()

    with settings(spark, LARGE_TABLE_CONF):
        result_df = aggregate_by_key(join_on(skewed_df, parent_df, ["k"], how))
        assert "skew=true" in get_final_plan(result_df)
        assert bag(result_df) == bag(
            aggregate_by_key(skewed_df.join(parent_df, "k", how))
        )


def test_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        join_on(
            make_df(spark, [(1,)], "k int"), make_df(spark, [(1,)], "k bigint"), ["k"]
        )


def test_null_join_keys_never_match(spark):
    left_df = make_df(spark, [(1,), (2,), (None,)], "k int")
    right_df = make_df(spark, [(1,), (None,)], "k int")
    flagged_df = flag_matches(left_df, right_df, ["k"], "found")
    assert bag(flagged_df) == bag([(1, True), (2, False), (None, False)])
    assert bag(anti_join_batch(left_df, right_df, ["k"])) == bag([(2,), (None,)])


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left_df = make_skewed_df(spark, 200)
    right_df = make_skewed_df(spark, 120).withColumnRenamed("v", "w")
    with settings(spark, MANY_PARTITIONS_CONF):
        matches = collect_rows(
            tiled_join(left_df, right_df, ["k"], 8).select("*", F.spark_partition_id())
        )

    assert bag(row[:-1] for row in matches) == bag(left_df.join(right_df, "k"))
    assert max(bag(row[-1] for row in matches).values()) < len(matches) / 3


def test_deduplicate_by_key_keeps_whole_row_and_sorts_nulls_last(spark):
    rows = [
        (1, None, "a"),
        (1, "x", "z"),
        (1, "x", None),
        (1, "y", "a"),
        (2, None, None),
    ]
    deduplicated_df = deduplicate_by_key(
        make_df(spark, rows, "k int, a string, b string"), ["k"]
    )
    assert bag(deduplicated_df) == bag([(1, "x", "z"), (2, None, None)])


def test_keep_latest_preserves_nulls_in_latest_row(spark):
    df = make_df(spark, [(1, "old", 1), (1, None, 2)], "k int, v string, at int")
    assert bag(keep_latest(df, ["k"], ["at"]).select("k", "v")) == bag([(1, None)])


def test_get_top_rows_keeps_ties_and_ignores_nulls(spark):
    df = make_df(
        spark, [("a", 5), ("a", 5), ("a", 1), ("b", 2), ("c", None)], "g string, n int"
    )
    assert bag(get_top_rows(df, "n")) == bag([("a", 5), ("a", 5)])
    assert bag(get_top_rows(df, "n", per=["g"])) == bag([("a", 5), ("a", 5), ("b", 2)])
    assert get_top_rows(df.limit(0), "n").isEmpty()


def test_get_top_n_with_ties_matches_rank_window(spark):
    rng = Random(1)
    rows = [(rng.randrange(4), rng.randrange(9), n) for n in range(100)]
    scored_df = make_df(spark, rows, "g int, score int, id int")
    ranked_df = scored_df.selectExpr(
        "*", "rank() OVER (PARTITION BY g ORDER BY score DESC) AS rank"
    )
    assert bag(get_top_n_with_ties(scored_df, "score", ["g"], 6)) == bag(
        ranked_df.filter("rank <= 6")
    )


def test_limit_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_final_plan(limit_per_group(make_skewed_df(spark, 50), ["k"], ["v"], 3))
    assert "row_number(), 3, Partial" in plan


def test_numbering_across_partitions_matches_row_number(spark):
    df = make_skewed_df(spark, 300)
    expected_df = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("k").orderBy("v"))
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        assert bag(with_row_numbers(df, ["v"], "n", per=["k"])) == bag(expected_df)
        global_row_numbers = collect_rows(
            with_row_numbers(df, ["v"], "n").orderBy("v").select("n")
        )
        ids = collect_rows(with_sorted_ids(df, ["v"], "id").orderBy("v").select("id"))

    assert global_row_numbers == [(n,) for n in range(1, 301)]
    assert ids == sorted(set(ids))


def test_null_keys_violate_only_not_null_constraint(spark):
    rows = [(1, "a"), (1, "a"), (1, None), (2, "b"), (None, "c"), (None, "c")]
    child_df = make_df(spark, rows, "k int, v string")
    parent_df = make_df(spark, [(2,)], "k int")

    assert bag(find_null_violations(child_df, ["k"])) == bag([(None, "c", ("k",))] * 2)
    assert bag(duplicate_keys(child_df, ["k"])) == bag([(1, 3, 2)])
    assert bag(find_orphan_keys(child_df, parent_df, ["k"])) == bag([(1, 3)])
