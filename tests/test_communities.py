"""Tests for shuffle size and hub node handling in label propagation."""

from __future__ import annotations

from tests.helpers import bag, measure_shuffle_bytes
from waxledger.operators import graph
from waxledger.operators.communities import find_communities
from waxledger.runtime.scratch import materialize


def make_clustered_edges(spark, n_left: int, n_clusters: int):
    """Build bipartite edges from each left node to up to 20 of its cluster's 40 right nodes."""
    right_expr = f"(id div 20) % {n_clusters} * 40 + pmod(xxhash64(id), 40) AS right"
    return materialize(
        spark.range(20 * n_left).selectExpr("id div 20 AS left", right_expr).distinct()
    )


def test_edges_are_not_reshuffled_each_iteration(spark):
    edges_df = make_clustered_edges(spark, 4000, 100)

    def run_label_propagation():
        left_df, _ = find_communities(edges_df)
        assert left_df.select("label").distinct().count() == 100

    assert measure_shuffle_bytes(spark, run_label_propagation) < 125 * edges_df.count()


def test_hub_handling_does_not_change_labels(spark, monkeypatch):
    edges_df = make_clustered_edges(spark, 120, 3)
    expected = [*map(bag, find_communities(edges_df))]
    monkeypatch.setattr(graph, "BLOCK_EDGES", 16)
    assert [*map(bag, find_communities(edges_df))] == expected
