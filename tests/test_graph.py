"""Test the graph algorithms against pure Python reference implementations."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from tests import brute_force
from tests.helpers import make_df, collect_rows, measure_shuffle_bytes
from waxledger.operators import graph


@pytest.fixture(params=[graph.BLOCK_EDGES, 4], ids=["whole_lists", "split_hubs"])
def block_edges(request, monkeypatch):
    monkeypatch.setattr(graph, "BLOCK_EDGES", request.param)


@pytest.fixture(scope="module")
def edges() -> set[tuple[int, int]]:
    """A random subgraph with a hub, an outgoing chain of cycles, and a disconnected cycle."""
    rng = Random(5)
    edge_set = {(rng.randrange(40), rng.randrange(40)) for _ in range(55)}
    edge_set |= {(0, node) for node in range(1, 40, 3)} | {
        (1, 100),
        (102, 110),
        (112, 120),
    }
    for start, size in ((100, 3), (110, 5), (200, 4)):
        edge_set |= {(start + n, start + (n + 1) % size) for n in range(size)}
    return {(src, dst) for src, dst in edge_set if src != dst}


def make_edges_df(spark, edges):
    return make_df(spark, sorted(edges), "src bigint, dst bigint")


def collect_components(labels_df) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in collect_rows(labels_df):
        nodes_by_label[label].add(node)
    return {frozenset(nodes) for nodes in nodes_by_label.values() if len(nodes) > 1}


def test_shortest_distances(spark, edges, block_edges):
    sources_df = make_df(spark, [(0,), (999,)], "node bigint")
    distances_df = graph.compute_shortest_distances(
        make_edges_df(spark, edges), sources_df
    )
    assert dict(collect_rows(distances_df)) == brute_force.shortest_distances(
        edges, [0, 999]
    )


def test_strongly_connected_components(spark, edges):
    components_df = graph.strong_components(make_edges_df(spark, edges))
    assert collect_components(
        components_df
    ) == brute_force.strongly_connected_components(edges)


def test_connected_components_converge_quickly_on_long_chain(spark):
    """Propagating labels one edge at a time would take thousands of iterations."""
    chain_edges = [(n, n + 1) for n in range(3000)] + [(5001, 5000)]
    components_df = graph.connected_components(make_edges_df(spark, chain_edges))
    assert collect_components(components_df) == {
        frozenset(range(3001)),
        frozenset({5000, 5001}),
    }


def test_page_rank(spark, edges, block_edges):
    nodes = sorted({node for edge in edges for node in edge} | {999})
    nodes_df = make_df(spark, [(node,) for node in nodes], "node bigint")
    ranks_df = graph.page_rank(
        make_edges_df(spark, edges), nodes_df, iterations=4, damping=0.85
    )
    assert dict(collect_rows(ranks_df)) == pytest.approx(
        brute_force.page_rank(edges, nodes, 4), rel=1e-9
    )


def test_k_core(spark, edges, block_edges):
    tail_edges = {(200, 300), *[(n, n + 1) for n in range(300, 306)]}
    undirected_edges = {tuple(sorted(edge)) for edge in edges} | tail_edges
    core_df = graph.k_core(make_edges_df(spark, undirected_edges), k=2)
    assert dict(collect_rows(core_df)) == brute_force.k_core_degrees(
        undirected_edges, k=2
    )


def test_strongly_connected_components_converge_quickly_on_long_cycle(spark):
    cycle = [(n, (n + 1) % 1000) for n in range(1000)]
    assert collect_components(graph.strong_components(make_edges_df(spark, cycle))) == {
        frozenset(range(1000))
    }


def random_edges(n_nodes: int, degree: int) -> set[tuple[int, int]]:
    rng = Random(7)
    return {
        (node, rng.randrange(n_nodes)) for node in range(n_nodes) for _ in range(degree)
    }


def test_page_rank_shuffle_size_is_bounded_per_iteration(spark):
    n_nodes, n_iterations = 20_000, 12
    edge_set = random_edges(n_nodes, 3)
    expected = brute_force.page_rank(edge_set, [*range(n_nodes)], n_iterations)

    def run_page_rank():
        nodes_df = spark.range(n_nodes).toDF("node")
        ranks_df = graph.page_rank(
            make_edges_df(spark, edge_set), nodes_df, n_iterations, 0.85
        )
        assert dict(collect_rows(ranks_df)) == pytest.approx(expected, rel=1e-9)

    assert measure_shuffle_bytes(spark, run_page_rank) < 24 * n_nodes * n_iterations


def test_page_rank_checkpoints_few_packed_rows(spark, monkeypatch):
    original_store = graph.IterationCheckpointer.store
    row_counts = []

    def store_spy(checkpointer, df, aggregate):
        checkpoint_df, value = original_store(checkpointer, df, aggregate)
        row_counts.append(checkpoint_df.count())
        return checkpoint_df, value

    monkeypatch.setattr(graph.IterationCheckpointer, "store", store_spy)
    graph.page_rank(
        make_edges_df(spark, random_edges(500, 3)),
        spark.range(500).toDF("node"),
        2,
        0.85,
    )
    assert 0 < sum(row_counts) < 50


def test_nodes_near_highest_degree_node_do_not_propagate_own_labels(spark):
    edge_set = random_edges(5000, 30)

    def find_components():
        components_df = graph.strong_components(make_edges_df(spark, edge_set))
        assert collect_components(components_df) == {frozenset(range(5000))}

    assert measure_shuffle_bytes(spark, find_components) < 43 * len(edge_set)
