"""Community detection in bipartite graphs by modularity-maximising label propagation.

This is the bipartite variant of Barber and Clark, "Detecting network communities by propagating
labels under constraints" (2009). Each node adopts the label with the largest surplus (observed
minus expected edges), which stops a hub or a large community from absorbing the whole graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.graph import Adjacency, reverse_edges
from waxledger.operators.joins import join_on, unmatched
from waxledger.runtime.scratch import materialize, materialize_measuring

# A community is a fragment of a larger one if the edge surplus between them exceeds this fraction
# of its internal surplus. Merging on any modularity gain would combine distinct communities.
_FRAGMENT_THRESHOLD = 0.5


def find_communities(
    edges: DataFrame, tolerance: float = 0.03
) -> tuple[DataFrame, DataFrame]:
    """Assign a community label to every ``left`` and ``right`` node of a bipartite graph.

    ``edges`` must be materialized and distinct. Returns one DataFrame per side with its node
    column, ``label``, ``degree`` and ``inside`` (the intra-community edge count). The sides are
    updated alternately until modularity improves by less than ``tolerance``. Single-node moves
    cannot repair a fragmented community, so fragments are then merged, and iteration continues if
    that improved modularity enough.
    """
    n_edges = max(edges.count(), 1)
    directed_edges = edges.selectExpr("left AS src", "right AS dst")
    with Adjacency(directed_edges) as left_to_right, Adjacency(
        reverse_edges(directed_edges)
    ) as right_to_left:
        left_labels = materialize(_initialize_labels(edges, right_to_left, n_edges))
        modularity, has_stalled = 0.0, False
        while True:
            votes = _get_neighbour_votes(left_to_right, left_labels, "left")
            right_labels = materialize(
                _select_best_labels(votes, "right", right_to_left.hubs, n_edges)
            )
            left_labels, new_modularity = materialize_measuring(
                _select_best_labels(
                    _get_neighbour_votes(right_to_left, right_labels, "right"),
                    "left",
                    left_to_right.hubs,
                    n_edges,
                ),
                F.expr("coalesce(sum(surplus), 0)") / n_edges,
            )
            gain, modularity = new_modularity - modularity, new_modularity
            if gain < tolerance and has_stalled:
                return left_labels, right_labels
            has_stalled = gain < tolerance
            if has_stalled:
                left_labels = materialize(
                    _merge_fragments(left_to_right, left_labels, right_labels, n_edges)
                )


def _initialize_labels(
    edges: DataFrame, right_to_left: Adjacency, n_edges: int
) -> DataFrame:
    """Label each left node with its highest-degree non-hub neighbour, if it has one."""
    degree = F.col("count")
    is_hub = degree > n_edges**0.5
    sort_key = F.struct(is_hub, F.when(is_hub, degree).otherwise(-degree), "right")
    neighbours = right_to_left.deliver(
        edges.groupBy("right").count().withColumn("node", F.col("right"))
    )
    return neighbours.groupBy(F.col("node").alias("left")).agg(
        F.count("*").alias("degree"), F.min_by("right", sort_key).alias("label")
    )


def _get_neighbour_votes(graph: Adjacency, labels: DataFrame, side: str) -> DataFrame:
    """Pair each ``node`` with each neighbour's ``label`` and its ``volume`` (total degree)."""
    volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    return graph.deliver(
        join_on(labels.selectExpr(f"{side} AS node", "label"), volumes, ["label"])
    )


def _select_best_labels(
    votes: DataFrame, side: str, hubs: DataFrame | None, n_edges: int
) -> DataFrame:
    """Select the label with the largest edge ``surplus`` for each node on ``side``.

    Non-hub votes need a single shuffle. Hub votes are counted across many tasks to avoid skew.
    """

    def select_max_surplus(vote_counts: DataFrame) -> DataFrame:
        surplus = f"count - degree * (volume / {n_edges}) AS surplus"
        best_candidate = F.expr(
            f"max(struct({surplus}, label, degree, count AS inside)) AS best"
        )
        return (
            vote_counts.groupBy("node")
            .agg(best_candidate)
            .selectExpr(f"node AS {side}", "best.*")
        )

    def select_non_hub_labels(non_hub_votes: DataFrame) -> DataFrame:
        vote_counts = (
            non_hub_votes.select(*votes.columns)
            .repartition("node")
            .groupBy(*votes.columns)
            .count()
        )
        return select_max_surplus(
            vote_counts.withColumn(
                "degree", F.expr("sum(count) OVER (PARTITION BY node)")
            )
        )

    if hubs is None:
        return select_non_hub_labels(votes)
    votes_with_degree = join_on(votes, hubs, ["node"], "left")
    hub_vote_counts = (
        votes_with_degree.filter("degree IS NOT NULL")
        .groupBy(*votes_with_degree.columns)
        .count()
    )
    return select_non_hub_labels(votes_with_degree.filter("degree IS NULL")).union(
        select_max_surplus(hub_vote_counts)
    )


def _merge_fragments(
    left_to_right: Adjacency,
    left_labels: DataFrame,
    right_labels: DataFrame,
    n_edges: int,
) -> DataFrame:
    """Return the left nodes, relabelling those in fragments with the community they merge into."""
    expected_edges = f"small.lefts / {n_edges} * large.rights + large.lefts / {n_edges} * small.rights"
    internal_surplus = F.expr(f"small.inside - small.lefts / {n_edges} * small.rights")
    merge_targets = materialize(
        _count_inter_community_links(left_to_right, left_labels, right_labels)
        .withColumn("surplus", F.col("count") - F.expr(expected_edges))
        .filter(F.col("surplus") > _FRAGMENT_THRESHOLD * internal_surplus)
        .groupBy(F.col("small.label").alias("label"))
        .agg(F.max_by("large.label", F.struct("surplus", "large.label")).alias("host"))
    )
    stable_targets = unmatched(
        merge_targets, merge_targets.selectExpr("label AS host"), ["host"]
    )
    return join_on(left_labels, stable_targets, ["label"], "left").selectExpr(
        "left", "degree", "coalesce(host, label) AS label"
    )


def _count_inter_community_links(
    left_to_right: Adjacency, left_labels: DataFrame, right_labels: DataFrame
) -> DataFrame:
    """Return the edge ``count`` for each pair of adjacent communities, ``small`` and ``large``.

    Both are structs of ``inside`` (internal edge count), ``lefts`` and ``rights`` (total degree on
    each side), and ``label``.
    """
    members = left_labels.selectExpr(
        "label", "inside", "degree AS lefts", "0L AS rights"
    ).union(right_labels.selectExpr("label", "0L", "0L", "degree"))
    sums = [F.sum(column).alias(column) for column in ("inside", "lefts", "rights")]
    community_sizes = members.groupBy("label").agg(F.struct(*sums, "label"))

    edge_labels = left_to_right.deliver(
        left_labels.selectExpr("left AS node", "label")
    ).toDF("right", "a")
    edge_labels = join_on(
        edge_labels, right_labels.selectExpr("right", "label AS b"), ["right"]
    ).filter("a != b")
    pair_counts = edge_labels.groupBy(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).count()
    for label_col in ("a", "b"):
        pair_counts = join_on(
            pair_counts,
            community_sizes.toDF(label_col, f"size_{label_col}"),
            [label_col],
        )
    return pair_counts.selectExpr(
        "count", "least(size_a, size_b) AS small", "greatest(size_a, size_b) AS large"
    )
