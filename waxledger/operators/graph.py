"""Iterative algorithms on directed graphs, given as materialized edges from ``src`` to ``dst``.

Node ids are longs. The edges are shuffled once; each iteration shuffles only one row per node plus
messages that were combined map-side. Lineage is truncated by checkpointing the node table to
shared scratch space, and convergence is checked at each checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.operators import rank_lanes
from waxledger.operators.joins import (
    broadcast_if_small,
    bloom_join,
    join_on,
    semi_join,
    repartition_for_fanout,
    union_by_name,
)
from waxledger.runtime.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_measuring,
)
from waxledger.runtime.session import map_in_parallel

BLOCK_EDGES = 20_000
EDGES_PER_BUCKET = 3_000_000

_STEPS_PER_CHECKPOINT = 4
_ROUNDS_PER_CHECKPOINT = 10


class Adjacency:
    """Cached adjacency lists, partitioned by source node.

    A hub (a node with more than ``BLOCK_EDGES`` outgoing edges) is split into blocks spread across
    partitions, so list and task sizes do not grow with its degree. Use as a context manager.
    """

    def __init__(self, edges: DataFrame):
        out_edges = edges.selectExpr("src AS node", "dst")
        degrees = out_edges.groupBy("node").agg(F.count("*").alias("degree"))
        block_counts = degrees.withColumn(
            "n_blocks", F.ceil(F.col("degree") / BLOCK_EDGES)
        )
        self._hubs, self._n_hubs = materialize_measuring(
            block_counts.filter("n_blocks > 1"), F.count("*")
        )
        self._key = ["node", "block"] if self._n_hubs else ["node"]

        salted_edges = join_on(out_edges, self._hubs, ["node"], "left").withColumn(
            "block", F.expr("pmod(xxhash64(dst), coalesce(n_blocks, 1))")
        )
        self._blocks = (
            repartition_for_fanout(
                salted_edges, self._key, at_most=out_edges.count() // BLOCK_EDGES + 2
            )
            .groupBy(*self._key)
            .agg(
                F.collect_list("dst").alias("targets"),
                F.coalesce(F.max("degree"), F.count("*")).alias("degree"),
            )
            .sortWithinPartitions(*self._key)
            .persist()
        )

    def __enter__(self) -> Adjacency:
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def send(
        self, state: DataFrame, message_expr: str, agg_func: Callable[[str], Column]
    ) -> DataFrame:
        """Send messages along the edges of the ``active`` nodes and aggregate them per recipient.

        ``message_expr`` is a SQL expression that may use the sender's ``value`` and ``degree``.
        Returns a row for each ``node`` that is in ``state`` or received a message, with its current
        ``value`` and the aggregated messages in ``received``.
        """
        # Each node is its own first recipient, which preserves its value without a second join.
        recipients = (
            "concat(array(node), if(active AND targets IS NOT NULL, targets, array()))"
        )
        return (
            self._with_targets(state)
            .selectExpr(
                "value",
                f"{message_expr} AS message",
                f"posexplode({recipients}) AS (i, node)",
            )
            .selectExpr(
                "node",
                "if(i = 0, value, null) AS own",
                "if(i > 0, message, null) AS got",
            )
            .groupBy("node")
            .agg(F.max("own").alias("value"), agg_func("got").alias("received"))
        )

    @property
    def hubs(self) -> DataFrame | None:
        """Each hub ``node`` with its ``degree``, or None if there are no hubs."""
        hubs = self._hubs.select("node", "degree")
        return broadcast_if_small(hubs, self._n_hubs) if self._n_hubs else None

    def deliver(self, state: DataFrame) -> DataFrame:
        """Emit each node's row once per outgoing edge, with ``node`` set to the edge's target."""
        payload_cols = [column for column in state.columns if column != "node"]
        return self._with_targets(state).select(
            F.explode("targets").alias("node"), *payload_cols
        )

    def _with_targets(self, state: DataFrame) -> DataFrame:
        if self._n_hubs:
            state = join_on(
                state, self._hubs.drop("degree"), ["node"], "left"
            ).withColumn(
                "block", F.expr("explode(sequence(0, coalesce(n_blocks, 1) - 1))")
            )
        return state.join(self._blocks.hint("merge"), self._key, "left")


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    return edges.selectExpr("dst AS src", "src AS dst")


def compute_shortest_distances(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Compute the shortest ``distance``, in edges, to every ``node`` reachable from ``starts``."""
    with Adjacency(edges) as graph:
        initial_state = starts.selectExpr("node", "0L AS value", "true AS active")
        final_state = _iterate_until_converged(
            initial_state, lambda state: _relax(graph, state, "value + 1")
        )
    return final_state.selectExpr("node", "value AS distance")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every non-isolated ``node`` with the minimum node of its ``component``.

    Edges are treated as undirected, and nodes may be of any orderable type. The edges are rewired
    until each component is a star around its minimum node, which takes a logarithmic number of
    iterations even on a chain (Kiveris et al., "Connected components in MapReduce and beyond",
    2014).
    """
    oriented_edges = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS lower"
    )
    checkpointer = IterationCheckpointer()
    n_moved = None
    while n_moved != 0:
        oriented_edges, n_moved = checkpointer.store(
            _small_star(_large_star(oriented_edges)), F.count_if("moved")
        )
    return oriented_edges.selectExpr(
        "explode(array(node, lower)) AS node", "lower AS component"
    ).distinct()


def strong_components(edges: DataFrame) -> DataFrame:
    """Label nodes with their strongly connected ``component``.

    Nodes that are not on a cycle may be omitted. Each pass finds every node's minimum upstream and
    downstream tag. If the two match, the node belongs to that tag's component. All nodes of a
    component share the same tag pair, so edges between different pairs are dropped, and the next
    pass runs on the remaining edges with new tags.
    """
    components = []
    while True:
        tags = _compute_min_tags(edges)
        component_expr = (
            f"struct({len(components)} AS search, upstream AS tag) AS component"
        )
        components.append(
            tags.filter("upstream = downstream").selectExpr("node", component_expr)
        )
        remaining_edges = _filter_intra_group_edges(
            edges, tags.filter("upstream != downstream")
        )
        edges, n_edges = materialize_measuring(
            trim_sources_and_sinks(remaining_edges), F.count("*")
        )
        if not n_edges:
            return union_by_name(components)


def trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop edges incident to a source or sink node, since they cannot be part of a cycle."""
    internal_nodes = _compute_degree_products(edges).filter("n_ways > 0")
    for endpoint in ("src", "dst"):
        edges = semi_join(
            edges, internal_nodes.withColumnRenamed("node", endpoint), [endpoint]
        )
    return edges


def page_rank(
    edges: DataFrame, nodes: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``, redistributing dangling mass uniformly.

    ``nodes`` must contain both endpoints of every edge. The edges stay in their buckets, and each
    iteration shuffles only the packed partial sums exchanged between buckets.
    """
    spark = edges.sparkSession
    n_nodes = max(nodes.count(), 1)
    n_edges = edges.count()
    n_buckets = min(spark.sparkContext.defaultParallelism, n_edges // BLOCK_EDGES + 2)
    n_buckets = max(n_buckets, n_edges // EDGES_PER_BUCKET + 1)

    def propagate_bucket_scores(layout, incoming_messages):
        return rank_lanes.propagate_scores(
            layout, incoming_messages, n_buckets, n_nodes, damping
        )

    layouts = repartition_for_fanout(
        _build_bucket_layouts(edges, n_buckets), ["lane"], at_most=2 * n_buckets
    ).persist()
    checkpointer = IterationCheckpointer()
    messages = spark.createDataFrame([], rank_lanes.MESSAGE_SCHEMA)
    sent_mass = 0
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        layouts.count()
        for iteration in range(1, iterations + 1):
            cogrouped = layouts.groupBy("lane").cogroup(messages.groupBy("to_lane"))
            messages = cogrouped.applyInArrow(
                propagate_bucket_scores, rank_lanes.MESSAGE_SCHEMA
            )
            if iteration == iterations or iteration % _ROUNDS_PER_CHECKPOINT == 0:
                messages, sent_mass = checkpointer.store(
                    messages, F.expr("sum(if(to_lane = 0, sent, 0))")
                )
    finally:
        layouts.unpersist()
    received_sums = messages.groupBy("to_lane").applyInArrow(
        rank_lanes.receipts, rank_lanes.RECEIVED_SCHEMA
    )
    owner_bucket_sums = received_sums.filter(
        F.col("to_lane") == _get_bucket_id("node", n_buckets)
    )
    base_score = rank_lanes.compute_base_score(sent_mass or 0, n_nodes, damping)
    score = F.coalesce("received", F.lit(0.0)) * damping + base_score
    return (
        nodes.select("node")
        .join(owner_bucket_sums, "node", "left")
        .select("node", score.alias("score"))
    )


def _get_bucket_id(node: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(node).cast("long")), F.lit(n_buckets))


def _build_bucket_layouts(edges: DataFrame, n_buckets: int) -> DataFrame:
    """Build one row per bucket. Edges are bucketed by source, or by target for hub sources."""
    edges = edges.selectExpr("bigint(src)", "bigint(dst)")
    degrees = edges.groupBy("src").agg(F.count("*").alias("hub_degree"))
    hubs = degrees.filter(F.col("hub_degree") > BLOCK_EDGES)
    hubs = broadcast_if_small(*materialize_measuring(hubs, F.count("*")))
    edges = join_on(edges, hubs, ["src"], "left")
    edges = join_on(
        edges, hubs.selectExpr("src AS dst", "true AS to_hub"), ["dst"], "left"
    )
    src_bucket = _get_bucket_id("src", n_buckets)
    dst_bucket = _get_bucket_id("dst", n_buckets)
    bucketed_edges = edges.select(
        F.when(F.isnull("hub_degree"), src_bucket).otherwise(dst_bucket).alias("lane"),
        F.coalesce("hub_degree", F.lit(0)).alias("hub_degree"),
        F.when(F.col("to_hub"), rank_lanes.ALL_BUCKETS)
        .otherwise(dst_bucket)
        .alias("dst_lane"),
        "src",
        "dst",
    )
    grouped_edges = repartition_for_fanout(
        bucketed_edges, ["lane"], at_most=2 * n_buckets
    ).groupBy("lane")
    return grouped_edges.applyInArrow(rank_lanes.lay_out, rank_lanes.LAYOUT_SCHEMA)


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return the nodes of the k-core with their ``core_degree``.

    The k-core is the largest subgraph in which every node has at least ``k`` neighbours. Edges are
    treated as undirected, and no two edges may connect the same pair of nodes.
    """
    symmetric_edges = edges.unionByName(reverse_edges(edges))
    degrees = symmetric_edges.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("value")
    )
    is_below_k = F.col("value") < k

    def prune_low_degree_nodes(state: DataFrame) -> DataFrame:
        retained_nodes = graph.send(state, "1", F.count).filter(~is_below_k)
        updated_degrees = retained_nodes.selectExpr("node", "value - received AS value")
        return updated_degrees.withColumn("active", is_below_k)

    with Adjacency(symmetric_edges) as graph:
        core = _iterate_until_converged(
            degrees.withColumn("active", is_below_k), prune_low_degree_nodes
        )
    return core.selectExpr("node", "value AS core_degree")


def _iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` repeatedly until no node is active."""
    checkpointer = IterationCheckpointer()
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = step(state)
        state, n_active = checkpointer.store(state, F.count_if("active"))
        if not n_active:
            return state


def _propagate_min_values(graph: Adjacency, state: DataFrame) -> DataFrame:
    """Propagate minimum values for one checkpoint interval, processing only the updated nodes."""
    previous = state.selectExpr("node", "value AS earlier")
    updated = state.filter("active")
    for _ in range(_STEPS_PER_CHECKPOINT):
        updated = _relax(graph, updated, "value").join(previous, "node")
        updated = updated.filter("value < earlier").drop("earlier")
    return previous.join(updated, "node", "left").selectExpr(
        "node", "coalesce(value, earlier) AS value", "coalesce(active, false) AS active"
    )


def _relax(graph: Adjacency, state: DataFrame, message_expr: str) -> DataFrame:
    """Lower each node's value to its minimum incoming message and mark updated nodes active."""
    return graph.send(state, message_expr, F.min).selectExpr(
        "node",
        "least(value, received) AS value",
        "NOT (least(value, received) <=> value) AS active",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("lower")).agg(
        F.min("lower").alias("least")
    )
    return join_on(edges, min_neighbours, ["lower"], "left").selectExpr(
        "node", "coalesce(least, lower) AS lower", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's lower neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("least"))
    rewired = join_on(edges, min_neighbours, ["node"]).selectExpr(
        "if(lower = least, node, lower) AS node",
        "least AS lower",
        "moved OR lower > least AS moved",
    )
    return rewired.groupBy("node", "lower").agg(F.bool_or("moved").alias("moved"))


def _compute_degree_products(edges: DataFrame) -> DataFrame:
    """Compute in-degree times out-degree for each node."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, leaves)")
    degree_product = F.expr("double(count_if(leaves)) * count_if(NOT leaves) AS n_ways")
    return endpoints.groupBy("node").agg(degree_product)


def _compute_min_tags(edges: DataFrame) -> DataFrame:
    """Compute the minimum tag ``upstream`` and ``downstream`` of each node, including its own.

    A tag is a bijective hash of the node id, which orders nodes independently of graph structure.
    The pivot (the node with the highest degree product) gets the global minimum tag, so its
    component, usually the giant one, is resolved in one pass. The pivot's tag is propagated first,
    and the nodes it reaches early never send their own.
    """
    nodes, pivot = materialize_measuring(
        _compute_degree_products(edges), F.max_by("node", "n_ways")
    )
    pivot = f"{pivot or 0}L"
    tag_expr = f"xxhash64(node) ^ xxhash64({pivot}) ^ shiftleft(1L, 63)"
    initial_state = nodes.selectExpr(
        "node", f"{tag_expr} AS value", f"node = {pivot} AS active"
    )

    def apply_pointer_jumping(state: DataFrame) -> DataFrame:
        """Replace each value with the value of the node it identifies, to shorten long chains."""
        has_pivot_tag = F.expr("value = shiftleft(1L, 63)")
        other_nodes = state.filter(~has_pivot_tag)
        values_by_tag = state.selectExpr(f"{tag_expr} AS value", "value AS further")
        updated = join_on(other_nodes, values_by_tag, ["value"]).selectExpr(
            "node", "further AS value", "active OR further < value AS active"
        )
        return state.filter(has_pivot_tag).unionByName(updated)

    def propagate_tags(directed_edges: DataFrame) -> DataFrame:
        checkpointer = IterationCheckpointer()
        count_active = F.count_if("active")
        with Adjacency(directed_edges) as graph:
            has_unsent_tag = F.expr(
                f"active OR (node != {pivot} AND value = ({tag_expr}))"
            )
            state = _propagate_min_values(graph, initial_state).withColumn(
                "active", has_unsent_tag
            )
            state, n_active = checkpointer.store(state, count_active)
            while n_active:
                state, n_active = checkpointer.store(
                    _propagate_min_values(graph, state), count_active
                )
                if n_active:
                    state, _ = checkpointer.store(
                        apply_pointer_jumping(state), count_active
                    )
        return state.select("node", "value")

    upstream, downstream = map_in_parallel(
        edges.sparkSession, propagate_tags, [edges, reverse_edges(edges)]
    )
    return upstream.toDF("node", "upstream").join(
        downstream.toDF("node", "downstream"), "node"
    )


def _filter_intra_group_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep edges whose endpoints are both in ``groups`` and match on all its other columns."""
    label_cols = [column for column in groups.columns if column != "node"]
    labelled_edges = bloom_join(
        edges, groups.withColumnRenamed("node", "src"), ["src"], "inner"
    )
    intra_group_edges = semi_join(
        labelled_edges, groups.withColumnRenamed("node", "dst"), ["dst", *label_cols]
    )
    return materialize(intra_group_edges.select("src", "dst"))
