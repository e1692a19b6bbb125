"""Per-collector metrics on the graph of wishes and holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.catalog import Catalog
from waxledger.network.exchange import ExchangeGraph
from waxledger.network.groups import relabel_groups
from waxledger.operators.communities import find_communities
from waxledger.operators.graph import (
    compute_shortest_distances,
    k_core,
    page_rank,
    strong_components,
)
from waxledger.operators.joins import semi_join
from waxledger.reports.collectors import filter_users
from waxledger.schema import USER_KEY


def compute_trade_reach(catalog: Catalog, full_name: str) -> DataFrame:
    """Return every user reachable from ``full_name`` over ask edges, with the minimum ``hops``."""
    graph = ExchangeGraph(catalog)
    matching_users = filter_users(catalog, F.col("full_name") == full_name)
    start_nodes = semi_join(graph.users, matching_users, USER_KEY).selectExpr(
        "user AS node"
    )
    reachable_users = graph.with_user_name(
        compute_shortest_distances(graph.asks, start_nodes), "node"
    )
    return reachable_users.selectExpr(*USER_KEY, "int(distance div 2) AS hops")


def find_trade_circles(catalog: Catalog) -> DataFrame:
    """Find the strongly connected components of the ask graph that have two or more users."""
    graph = ExchangeGraph(catalog)
    members = graph.with_user_name(strong_components(graph.asks), "node")
    return relabel_groups(members, "component", "circle_name", "n_members").filter(
        "n_members > 1"
    )


def compute_influence(
    catalog: Catalog, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each user's PageRank: their share of total demand, via the albums they own."""
    graph = ExchangeGraph(catalog)
    nodes = graph.users.selectExpr("user AS node").union(graph.albums.select("album"))
    scores = page_rank(graph.asks, nodes, iterations, damping)
    return graph.with_user_name(scores, "node").select(*USER_KEY, "score")


def find_collector_core(catalog: Catalog, k: int = 5) -> DataFrame:
    """Find the users in the k-core of the holdings graph.

    Within the core, each user owns at least ``k`` albums and each album has at least ``k`` owners.
    """
    graph = ExchangeGraph(catalog, with_wishes=False)
    core = k_core(graph.holdings.selectExpr("user AS src", "album AS dst"), k)
    album_counts = graph.holdings.groupBy(F.col("user").alias("node")).count()
    return graph.with_user_name(core.join(album_counts, "node"), "node").selectExpr(
        *USER_KEY, "count AS n_albums", "core_degree AS n_core_albums"
    )


def find_collector_communities(catalog: Catalog) -> DataFrame:
    """Assign every user who owns an album to a community of overlapping collections.

    Albums are assigned to communities too. ``n_community_albums`` counts how many of a user's
    ``n_albums`` are in the user's own community, which indicates the strength of the membership.
    """
    graph = ExchangeGraph(catalog, with_wishes=False)
    user_labels, _ = find_communities(
        graph.holdings.selectExpr("user AS left", "album AS right")
    )
    members = graph.with_user_name(user_labels, "left")
    return relabel_groups(members, "label", "community_name", "n_members").selectExpr(
        *USER_KEY,
        "community_name",
        "n_members",
        "degree AS n_albums",
        "inside AS n_community_albums",
    )
