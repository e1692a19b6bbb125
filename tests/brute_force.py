"""Brute-force reference graph algorithms over sets of (source, target) edges."""

from __future__ import annotations

from collections import Counter


def shortest_distances(edges, sources) -> dict:
    distances, frontier, distance = {}, set(sources), 0
    while frontier:
        distances.update(dict.fromkeys(frontier, distance))
        frontier = {
            dst for src, dst in edges if src in frontier and dst not in distances
        }
        distance += 1
    return distances


def strongly_connected_components(edges) -> set[frozenset]:
    """Return the strongly connected components with more than one node."""
    components = set()
    while edges:
        start, _ = next(iter(edges))
        upstream = shortest_distances({(dst, src) for src, dst in edges}, [start])
        component = frozenset(
            shortest_distances(edges, [start]).keys() & upstream.keys()
        )
        components.add(component)
        edges = {edge for edge in edges if component.isdisjoint(edge)}
    return {component for component in components if len(component) > 1}


def page_rank(edges, nodes, iterations: int) -> dict:
    out_degrees = Counter(src for src, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(
            scores[node] for node in nodes if not out_degrees[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degrees[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def k_core_degrees(edges, k: int) -> dict:
    while True:
        degrees = Counter(node for edge in edges for node in edge)
        if all(degree >= k for degree in degrees.values()):
            return dict(degrees)
        edges = {edge for edge in edges if all(degrees[node] >= k for node in edge)}
