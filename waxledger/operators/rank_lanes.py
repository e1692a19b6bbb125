"""Executor-side steps of a PageRank iteration, run per bucket of edges (the ``lane`` column).

Each bucket sums its edge contributions by target and sends one packed row of sums to every bucket.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from waxledger.operators.lanes import pack, unpack

ALL_BUCKETS = -1

_LAYOUT_COLUMNS = ["sources", "degrees", "senders", "fan_in", "targets", "target_lanes"]
LAYOUT_SCHEMA = "lane long, " + ", ".join(f"{name} binary" for name in _LAYOUT_COLUMNS)
MESSAGE_SCHEMA = "to_lane long, node_steps binary, amounts binary, sent double"
RECEIVED_SCHEMA = "to_lane long, node long, received double"

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lay_out(edges: pa.Table) -> pa.Table:
    """Pack a bucket's edges into one row, sorted by target bucket and target node."""
    edges = edges.sort_by([(name, "ascending") for name in ("dst_lane", "dst", "src")])
    src, dst, dst_bucket, hub_degree = (
        edges[name].to_numpy() for name in ("src", "dst", "dst_lane", "hub_degree")
    )
    sources, first_indices, source_indices, counts = np.unique(
        src, return_index=True, return_inverse=True, return_counts=True
    )
    starts = np.flatnonzero(np.r_[True, dst[1:] != dst[:-1]])
    out_degrees = np.maximum(counts, hub_degree[first_indices])
    in_degrees = np.diff(starts, append=len(dst))
    arrays = [
        sources,
        out_degrees,
        source_indices,
        in_degrees,
        dst[starts],
        dst_bucket[starts],
    ]
    packed = {name: [pack(array)] for name, array in zip(_LAYOUT_COLUMNS, arrays)}
    return pa.table({"lane": edges["lane"][:1], **packed})


def propagate_scores(
    layout: pa.Table, messages: pa.Table, n_buckets: int, n_nodes: int, damping: float
) -> pa.Table:
    """Score the bucket's sources from the last iteration's messages and emit new contributions."""
    if not len(layout):
        return messages.slice(0, 0)
    sources, out_degrees, source_indices, in_degrees, targets, target_buckets = (
        unpack(layout[name]) for name in _LAYOUT_COLUMNS
    )
    total_sent = messages["sent"].to_numpy().sum()
    scores = np.full(len(sources), compute_base_score(total_sent, n_nodes, damping))
    for nodes, contributions in _unpack_messages(messages):
        indices = np.minimum(np.searchsorted(sources, nodes), len(sources) - 1)
        is_source = sources[indices] == nodes
        scores[indices[is_source]] += damping * contributions[is_source]

    target_sums = np.add.reduceat(
        (scores / out_degrees)[source_indices], np.cumsum(in_degrees) - in_degrees
    )
    bounds = np.searchsorted(target_buckets, np.arange(n_buckets + 1))
    indices_by_bucket = [
        np.r_[: bounds[0], start:end] for start, end in zip(bounds, bounds[1:])
    ]
    return pa.table(
        {
            "to_lane": np.arange(n_buckets),
            "node_steps": [
                pack(np.diff(targets[idx], prepend=0)) for idx in indices_by_bucket
            ],
            "amounts": [
                pack(target_sums[idx].view(np.int64)) for idx in indices_by_bucket
            ],
            "sent": np.full(n_buckets, target_sums.sum()),
        }
    )


def receipts(messages: pa.Table) -> pa.Table:
    """Sum the contributions ``received`` by each ``node`` in one bucket's incoming messages."""
    nodes, contributions = map(np.concatenate, zip(*_unpack_messages(messages)))
    nodes, indices = np.unique(nodes, return_inverse=True)
    bucket = np.full(len(nodes), messages["to_lane"][0].as_py())
    received = np.bincount(indices, contributions).astype(float)
    return pa.table({"to_lane": bucket, "node": nodes, "received": received})


def compute_base_score(total_sent: float, n_nodes: int, damping: float) -> float:
    """Divide the rank mass not propagated along edges evenly, so that scores sum to 1."""
    return (1 - damping * total_sent) / n_nodes


def _unpack_messages(messages: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    rows = (messages.slice(index, 1) for index in range(len(messages)))
    return [
        (unpack(row["node_steps"]).cumsum(), unpack(row["amounts"]).view(float))
        for row in rows
    ]
