"""A word-level suffix tree, partitioned into independent subtrees that each fit in memory.

The top of the tree is a small trie of *hot* (frequent) prefixes. Each suffix is assigned to a
subtree by its shortest prefix that is not hot, so common suffixes are partitioned on longer
prefixes than rare ones. Small subtrees are combined into groups, and a task builds one group
top-down (Mansour et al., "ERA: efficient serial and parallel suffix tree construction", 2011).

An internal node is *deep* if its path has at least ``depth`` words. Finding repeats requires only
the topmost deep nodes and their leaves, so the tree is truncated at that depth and only that many
words of each suffix are shuffled. Words are compared as text, never by hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.llm.arrays import GOLDEN_GAMMA, to_list_array, mix, mark_run_starts
from waxledger.llm.tasks import get_balanced_group_count, map_chunks, map_groups
from waxledger.llm.words import EncodedTexts

GROUP_WORDS = 1 << 20

# Prefixes covering a smaller fraction of the suffixes are never split, which bounds the trie at
# 1 / fraction prefixes of each length.
_MIN_HOT_PREFIX_FRACTION = 2**-19
_SUBTREES_PER_GROUP = 8


def find_repeated_suffixes(
    passages: DataFrame, n_suffixes: int, depth: int, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``start`` of leaves that share a deep node with an earlier document.

    A passage is a ``text`` that begins at word ``start`` of document ``doc_id``. Its suffixes of at
    least ``depth`` words are the leaves, and ``n_suffixes`` is their count across all passages.
    """
    n_groups = get_balanced_group_count(
        passages.sparkSession, n_suffixes * depth / group_words
    )
    min_fraction = max(1 / (_SUBTREES_PER_GROUP * n_groups), _MIN_HOT_PREFIX_FRACTION)
    trie = find_hot_prefixes(passages, n_suffixes, depth, min_fraction)
    broadcast_trie = passages.sparkSession.sparkContext.broadcast(trie)

    def partition_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        return _partition_suffixes(chunk, broadcast_trie.value, depth, n_groups)

    def find_group_repeats(group: pa.Table) -> pa.Table:
        paths = EncodedTexts.of(group["path"].combine_chunks()).codes.reshape(-1, depth)
        leaves, nodes = find_deep_nodes(paths)
        is_repeat = _is_after_first_document(group["doc_id"].to_numpy()[leaves], nodes)
        return group.select(["doc_id", "start"]).take(leaves[is_repeat])

    suffixes = map_chunks(
        passages, partition_chunk, "group int, doc_id long, start long, path string"
    )
    return map_groups(suffixes, find_group_repeats, "doc_id long, start long")


def find_deep_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find deep nodes by building a tree of equal-length word code paths, one level at a time.

    Each node is split on the next word of its paths, and a child with a single path becomes a leaf.
    Returns the indices of the paths still under an internal node at the last level, and the node id
    of each. Node ids are ascending and start at 0.
    """
    leaves = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.int64)
    for level in range(paths.shape[1]):
        edges = nodes << 32 | paths[leaves, level]
        order = np.argsort(edges, kind="stable")
        is_run_start = mark_run_starts(edges[order])
        is_duplicate = ~(is_run_start & np.roll(is_run_start, -1))
        leaves = leaves[order][is_duplicate]
        nodes = np.cumsum(is_run_start[is_duplicate]) - 1
    return leaves, nodes


def find_hot_prefixes(
    passages: DataFrame, n_suffixes: int, depth: int, share: float
) -> np.ndarray:
    """Return the sorted hashes of prefixes that cover at least ``share`` of the suffixes.

    Each task reports only prefixes that reach that fraction in its own chunk, which underestimates
    a frequency by less than ``share``. An omitted prefix therefore covers less than ``2 * share``.
    """

    def count_prefixes(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = EncodedTexts.of(chunk["text"])
        batches = []
        word_hashes = words.hashes()
        starts = words.windows(depth)[1]
        prefixes = np.zeros(len(starts), np.uint64)
        min_count = share * len(starts)
        for level in range(depth):
            prefixes = _extend_prefix_hashes(prefixes, word_hashes[starts + level])
            distinct, inverse = np.unique(prefixes.view(np.int64), return_inverse=True)
            counts = np.bincount(inverse)
            is_hot = counts >= min_count
            batches.append(
                pa.record_batch({"prefix": distinct[is_hot], "n": counts[is_hot]})
            )
            prefixes = prefixes[is_hot[inverse]]
            starts = starts[is_hot[inverse]]
        return pa.concat_batches(batches)

    totals = (
        map_chunks(passages, count_prefixes, "prefix long, n long")
        .groupBy("prefix")
        .sum("n")
    )
    hot_prefixes = totals.filter(F.col("sum(n)") >= max(share * n_suffixes, 2)).select(
        "prefix"
    )
    return np.sort(hot_prefixes.toArrow()["prefix"].to_numpy().view(np.uint64))


def _partition_suffixes(
    chunk: pa.RecordBatch, trie: np.ndarray, depth: int, n_groups: int
) -> pa.RecordBatch:
    """Assign each suffix in a chunk of passages to a ``group`` based on its prefix.

    A path that is still hot at full depth cannot be split further, so it is salted. Only its leaves
    from the chunk's earliest document keep the unsalted key and are compared across chunks. Later
    leaves get a salted key, along with a copy of the earliest leaf.
    """
    words = EncodedTexts.of(chunk["text"])
    row_indices, starts = words.windows(depth)
    doc_ids = chunk["doc_id"].to_numpy()[row_indices]
    word_hashes = words.hashes()
    prefixes = np.zeros(len(starts), np.uint64)
    hot_indices = np.arange(len(starts))
    for level in range(depth):
        extended = _extend_prefix_hashes(
            prefixes[hot_indices], word_hashes[starts[hot_indices] + level]
        )
        prefixes[hot_indices] = extended
        hot_indices = hot_indices[
            trie.searchsorted(extended) < trie.searchsorted(extended, "right")
        ]

    def get_paths(suffix_indices: np.ndarray) -> np.ndarray:
        return words.codes[starts[suffix_indices, None] + np.arange(depth)]

    hot_indices = hot_indices[np.argsort(doc_ids[hot_indices], kind="stable")]
    leaves, nodes = find_deep_nodes(get_paths(hot_indices))
    duplicate_indices = hot_indices[leaves]
    representatives = duplicate_indices[mark_run_starts(nodes)]
    is_repeat = _is_after_first_document(doc_ids[duplicate_indices], nodes)
    salted_keys = _extend_prefix_hashes(
        prefixes[representatives], doc_ids[representatives].view(np.uint64)
    )
    partition_keys = np.concatenate([prefixes, salted_keys])
    partition_keys[duplicate_indices[is_repeat]] = salted_keys[nodes[is_repeat]]

    output_indices = np.concatenate([np.arange(len(starts)), representatives])
    path_words = words.vocabulary.take(get_paths(output_indices).ravel())
    paths = to_list_array(path_words, np.arange(len(output_indices) + 1) * depth)
    word_positions = (
        chunk["start"].to_numpy()[row_indices] + starts - words.bounds[row_indices]
    )
    return pa.record_batch(
        {
            "group": (partition_keys % np.uint64(n_groups)).astype(np.int32),
            "doc_id": doc_ids[output_indices],
            "start": word_positions[output_indices],
            "path": pc.binary_join(paths, " "),
        }
    )


def _is_after_first_document(doc_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return whether each leaf's document id is greater than the smallest one under its node."""
    return (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(mark_run_starts(nodes)))[nodes]
    )


def _extend_prefix_hashes(prefixes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return mix(prefixes * GOLDEN_GAMMA + word_hashes)
