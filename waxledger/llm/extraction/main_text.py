"""Train the DOM node classifier and use it to extract the main text of pages.

The model predicts the log-odds that each node contains main text. Independent predictions can be
inconsistent: a paragraph kept inside a dropped comment thread, or a kept container with no kept
children. Decoding selects the most likely consistent labeling of the whole page.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.llm.arrays import to_binary_array, from_binary_array
from waxledger.llm.corpus import null_to_empty
from waxledger.llm.extraction.boosting import BoostedTrees, BoostingTrainer
from waxledger.llm.extraction.dom import DomForest
from waxledger.llm.extraction.features import TreeAggregator, compute_node_features
from waxledger.llm.extraction.layouts import generate_example_pages
from waxledger.llm.tasks import map_chunks

MAX_NODES = 200_000


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_chars`` per row, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order; ``<br>`` ends a block. HTML of any length or depth is parsed
    in full. Null or empty HTML gives an empty string, and a node with log-odds of zero is
    dropped. Duplicate rows and null ids or URLs are passed through, and other columns are ignored.
    Empty input gives empty output.
    """

    def extract_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        main_texts = pa.array(
            predict_main_texts(chunk["html"].to_pylist(), model), pa.string()
        )
        return chunk.drop_columns("html").append_column("text", main_texts)

    html_pages = pages.select("page_id", "url", null_to_empty("html").alias("html"))
    schema = html_pages.withColumnRenamed("html", "text").schema
    extracted = map_chunks(html_pages, extract_chunk, schema, column="html")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def fit_extractor(
    annotated: DataFrame,
    trainer: BoostingTrainer = BoostingTrainer(),
    max_nodes: int = MAX_NODES,
) -> BoostedTrees:
    """Train on pages with ``html`` and its annotated main ``text``, one block per line.

    Executors convert all pages to labeled nodes, and the driver fits the trees on a seeded
    sample of at most ``max_nodes`` distinct nodes. Nulls are treated as empty strings.
    """

    def label_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        examples = list(zip(chunk["html"].to_pylist(), chunk["text"].to_pylist()))
        feature_matrix, labels = label_nodes(examples)
        blobs = to_binary_array(
            feature_matrix.T, np.arange(len(labels) + 1) * len(feature_matrix)
        )
        return pa.record_batch({"features": blobs, "label": labels})

    pages = annotated.select(
        null_to_empty("html").alias("html"), null_to_empty("text").alias("text")
    )
    sample = (
        map_chunks(pages, label_chunk, "features binary, label boolean", column="html")
        .distinct()
        .orderBy(F.xxhash64("features", "label", F.lit(trainer.seed)))
        .limit(max_nodes)
        .toArrow()
    )
    if not len(sample):
        raise ValueError("there is no annotated page to learn from")
    feature_matrix = (
        from_binary_array(sample["features"], np.float32)[0].reshape(len(sample), -1).T
    )
    return trainer.fit(feature_matrix, sample["label"].to_numpy())


def fit_default_extractor(
    n_pages: int = 1500, trainer: BoostingTrainer = BoostingTrainer()
) -> BoostedTrees:
    """Train on synthetic article layouts. Training is deterministic and takes a few seconds."""
    return trainer.fit(*label_nodes(generate_example_pages(n_pages, trainer.seed)))


def label_nodes(examples: Sequence[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Return node features and labels; a node is positive if it contains a line of main text."""
    forest = DomForest.parse(html for html, _ in examples)
    lines = [
        {" ".join(line.split()) for line in text.split("\n")} - {""}
        for _, text in examples
    ]
    is_main_text = np.array(
        [text in lines[page] for text, page in zip(forest.texts, forest.pages())]
    )
    return (
        compute_node_features(forest),
        TreeAggregator(forest.parents).below(is_main_text) > 0,
    )


def predict_main_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the predicted main text of each HTML page."""
    forest = DomForest.parse(pages)
    keep_mask = decode(forest.parents, model.log_odds(compute_node_features(forest)))
    blocks = np.flatnonzero(keep_mask & (forest.kinds == 0))
    blocks_by_page = np.split(blocks, blocks.searchsorted(forest.roots[1:]))
    return ["\n".join(forest.texts[block] for block in page) for page in blocks_by_page]


def decode(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely node mask in which a container is kept if and only if a child is.

    A bottom-up pass computes the maximum gain from keeping each node. A top-down pass then keeps
    each kept node's children with positive gain, or its best child if there are none.
    """
    parent_of = parents.tolist()
    gain = log_odds.tolist()
    child_gain = [0.0] * len(gain)
    best_child = [-1] * len(gain)
    for node in reversed(range(len(gain))):
        if best_child[node] >= 0:
            gain[node] += child_gain[node] or gain[best_child[node]]
        parent = parent_of[node]
        if parent != node:
            child_gain[parent] += max(gain[node], 0.0)
            if best_child[parent] < 0 or gain[node] >= gain[best_child[parent]]:
                best_child[parent] = node

    keep_mask = [value > 0 for value in gain]
    for node, parent in enumerate(parent_of):
        keep_mask[node] = keep_mask[parent] and (
            keep_mask[node] or best_child[parent] == node
        )
    return np.array(keep_mask)
