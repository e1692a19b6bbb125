"""Near-duplicate detection using connected components over verified MinHash matches.

Candidate pairs are never materialized as rows. Identical shingle sets are first deduplicated to one
representative. Representatives that share an LSH bucket are sorted into blocks of bounded size, and
each task verifies one *tile*, which holds documents from at most two blocks. There are two passes:

1. Each document is compared with its own block and with the pivot (smallest id) of each of its
   buckets. This merges a group of true near-duplicates of any size with linear work.
2. In buckets that still span multiple components, each document is compared with every block that
   has a member of another component. Documents with too many unique shingles to reach the
   threshold are pruned, which eliminates buckets caused only by shared boilerplate.

As a result, no candidate that could match is skipped, and bucket sizes are not capped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waxledger.llm.arrays import to_binary_array, from_binary_array
from waxledger.llm.corpus import (
    materialize_lookup,
    materialize_to_scratch,
    texts,
    row_struct,
)
from waxledger.llm.minhash import MinHash, SimilarityVerifier
from waxledger.llm.tasks import map_chunks
from waxledger.operators.graph import connected_components
from waxledger.operators.joins import (
    join_on,
    semi_join,
    repartition_for_fanout,
    tiled_join,
)

# Approximate number of shingles per block. Each document counts as at least 1,024 shingles.
BLOCK_SHINGLES = 1 << 20

_MIN_WEIGHT = 1024


def near_copy_groups(
    docs: DataFrame, scheme: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Label each row with the smallest id in its connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true for the smallest id).
    Null texts and texts without words never match. Texts are never truncated, and the similarity
    threshold is inclusive. Each id is assumed to identify one text, and duplicate rows are
    preserved. Rows with a null id are dropped, other columns are ignored, and empty input returns
    no rows.
    """
    sketches = materialize_to_scratch(
        _compute_sketches(texts(docs), scheme, with_sets=False)
    )
    members = materialize_to_scratch(_find_candidate_buckets(sketches, scheme))
    candidate_ids = materialize_lookup(members.select("doc_id").distinct())
    candidates = texts(docs).join(candidate_ids, "doc_id", "left_semi").distinct()
    sets = materialize_to_scratch(_compute_sketches(candidates, scheme, with_sets=True))

    members = _with_blocks(
        members.withColumn("component", F.col("doc_id")), block_shingles
    )
    components = connected_components(
        _verify(_assign_pivot_tiles(members), sets, scheme)
    )
    unresolved = _find_unresolved_members(members, components, sets, scheme.threshold)
    if not unresolved.isEmpty():
        assignments = _assign_cross_component_tiles(
            _with_blocks(unresolved, block_shingles)
        )
        components = connected_components(
            _verify(assignments, sets, scheme).union(components)
        )

    representatives = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    doc_nodes = join_on(sketches.drop("signature"), representatives, ["digest"], "left")
    return (
        join_on(doc_nodes, components, ["node"], "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component, node, doc_id) AS component_id"
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``near_copy_groups`` marks as ``kept``, preserving all columns."""
    duplicate_ids = near_copy_groups(docs, scheme).filter("NOT kept").select("doc_id")
    return (
        texts(docs, row_struct())
        .join(materialize_lookup(duplicate_ids), "doc_id", "left_anti")
        .select("row.*")
    )


def _compute_sketches(docs: DataFrame, scheme: MinHash, with_sets: bool) -> DataFrame:
    """Compute each text's ``n_shingles``, ``signature``, and ``shingles`` or their ``digest``."""
    set_column = "shingles" if with_sets else "digest"

    def sketch_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingles, bounds = scheme.shingles(chunk["text"])
        sets = to_binary_array(shingles, bounds)
        signatures = scheme.signatures(shingles, bounds)
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(bounds),
                "signature": to_binary_array(
                    signatures, np.arange(len(bounds)) * scheme.n_hashes
                ),
                set_column: (
                    sets
                    if with_sets
                    else [*map(xxhash.xxh3_128_digest, sets.to_pylist())]
                ),
            }
        )

    schema = f"doc_id long, n_shingles long, signature binary, {set_column} binary"
    return map_chunks(docs, sketch_chunk, schema)


def _find_candidate_buckets(sketches: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the members of each ``bucket`` with multiple sets, with its smallest id as ``pivot``."""
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("doc_id"))
    band_bytes = 4 * scheme.band_rows
    band_expr = f"substring(signature, band * {band_bytes} + 1, {band_bytes})"
    members = materialize_to_scratch(
        sketches.filter("n_shingles > 0")
        .withColumn("place", row_number)
        .filter("place = 1")
        .withColumn("band", F.explode(F.lit(list(range(scheme.n_bands)))))
        .selectExpr(f"xxhash64(band, {band_expr}) AS bucket", "doc_id", "n_shingles")
    )
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return join_on(
        members, materialize_lookup(candidate_buckets.drop("size")), ["bucket"]
    )


def _with_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each member a ``block`` based on the cumulative weight of the preceding documents.

    Documents with the same minimum pivot are adjacent. They are sorted into equal-sized partitions,
    and blocks span partition boundaries, so adding partitions does not add tiles.
    """
    documents = members.groupBy("doc_id", "component").agg(
        F.min("pivot").alias("anchor"),
        F.greatest(F.max("n_shingles"), F.lit(_MIN_WEIGHT)).alias("weight"),
    )
    sort_keys = ["anchor", "component", "doc_id"]
    sorted_docs = materialize_to_scratch(
        documents.orderBy(*sort_keys).withColumn("slice", F.spark_partition_id())
    )

    def sum_preceding_weights(window: WindowSpec) -> Column:
        return F.sum("weight").over(window) - F.col("weight")

    partition_weights = sorted_docs.groupBy("slice").agg(
        F.sum("weight").alias("weight")
    )
    offsets = partition_weights.select(
        "slice", sum_preceding_weights(Window.orderBy("slice")).alias("offset")
    )
    blocks = (
        sorted_docs.withColumn(
            "within",
            sum_preceding_weights(Window.partitionBy("slice").orderBy(*sort_keys)),
        )
        .join(offsets, "slice")
        .selectExpr("doc_id", f"(offset + within) div {block_shingles} AS block")
    )
    return join_on(members, materialize_lookup(blocks), ["doc_id"])


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign each document to its own block's tile and to a tile shared with each of its pivots."""
    doc_pivots = members.select("doc_id", "block", "pivot").distinct()
    pivot_blocks = (
        members.filter("doc_id = pivot").selectExpr("pivot", "block AS home").distinct()
    )
    stack_expr = (
        "stack(3, doc_id, block, doc_id, home, pivot, home) AS (doc_id, partner)"
    )
    assignments = join_on(doc_pivots, pivot_blocks, ["pivot"]).selectExpr(
        "block", stack_expr
    )
    return _deduplicate_tile_assignments(
        assignments.withColumn("component", F.col("doc_id"))
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the members of buckets that may contain matches not checked in the first pass."""

    def filter_unresolved_buckets(df: DataFrame, condition: str) -> DataFrame:
        is_unresolved = F.expr(
            f"min(component) < max(component) AND {condition} AS is_open"
        )
        buckets = df.groupBy("bucket").agg(is_unresolved).filter("is_open")
        return materialize_to_scratch(semi_join(df, buckets, ["bucket"]))

    labels = components.selectExpr("node AS doc_id", "component AS found")
    labelled = join_on(
        members, materialize_lookup(labels), ["doc_id"], "left"
    ).withColumn("component", F.coalesce("found", "doc_id"))
    unresolved = filter_unresolved_buckets(labelled.drop("found"), "count(*) > 2")
    candidates = _prune_by_overlap_bound(unresolved, sets, threshold)
    return filter_unresolved_buckets(candidates, "min(block) < max(block)").drop(
        "block"
    )


def _prune_by_overlap_bound(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep the members that could reach the threshold, given their bucket's smallest set size.

    A set's overlap with another is at most the number of its shingles found in any other member.
    """
    shingles = (
        sets.join(
            materialize_lookup(members.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        .selectExpr(
            "doc_id", "shingles", "explode(sequence(1, length(shingles), 8)) AS at"
        )
        .selectExpr("doc_id", "xxhash64(substring(shingles, at, 8)) AS shingle")
    )
    frequencies = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    )
    unique_counts = (
        frequencies.filter("n = 1").groupBy("doc_id").agg(F.count("*").alias("n_own"))
    )
    min_sizes = members.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    max_overlap = F.expr("n_shingles - nvl(n_own, 0)")
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - max_overlap, F.lit(0)
    )
    return (
        join_on(
            join_on(members, materialize_lookup(min_sizes), ["bucket"]),
            materialize_lookup(unique_counts),
            ["doc_id"],
            "left",
        )
        .filter(max_overlap >= F.floor(threshold * min_union))
        .select(*members.columns)
    )


def _assign_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Pair each document with the blocks where its buckets have members of another component.

    Members of a bucket's largest component are joined only with blocks that hold a document outside
    that component, so one unrelated text in a bucket with a huge group adds only linear work.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    largest = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    flagged_members = materialize_to_scratch(
        join_on(members, largest, ["bucket"])
        .withColumn("is_outsider", F.expr("component != largest.component"))
        .select("bucket", "doc_id", "component", "block", "is_outsider")
    )
    block_stats = flagged_members.groupBy(
        "bucket", F.col("block").alias("partner")
    ).agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.expr("if(any(is_outsider), array(true, false), array(true)) AS invited"),
    )
    partner_blocks = block_stats.withColumn("is_outsider", F.explode("invited")).drop(
        "invited"
    )
    assignments = tiled_join(flagged_members, partner_blocks, ["bucket", "is_outsider"])
    return _deduplicate_tile_assignments(
        assignments.filter("low != component OR high != component")
    )


def _deduplicate_tile_assignments(assignments: DataFrame) -> DataFrame:
    """Return one row per document and tile, even if multiple buckets produce that assignment."""
    return assignments.selectExpr(
        "doc_id",
        "component",
        "least(block, partner) AS tile_row",
        "greatest(block, partner) AS tile_column",
    ).distinct()


def _verify(seats: DataFrame, sets: DataFrame, scheme: MinHash) -> DataFrame:
    """Verify each tile and return edges from merged components to their new, smaller labels.

    There are fewer edges than tile assignments (``seats``).
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        signatures = from_binary_array(tile["signature"], np.uint32)[0].reshape(
            len(tile), -1
        )
        verifier = SimilarityVerifier(
            scheme, signatures, *from_binary_array(tile["shingles"], np.uint64)
        )
        old_labels = tile["component"].to_numpy()
        new_labels = verifier.merge(old_labels)
        src, dst = np.unique(
            np.stack([old_labels, new_labels])[:, old_labels != new_labels], axis=1
        )
        return pa.table({"src": src, "dst": dst})

    tile_keys = ["tile_row", "tile_column"]
    tiled_docs = repartition_for_fanout(join_on(seats, sets, ["doc_id"]), tile_keys)
    return materialize_to_scratch(
        tiled_docs.groupBy(*tile_keys).applyInArrow(verify_tile, "src long, dst long")
    )
