"""Segment collectors by genre distribution using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from waxledger.catalog import Catalog
from waxledger.insights.collecting import genre_counts
from waxledger.operators.joins import join_on, repartition_for_fanout
from waxledger.operators.numbering import with_row_numbers
from waxledger.reports.collectors import shelves
from waxledger.runtime.scratch import materialize, materialize_measuring
from waxledger.schema import USER_KEY


def cluster_collectors(catalog: Catalog, n_segments: int = 8) -> DataFrame:
    """Return ``n_tags``, ``segment`` and centroid ``distance`` for each user with genre tags.

    A user's features are each genre's share of the ``n_tags`` genre tags on their albums.
    """
    counts = materialize(genre_counts(shelves(catalog), catalog))
    totals = counts.groupBy(*USER_KEY).agg(F.sum("n_albums").alias("n_tags"))
    genre_shares = join_on(counts, totals, USER_KEY).withColumn(
        "share", F.expr("n_albums / n_tags")
    )
    genre_index, n_genres = materialize_measuring(
        _index_genres(counts), F.max("axis") + 1
    )
    if not n_genres:
        return totals.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})

    vectors = materialize(_build_feature_vectors(genre_shares, genre_index, n_genres))
    model = KMeans(k=n_segments, maxIter=50, tol=0.002, seed=0).fit(vectors)
    assignments = materialize(
        model.transform(vectors).selectExpr(*USER_KEY, "prediction AS segment")
    )
    return _with_centroid_distances(
        join_on(genre_shares, assignments, USER_KEY), assignments
    )


def _index_genres(counts: DataFrame) -> DataFrame:
    numbered = with_row_numbers(counts.select("genre").distinct(), ["genre"], "place")
    return numbered.selectExpr("genre", "int(place - 1) AS axis")


def _build_feature_vectors(
    genre_shares: DataFrame, genre_index: DataFrame, n_genres: int
) -> DataFrame:
    """Build one sparse vector per user, sorted so that k-means initialization is reproducible.

    No built-in function constructs a sparse vector, but ``from_json`` can parse one from its fields.
    """
    entries = F.sort_array(F.collect_list(F.struct("axis", "share"))).alias("entries")
    users = (
        join_on(genre_shares, genre_index, ["genre"]).groupBy(*USER_KEY).agg(entries)
    )
    fields = F.expr(
        f"struct(0 AS type, {n_genres} AS size, entries.axis AS indices, entries.share AS values)"
    )
    vector = F.from_json(F.to_json(F.array(fields)), ArrayType(VectorUDT()))[0]
    return (
        repartition_for_fanout(users, USER_KEY)
        .sortWithinPartitions(*USER_KEY)
        .select(*USER_KEY, vector.alias("features"))
    )


def _with_centroid_distances(
    genre_shares: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute each user's Euclidean distance to their centroid from their nonzero shares only.

    Genres that a user lacks contribute the remainder of the centroid's squared norm.
    """
    sizes = assignments.groupBy("segment").count()
    sums = genre_shares.groupBy("segment", "genre").agg(F.sum("share").alias("total"))
    centroids = materialize(
        join_on(sums, sizes, ["segment"]).selectExpr(
            "segment", "genre", "total / count AS mean"
        )
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.expr("sum(mean * mean) AS whole")
    )
    users = (
        join_on(genre_shares, centroids, ["segment", "genre"])
        .groupBy(*USER_KEY, "n_tags", "segment")
        .agg(
            F.expr("sum(pow(share - mean, 2)) AS own"),
            F.expr("sum(mean * mean) AS covered"),
        )
    )
    return join_on(users, squared_norms, ["segment"]).selectExpr(
        *USER_KEY,
        "n_tags",
        "segment",
        "sqrt(own + greatest(whole - covered, 0)) AS distance",
    )
