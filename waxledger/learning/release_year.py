"""Estimate release years for albums where the year is unknown.

The baseline estimate is the year of an album's first edition, which is usually correct but may be
a reissue or a typo. A regression tree groups albums by the residual of that baseline, using the
spread of their edition years and the years of the artist's other albums. Each leaf corrects the
baseline by the median residual of its training albums, which is robust to outliers.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.catalog import Catalog
from waxledger.functions.values import is_known_year
from waxledger.learning.holdout import split_albums
from waxledger.operators.joins import join_on, repartition_for_fanout
from waxledger.runtime.scratch import materialize
from waxledger.schema import ALBUM_KEY, ARTIST_KEY

_FEATURES = [
    "guess",
    "n_editions",
    "middle_edition - guess",
    "last_edition - guess",
    "n_peers",
    "peer_year - guess",
]


def predict_release_years(catalog: Catalog) -> DataFrame:
    """Return ``held_out`` and ``predicted_year`` per album, or no rows if no year is known."""
    albums = split_albums(catalog.albums, is_known_year())
    year = F.col("release_year")
    min_year, median_year, max_year = (
        albums.filter("training").agg(F.min(year), F.median(year), F.max(year)).first()
    )
    if median_year is None:
        return albums.selectExpr(
            *ALBUM_KEY, "held_out", "release_year AS predicted_year"
        ).limit(0)

    album_leaves = _with_tree_leaves(
        materialize(_with_features(albums, catalog.editions, median_year))
    )
    corrections = (
        album_leaves.filter("training")
        .groupBy("leaf")
        .agg(F.median("label").alias("by"))
    )
    estimate = F.round(F.col("guess") + F.coalesce("by", F.lit(0)))
    predicted = F.least(F.greatest(estimate, F.lit(min_year)), F.lit(max_year)).cast(
        "int"
    )
    return join_on(album_leaves, materialize(corrections), ["leaf"], "left").select(
        *ALBUM_KEY, "held_out", predicted.alias("predicted_year")
    )


def _with_tree_leaves(albums: DataFrame) -> DataFrame:
    """Fit the tree to the baseline residual (``label``) and add each album's ``leaf``."""
    features = F.array(
        *[F.expr(f"double(coalesce({feature}, 0))") for feature in _FEATURES]
    )
    examples = albums.withColumns(
        {"features": array_to_vector(features), "label": F.expr("release_year - guess")}
    )
    # The tree samples its split points, so the training rows need a deterministic order.
    training = repartition_for_fanout(
        examples.filter("training"), ALBUM_KEY
    ).sortWithinPartitions(*ALBUM_KEY)
    tree = DecisionTreeRegressor(
        maxDepth=6, minInstancesPerNode=20, leafCol="leaf", seed=0
    )
    return tree.fit(training).transform(examples)


def _with_features(
    albums: DataFrame, editions: DataFrame, median_year: float
) -> DataFrame:
    """Add features and the baseline ``guess`` without leaking the album's own release year."""
    edition_stats = (
        editions.filter(is_known_year("edition_year"))
        .groupBy(*ALBUM_KEY)
        .agg(
            F.count("*").alias("n_editions"),
            F.min("edition_year").alias("first_edition"),
            F.median("edition_year").alias("middle_edition"),
            F.max("edition_year").alias("last_edition"),
        )
    )
    artist_stats = (
        albums.filter("training")
        .groupBy(*ARTIST_KEY)
        .agg(F.count("*").alias("n_years"), F.sum("release_year").alias("sum_years"))
    )
    # Leave-one-out mean: peers are the artist's training albums, excluding the album itself.
    peer_year = "try_divide(sum_years - if(training, release_year, 0), n_peers)"
    return (
        join_on(albums, artist_stats, ARTIST_KEY, "left")
        .join(edition_stats, ALBUM_KEY, "left")
        .withColumn("n_peers", F.expr("n_years - int(training)"))
        .withColumn("peer_year", F.expr(peer_year))
        .withColumn(
            "guess",
            F.coalesce("first_edition", F.round("peer_year"), F.lit(median_year)),
        )
    )
