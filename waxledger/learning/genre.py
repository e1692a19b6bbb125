"""Genre classification, used to suggest a genre for albums that have none.

The model is naive Bayes over an album's artist and the words in its album and track titles. Its
counts are stored in a DataFrame and applied with a join, so neither the vocabulary nor the set of
genres has to fit in one machine's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.catalog import Catalog
from waxledger.learning.holdout import split_albums
from waxledger.operators.joins import (
    broadcast_if_small,
    flag_matches,
    join_on,
    repartition_for_fanout,
    union_by_name,
)
from waxledger.operators.numbering import with_sorted_ids
from waxledger.plans.normalize import trimmed_genres
from waxledger.runtime.scratch import materialize, materialize_measuring
from waxledger.schema import ALBUM_KEY

# Pseudo-counts, in albums, that smooth each feature towards the genre priors. Artists rarely change
# genre, so one album is strong evidence; a word needs many occurrences to be reliable.
_ARTIST_SMOOTHING = 0.5
_WORD_SMOOTHING = 100.0

# Each feature's weights are shuffled as arrays, capped at roughly this many genres each.
_GENRES_PER_LIST = 1024


def predict_genres(catalog: Catalog) -> DataFrame:
    """Return every album with ``labelled``, ``held_out`` and ``predicted_genre``.

    The result is empty if there are no training labels.
    """
    genres = materialize(trimmed_genres(catalog.genres))
    flagged = flag_matches(
        catalog.albums, genres.select(*ALBUM_KEY).distinct(), ALBUM_KEY, "has_genre"
    )
    albums = split_albums(flagged, F.col("has_genre"))
    albums = materialize(albums.withColumn("album", F.monotonically_increasing_id()))
    labels = materialize(
        genres.join(albums.filter("training"), ALBUM_KEY).select("album", "genre")
    )
    label_counts, n_labels = materialize_measuring(
        labels.groupBy("genre").count(), F.sum("count")
    )
    output_cols = [*ALBUM_KEY, "labelled", "held_out"]
    if not n_labels:
        return (
            albums.select(*output_cols)
            .withColumn("predicted_genre", F.lit(""))
            .limit(0)
        )

    priors = label_counts.select("genre", (F.col("count") / n_labels).alias("prior"))
    priors = with_sorted_ids(priors, ["genre"], "genre_no")
    n_genres = priors.count()
    # Genres with no matching feature score only their prior, so only the most frequent can win.
    top_genre_id = priors.orderBy(F.desc("prior"), "genre").first().genre_no
    fallback = albums.selectExpr(
        "album", f"array({top_genre_id}L) AS voted", "array(0D) AS weights"
    )
    priors = broadcast_if_small(priors, n_genres)

    features = materialize(_extract_features(albums, catalog.tracks))
    weights = materialize(
        _collect_genre_weights(_weights(features, labels, priors), n_genres)
    )
    album_weights = union_by_name(
        [join_on(features, weights, ["clue"]).select(*fallback.columns), fallback]
    )
    # Explode the arrays only after the shuffle, then score each album within its partition.
    weight_sums = (
        repartition_for_fanout(album_weights, ["album"])
        .selectExpr("album", "weights", "posexplode(voted) AS (i, genre_no)")
        .groupBy("album", "genre_no")
        .agg(F.expr("sum(weights[i]) AS weight"))
    )
    best_genre = F.expr(
        "min_by(genre, struct(-round(ln(prior) + weight, 9), genre)) AS predicted_genre"
    )
    predictions = (
        join_on(weight_sums, priors, ["genre_no"]).groupBy("album").agg(best_genre)
    )
    return albums.join(predictions, "album").select(*output_cols, "predicted_genre")


def _extract_features(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return one row per album and hashed feature (``clue``), with its type's ``smoothing``."""
    tracks = join_on(tracks, albums.select(*ALBUM_KEY, "album"), ALBUM_KEY)
    sources = [
        (albums, "artist", F.col("artist_name"), _ARTIST_SMOOTHING),
        (albums, "title", _explode_words("album_title"), _WORD_SMOOTHING),
        (tracks, "track", _explode_words("track_title"), _WORD_SMOOTHING),
    ]
    return union_by_name(
        df.select("album", text.alias("text")).select(
            "album",
            F.xxhash64(F.lit(feature_type), "text").alias("clue"),
            F.lit(smoothing).alias("smoothing"),
        )
        for df, feature_type, text, smoothing in sources
    ).distinct()


def _explode_words(column: str) -> Column:
    return F.explode(
        F.regexp_extract_all(F.lower(column), F.lit(r"([\p{L}\p{M}\p{N}]+)"))
    )


def _weights(features: DataFrame, labels: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute each feature's log-odds contribution to every genre it co-occurs with."""
    counts = (
        join_on(features, labels, ["album"])
        .groupBy("clue", "smoothing", "genre")
        .count()
    )
    return join_on(counts, priors, ["genre"]).selectExpr(
        "clue", "genre_no", "log1p(count / (smoothing * prior)) AS weight"
    )


def _collect_genre_weights(weights: DataFrame, n_genres: int) -> DataFrame:
    """Collect each feature's genre ids (``voted``) and ``weights`` into bucketed parallel arrays."""
    bucket = F.pmod(F.xxhash64("genre_no"), n_genres // _GENRES_PER_LIST + 1)
    grouped = weights.groupBy("clue", bucket).agg(
        F.expr("collect_list(struct(genre_no, weight)) AS v")
    )
    return grouped.selectExpr("clue", "v.genre_no AS voted", "v.weight AS weights")
