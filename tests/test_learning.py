"""Test that the models beat naive baselines on holdout data without data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    bag,
    make_catalog,
    make_exchange_catalog,
    collect_rows,
    settings,
    measure_shuffle_bytes,
    run_reference_sql,
)
from waxledger.catalog import Catalog
from waxledger.learning import queries, recommendations
from waxledger.learning.genre import predict_genres
from waxledger.learning.recommendations import recommend_albums
from waxledger.learning.release_year import predict_release_years
from waxledger.learning.segments import cluster_collectors
from waxledger.plans.opening import open_catalog
from waxledger.schema import ALBUM_KEY


def overwrite_holdout_column(catalog, predictions_df, column: str, value) -> Catalog:
    """Return a catalog with ``column`` set to ``value`` in all rows of the holdout albums."""
    holdout_flags_df = predictions_df.select(*ALBUM_KEY, "held_out")

    def resolve_table(name: str):
        df = catalog[name]
        if column not in df.columns:
            return df
        replacement = F.when(F.col("held_out"), value).otherwise(F.col(column))
        return (
            df.join(holdout_flags_df, ALBUM_KEY)
            .withColumn(column, replacement)
            .drop("held_out")
        )

    return Catalog(resolve_table)


def test_release_year_model_beats_median_baseline_without_leakage(spark, medium_dir):
    predictions_df = queries.predicted_release_years(spark, medium_dir)
    rows = collect_rows(predictions_df)
    assert bag(row[:2] for row in rows) == bag(
        run_reference_sql(medium_dir, "catalog_albums").select(ALBUM_KEY)
    )

    holdout = [(year, predicted) for _, year, held_out, predicted in rows if held_out]
    train_years = [year for _, year, held_out, _ in rows if year > 0 and not held_out]
    assert len(holdout) == (len(holdout) + len(train_years)) // 5
    assert min(year for year, _ in holdout) > 0
    mae = mean(abs(year - predicted) for year, predicted in holdout)
    assert mae < 0.3 * mean(abs(year - median(train_years)) for year, _ in holdout)

    catalog = open_catalog(spark, medium_dir)
    shifted_year = F.col("release_year") + 1000
    perturbed_catalog = overwrite_holdout_column(
        catalog, predictions_df, "release_year", shifted_year
    )
    rerun_df = predict_release_years(perturbed_catalog)
    assert bag(rerun_df.drop("release_year")) == bag(
        predictions_df.drop("release_year")
    )


def test_genre_model_beats_most_frequent_baseline_without_leakage(spark, medium_dir):
    genres = defaultdict(set)
    for *album, genre in collect_rows(run_reference_sql(medium_dir, "trimmed_genres")):
        genres[tuple(album)].add(genre)
    predictions_df = queries.predicted_genres(spark, medium_dir)
    rows = collect_rows(predictions_df)
    assert bag(row[:2] for row in rows) == bag(
        run_reference_sql(medium_dir, "catalog_albums").select(ALBUM_KEY)
    )
    assert {row[:2] for row in rows if row[2]} == set(genres)

    holdout = {row[:2]: row[4] for row in rows if row[3]}
    train_counts = Counter(
        genre for album in genres.keys() - holdout.keys() for genre in genres[album]
    )
    assert len(holdout) == len(genres) // 5
    assert {row[4] for row in rows} <= set(train_counts)
    accuracy = mean(predicted in genres[album] for album, predicted in holdout.items())
    assert accuracy > 0.25 + mean(
        train_counts.most_common(1)[0][0] in genres[album] for album in holdout
    )

    perturbed_catalog = overwrite_holdout_column(
        open_catalog(spark, medium_dir), predictions_df, "genre", "Polka"
    )
    assert bag(predict_genres(perturbed_catalog)) == bag(rows)


def test_single_labeled_example_is_used_for_training(spark):
    albums = [("Known", 1999, None, "A"), ("", 0, None, "B")]
    catalog = make_catalog(
        spark, albums=albums, genres=[("Known", 1999, " Dub"), ("", 0, "")]
    )
    assert bag(predict_release_years(catalog)) == bag(
        [("Known", 1999, False, 1999), ("", 0, False, 1999)]
    )
    assert bag(predict_genres(catalog)) == bag(
        [("Known", 1999, True, False, "Dub"), ("", 0, False, False, "Dub")]
    )


def check_segments(segments_df, data_dir) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check tag counts and distances; return genre shares, centroid distances and centroids."""
    genre_counts = run_reference_sql(data_dir, "genre_counts").to_pandas()
    tag_matrix = genre_counts.pivot(
        index="user_name", columns="genre", values="n_albums"
    ).fillna(0)
    users = (
        segments_df.toArrow().to_pandas().set_index("user_name", verify_integrity=True)
    )
    assert users.n_tags.to_dict() == tag_matrix.sum(axis=1).to_dict()
    assert set(users.segment) <= set(range(8))

    genre_shares = tag_matrix.div(users.n_tags, axis=0).loc[users.index]
    centroids = genre_shares.groupby(users.segment).mean()
    distances = np.linalg.norm(
        genre_shares.to_numpy() - centroids.loc[users.segment].to_numpy(), axis=1
    )
    assert users.distance.to_numpy() == pytest.approx(distances, abs=1e-7)
    return genre_shares.to_numpy(), distances, centroids.to_numpy()


def test_clustering_converges_to_compact_segments(spark, medium_dir):
    segments_df = queries.collector_segments(spark, medium_dir)
    genre_shares, distances, centroids = check_segments(segments_df, medium_dir)

    assert (distances**2).sum() < 0.7 * (
        (genre_shares - genre_shares.mean(axis=0)) ** 2
    ).sum()
    min_distances = np.linalg.norm(genre_shares[:, None] - centroids[None], axis=2).min(
        axis=1
    )
    assert (distances <= min_distances + 1e-9).mean() > 0.98


def test_centroid_distances_are_exact_on_edge_case_data(spark, odd_dir):
    check_segments(queries.collector_segments(spark, odd_dir), odd_dir)


def test_clusters_remain_separate_with_over_a_thousand_genres(spark):
    """Each user owns one album, tagged with their cluster's two genres and one unique genre."""
    owned = [(f"u{n}", f"t{n}", 0, "CD", 0, "", None) for n in range(1200)]
    genres = [
        (f"t{n}", 0, g)
        for n in range(1200)
        for g in (f"a{n % 4}", f"b{n % 4}", f"own{n}")
    ]
    segments_df = cluster_collectors(
        make_catalog(spark, owned=owned, genres=genres), n_segments=4
    )

    assert (
        len(
            {
                (int(user[1:]) % 4, segment)
                for user, _, segment, _ in collect_rows(segments_df)
            }
        )
        == 4
    )
    assert segments_df.select("segment").distinct().count() == 4


def check_and_group_recommendations(recommendations_df) -> dict[str, list[str]]:
    """Check that ranks count from 1 and scores never increase; return ranked titles per user."""
    ranked_by_user = defaultdict(list)
    for user, rank, title, _, score, _ in sorted(collect_rows(recommendations_df)):
        ranked_by_user[user].append((title, score))
        assert rank == len(ranked_by_user[user])
        assert score <= min(prior_score for _, prior_score in ranked_by_user[user])
    return {
        user: [title for title, _ in entries]
        for user, entries in ranked_by_user.items()
    }


def test_recommendations_beat_popularity_baseline_on_holdout_albums(spark):
    rng, holdings, wishlists = Random(7), {}, {}
    for user_id in range(300):
        titles = [f"scene {user_id % 6}, album {n}" for n in rng.sample(range(30), 12)]
        holdings[f"u{user_id}"], wishlists[f"u{user_id}"] = [
            "hit",
            *titles[:9],
        ], titles[9:]
    recommendations_df = recommend_albums(
        make_exchange_catalog(spark, holdings, wishlists)
    )
    recommended = check_and_group_recommendations(recommendations_df)

    popular_titles = [
        title for title, _ in Counter(sum(holdings.values(), [])).most_common()
    ]
    n_hits = n_baseline_hits = 0
    for user, owned in holdings.items():
        assert len(set(recommended[user]) - set(owned)) == 10
        n_hits += len(set(recommended[user]) & set(wishlists[user]))
        n_baseline_hits += len(
            set([t for t in popular_titles if t not in owned][:10])
            & set(wishlists[user])
        )
    assert recommendations_df.where("wished").count() == n_hits > 3 * n_baseline_hits
    assert (
        check_and_group_recommendations(
            recommend_albums(make_exchange_catalog(spark, holdings, {}))
        )
        == recommended
    )


@pytest.mark.parametrize("n_albums", [500, 4000])
def test_candidate_count_is_linear_in_holdings_despite_large_collections(
    spark, monkeypatch, n_albums
):
    candidate_counts = []
    original_unmatched = recommendations.unmatched

    def unmatched_spy(rows, other, keys):
        if "album" in keys:
            candidate_counts.append(rows.count())
        return original_unmatched(rows, other, keys)

    monkeypatch.setattr(recommendations, "unmatched", unmatched_spy)
    titles = [f"t{n}" for n in range(n_albums)]
    dealer_holdings = {
        f"dealer{n}": sorted(set(titles) - set(titles[n::10])) for n in range(6)
    }
    holdings = dealer_holdings | {
        f"u{n}": titles[n : n + 5] for n in range(0, n_albums, 4)
    }
    recommended = check_and_group_recommendations(
        recommend_albums(make_exchange_catalog(spark, holdings, {}))
    )

    assert all(
        len(set(recommended[user]) - set(owned)) == 10
        for user, owned in holdings.items()
    )
    assert (
        0
        < sum(candidate_counts)
        <= 2 * sum(len(owned) + 10 for owned in holdings.values())
    )


def test_recommendations_fall_back_to_popular_unowned_albums(spark):
    holdings = {"dealer": "ABCDEFGHIJKL", "ann": "LLZ", "all": "ABCDEFGHIJKLZ"}
    recommendations_df = recommend_albums(
        make_exchange_catalog(spark, holdings, {"bo": "Q"})
    )
    assert check_and_group_recommendations(recommendations_df) == {
        "dealer": ["Z"],
        "ann": list("ABCDEFGHIJ"),
    }


def test_votes_are_not_shuffled_per_album_genre_pair(spark):
    titles = [f"the same few words {n}" for n in range(2000)]
    catalog = make_catalog(
        spark,
        albums=[
            (title, 0, None, f"artist {n % 200}") for n, title in enumerate(titles)
        ],
        genres=[(title, 0, f"genre {n % 200}") for n, title in enumerate(titles)],
    )

    def predict():
        predicted = dict(
            collect_rows(
                predict_genres(catalog).select("album_title", "predicted_genre")
            )
        )
        assert predicted == {
            title: f"genre {n % 200}" for n, title in enumerate(titles)
        }

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert measure_shuffle_bytes(spark, predict) < 5 * 2000 * 200
