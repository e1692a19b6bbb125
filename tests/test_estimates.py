"""Tests that estimates are within their documented error bounds of the exact results."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.helpers import collect_rows, run_sql, run_reference_sql
from waxledger.estimates import queries, sketches
from waxledger.schema import FEEDS


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=min(count, 1))


def test_feed_profile(spark, data_dir):
    profile = {
        row[:2]: row[2:] for row in collect_rows(queries.feed_profile(spark, data_dir))
    }
    expected = {}
    for name, feed in FEEDS.items():
        table = run_sql(data_dir, f"FROM raw_{name}")
        for column in feed.public:
            values = table[column].drop_null().to_pylist()
            exact_stats = (
                len(table),
                len(table) - len(values),
                values.count(""),
                max(map(len, values)),
            )
            expected[name, column] = (*exact_stats, approx_count(len(set(values))))
    assert profile == expected


def test_empty_string_counts_as_distinct_value(spark):
    df = spark.range(2).selectExpr("if(id = 0, '', null) AS text")
    sketch_df = df.select(sketches.distinct_sketch("text").alias("sketch"))
    assert sketch_df.selectExpr("hll_sketch_estimate(sketch)").first()[0] == 1


def test_artist_owners(spark, data_dir):
    owners = defaultdict(list)
    for copy in run_reference_sql(data_dir, "copy_register").to_pylist():
        owners[copy["artist_name"]].append(copy["user_name"])
    assert {
        row[0]: row[1:] for row in collect_rows(queries.artist_owners(spark, data_dir))
    } == {
        artist: (len(users), approx_count(len(set(users))))
        for artist, users in owners.items()
    }


def test_duration_quantiles(spark, data_dir):
    durations = defaultdict(list)
    for page in run_reference_sql(data_dir, "album_pages").to_pylist():
        for genre in page["genres"]:
            durations[genre] += [track["duration_seconds"] for track in page["tracks"]]

    rows = collect_rows(queries.duration_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        g: len(s) for g, s in durations.items() if s
    }
    for genre, n_tracks, *estimates in rows:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in durations[genre]
            assert (
                sum(seconds < estimate for seconds in durations[genre])
                <= (q + 0.005) * n_tracks
            )
            assert (
                sum(seconds <= estimate for seconds in durations[genre])
                >= (q - 0.005) * n_tracks
            )


def check_most_wished(result_df, counts: Counter):
    estimates = {row[:2]: row[2] for row in collect_rows(result_df)}
    n_rows = counts.total()
    assert {album for album, n in counts.items() if n >= 0.001 * n_rows} <= set(
        estimates
    )
    for album, estimate in estimates.items():
        assert counts[album] >= 0.0008 * n_rows
        assert abs(estimate - counts[album]) <= 0.0002 * n_rows


def test_most_wished_when_cardinality_exceeds_sketch_capacity(spark):
    wishlist_df = spark.range(400_000).selectExpr(
        "concat('a:', if(id % 10 = 0, int(sqrt(id / 300)), id)) AS album_title",
        "'01999' AS release_year",
    )
    counts = Counter((title, 1999) for title, _ in collect_rows(wishlist_df))
    check_most_wished(sketches.estimate_most_wished(wishlist_df), counts)


def test_active_actors(spark, data_dir):
    entries = collect_rows(
        run_reference_sql(data_dir, "dated_entries").select(["change_date", "actor"])
    )

    def approx_actor_count(last_day, n_days):
        active = {
            actor for day, actor in entries if 0 <= (last_day - day).days < n_days
        }
        return approx_count(len(active))

    assert {
        row[0]: row[1:] for row in collect_rows(queries.active_actors(spark, data_dir))
    } == {
        day: (
            n_entries,
            approx_actor_count(day, 1),
            approx_actor_count(day, 7),
            approx_actor_count(day, 30),
        )
        for day, n_entries in Counter(day for day, _ in entries).items()
    }
