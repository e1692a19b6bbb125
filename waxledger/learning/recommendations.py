"""Album recommendations from a block model of all collections.

Users are grouped into communities with overlapping collections. An album's score for a user is
the fraction of their community that owns it. Fitting and ranking both scale linearly with the
number of holdings, because no album pairs are generated within a collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.catalog import Catalog
from waxledger.network.exchange import ExchangeGraph
from waxledger.operators.communities import find_communities
from waxledger.operators.joins import (
    flag_matches,
    join_on,
    repartition_for_fanout,
    union_by_name,
    unmatched,
)
from waxledger.operators.numbering import with_row_numbers
from waxledger.operators.ranking import limit_per_group
from waxledger.runtime.scratch import materialize
from waxledger.runtime.session import run_in_parallel
from waxledger.schema import ALBUM_KEY, USER_KEY

_USER_ALBUM_KEY = ["user", "album"]

# Long rank ranges are generated in chunks of this size to spread the work across tasks.
_RANKS_PER_CHUNK = 10_000


def recommend_albums(catalog: Catalog, top_n: int = 10) -> DataFrame:
    """Return ranked recommendations for every user who owns an album, from albums others own.

    The result is the exact ``top_n`` by score among albums the user does not own. Ties are broken
    by global owner count, including at score 0, where no community member owns the album.
    ``wished`` flags wishlist matches for evaluation and does not affect the ranking.
    """
    graph = ExchangeGraph(catalog)
    holdings = graph.holdings
    popularity = holdings.groupBy("album").agg((-F.count("*")).alias("obscurity"))
    members, global_ranks = run_in_parallel(
        holdings.sparkSession,
        lambda: find_communities(holdings.selectExpr("user AS left", "album AS right"))[
            0
        ],
        lambda: materialize(
            with_row_numbers(popularity, ["obscurity", "album"], "place")
        ),
    )
    members = members.selectExpr("left AS user", "label", f"degree + {top_n} AS depth")
    community_ranks = _rank_community_albums(
        holdings, members, global_ranks.drop("place")
    )
    sort_cols = [F.desc("score"), "obscurity", "album"]

    community_candidates = _get_top_unowned_albums(
        members, community_ranks, ["label"], holdings
    )
    community_recs = materialize(
        limit_per_group(community_candidates, ["user"], sort_cols, top_n)
    )
    fallback_users = unmatched(
        members, community_recs.filter(F.col("rank") == top_n), ["user"]
    )
    candidates = (
        union_by_name(
            [
                community_recs,
                _get_top_unowned_albums(fallback_users, global_ranks, [], holdings),
            ]
        )
        .groupBy(*_USER_ALBUM_KEY, "obscurity")
        .agg(F.expr("coalesce(max(score), 0) AS score"))
    )
    top_candidates = limit_per_group(candidates, ["user"], sort_cols, top_n)
    flagged = flag_matches(top_candidates, graph.wishes, _USER_ALBUM_KEY, "wished")
    recommendations = graph.with_album_key(
        graph.with_user_name(flagged, "user"), "album"
    )
    return recommendations.select(*USER_KEY, "rank", *ALBUM_KEY, "score", "wished")


def _rank_community_albums(
    holdings: DataFrame, members: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Compute each album's ownership rate (``score``) and rank (``place``) within each community."""
    owner_counts = (
        join_on(holdings, members, ["user"]).groupBy("label", "album").count()
    )
    community_sizes = members.groupBy("label").agg(F.count("*").alias("n_members"))
    scored = join_on(
        join_on(owner_counts, community_sizes, ["label"]), popularity, ["album"]
    ).selectExpr(
        "label", "album", "obscurity", "count / n_members AS score", "-count AS rarity"
    )
    return with_row_numbers(
        scored, ["rarity", "obscurity", "album"], "place", per=["label"]
    )


def _get_top_unowned_albums(
    users: DataFrame, rankings: DataFrame, group_key: list[str], holdings: DataFrame
) -> DataFrame:
    """Return the albums each user does not own among the top ``depth`` of their ranking.

    For a user who owns ``n`` albums, the top ``n + k`` contain at least ``k`` unowned albums.
    """
    chunks = users.withColumn(
        "first", F.expr(f"explode(sequence(1, depth, {_RANKS_PER_CHUNK}))")
    )
    user_ranks = repartition_for_fanout(chunks, ["user", "first"]).selectExpr(
        "user",
        *group_key,
        f"explode(sequence(first, least(first + {_RANKS_PER_CHUNK - 1}, depth))) AS place",
    )
    return unmatched(
        join_on(user_ranks, rankings, [*group_key, "place"]), holdings, _USER_ALBUM_KEY
    )
