"""Album co-ownership and collector similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.catalog import Catalog
from waxledger.network.exchange import ExchangeGraph
from waxledger.operators.joins import join_on
from waxledger.operators.overlap import find_overlapping_sets, find_similar_sets
from waxledger.schema import ALBUM_KEY


def count_album_pairs(graph: ExchangeGraph, min_owners: int) -> DataFrame:
    """Return album pairs ``a`` < ``b`` with at least ``min_owners`` owners in common.

    Each row has the shared owner count ``n_both`` and each album's title, year and owner count
    (``n_a``, ``n_b``). A dealer who owns nearly every album is included in the counts but
    generates no candidate pairs.
    """
    members = graph.holdings.selectExpr("album AS set", "user AS item")
    pairs = find_overlapping_sets(members, min_owners).toDF("a", "b", "n_both")
    owner_counts = graph.holdings.groupBy("album").count()
    albums = owner_counts.join(graph.albums, "album").select(
        "album", "count", *ALBUM_KEY
    )
    for side in ("a", "b"):
        album_details = albums.toDF(side, f"n_{side}", f"title_{side}", f"year_{side}")
        pairs = join_on(pairs, album_details, [side])
    return pairs


def find_co_owned_albums(catalog: Catalog, min_owners: int = 5) -> DataFrame:
    """Find album pairs sharing at least ``min_owners`` owners, with both confidences and lift."""
    graph = ExchangeGraph(catalog, with_wishes=False)
    n_collectors = graph.holdings.agg(F.count_distinct("user").cast("double")).scalar()
    pairs = count_album_pairs(graph, min_owners)
    n_both, n_a, n_b = (F.col(name).cast("double") for name in ("n_both", "n_a", "n_b"))
    return pairs.select(
        "title_a",
        "year_a",
        "title_b",
        "year_b",
        "n_both",
        (n_both / n_a).alias("confidence_ab"),
        (n_both / n_b).alias("confidence_ba"),
        (n_both * n_collectors / (n_a * n_b)).alias("lift"),
    )


def find_similar_collectors(
    catalog: Catalog, threshold: Fraction = Fraction(1, 2), min_albums: int = 5
) -> DataFrame:
    """Find all user pairs whose collections have a Jaccard similarity of at least ``threshold``."""
    graph = ExchangeGraph(catalog, with_wishes=False)
    members = graph.holdings.selectExpr("user AS set", "album AS item")
    pairs = find_similar_sets(members, threshold, min_albums)
    named_pairs = graph.with_user_name(
        graph.with_user_name(pairs, "set_a", "user_a"), "set_b", "user_b"
    )
    return named_pairs.select("user_a", "user_b", "n_shared", "similarity")
