"""Test graph jobs against hand-computed cases and brute-force results on the supplied tables."""

from __future__ import annotations
from random import Random

import pytest

from tests import brute_force
from tests.helpers import (
    bag,
    make_exchange_catalog,
    make_feeds,
    collect_rows,
    run_sql,
    run_reference_sql,
)
from waxledger.network import collectors, queries
from waxledger.network.groups import find_linked_accounts


@pytest.fixture(scope="module")
def exchange(spark):
    """A cycle of ann, bo and cy, with edges from ed and to di, who wants only their own album."""
    holdings = {"ann": "AA", "bo": "B", "cy": "C", "di": "D", "idle": ""}
    return make_exchange_catalog(
        spark, holdings, {"ann": "B", "bo": "C", "cy": "AD", "di": "D", "ed": "A"}
    )


def test_trade_reach_follows_edge_direction(exchange):
    reachable_df = collectors.compute_trade_reach(exchange, "ANN")
    assert dict(collect_rows(reachable_df)) == {"ann": 0, "bo": 1, "cy": 2, "di": 3}
    assert collectors.compute_trade_reach(exchange, "Nobody").isEmpty()


def test_trade_circles_exclude_chains_and_self_loops(exchange):
    expected = [(user, "ann", 3) for user in ("ann", "bo", "cy")]
    assert bag(collectors.find_trade_circles(exchange)) == bag(expected)


def test_influence_counts_albums_as_nodes(spark):
    """Each of four nodes starts at 1/4. Rank flows ann -> album -> bo; bo and cy are dangling."""
    catalog = make_exchange_catalog(spark, {"bo": "AA", "cy": ""}, {"ann": "A"})
    base_rank = 0.15 / 4 + 0.85 * (2 / 4) / 4
    assert dict(
        collect_rows(collectors.compute_influence(catalog, iterations=1))
    ) == pytest.approx({"ann": base_rank, "bo": base_rank + 0.85 / 4, "cy": base_rank})


def test_collector_core_counts_distinct_albums(spark):
    catalog = make_exchange_catalog(
        spark, {"ann": "ABC", "bo": "AB", "cy": "CD", "di": "AA"}, {}
    )
    assert bag(collectors.find_collector_core(catalog, k=2)) == bag(
        [("ann", 3, 2), ("bo", 2, 2)]
    )


def test_planted_communities_are_recovered_despite_hub_nodes(spark):
    rng = Random(6)
    titles_by_community = {
        label: [f"{label}{n}" for n in range(20)] for label in "abcd"
    }
    all_titles = [title for titles in titles_by_community.values() for title in titles]
    holdings = {
        f"{label}{n:02}": {"hit", rng.choice(all_titles), *rng.sample(titles, 8)}
        for label, titles in titles_by_community.items()
        for n in range(25)
    }
    rows = collect_rows(
        collectors.find_collector_communities(
            make_exchange_catalog(spark, {**holdings, "zed": all_titles}, {})
        )
    )

    assert {user: community for user, community, *_ in rows if user != "zed"} == {
        user: f"{user[0]}00" for user in holdings
    }
    assert all(8 <= n_in_community <= n_albums for *_, n_albums, n_in_community in rows)


def test_accounts_are_linked_transitively_by_email(spark):
    # The email addresses are synthetic.
    user_emails = [
        *[("cy", "A@example.org "), ("bo", "a@example.org"), ("bo", "b@example.org")],
        *[("Zed", " B@EXAMPLE.ORG"), ("di", " "), ("ed", ""), ("ed", None)],
        *[
            (None, "c@example.org"),
            ("flo", "c@example.org"),
            ("gil", "c@example.org\t"),
        ],
    ]
    users_df = make_feeds(
        spark, users=[(None, user, email, None) for user, email in user_emails]
    )["users"]
    assert bag(find_linked_accounts(users_df)) == bag(
        [(user, "Zed", 3) for user in ("Zed", "bo", "cy")]
        + [(user, user, 1) for user in ("di", "ed", "flo", "gil")]
    )


def test_linked_accounts_match_brute_force(spark, medium_dir):
    accounts = collect_rows(
        run_sql(medium_dir, "SELECT user_name, email FROM raw_users")
    )
    user_names = {name for name, _ in accounts if name is not None}
    user_emails = [(name, (email or "").strip(" ").lower()) for name, email in accounts]
    edges = {
        (name, (email,)) for name, email in user_emails if name in user_names and email
    }
    symmetric_edges = edges | {edge[::-1] for edge in edges}

    expected = {name: (name, name, 1) for name in user_names}
    for component in brute_force.strongly_connected_components(symmetric_edges):
        linked_users = component & user_names
        expected.update(
            {
                name: (name, min(linked_users), len(linked_users))
                for name in linked_users
            }
        )
    assert bag(queries.linked_accounts(spark, medium_dir)) == bag(expected.values())


class ReferenceGraph:
    """Graph built from a landing directory. User nodes are (name,), album nodes (title, year)."""

    def __init__(self, data_dir: str):
        self.full_names = {
            row[:1]: row[1]
            for row in collect_rows(run_reference_sql(data_dir, "catalog_users"))
        }
        self.albums = [
            row[:2]
            for row in collect_rows(run_reference_sql(data_dir, "catalog_albums"))
        ]
        self.holdings = {
            (row[1:3], row[:1])
            for row in collect_rows(run_reference_sql(data_dir, "shelves"))
        }
        wishlist_edges = {
            (row[2:], row[:2])
            for row in collect_rows(run_reference_sql(data_dir, "catalog_wishlist"))
        }
        self.asks = wishlist_edges | self.holdings

    def of_users(self, values_by_node: dict) -> dict:
        return {
            node[0]: value
            for node, value in values_by_node.items()
            if node in self.full_names
        }


@pytest.fixture(scope="module")
def supplied(medium_dir) -> ReferenceGraph:
    return ReferenceGraph(medium_dir)
