"""Test the set overlap and similarity self-joins against brute-force pairwise comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.helpers import bag, make_df, measure_shuffle_bytes
from waxledger.operators.overlap import find_overlapping_sets, find_similar_sets


@pytest.fixture(scope="module")
def sets() -> dict[int, set[int]]:
    """Sets of varying size with skewed item frequencies, plus duplicates and a set of all items."""
    rng = Random(3)
    random_sets = [
        {int(30 * rng.random() ** 2) for _ in range(1 + n % 25)} for n in range(120)
    ]
    return dict(enumerate([*random_sets, *random_sets[10:14], set(range(30))]))


def make_set_members_df(spark, sets):
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    return make_df(spark, rows, "set bigint, item bigint")


@pytest.mark.parametrize("min_shared", [2, 5])
def test_overlapping_sets_match_brute_force(spark, sets, min_shared):
    overlaps = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2)]
    expected = [row for row in overlaps if row[2] >= min_shared]
    assert bag(
        find_overlapping_sets(make_set_members_df(spark, sets), min_shared)
    ) == bag(expected)


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(spark, sets, threshold):
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(
            [set_id for set_id in sets if len(sets[set_id]) >= 5], 2
        )
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert expected
    pairs_df = find_similar_sets(
        make_set_members_df(spark, sets), threshold, min_size=5
    )
    assert bag(pairs_df.drop("similarity")) == bag(expected)


def test_item_in_every_set_generates_no_candidate_pairs(spark):
    """A self-join on item 0 would produce five billion pairs, and the test would not finish."""
    members_df = spark.range(500_000).selectExpr(
        "id div 5 AS set", "if(id % 5 = 0, 0, id) AS item"
    )
    assert find_overlapping_sets(members_df, 5).isEmpty()
    assert find_similar_sets(members_df, Fraction(1, 2), min_size=5).isEmpty()


def test_single_match_candidate_pairs_add_few_shuffle_bytes(spark):
    """Each set is a grid cell containing its row and column IDs. Only one cell is duplicated."""
    grid_size = 120
    cells = {
        n: {n // grid_size, grid_size + n % grid_size, -1 - n}
        for n in range(grid_size**2)
    }
    members_df = make_set_members_df(
        spark, {n: {*items, 999} for n, items in {**cells, -1: {0, grid_size}}.items()}
    )

    def find_pairs():
        assert bag(find_overlapping_sets(members_df, 3)) == bag([(-1, 0, 3)])

    assert measure_shuffle_bytes(spark, find_pairs) < 4 * grid_size**3
