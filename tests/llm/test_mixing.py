"""Tests for source mixing: per-source targets, the bounded knapsack and document sampling."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import bag, make_df, collect_rows
from tests.llm.brute_force import words_of
from tests.llm.corpora import read_table_rows
from waxledger.llm import queries
from waxledger.llm.mixing import (
    apply_mix,
    bounded_knapsack,
    allocate_token_budget,
    plan_mix,
    weights_by_name,
    cyclic_weights,
)


def make_sized_documents(spark, sizes_by_source: dict[str | None, list[int]]):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, "x " * size, source) for doc_id, (source, size) in enumerate(pairs)
    ]
    return make_df(spark, rows, "doc_id bigint, text string, source string")


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    capped: dict = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 300),
)
@settings(deadline=None)
def test_knapsack_finds_sum_closest_to_budget(histogram, budget):
    lengths = np.array([*histogram], int)
    counts = np.array([*histogram.values()], int)
    selected_counts = bounded_knapsack(lengths, counts, budget)
    sums = {
        lengths @ choice for choice in product(*[range(count + 1) for count in counts])
    }

    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert lengths @ selected_counts == min(
        sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(1, 5000)
    counts = 10**10 // lengths
    budget = int(lengths @ counts) * 3 // 10 + 1
    selected_counts = allocate_token_budget(lengths, counts, budget)

    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(0.3, abs=1e-3)


def test_redistributes_excess_budget_until_no_target_exceeds_cap(spark):
    sizes = {"B": [2], "a": [20, 21], "b": [7] * 30, "😀": [0], None: list(range(30))}
    plan = plan_mix(make_sized_documents(spark, sizes), cyclic_weights([5, 2, 1]))
    expected = compute_reference_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()},
        dict(zip(sizes, [5, 2, 1, 5, 2])),
    )

    assert (expected["B"], expected["a"], expected["😀"]) == (6, 123, 0)
    assert dict(collect_rows(plan.select("source", "target"))) == pytest.approx(
        expected
    )
    sampled_sizes = dict(collect_rows(plan.groupBy("source").sum("taken")))
    assert sampled_sizes == {"B": 6, "a": 123, "b": 189, "😀": 0, None: 373}


def test_sampling_of_equal_length_documents_depends_only_on_seed(spark):
    docs = make_sized_documents(spark, {"hot": [5] * 200, "unwanted": [5] * 200})
    plans = [
        bag(plan_mix(df, weights_by_name({"hot": 1}), budget_share=0.25, seed=seed))
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    ]
    assert plans[0] == plans[1] != plans[2]
    copies_histogram = Counter((row[1], row[5]) for row in plans[2])
    assert copies_histogram == {("hot", 1): 100, ("hot", 0): 100, ("unwanted", 0): 200}


def test_apply_mix_emits_planned_number_of_copies(spark):
    docs = make_sized_documents(spark, {"a": [3, 4], "b": [1, 2, 5, 6, 9]})
    plan = plan_mix(docs, weights_by_name({"a": 3, "b": 2}))
    expected = {
        doc_id: n for doc_id, n in collect_rows(plan.select("doc_id", "copies")) if n
    }

    assert (expected[0], expected[1]) == (2, 3)
    assert Counter(row[0] for row in collect_rows(apply_mix(docs, plan))) == expected


def test_every_corpus_source_is_within_tolerance_of_target(spark, medium_dir):
    sizes = Counter()
    for source, text in read_table_rows(medium_dir, "documents", "source", "text"):
        sizes[source] += len(words_of(text))
    targets = compute_reference_targets(
        sizes, dict(zip(sorted(sizes), [5, 2, 1] * len(sizes)))
    )
    by_source = queries.source_mix(spark, medium_dir).groupBy(
        "source", "source_size", "target"
    )

    actual = collect_rows(by_source.sum("taken"))
    assert len(actual) == len(sizes)
    for source, size, target, sampled_size in actual:
        assert (size, target) == (sizes[source], pytest.approx(targets[source]))
        assert sampled_size == pytest.approx(target, rel=1e-3)
