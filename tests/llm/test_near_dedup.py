"""Tests for MinHash, Bayesian candidate pruning and near-duplicate grouping."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import bag, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, replace_random_words, random_text
from waxledger.llm import near_dedup
from waxledger.llm.corpus import materialize_to_scratch
from waxledger.llm.minhash import (
    MinHash,
    SimilarityVerifier,
    compute_threshold_posterior,
)
from waxledger.llm.near_dedup import drop_near_duplicates, near_copy_groups


class CountingVerifier(SimilarityVerifier):
    n_exact = 0

    def are_linked(self, doc_index, candidates):
        self.n_exact += len(candidates)
        return super().are_linked(doc_index, candidates)


def make_verifier(texts: list[str], minhash: MinHash = MinHash()) -> CountingVerifier:
    shingles, offsets = minhash.shingles(pa.array(texts))
    return CountingVerifier(
        minhash, minhash.signatures(shingles, offsets), shingles, offsets
    )


def make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"n{number}" for number in range(start, stop))


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    densities = [grid**matches * (1 - grid) ** (32 - matches) for matches in range(33)]
    expected = [density[grid >= 0.8].sum() / density.sum() for density in densities]
    assert compute_threshold_posterior(0.8, 32) == pytest.approx(expected, rel=1e-4)


def test_false_negative_rate_at_threshold_is_below_miss_probability():
    minhash = MinHash(shingle_words=1, miss_probability=0.05)
    n_pairs = 600
    texts = [
        make_numbered_text(100 * n + shift, 100 * n + shift + 45)
        for n in range(n_pairs)
        for shift in (0, 5)
    ]
    components = make_verifier(texts, minhash).merge(np.arange(len(texts)))

    assert (components[0::2] == np.arange(0, len(texts), 2)).all()
    assert 0 < (components[0::2] != components[1::2]).sum() < 0.05 * n_pairs


def test_prunes_dissimilar_candidates_and_compares_similar_ones_once():
    base_text = random_text(1, 400)
    dissimilar_verifier = make_verifier(
        [replace_random_words(base_text, 15, seed) for seed in range(100)]
    )
    assert len(set(dissimilar_verifier.merge(np.arange(100)))) == 100
    assert dissimilar_verifier.n_exact < 0.05 * 100 * 99 / 2

    similar_verifier = make_verifier(
        [replace_random_words(base_text, 1, seed) for seed in range(100)]
    )
    assert set(similar_verifier.merge(np.arange(100))) == {0}
    assert similar_verifier.n_exact == 99


@pytest.mark.parametrize("block_shingles", [1, 5000, 1 << 20])
def test_groups_match_brute_force_for_any_block_size(spark, block_shingles):
    rng = Random(3)
    base_texts = [random_text(seed, 120) for seed in range(3)]
    variants = [
        replace_random_words(rng.choice(base_texts), rng.randrange(6), seed)
        for seed in range(90)
    ]
    sliding_windows = [
        make_numbered_text(start, start + 60) for start in range(0, 100, 5)
    ]
    short_texts = [
        "A b",
        "a  B",
        "a b c",
        "É",
        "é",
        "",
        " \n",
        None,
        "x " * 9,
        "X " * 40,
    ]
    texts = [*variants, *sliding_windows, *short_texts]
    documents = list(zip(rng.sample(range(-500, 500), len(texts)), texts))

    actual = near_copy_groups(
        make_documents_df(spark, documents), MinHash(4), block_shingles
    )
    expected = brute_force.find_near_duplicate_groups(documents, 4)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 80
    assert bag(actual) == bag(expected)


def test_boilerplate_buckets_need_few_tile_assignments_per_document(spark, monkeypatch):
    assignment_counts = []
    original_verify = near_dedup._verify

    def count_and_verify(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_verify(assignments_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", count_and_verify)
    texts = [
        f"{random_text('boilerplate', 170)} {random_text(seed, 30)}"
        for seed in range(1500)
    ]
    docs = make_documents_df(
        spark, enumerate([*texts, replace_random_words(texts[700], 2, "copy")])
    )
    duplicates_df = near_copy_groups(docs, block_shingles=30 * 1024).filter("NOT kept")

    assert collect_rows(duplicates_df.select("doc_id", "component_id")) == [(1500, 700)]
    assert sum(assignment_counts) < 12 * len(texts)


def test_tile_assignment_avoids_cross_join_of_members_and_blocks(spark):
    """With one outlier and one huge component, a member-by-block cross join has 20 billion pairs."""
    n_members, n_blocks = 200_000, 100_000
    columns = ["7L AS bucket", "id AS doc_id", "0L AS pivot", "id div 2 AS block"]
    members_df = materialize_to_scratch(spark.range(n_members).selectExpr(*columns))
    singletons_df = members_df.selectExpr("*", "doc_id AS component")
    assert (
        near_dedup._assign_pivot_tiles(singletons_df).count()
        == 2 * n_members + n_blocks - 3
    )

    merged_df = members_df.selectExpr("*", "if(doc_id = 5, 5L, 0L) AS component")
    assignments_df = near_dedup._assign_cross_component_tiles(merged_df)
    outlier_tiles_df = assignments_df.filter("2 IN (tile_row, tile_column)")
    assert (
        assignments_df.count() == outlier_tiles_df.count() == n_members + n_blocks - 1
    )


def test_deduplicates_pair_at_threshold_but_not_just_below(spark):
    texts = [
        make_numbered_text(0, 404),
        make_numbered_text(0, 504),
        make_numbered_text(1000, 1404),
        make_numbered_text(1000, 1505),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert sorted(doc_id for doc_id, _ in collect_rows(deduplicated_df)) == [0, 2, 3]
