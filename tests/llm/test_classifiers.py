"""Tests for the toxicity and quality classifiers. All toxic and low-quality text is synthetic."""

from __future__ import annotations

import math
from random import Random
from statistics import mean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import bag, make_df, collect_rows
from tests.llm.corpora import make_documents_df, random_text, read_table_rows
from waxledger.llm import linear, queries
from waxledger.llm.linear import sigmoid
from waxledger.llm.quality import fit_quality, compute_gradients, spacing_to_thresholds
from waxledger.llm.toxicity import Ftrl, NgramFeaturizer, fit_toxicity


def make_text_with_phrase(seed: int, phrase: str) -> str:
    return f"{random_text(seed, 20, 200)} {phrase} {random_text(-seed, 20, 200)}"


@pytest.mark.parametrize("shard_bytes", [linear.SHARD_BYTES, 80_000])
def test_toxicity_model_learns_unigrams_bigrams_and_skip_grams(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(linear, "SHARD_BYTES", shard_bytes)
    phrases = ["BLORT!", "go snarf", "you w{} glub", "", "snarf go", "glub w{} you"]
    texts = [make_text_with_phrase(n, phrases[n % 6].format(n)) for n in range(1500)]
    texts.append(f"{random_text(0, 30_000, 200)} blort")
    labels = make_df(
        spark, [(n, int(n % 6 < 3)) for n in range(1200)], "doc_id bigint, toxic int"
    )
    docs = make_documents_df(spark, enumerate(texts))
    model = fit_toxicity(docs, labels, NgramFeaturizer(bits=20))
    predictions = dict(collect_rows(model.score(docs).drop("score")))

    assert mean(predictions[n] == (n % 6 < 3) for n in range(1200, 1500)) > 0.97
    assert predictions[1500] == 1
    assert len(model.weights.indices) < 500


def test_first_ftrl_update_matches_closed_form():
    features = [(np.array([], np.int32), np.array([]))]
    labels = np.array([1])
    learner = Ftrl(alpha=2, beta=1, l1=0.1, l2=0.25, epochs=1)
    assert learner.fit(features, labels, bits=2)[1] == pytest.approx(
        [0.4 / (1.5 / 2 + 0.25)]
    )
    assert Ftrl(l1=0.5, epochs=1).fit(features, labels, bits=2)[1] == [0]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    def record_order(rows, labels):
        positions = np.zeros(1 << 20)
        positions[[indices[0] for indices, _ in rows]] = 1 + np.arange(len(rows))
        return positions, np.zeros(1)

    docs = make_documents_df(spark, [(n, f"only{n}") for n in range(100)])
    labels = make_df(
        spark, [(n, n % 2) for n in range(200)], "doc_id bigint, label int"
    )
    first, second = (
        linear.fit_averaged(
            df, labels, NgramFeaturizer(bits=20), record_order, max_examples=10, seed=0
        )
        for df in (docs, docs.union(docs).repartition(7))
    )
    assert sorted(first.values) == list(range(1, 11))
    assert np.array_equal(first.indices, second.indices)
    assert np.array_equal(first.values, second.values)


def test_toxicity_scores_do_not_leak_held_out_labels(spark, medium_dir, tmp_path):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "toxic"))
    scores = collect_rows(queries.toxicity_scores(spark, medium_dir))
    test_preds = {
        i: predicted for i, held_out, _, predicted in scores if held_out and i in labels
    }
    assert mean(test_preds[i] for i in test_preds if labels[i]) >= 0.5
    assert mean(test_preds[i] for i in test_preds if not labels[i]) <= 0.05

    flipped = [label ^ (doc_id in test_preds) for doc_id, label in labels.items()]
    pq.write_table(
        pa.table({"doc_id": [*labels], "toxic": flipped}), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert bag(queries.toxicity_scores(spark, str(tmp_path))) == bag(scores)


@pytest.mark.parametrize("rank", range(4))
def test_ordinal_gradients_match_finite_differences(rank):
    def loss(params: np.ndarray) -> float:
        cutpoints = [-math.inf, *spacing_to_thresholds(params[1:]), math.inf]
        return -math.log(
            sigmoid(cutpoints[rank + 1] - params[0])
            - sigmoid(cutpoints[rank] - params[0])
        )

    params = np.array([0.3, -0.8, 0.5, -1.2])
    score_grad, spacing_grad = compute_gradients(params[0], params[1:], rank)
    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in np.eye(4) * 1e-6
    ]
    assert [score_grad, *spacing_grad] == pytest.approx(expected, abs=1e-6)


def test_quality_model_learns_five_ordinal_grades(spark):
    rng = Random(2)
    grades = [1 + n % 5 for n in range(600)]
    texts = [
        " ".join(
            word + "##" * (rng.uniform(1, 5) > grade)
            for word in random_text(n, 200).split()
        )
        for n, grade in enumerate(grades)
    ]
    ratings = [*enumerate(grades[:500]), (500, None), (501, 9)]
    docs = make_documents_df(spark, enumerate(texts))
    model = fit_quality(
        docs, make_df(spark, ratings, "doc_id bigint, grade int"), range(1, 6)
    )
    held_out_docs = docs.filter("doc_id >= 500")
    scores = collect_rows(model.score(held_out_docs, min_grade=4))

    assert (np.diff(model.weights.intercepts) > 0).all()
    assert (
        mean(abs(expected_grade - grades[n]) for n, expected_grade, *_ in scores) < 0.2
    )
    assert mean(is_kept == (grades[n] >= 4) for n, *_, is_kept in scores) > 0.95
    selected_ids = {
        doc_id for doc_id, _ in collect_rows(model.select(held_out_docs, min_grade=4))
    }
    assert selected_ids == {n for n, *_, is_kept in scores if is_kept}


def test_quality_filter_drops_only_low_quality_held_out_documents(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    held_out_df = queries.quality_grades(spark, medium_dir).filter("held_out")
    kept_by_id = {
        i: is_kept
        for i, is_kept in collect_rows(held_out_df.select("doc_id", "kept"))
        if i in labels
    }

    assert all(kept_by_id[i] for i in kept_by_id if labels[i])
    assert mean(kept_by_id[i] for i in kept_by_id if not labels[i]) <= 0.1
