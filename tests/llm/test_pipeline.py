"""Tests that each pipeline stage processes the output of the previous stage."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import corpus_pipeline
from tests.helpers import make_df, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import random_text, read_table_rows
from waxledger.llm import recipe


def test_each_stage_receives_previous_stage_output(spark, medium_dir, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs_df, sf_dir):
            assert docs_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_inputs[name] = sorted(collect_rows(docs_df.select("doc_id", "text")))
            return stage(spark, docs_df, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    chunks_df = corpus_pipeline.run(spark, medium_dir)
    raw, quality_filtered, exact_deduped, near_deduped, mixed = stage_inputs.values()

    assert raw == sorted(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    for doc_id, quality in read_table_rows(medium_dir, "labels", "doc_id", "quality"):
        assert (doc_id in dict(quality_filtered)) == bool(quality)
    assert exact_deduped == sorted(
        {text: (doc_id, text) for doc_id, text in quality_filtered}.values()
    )
    groups = brute_force.find_near_duplicate_groups(exact_deduped, 5)
    assert [*dict(near_deduped)] == [
        doc_id for doc_id, *_, is_retained in groups if is_retained
    ]
    assert len(raw) > len(quality_filtered) > len(exact_deduped) > len(near_deduped)

    n_before, n_after = (
        sum(len(text.split()) for _, text in rows) for rows in (near_deduped, mixed)
    )
    assert set(mixed) < set(near_deduped) and abs(n_after - n_before) < 100
    packed_counts = Counter(
        doc_id for doc_id, *_ in collect_rows(chunks_df.filter("start = 0"))
    )
    assert packed_counts == Counter(doc_id for doc_id, _ in mixed)


def test_readme_corpus_example_runs(spark, tmp_path):
    # Every third document contains synthetic low-quality text.
    rows = [
        (
            n,
            random_text(n, 30) if n % 3 else "$$$ " * 30,
            ["books", "web"][n % 2],
            5 if n % 3 else 1,
        )
        for n in range(30)
    ]
    rated_df = make_df(
        spark, rows, "doc_id bigint, text string, source string, grade int"
    )
    rated_df.write.parquet(str(tmp_path / "documents"))
    (tmp_path / "ratings").symlink_to(tmp_path / "documents")
    (tmp_path / "tokenizer.json").symlink_to(recipe.tokenizer_file())
    readme = (
        Path(corpus_pipeline.__file__)
        .with_name("README.md")
        .read_text(encoding="utf-8")
    )
    example = readme.split("```python")[2].split("```")[0]
    exec(example.replace("/data", str(tmp_path)), {"spark": spark})

    packed_df = spark.read.parquet(str(tmp_path / "packed"))
    assert {doc_id % 3 for doc_id, *_ in collect_rows(packed_df)} == {1, 2}
