"""Tests for table publishing and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, get_final_plan, make_df
from waxledger.runtime.scratch import (
    CHECKPOINT_CONF_KEY,
    IterationCheckpointer,
    materialize,
    materialized,
    get_checkpoint_dir,
)
from waxledger.sources import store as store_module

DDL = "k int, v string"
TYPES = {"k": "int", "v": "string"}


def test_publish_is_atomic(spark, store):
    draft = store.draft()
    draft.replace("first", make_df(spark, [(1, "a")], DDL))
    draft.replace("second", make_df(spark, [(2, "b")], DDL))
    with pytest.raises(KeyError):
        store.snapshot().read("first")

    draft.publish()
    assert set(store.snapshot().tables) == {"first", "second"}


def test_create_preserves_rows_of_existing_table(spark, store):
    draft = store.draft()
    draft.create("table", TYPES)
    empty_df = draft.publish().read("table")
    assert (empty_df.count(), dict(empty_df.dtypes)) == (0, TYPES)

    draft = store.draft()
    draft.append(
        "table", make_df(spark, [("a", "unused", 1)], "v string, other string, k int")
    )
    draft.create("table", TYPES)
    assert bag(draft.publish().read("table")) == bag([(1, "a")])


def test_append_rejects_mismatched_column_types(spark, store):
    draft = store.draft()
    draft.create("table", TYPES)
    with pytest.raises(TypeError):
        draft.append("table", make_df(spark, [("1", "a")], "k string, v string"))


def test_earlier_versions_stay_readable(spark, store):
    for value in ("old", "new"):
        draft = store.draft()
        draft.replace("table", make_df(spark, [(1, value)], DDL))
        draft.publish()

    assert store.draft().publish().version == 2
    assert bag(store.snapshot(1).read("table")) == bag([(1, "old")])
    assert bag(store.snapshot().read("table")) == bag([(1, "new")])


def test_second_concurrent_writer_fails_to_publish(store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.create("winner", TYPES)
    second_draft.create("loser", TYPES)
    first_draft.publish()

    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert set(store.snapshot().tables) == {"winner"}


def test_patch_compaction_preserves_merge_results(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "PATCHES_PER_FOLD", 2)
    draft, expected = store.draft(), {1: "a", 2: "b"}
    draft.replace("table", make_df(spark, expected.items(), DDL))

    for key, value in [(1, None), (1, "back"), (3, "c"), (2, None)]:
        change = make_df(
            spark, [(key, value, value is None)], f"{DDL}, deleted boolean"
        )
        draft.merge("table", change, ["k"])
        expected = {k: v for k, v in {**expected, key: value}.items() if v}
        assert bag(draft.read("table")) == bag(expected.items())
    assert len(draft.tables["table"].patches) == 1

    draft.append_new("table", make_df(spark, [(2, "again"), (3, "taken")], DDL), ["k"])
    draft.append("table", make_df(spark, [(4, "d")], DDL))
    assert bag(draft.publish().read("table")) == bag(
        [*expected.items(), (2, "again"), (4, "d")]
    )


def test_small_merges_do_not_rewrite_base_files(spark, store):
    draft = store.draft()
    draft.replace("table", make_df(spark, [(-1, "base")], DDL))
    base_dirs = draft.tables["table"].folders
    for n in range(40):
        change = make_df(spark, [(n % 3, str(n), False)], f"{DDL}, deleted boolean")
        draft.merge("table", change, ["k"])

    assert (draft.tables["table"].folders, len(draft.tables["table"].patches)) == (
        base_dirs,
        5,
    )
    assert bag(draft.read("table")) == bag(
        [(-1, "base"), (0, "39"), (1, "37"), (2, "38")]
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, store):
    stored_df = store.draft().replace("table", make_df(spark, [(1, "a")], DDL))
    plan = get_final_plan(stored_df.filter("k = 1").select("k"))
    assert "EqualTo(k,1)" in plan
    assert "ReadSchema: struct<k:int>" in plan


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file


def test_materialized_context_deletes_only_its_own_files(spark):
    retained_df = materialize(spark.range(3))
    with materialized(spark, spark.range(1, numPartitions=1)) as temp_df:
        file = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()

    assert not file.exists()
    assert retained_df.count() == 3


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df, _ = checkpointer.store(spark.range(3, numPartitions=1), F.sum("id"))
    file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    second_df, total = checkpointer.store(
        first_df.selectExpr("id + 1 AS id"), F.sum("id")
    )

    assert not file.exists()
    assert (second_df.count(), total) == (3, 6)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_CONF_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))

    configured_spark = SimpleNamespace(
        conf={CHECKPOINT_CONF_KEY: "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_spark) == "hdfs:///shared"
