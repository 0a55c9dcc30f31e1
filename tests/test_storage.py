"""Test commits, keyed tables and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from codeweft.storage import scratch
from codeweft.storage.commits import Batch, CommitLog
from codeweft.storage.tables import (
    CompactionPolicy,
    KeyedTable,
    AppendTable,
    write_version,
)
from tests.support import assert_same_rows, make_df, get_physical_plan

FIELDS = {"key": "BIGINT", "amount": "BIGINT"}
NO_COMPACTION = CompactionPolicy(size_share=1e9)


def sums(spark, path, policy):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    return KeyedTable(spark, str(path), FIELDS, ["key"], sum_by_key, policy)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    first_version_df = write_version(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="interrupted"):
        write_version(
            spark.range(9).where("assert_true(id < 8, 'interrupted') IS NULL"),
            str(tmp_path),
        )
    assert CommitLog(spark, str(tmp_path)).numbers() == [1]
    assert_same_rows(write_version(spark.range(5, 6), str(tmp_path)), [(5,)])
    assert_same_rows(first_version_df, [(0,), (1,)])


def test_second_concurrent_commit_fails(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    with pytest.raises(FileExistsError), commit_log.commit(), commit_log.commit():
        pass
    assert commit_log.numbers() == [1]


@pytest.mark.parametrize(
    "policy",
    [NO_COMPACTION, CompactionPolicy(size_share=0)],
    ids=["on read", "compacted"],
)
def test_upsert_is_idempotent_per_stream_and_batch(spark, tmp_path, policy):
    for batch in (Batch("a", 0), Batch("a", 1), Batch("a", 1), Batch("b", 0)):
        rows = [(1, 10), (1, 10), (batch.number + 5, 1)]
        sums(spark, tmp_path, policy).upsert(make_df(spark, rows, FIELDS), batch)
    table = sums(spark, tmp_path, policy)
    assert_same_rows(table.read(), [(1, 60), (5, 2), (6, 1)])
    assert bool(table.layers.superseded()) == (policy is not NO_COMPACTION)


def test_small_upsert_does_not_rewrite_or_shuffle_large_table(spark, tmp_path):
    table = sums(spark, tmp_path, CompactionPolicy())
    table.upsert(spark.range(50_000).selectExpr("id AS key", "1L AS amount"))
    table.upsert(make_df(spark, [(7, 1), (-1, 5)], FIELDS))
    assert len(table.layers.current().additions) == 1
    changed_df = table.read().where("amount > 1")
    assert_same_rows(changed_df, [(7, 2), (-1, 5)])
    assert get_physical_plan(changed_df).count("Exchange hashpartitioning") == 1


def test_small_commits_are_compacted_without_rewriting_base_snapshot(spark, tmp_path):
    table = sums(spark, tmp_path, CompactionPolicy(max_additions=3))
    table.upsert(spark.range(50_000).selectExpr("id AS key", "0L AS amount"))
    for _ in range(7):
        table.upsert(make_df(spark, [(7, 1)], FIELDS))
    layers = table.layers.current()
    assert (
        layers.full_copy[0].path.endswith("commit=000001") and len(layers.additions) < 3
    )
    for commit in table.layers.superseded():
        shutil.rmtree(commit.path)
    assert_same_rows(table.read().where("amount > 0"), [(7, 7)])


def test_append_table_starts_empty_and_ignores_retried_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "new"), FIELDS)
    assert table.read().isEmpty()
    for _ in range(2):
        table.append(make_df(spark, [(1, None)], FIELDS), Batch("a", 0))
    assert_same_rows(table.read(), [(1, None)])


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_input_paths(df):
        return [Path.from_uri(uri) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope(spark):
        scoped_paths = get_input_paths(scratch.materialize(spark.range(1)))
        assert all(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in unscoped_paths)
    assert not any(path.exists() for path in scoped_paths)


def test_materialize_and_clean_up_deletes_intermediate_files(spark):
    intermediate_uris = []

    def compute():
        intermediate_df = scratch.materialize(spark.range(3))
        intermediate_uris.extend(intermediate_df.inputFiles())
        return intermediate_df.where("id > 1")

    assert_same_rows(scratch.materialize_and_clean_up(spark, compute), [(2,)])
    assert intermediate_uris and not any(
        Path.from_uri(uri).exists() for uri in intermediate_uris
    )


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        scratch.shared_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_root(make_cluster_session({}))
