"""Tests for the checkouts data source and for syncing an index with checkouts."""

import json
import os

import pytest
from pyspark.sql import functions as F
from codeweft.jobs.syncing import sync_checkouts
from codeweft.sources import checkouts
from codeweft.sources.checkout_source import CheckoutReader, register_checkout_source
from tests.models.sources import discover_manifest
from tests.support import write_files, collect_tuples


def load(spark, *path, **options):
    register_checkout_source(spark)
    return spark.read.format("checkouts").load(*map(str, path), **options)


def make_unlistable(directory):
    """Nest directories beyond the maximum path length so that any recursive listing fails."""
    directory.mkdir(parents=True)
    dir_fd = os.open(directory, os.O_RDONLY)
    for _ in range(20):
        os.mkdir("x" * 250, dir_fd=dir_fd)
        parent_fd = dir_fd
        dir_fd = os.open("x" * 250, os.O_RDONLY, dir_fd=dir_fd)
        os.close(parent_fd)
    os.close(dir_fd)


def test_filter_pushdown_prunes_directories_and_checkouts(spark, tmp_path):
    root = write_files(
        tmp_path, {"app/_a/.b.py": b"", "app/c.txt": b"", "apple.py": b""}
    )
    make_unlistable(root / "application")
    roots = json.dumps({"r": str(root), "lost": str(root / "absent")})
    path_col = F.col("file_path")

    def collect_paths(*conditions):
        files_df = load(spark, roots=roots, partitions=2, push_filters=True).where(
            "repo_id = 'r'"
        )
        for condition in conditions:
            files_df = files_df.where(condition)
        return {row[0] for row in collect_tuples(files_df.select("file_path"))}

    assert collect_paths(path_col.startswith("app/"), path_col.endswith(".py")) == {
        "app/_a/.b.py"
    }
    assert collect_paths(path_col.isin("apple.py", "app/c.txt", "none")) == {
        "apple.py",
        "app/c.txt",
    }
    with pytest.raises(Exception, match="too long"):
        collect_paths()
    with pytest.raises(Exception, match="checkout root is missing"):
        load(spark, roots=roots).where("repo_id = 'lost'").collect()


def test_dataframe_is_reusable_with_different_filters_by_default(spark, tmp_path):
    files_df = load(
        spark, write_files(tmp_path, {"a/x.py": b"", "b/y.py": b""}), partitions=1
    )
    a_df, b_df = (
        files_df.where(F.col("file_path").startswith(prefix)) for prefix in ("a/", "b/")
    )
    assert [df.count() for df in (a_df, files_df, b_df, a_df.union(b_df))] == [
        1,
        2,
        1,
        2,
    ]


def test_large_directory_is_split_across_partitions(tmp_path):
    root = write_files(tmp_path, {f"flat/{i}.py": b"" for i in range(1600)})
    reader = CheckoutReader({"path": str(root)})
    partition_batches = map(reader.read, reader.partitions())
    partition_paths = [
        [path for batch in batches for path in batch["file_path"]]
        for batches in partition_batches
    ]
    assert (
        len({path for paths in partition_paths for path in paths})
        == sum(map(len, partition_paths))
        == 1600
    )
    assert max(map(len, partition_paths)) < 500
