"""Tests for bucketed stores: bucket pruning, and audits and merges without shuffling stored rows."""

import re

import pytest
from pyspark.sql import functions as F
from codeweft.graph import Graph
from codeweft.jobs.maintenance import bucket_graph, read_bucketed_graph
from codeweft.sources.tables import read_graph, read_table
from codeweft.storage.tables import CompactionPolicy
from tests.models import audits
from tests.models.terms import EDGES, METADATA, NODES, file_id
from tests.samples import make_event, event_time, node_id, records
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    find_shuffled_scans,
)
from tests.test_storage import FIELDS, sums


def add_huge_file(graph, huge_file_id):
    extra_nodes_df = graph.nodes.sparkSession.range(20_000).select(
        F.sha2(F.expr("string(id % 19990)"), 256).alias("node_id"),
        F.lit(huge_file_id).alias("file_id"),
    )
    return Graph(
        graph.nodes.unionByName(extra_nodes_df, allowMissingColumns=True),
        graph.edges,
        graph.files,
    )


def test_bucketed_scan_skips_files_of_skewed_bucket(spark, odd_tables, tmp_path):
    graph = add_huge_file(read_graph(spark, odd_tables.folder), "huge")
    bucket_graph(graph, str(tmp_path), buckets=8)
    unskewed, skewed = read_bucketed_graph(
        spark, str(tmp_path), crowded_from_bytes=0
    ).parts
    expected_count = graph.nodes.count() - skewed.nodes.count()
    skewed_bucket_id = (
        spark.range(1).select(F.pmod(F.hash(F.lit("huge")), 8)).first()[0]
    )
    for file in tmp_path.glob(f"commit=*/nodes/part-*_{skewed_bucket_id:05}.*"):
        # Deliberately corrupt the file so that any read of the skewed bucket fails.
        file.write_bytes(bytes(file.stat().st_size))
    assert (
        sum(row[1] for row in unskewed.nodes.groupBy("file_id").count().collect())
        == expected_count
        > 0
    )


def test_upsert_without_broadcast_does_not_shuffle_bucketed_table(
    as_if_large, tmp_path
):
    table = sums(as_if_large, tmp_path, CompactionPolicy(bucket_bytes=20_000))
    table.upsert(as_if_large.range(50_000).selectExpr("id AS key", "1L AS amount"))
    table.upsert(make_df(as_if_large, [(7, 1), (-1, 5)], FIELDS))
    assert table.layers.current().buckets > 1
    changed_df = table.read().where("amount > 1")
    assert_same_rows(changed_df, [(7, 2), (-1, 5)])
    assert get_physical_plan(changed_df).count("Bucketed: true") == 2
    assert not [scan for scan in find_shuffled_scans(changed_df) if "Bucketed" in scan]
