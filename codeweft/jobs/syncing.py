"""Synchronize an index with the checkouts on disk, without a file watcher."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.functions import identity
from codeweft.functions.times import format_time, parse_time
from codeweft.graph import Graph
from codeweft.jobs.discovery import folder_prefix, scan_checkouts
from codeweft.jobs.indexing import Index
from codeweft.jobs.publishing import publish
from codeweft.operators.discovery import discover
from codeweft.operators.joins import skewed_join, union_all
from codeweft.operators.store_audit import file_contents
from codeweft.operators.syntax import as_sources
from codeweft.session import run_concurrently, shuffle_file_cleanup
from codeweft.sources.checkouts import read_files
from codeweft.storage.scratch import materialize, materialize_with_metric, scratch_scope

_FILE_KEY_COLUMNS = ["repo_id", "file_path", "file_id"]


def sync_checkouts(
    roots: DataFrame, index: Index, repo_id: str | None = None, folder: str = ""
) -> DataFrame:
    """Index the new and modified source files under each ``root``, and remove the deleted ones.

    ``repo_id`` and ``folder`` restrict both the disk scan and the store updates. A root that is
    missing or not a directory raises before anything changes. A file that discovery now excludes
    counts as deleted, while one that no longer parses keeps its last valid graph. An interrupted
    run is completed by the next one, and a run without changes writes nothing.

    Returns every file on disk or in the index, with its ``change`` and its current stored state.
    """
    roots = materialize(
        roots if repo_id is None else roots.where(F.col("repo_id") == repo_id)
    )
    scanned = discover(scan_checkouts(roots, folder)).withColumn(
        "file_id", identity.file_id()
    )
    disk_files, _ = run_concurrently(
        index.spark,
        lambda: materialize(
            scanned.select(
                *_FILE_KEY_COLUMNS, identity.content_hash().alias("new_hash")
            )
        ),
        index.catch_up,
    )

    # The event time must be later than every stored state, even one future-dated by clock skew.
    next_timestamp = F.greatest(
        F.now(), F.max("stored_at") + F.expr("INTERVAL 1 MICROSECOND")
    )
    is_upsert = F.col("change").isin("added", "modified")
    is_delete = F.isnull("new_hash")
    changes, (upsert_count, delete_count, event_time) = materialize_with_metric(
        _detect_changes(disk_files, _get_indexed_files(index, roots, folder)),
        F.struct(
            F.count_if(is_upsert), F.count_if(is_delete), format_time(next_timestamp)
        ),
    )
    with scratch_scope(index.spark), shuffle_file_cleanup(index.spark):
        if upsert_count:
            files = read_files(
                skewed_join(changes.where(is_upsert), roots, ["repo_id"]), upsert_count
            )
            publish(as_sources(materialize(discover(files)), event_time), index.topics)
            index.catch_up()
        if delete_count:
            # Delete documents last, so that a rerun still finds a file left in either store.
            index.graph.retire(
                changes.where("change = 'removed'").select(*_FILE_KEY_COLUMNS),
                event_time,
            )
            index.documents.delete(
                changes.where(is_delete).selectExpr("file_id AS document_id")
            )
    return _report(changes.where("change IS NOT NULL"), index)


def _get_indexed_files(index: Index, roots: DataFrame, folder: str) -> DataFrame:
    states = index.graph.read(with_stubs=False).files.select(
        *_FILE_KEY_COLUMNS,
        F.expr("coalesce(file_hash, '') AS old_hash"),
        parse_time("event_time").alias("stored_at"),
    )
    documents = index.documents.read().selectExpr(
        *_FILE_KEY_COLUMNS[:2], "document_id AS file_id"
    )
    is_in_folder = F.col("file_path").startswith(folder_prefix(folder))
    return skewed_join(
        union_all([states, documents]).where(is_in_folder), roots, ["repo_id"], "semi"
    )


def _detect_changes(disk_files: DataFrame, indexed_files: DataFrame) -> DataFrame:
    """Classify each file's ``change``, which is null if only an orphaned document remains."""
    aggregates = (
        F.max(name).alias(name) for name in ("new_hash", "old_hash", "stored_at")
    )
    change_sql = """CASE WHEN old_hash = new_hash THEN 'unchanged'
                     WHEN old_hash != new_hash THEN 'modified'
                     WHEN new_hash IS NOT NULL THEN 'added'
                     WHEN old_hash IS NOT NULL THEN 'removed' END"""
    combined = (
        union_all([disk_files, indexed_files])
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(*aggregates)
    )
    return combined.withColumn("change", F.expr(change_sql))


def _report(changes: DataFrame, index: Index) -> DataFrame:
    graph = index.graph.read(with_stubs=False)
    states = graph.files.select("file_id", "file_hash", "parse_status")
    files = changes.select(*_FILE_KEY_COLUMNS, "change").join(states, "file_id", "left")
    contents = file_contents(
        Graph(graph.nodes, graph.edges, files), index.documents.read(), "change"
    )
    return contents.select(
        *_FILE_KEY_COLUMNS,
        "change",
        "file_hash",
        "parse_status",
        "document_hash",
        "nodes",
        "edges",
    )
