"""Batch maintenance of topic logs and exported graph tables.

Every job writes a new version at its output path, so a repeated or interrupted run never
corrupts the previous version.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft import schemas, topics
from codeweft.graph import Graph, SplitGraph
from codeweft.operators import log_maintenance, merging
from codeweft.operators.decoding import decode, decode_valid_events
from codeweft.session import run_concurrently, estimate_task_count_by_size
from codeweft.storage.buckets import BucketSpec, round_up_bucket_count
from codeweft.storage.scratch import materialize
from codeweft.storage.tables import (
    CompactionPolicy,
    TableLog,
    write_version,
    write_versions,
)

_GRAPH_SCHEMAS = {
    "nodes": schemas.GRAPH_NODES,
    "edges": schemas.GRAPH_EDGES,
    "files": schemas.GRAPH_FILES,
}


def quarantine_invalid_records(
    records: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Split the graph topics into valid records and dead letters in one pass, and return both.

    They are written to the partitions ``route=sound`` and ``route=dead_letters``.
    """
    routed = decode(records, *topics.GRAPH_TOPICS).select(
        *schemas.DEAD_LETTERS,
        F.expr("IF(reason IS NULL, 'sound', 'dead_letters') AS route"),
    )
    written = write_version(routed, output, "route")
    return (
        written.where("route = 'sound'").select(*schemas.TOPIC_LOG),
        written.where("route = 'dead_letters'").select(*schemas.DEAD_LETTERS),
    )


def compact_log(records: DataFrame, output: str) -> DataFrame:
    """Apply retention and compaction, and write the remaining records partitioned by topic."""
    return write_version(log_maintenance.compact(records), output, "topic")


def repartition_log(records: DataFrame, output: str) -> DataFrame:
    """Repartition a log by key, preserving per-key order, and return the records' new positions."""
    repartitioned = write_version(
        log_maintenance.assign_partitions_by_key(records),
        output,
        "topic",
        "new_partition",
    )
    return log_maintenance.number_records_per_key(repartitioned)


def _get_accepted_events(records: DataFrame, topic: str, graph: Graph) -> DataFrame:
    return merging.guard(decode_valid_events(records, topic), graph.files).where(
        "accepted"
    )


def apply_node_records(graph: Graph, records: DataFrame, output: str) -> DataFrame:
    """Merge the node events of current revisions into the node table and write it."""
    events = _get_accepted_events(records, topics.NODES, graph)
    return write_version(merging.merge_nodes(graph.nodes, events), output)


def apply_edge_records(graph: Graph, records: DataFrame, output: str) -> DataFrame:
    """Merge the edge events of current revisions into the edge table and write it."""
    events = _get_accepted_events(records, topics.EDGES, graph)
    return write_version(merging.merge_edges(graph.edges, events), output)


def apply_edge_endpoints(graph: Graph, records: DataFrame, output: str) -> DataFrame:
    """Merge both endpoints of each current-revision edge event into the node table and write it."""
    events = _get_accepted_events(records, topics.EDGES, graph)
    return write_version(merging.merge_endpoints(graph.nodes, events), output)


def apply_metadata_records(graph: Graph, records: DataFrame, output: str) -> DataFrame:
    """Merge the metadata events into the file state table and write it."""
    events = decode_valid_events(records, topics.METADATA)
    return write_version(merging.merge_file_states(graph.files, events), output)


def purge_stale_revisions(graph: Graph, output: str) -> tuple[Graph, DataFrame]:
    """Write ``nodes`` and ``edges`` without stale revisions; return that graph and the removed elements."""
    stale_nodes = materialize(merging.find_stale_nodes(graph.nodes, graph.files))
    stale_edges = materialize(
        merging.find_stale_edges(graph.edges, graph.files, stale_nodes)
    )
    nodes = graph.nodes.join(stale_nodes, F.expr("node_id = element_id"), "left_anti")
    edges = graph.edges.join(stale_edges, F.expr("edge_id = element_id"), "left_anti")
    purged = write_versions({"nodes": nodes, "edges": edges}, output)
    return Graph(**purged, files=graph.files), stale_nodes.union(stale_edges)


def bucket_graph(graph: Graph, output: str, buckets: int | None = None) -> Graph:
    """Write a graph's tables unchanged, co-bucketed by ``file_id``, and return the written graph.

    Shuffling once here lets later lookups avoid a full scan and per-file audits avoid a shuffle.
    """
    num_buckets = round_up_bucket_count(
        buckets
        or estimate_task_count_by_size(graph.edges, CompactionPolicy.bucket_bytes)
    )
    spark = graph.nodes.sparkSession
    write = BucketSpec(["file_id"], num_buckets).write
    with TableLog(spark, output).add(is_full_copy=True) as layer:
        layer.buckets = num_buckets
        run_concurrently(
            spark,
            *(
                partial(write, layer.folder / n, getattr(graph, n))
                for n in _GRAPH_SCHEMAS
            ),
        )
    return read_bucketed_graph(spark, output)


def read_bucketed_graph(
    spark: SparkSession,
    path: str,
    crowded_from_bytes: int = CompactionPolicy.bucket_bytes,
) -> Graph:
    """Read the latest version written by ``bucket_graph``, from any session.

    A per-file audit shuffles only the skewed buckets, which a very large file has grown beyond
    ``crowded_from_bytes``, so that the file's rows are spread across all tasks.
    """
    version = TableLog(spark, path).current()
    if not version.full_copy:
        raise FileNotFoundError(f"there is no graph at {path}")
    folder = version.full_copy[0]
    bucket_spec = BucketSpec(["file_id"], version.buckets)
    if not (skewed_buckets := bucket_spec.crowded(folder, crowded_from_bytes)):
        return Graph(
            *(
                bucket_spec.read(folder / name, schema)
                for name, schema in _GRAPH_SCHEMAS.items()
            )
        )
    tables = (
        bucket_spec.read_apart(folder / name, schema, skewed_buckets)
        for name, schema in _GRAPH_SCHEMAS.items()
    )
    return SplitGraph.of(*map(Graph, *tables))
