"""Queries that run the individual steps of merging the topic log into the exported graph."""

from pyspark.sql import DataFrame, SparkSession

from codeweft import schemas, topics
from codeweft.graph import Graph
from codeweft.jobs import maintenance
from codeweft.operators import arrival_order
from codeweft.operators.decoding import decode_valid_events
from codeweft.operators.merging import guard
from codeweft.sources.tables import read_graph, read_topic_log
from codeweft.storage.scratch import ScratchFolder


def _read_graph_and_log(spark: SparkSession, data_dir: str) -> tuple[Graph, DataFrame]:
    return read_graph(spark, data_dir), read_topic_log(spark, data_dir)


def guard_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each node and edge event based on the stored file state."""
    graph, log_df = _read_graph_and_log(spark, data_dir)
    checked_df = guard(decode_valid_events(log_df, *topics.ELEMENT_TOPICS), graph.files)
    return checked_df.select(*schemas.RECORD_POSITION, "file_id", "verdict", "accepted")


def merge_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accepted node events into the node table."""
    graph, log_df = _read_graph_and_log(spark, data_dir)
    return maintenance.apply_node_records(graph, log_df, ScratchFolder(spark).path)


def merge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accepted edge events into the edge table."""
    graph, log_df = _read_graph_and_log(spark, data_dir)
    return maintenance.apply_edge_records(graph, log_df, ScratchFolder(spark).path)


def merge_edge_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the endpoint nodes referenced by accepted edge events."""
    graph, log_df = _read_graph_and_log(spark, data_dir)
    nodes_df = maintenance.apply_edge_endpoints(
        graph, log_df, ScratchFolder(spark).path
    )
    return nodes_df.where("mentioned").select(
        "node_id",
        "created",
        "is_placeholder",
        "is_external",
        "node_name",
        "repo_id",
        "file_id",
        "file_path",
        "file_hash",
    )


def merge_file_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge metadata events into the file states; older events never overwrite newer state."""
    graph, log_df = _read_graph_and_log(spark, data_dir)
    return maintenance.apply_metadata_records(graph, log_df, ScratchFolder(spark).path)


def purge_stale_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete graph elements from stale revisions and return the deleted rows."""
    graph = read_graph(spark, data_dir)
    _, deleted_df = maintenance.purge_stale_revisions(graph, ScratchFolder(spark).path)
    return deleted_df


def replay_graph_in_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graph a record-at-a-time sink produces, including order-dependent data loss."""
    graph, log_df = _read_graph_and_log(spark, data_dir)
    return arrival_order.replay_events(
        graph, decode_valid_events(log_df, *topics.GRAPH_TOPICS)
    )
