"""Compute the result of applying records one at a time, in arrival order.

A file's records are never iterated sequentially, which would skew a hot file onto a single task.
The state seen by each record is a running maximum, and an element's final state is derived from
the positions of its writes and of its file's clean-ups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft import topics
from codeweft.functions.identity import pack_id, unpack_id
from codeweft.graph import Graph
from codeweft.operators.decoding import as_baseline_versions
from codeweft.operators.merging import revision_guard_verdict
from codeweft.operators.ordering import (
    running_max,
    latest_per_key,
    running_min,
    total,
    with_running_aggregates,
)
from codeweft.storage.scratch import materialize

_ELEMENT_KEY = ["file_id", "element_id"]


def apply_revision_guard(events: DataFrame, initial_states: DataFrame) -> DataFrame:
    """Add the file ``state`` seen by each event, whether it is ``accepted``, and its ``step``.

    ``initial_states`` holds each file's starting ``file_id``, ``file_hash`` and ``event_ts``.
    Steps are positive and increase in arrival order within a file.
    """
    metadata_topic = F.lit(topics.METADATA).alias("topic")
    initial_events = initial_states.select(
        "file_id", "file_hash", "event_ts", metadata_topic
    )
    is_metadata = F.col("topic") == topics.METADATA
    events_with_state = with_running_aggregates(
        events.unionByName(initial_events, allowMissingColumns=True),
        ["file_id"],
        ["arrival"],
        state=running_max(
            F.when(is_metadata, F.struct("event_ts", "arrival", "file_hash"))
        ),
        step=total(F.lit(1)),
    )
    is_accepted = F.when(
        is_metadata, F.expr("(state.event_ts > event_ts) IS NOT TRUE")
    ).otherwise(revision_guard_verdict() != "rejected")
    return events_with_state.where("arrival IS NOT NULL").withColumns(
        {"accepted": is_accepted, "step": F.col("step") + 1}
    )


def replay_events(graph: Graph, events: DataFrame) -> DataFrame:
    """Return each file's final nodes and edges, as a record-at-a-time sink would produce them.

    Such a sink runs a clean-up whenever it accepts a successful parse: it deletes every element
    with a different hash, even a newer one whose metadata has not arrived yet.
    """
    projected_events = events.select(
        "topic",
        "arrival",
        "file_id",
        "file_hash",
        "event_ts",
        "parse_status",
        "node_id",
        "edge_id",
        "source_id",
        "target_id",
        "is_external",
    )
    guarded_events = apply_revision_guard(
        materialize(_pack_element_ids(projected_events)),
        as_baseline_versions(graph.files.distinct()),
    )
    accepted_events = materialize(guarded_events.where("accepted"))
    writes = _build_write_history(
        accepted_events, _pack_element_ids(graph.nodes), _pack_element_ids(graph.edges)
    )
    writes = materialize(_with_expiry(writes, accepted_events))
    node_states = materialize(_find_last_node_deletions(writes.where("kind = 'node'")))

    live_nodes = node_states.where("survives").selectExpr(
        "file_id", "'node' AS kind", "element_id", "file_hash", "is_placeholder"
    )
    latest_edges = latest_per_key(writes.where("kind = 'edge'"), _ELEMENT_KEY, ["step"])
    deletions = node_states.where("deleted_at IS NOT NULL").selectExpr(
        "file_id AS node_file", "element_id AS node_id", "deleted_at"
    )
    for endpoint in ("source_id", "target_id"):
        is_endpoint_deleted = F.expr(
            f"file_id = node_file AND {endpoint} = node_id AND deleted_at > step"
        )
        latest_edges = latest_edges.join(deletions, is_endpoint_deleted, "left_anti")
    return live_nodes.union(
        latest_edges.where("expires_at IS NULL").selectExpr(
            "file_id", "kind", "element_id", "file_hash", "false"
        )
    ).withColumn("element_id", unpack_id("element_id"))


def _pack_element_ids(df: DataFrame) -> DataFrame:
    """Pack the element ids, which are only used in comparisons and dominate the shuffle size."""
    id_columns = ("node_id", "edge_id", "source_id", "target_id")
    return df.withColumns(
        {name: pack_id(name) for name in id_columns if name in df.columns}
    )


def _build_write_history(
    accepted_events: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return every write of a file hash to an element. Stored rows count as written at step 0."""
    write_columns = ["file_id", "step", "file_hash"]
    stored_nodes, stored_edges = (
        df.where("file_id IS NOT NULL").withColumn("step", F.lit(0))
        for df in (nodes, edges)
    )
    node_events = accepted_events.where(F.col("topic") == topics.NODES)
    edge_events = accepted_events.where(F.col("topic") == topics.EDGES)

    endpoints_expr = (
        "explode(IF(is_external, array(source_id), array(source_id, target_id)))"
    )
    defines_expr = "is_placeholder IS NOT TRUE AS defines"
    node_writes = (
        stored_nodes.selectExpr(*write_columns, "node_id AS element_id", defines_expr)
        .distinct()
        .union(node_events.selectExpr(*write_columns, "node_id", "true"))
        .union(edge_events.selectExpr(*write_columns, endpoints_expr, "false"))
    )
    edge_columns = [*write_columns, "edge_id AS element_id", "source_id", "target_id"]
    edge_writes = (
        stored_edges.selectExpr(*edge_columns)
        .distinct()
        .union(edge_events.selectExpr(*edge_columns))
    )
    return node_writes.withColumn("kind", F.lit("node")).unionByName(
        edge_writes.withColumn("kind", F.lit("edge")), allowMissingColumns=True
    )


def _with_expiry(writes: DataFrame, accepted_events: DataFrame) -> DataFrame:
    """Add ``expires_at``: the step of the first later clean-up whose hash differs from the write's.

    This is the next clean-up or, if that has the same hash, the first one after it to change hash.
    """
    cleanups = accepted_events.where(
        f"topic = '{topics.METADATA}' AND parse_status = 'success' AND file_hash IS NOT NULL"
    ).select("file_id", "step", F.struct("step", "file_hash").alias("cleanup"))
    step_desc = [F.desc("step")]
    cleanups_with_next = with_running_aggregates(
        cleanups, ["file_id"], step_desc, next=running_min(F.col("cleanup"))
    )
    cleanups_with_switch = cleanups_with_next.selectExpr(
        *cleanups.columns,
        "IF(next.file_hash != cleanup.file_hash, next.step, NULL) AS switch",
    )
    timeline = with_running_aggregates(
        writes.unionByName(cleanups_with_switch, allowMissingColumns=True),
        ["file_id"],
        [*step_desc, "element_id"],
        next_cleanup=running_min(F.col("cleanup")),
        next_switch=running_min(F.col("switch")),
    )
    return timeline.where("cleanup IS NULL").selectExpr(
        *writes.columns,
        """CASE WHEN file_hash != next_cleanup.file_hash THEN next_cleanup.step
                WHEN file_hash = next_cleanup.file_hash THEN next_switch END AS expires_at""",
    )


def _find_last_node_deletions(writes: DataFrame) -> DataFrame:
    """Find each node's last deletion. A node is deleted when a write expires before the next."""
    write = F.struct("step", "expires_at", "file_hash").alias("write")
    writes_with_previous = with_running_aggregates(
        writes.select(*_ELEMENT_KEY, "step", "defines", write),
        _ELEMENT_KEY,
        ["step"],
        previous=running_max(F.col("write")),
    )
    history = writes_with_previous.groupBy(*_ELEMENT_KEY).agg(
        F.expr("max(write) AS last"),
        F.expr(
            "max(previous.expires_at) FILTER (WHERE previous.expires_at < step) AS lapsed_at"
        ),
        F.expr("max(step) FILTER (WHERE defines) AS defined_at"),
    )
    return history.selectExpr(
        *_ELEMENT_KEY,
        "last.file_hash",
        "last.expires_at IS NULL AS survives",
        "coalesce(last.expires_at, lapsed_at) AS deleted_at",
        "(defined_at > coalesce(lapsed_at, -1)) IS NOT TRUE AS is_placeholder",
    )
