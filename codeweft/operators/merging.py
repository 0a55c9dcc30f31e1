"""Merge decoded events into the graph tables, using one set-based operation per step.

Stored tables may contain duplicate rows; every result has one row per ID. All merges are
idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft import schemas
from codeweft.functions.times import parse_time
from codeweft.operators.decoding import as_baseline_versions
from codeweft.operators.joins import skewed_join
from codeweft.operators.ordering import latest_per_key


def revision_guard_verdict() -> Column:
    """Classify a node or edge event against its file's ``state`` (``file_hash``, ``event_ts``)."""
    return F.expr("""CASE WHEN state IS NULL THEN 'first_load'
                WHEN file_hash = state.file_hash THEN 'same_hash'
                WHEN event_ts > state.event_ts THEN 'newer'
                ELSE 'rejected' END""")


def _select_file_states(files: DataFrame) -> DataFrame:
    states = (
        as_baseline_versions(files)
        .select("file_id", "event_ts", "file_hash")
        .distinct()
    )
    return states.select("file_id", F.struct("event_ts", "file_hash").alias("state"))


def guard(events: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``accepted`` columns, rejecting events from outdated revisions."""
    joined = skewed_join(events, _select_file_states(files), ["file_id"], "left")
    classified = joined.withColumn("verdict", revision_guard_verdict())
    return classified.withColumn("accepted", F.col("verdict") != "rejected")


def _union_versions(
    stored: DataFrame, events: DataFrame, fields: schemas.Fields
) -> DataFrame:
    columns = [*fields, *schemas.RECENCY_FIELDS]
    return as_baseline_versions(stored).select(*columns).union(events.select(*columns))


def merge_nodes(nodes: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert each node from its last event to arrive, replacing any placeholder.

    Node events do not carry ``is_external``, so its stored value is preserved.
    """
    flags = {"is_placeholder": F.lit(False), "is_external": F.lit(None).cast("boolean")}
    versions = _union_versions(nodes, events.withColumns(flags), schemas.GRAPH_NODES)
    update_columns = [
        name for name in schemas.GRAPH_NODES if name not in ("node_id", "is_external")
    ]
    merged = versions.groupBy("node_id").agg(
        F.max("is_external").alias("is_external"),
        F.max_by(F.struct(*update_columns), F.struct("arrival")).alias("last"),
    )
    return merged.select("*", "last.*").select(*schemas.GRAPH_NODES)


def merge_edges(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert each edge from its last event to arrive, whether or not its endpoints exist."""
    versions = _union_versions(edges, events, schemas.GRAPH_EDGES).drop("event_ts")
    return latest_per_key(versions, ["edge_id"], ["arrival"]).drop("arrival")


def merge_endpoints(nodes: DataFrame, edge_events: DataFrame) -> DataFrame:
    """Upsert both endpoints of every edge event into the node table.

    A missing endpoint is inserted as a placeholder with file attributes taken from its edges. The
    target of an external call becomes a shared symbol with no file. Returns the full table, with
    ``mentioned`` and ``created`` flagging the rows that the events referenced or inserted.
    """
    file_columns = ["repo_id", "file_id", "file_path"]
    endpoints = edge_events.selectExpr(
        "stack(2, source_id, false, target_id, is_external <=> true) AS (node_id, external)",
        *file_columns,
        "file_hash",
        "callee_name",
        "arrival",
    )
    endpoint_attributes = endpoints.groupBy("node_id").agg(
        F.expr("bool_or(external) AS as_symbol"),
        F.expr("bool_or(NOT external) AS as_node"),
        F.expr("max_by(callee_name, arrival) FILTER (WHERE external) AS symbol_name"),
        F.expr("max_by(file_hash, arrival) FILTER (WHERE NOT external) AS last_hash"),
        *(
            F.expr(
                f"min_by({name}, arrival) FILTER (WHERE NOT external AND {name} IS NOT NULL)"
            ).alias(f"first_{name}")
            for name in file_columns
        ),
    )
    updates = {
        "mentioned": "as_node IS NOT NULL",
        "created": "is_stored IS NULL",
        "is_placeholder": "IF(as_symbol, false, IF(is_stored, is_placeholder, true))",
        "is_external": "IF(as_symbol, true, is_external)",
        "node_name": "IF(as_symbol, symbol_name, node_name)",
        "file_hash": "IF(as_node, last_hash, file_hash)",
        **{name: f"coalesce({name}, first_{name})" for name in file_columns},
    }
    return (
        nodes.distinct()
        .withColumn("is_stored", F.lit(True))
        .join(endpoint_attributes, "node_id", "full")
        .withColumns({name: F.expr(update) for name, update in updates.items()})
        .select(*schemas.GRAPH_NODES, "mentioned", "created")
    )


def merge_file_states(files: DataFrame, metadata: DataFrame) -> DataFrame:
    """Keep the latest state of each file by event time and report the merge ``outcome``."""
    versions = _union_versions(files, metadata, schemas.GRAPH_FILES)
    merged = versions.groupBy("file_id").agg(
        F.max_by(F.struct(*versions.columns), F.struct(*schemas.RECENCY_FIELDS)).alias(
            "winner"
        ),
        F.expr("bool_or(arrival IS NULL) AS was_stored"),
    )
    return merged.selectExpr(
        *(f"winner.{name}" for name in schemas.GRAPH_FILES),
        """CASE WHEN NOT was_stored THEN 'inserted'
                WHEN winner.arrival IS NULL THEN 'kept'
                ELSE 'updated' END AS outcome""",
    )


def find_files_with_new_content(files: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each stored file whose hash the metadata events would change."""
    merged = merge_file_states(files, metadata).selectExpr(
        "file_id", "file_hash AS new_hash"
    )
    stored = files.select("file_id", "file_hash").distinct()
    return (
        stored.join(merged, "file_id").where("file_hash != new_hash").select("file_id")
    )


def with_staleness(elements: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``is_stale``, true if the file has since been parsed successfully with different content.

    An element newer than its file's state belongs to an in-flight revision and is not stale.
    """
    states = _select_file_states(files.where("parse_status = 'success'"))
    is_in_flight = (parse_time("event_time") > F.col("state.event_ts")).eqNullSafe(True)
    hash_differs = F.expr("(file_hash != state.file_hash) IS TRUE")
    joined = skewed_join(elements, states, ["file_id"], "left")
    return joined.select(
        *elements.columns, (hash_differs & ~is_in_flight).alias("is_stale")
    )


def find_stale_nodes(nodes: DataFrame, files: DataFrame) -> DataFrame:
    """Return the nodes that belong to outdated revisions."""
    stale = with_staleness(nodes, files).where("is_stale")
    return stale.selectExpr(
        "'node' AS kind",
        "node_id AS element_id",
        "file_id",
        "file_hash",
        "'stale' AS reason",
    ).distinct()


def find_stale_edges(
    edges: DataFrame, files: DataFrame, deleted_nodes: DataFrame
) -> DataFrame:
    """Return the edges that belong to outdated revisions or are ``detached`` by node deletions."""
    flagged = with_staleness(edges, files)
    for endpoint in ("source", "target"):
        deleted = deleted_nodes.selectExpr(
            f"element_id AS {endpoint}_id", f"true AS {endpoint}_gone"
        )
        flagged = flagged.join(deleted, f"{endpoint}_id", "left")
    return (
        flagged.where("is_stale OR source_gone OR target_gone")
        .selectExpr(
            "'edge' AS kind",
            "edge_id AS element_id",
            "file_id",
            "file_hash",
            "IF(is_stale, 'stale', 'detached') AS reason",
        )
        .distinct()
    )
