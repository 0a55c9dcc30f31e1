"""Queries that audit the stores, consumer checkpoints and saved replay runs."""

from pyspark.sql import DataFrame, SparkSession

from codeweft.functions.graph import flatten_edge_totals
from codeweft.jobs import auditing
from codeweft.jobs.maintenance import bucket_graph
from codeweft.operators import checkpoints, snapshot_checks, snapshots, store_audit
from codeweft.sources.tables import read_graph, read_table
from codeweft.storage.scratch import ScratchFolder


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "replay_snapshots")


def verify_graph_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the whole graph for duplicate ids and unresolved placeholders."""
    return store_audit.verify_graph(read_graph(spark, data_dir))


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file's state, graph and document are consistent."""
    documents_df = read_table(spark, data_dir, "metadata_docs")
    return store_audit.reconcile(read_graph(spark, data_dir), documents_df)


def reconcile_bucketed_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the exported graph by file, then reconcile each file without reshuffling the graph."""
    graph = bucket_graph(read_graph(spark, data_dir), ScratchFolder(spark).path)
    return store_audit.reconcile(graph, read_table(spark, data_dir, "metadata_docs"))


def store_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file records that differ between the two stores by comparing compact summaries."""
    files_df, documents_df = (
        read_table(spark, data_dir, n) for n in ("graph_files", "metadata_docs")
    )
    return store_audit.differing_records(files_df, documents_df)


def file_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's stored nodes and edges."""
    return store_audit.file_summaries(read_graph(spark, data_dir))


def duplicate_store_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate ids in either store."""
    documents_df = read_table(spark, data_dir, "metadata_docs")
    return store_audit.duplicate_ids(read_graph(spark, data_dir), documents_df)


def document_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-independent fingerprint of the document store."""
    return store_audit.fingerprints(read_table(spark, data_dir, "metadata_docs"))


def verify_stored_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored file and edge ids that differ from the ids a replay would generate."""
    return store_audit.mismatched_ids(read_graph(spark, data_dir))


def orphans_and_dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned symbols, unresolved placeholders and edges with a missing endpoint."""
    return store_audit.loose_ends(read_graph(spark, data_dir))


def checkpoint_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each checkpoint's progress, pending batches and integrity problems."""
    states_df = checkpoints.checkpoint_states(
        read_table(spark, data_dir, "checkpoint_files")
    )
    return states_df.selectExpr(
        "checkpoint_dir",
        "latest_offset_batch",
        "latest_committed_batch",
        "pending_batches",
        "committed_offsets IS NOT NULL AS has_offsets",
        "committed_offset_total",
        "problem",
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag per topic partition."""
    states_df = checkpoints.checkpoint_states(
        read_table(spark, data_dir, "checkpoint_files")
    )
    return checkpoints.consumer_lag(states_df, read_table(spark, data_dir, "topic_log"))


def lookup_file_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each audit target's stored nodes and edges, with their endpoints and properties."""
    graph = read_graph(spark, data_dir)
    targets_df = read_table(spark, data_dir, "audit_targets")
    return snapshots.resolve_targets(targets_df, graph.files).per_target(
        graph.elements()
    )


def lookup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each audit target's documents, including those stored under a mismatched id."""
    files_df = read_table(spark, data_dir, "graph_files")
    selection = snapshots.resolve_targets(
        read_table(spark, data_dir, "audit_targets"), files_df
    )
    documents_df = selection.per_target(read_table(spark, data_dir, "metadata_docs"))
    return documents_df.withColumns(flatten_edge_totals()).drop("total_edges")


def capture_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each audit target and list its failed checks."""
    audit = auditing.capture_snapshots(
        read_table(spark, data_dir, "audit_targets"),
        read_graph(spark, data_dir),
        read_table(spark, data_dir, "metadata_docs"),
        read_table(spark, data_dir, "checkpoint_files"),
        ScratchFolder(spark).path,
        compression="gzip",
    )
    return audit.rows.selectExpr(
        "audit_id",
        "target.file_id",
        "graph.source_file_count",
        "graph.nodes",
        "graph.edges",
        "docs.document_count",
        "checkpoint.latest_committed_batch",
        "validation.failures AS failed_checks",
    )


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fourteen consistency checks on every saved snapshot."""
    return snapshot_checks.validate(_read_snapshots(spark, data_dir)).drop("detail")


def compare_exact_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that republished, unchanged content was consumed idempotently."""
    return snapshot_checks.compare_replays(_read_snapshots(spark, data_dir)).drop(
        "detail"
    )


def compare_modified_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that an edit replaced the old revision in every store."""
    return snapshot_checks.compare_edits(_read_snapshots(spark, data_dir)).drop(
        "detail"
    )


def compare_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a restart with no new input left the stores and checkpoint unchanged."""
    return snapshot_checks.compare_restarts(_read_snapshots(spark, data_dir)).drop(
        "detail"
    )


def verify_replay_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved replay run passes the acceptance checks."""
    snapshots_df = _read_snapshots(spark, data_dir)
    audit = auditing.verify_replay_runs(snapshots_df, ScratchFolder(spark).path)
    return audit.rows.drop("checks")


def run_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each replay run's phase order, offset sums and edit size."""
    return snapshot_checks.run_invariants(_read_snapshots(spark, data_dir))
