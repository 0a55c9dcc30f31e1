"""Queries that validate, maintain and profile the topic log."""

from pyspark.sql import DataFrame, SparkSession

from codeweft import schemas, topics
from codeweft.jobs import maintenance
from codeweft.operators import log_audit, log_maintenance, parse_statistics, validation
from codeweft.operators.decoding import decode_complete_metadata
from codeweft.sources.tables import read_topic_log, read_table
from codeweft.storage.scratch import ScratchFolder


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first publishing rule that each record violates."""
    return validation.validate_records(read_topic_log(spark, data_dir))


def check_envelope_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each event's envelope against its strict schema."""
    return validation.check_envelopes(read_topic_log(spark, data_dir))


def check_node_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that fail schema validation in each node event."""
    return validation.check_events(read_topic_log(spark, data_dir), topics.NODES).drop(
        "topic"
    )


def check_edge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that fail schema validation in each edge event."""
    return validation.check_events(read_topic_log(spark, data_dir), topics.EDGES).drop(
        "topic"
    )


def check_metadata_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that fail schema validation in each metadata event."""
    return validation.check_events(
        read_topic_log(spark, data_dir), topics.METADATA
    ).drop("topic")


def check_error_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that fail schema validation in each parser error event."""
    return validation.check_events(read_topic_log(spark, data_dir), topics.ERRORS).drop(
        "topic"
    )


def decode_metadata_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the complete metadata records into flat, typed rows."""
    return decode_complete_metadata(read_topic_log(spark, data_dir)).select(
        "partition_no",
        "record_offset",
        "document_id",
        "schema_version",
        "event_time",
        "event_ts",
        "repo_id",
        "file_path",
        "file_hash",
        "parse_status",
        "file_size_bytes",
        *schemas.FILE_TOTALS,
        "parser_version",
        "parse_duration_ms",
    )


def dead_letter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that the graph store cannot apply, with the rejection reason."""
    _, dead_letters_df = maintenance.quarantine_invalid_records(
        read_topic_log(spark, data_dir), ScratchFolder(spark).path
    )
    return dead_letters_df.drop("logged_at")


def audit_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys that would break compaction or per-key ordering."""
    return log_audit.key_audit(read_topic_log(spark, data_dir))


def compact_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each topic's retention and compaction policy."""
    records_df = read_table(spark, data_dir, "topic_log")
    return maintenance.compact_log(records_df, ScratchFolder(spark).path)


def partition_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition records by key and assign offsets in arrival order."""
    records_df = read_table(spark, data_dir, "topic_log")
    return maintenance.repartition_log(records_df, ScratchFolder(spark).path)


def repeated_element_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions with duplicate node or edge events."""
    return log_audit.resent_elements(read_topic_log(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each file's content revision history."""
    return log_audit.revision_history(read_topic_log(spark, data_dir))


def publication_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the log's node and edge counts match each revision's declared totals."""
    return log_audit.publication_completeness(read_topic_log(spark, data_dir))


def sink_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose revision differs between the two stores due to late-arriving metadata."""
    return log_audit.sink_divergence(read_topic_log(spark, data_dir))


def approx_topic_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys per topic and day."""
    return log_maintenance.estimate_key_cardinality(
        read_table(spark, data_dir, "topic_log")
    )


def hot_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys, which account for at least 1% of a topic's records."""
    return log_maintenance.find_hot_keys(read_table(spark, data_dir, "topic_log"))


def parse_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail parse times per repository."""
    return parse_statistics.estimate_duration_quantiles(
        decode_complete_metadata(read_topic_log(spark, data_dir))
    )


def predict_parse_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the parse time of held-out files from their size, and flag slow parses."""
    return parse_statistics.predict_durations(
        decode_complete_metadata(read_topic_log(spark, data_dir))
    )


def cluster_file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster files by the structural features of their graphs."""
    return parse_statistics.cluster_shapes(
        decode_complete_metadata(read_topic_log(spark, data_dir))
    )
