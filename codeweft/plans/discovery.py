"""Queries that report which checked-out files are indexed, requested or changed."""

from pyspark.sql import DataFrame, SparkSession

from codeweft.jobs.discovery import write_manifest
from codeweft.operators import discovery, edits
from codeweft.operators.requests import resolve_paths
from codeweft.sources.tables import read_table
from codeweft.storage.scratch import ScratchFolder


def discover_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source files to index, with size and hash, in manifest order."""
    manifest_df = write_manifest(
        read_table(spark, data_dir, "repo_files"), ScratchFolder(spark).path
    )
    return manifest_df.select(
        "repo_id", "file_path", "manifest_pos", "file_size_bytes", "file_hash"
    )


def classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why discovery includes or excludes each file."""
    return discovery.classify(read_table(spark, data_dir, "repo_files"))


def discovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's raw, included and excluded Python files."""
    return discovery.summarize(read_table(spark, data_dir, "repo_files"))


def directory_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each repository's source files by top-level directory."""
    return discovery.top_level_histogram(read_table(spark, data_dir, "repo_files"))


def resolve_requested_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested path and report the reason for any rejection."""
    requests_df = read_table(spark, data_dir, "publish_requests")
    resolved_df = resolve_paths(requests_df, read_table(spark, data_dir, "repo_files"))
    return resolved_df.select("request_id", "path_pos", "file_path", "verdict")


def stable_file_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw path in the checkouts and edits to its normalized path and file id."""
    checkout_paths_df = read_table(spark, data_dir, "repo_files").select(
        "repo_id", "file_path"
    )
    edited_paths_df = read_table(spark, data_dir, "file_edits").select(
        "repo_id", "file_path"
    )
    return edits.file_identities(checkout_paths_df.union(edited_paths_df))


def detect_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which edited files differ from their checked-out version."""
    files_df = read_table(spark, data_dir, "repo_files")
    return edits.changed_files(files_df, read_table(spark, data_dir, "file_edits"))
