"""Read the tables in a data folder, each a Parquet file or folder named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from codeweft import schemas
from codeweft.graph import Graph
from codeweft.storage.location import Location

_BATCH_BYTES_PER_CORE = 512 << 20
# By default, Spark ignores new files that are more than a week older than the latest file.
_UNLIMITED_FILE_AGE = "3650000d"

TABLE_SCHEMAS = {
    "repo_files": schemas.REPO_FILES,
    "file_edits": schemas.FILE_EDITS,
    "publish_requests": schemas.PUBLISH_REQUESTS,
    "topic_log": schemas.TOPIC_LOG,
    "graph_nodes": schemas.GRAPH_NODES,
    "graph_edges": schemas.GRAPH_EDGES,
    "graph_files": schemas.GRAPH_FILES,
    "metadata_docs": schemas.METADATA_DOCS,
    "audit_targets": schemas.AUDIT_TARGETS,
    "checkpoint_files": schemas.CHECKPOINT_FILES,
    "replay_snapshots": schemas.REPLAY_SNAPSHOTS,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table_at(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet from ``path`` using the declared schema of ``table_name``."""
    return Location(spark, path).read_parquet(schemas.to_ddl(TABLE_SCHEMAS[table_name]))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data folder."""
    return read_table_at(spark, table_path(data_dir, table_name), table_name)


def read_topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_log")


def read_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read the three tables of an exported graph."""
    table_names = ("graph_nodes", "graph_edges", "graph_files")
    return Graph(*(read_table(spark, data_dir, name) for name in table_names))


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the default micro-batch size in bytes, about a few minutes of work per core."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def stream_parquet(
    spark: SparkSession,
    path: str,
    fields: schemas.Fields,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or a folder's files as they arrive, regardless of file age.

    Each micro-batch reads at least one file and is otherwise limited to ``bytes_per_batch``,
    which defaults to a few minutes of work per core.
    """
    max_bytes = bytes_per_batch or default_batch_bytes(spark)
    reader = spark.readStream.schema(schemas.to_ddl(fields)).options(
        ignoreMissingFiles=False,
        maxFileAge=_UNLIMITED_FILE_AGE,
        maxBytesPerTrigger=max_bytes,
    )
    location = Location(spark, path)
    if location.is_file():
        # The file source only accepts folders and globs, so build a glob that matches this file.
        folder, separator, file_name = location.pattern.rpartition("/")
        return reader.parquet(f"{folder}{separator}{{{file_name}}}")
    return reader.parquet(location.pattern)
