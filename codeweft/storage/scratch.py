"""Temporary storage for intermediate results in the cluster's shared checkpoint directory.

Data written here survives executor loss. This is also the only module that deletes files, and
it only deletes within directories that it created.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.storage.location import PARQUET_OPTIONS, Location, Options

_enclosing_scope: ContextVar[Location | None] = ContextVar(
    "enclosing_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names.

    Only a local session that names none falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="codeweft-"))
    return sc.getCheckpointDir()


class ScratchFolder(Location):
    """A new, uniquely named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{shared_root(spark).rstrip('/')}/codeweft-{uuid.uuid4().hex}"
        )
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)

    def path_for(self, name: str) -> str:
        """Return a path inside this directory for use as a job's output path."""
        return (self / name).path

    def remove(self, name: str = ".") -> None:
        """Recursively delete the named entry, or the whole directory by default."""
        if ".." in name.split("/"):
            raise ValueError(f"{name} is not inside the scratch folder")
        target = (self / name)._hadoop_path
        self._file_system.delete(target, True)
        self._file_system.cancelDeleteOnExit(target)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running streams don't leak storage."""
    scratch_dir = ScratchFolder(spark)
    token = _enclosing_scope.set(scratch_dir)
    try:
        yield
    finally:
        _enclosing_scope.reset(token)
        scratch_dir.remove()


def allocate_temp_location(spark: SparkSession) -> Location:
    """Return a unique temporary location that is cleaned up with the enclosing scratch scope."""
    return (_enclosing_scope.get() or ScratchFolder(spark)) / uuid.uuid4().hex


def materialize(df: DataFrame, options: Options = PARQUET_OPTIONS) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    Besides truncating the lineage, this gives downstream plans column pruning and accurate size
    statistics, so Spark broadcasts the table only when it is actually small.
    """
    temp_location = allocate_temp_location(df.sparkSession)
    temp_location.write_parquet(df, options=options)
    return temp_location.read_parquet(df.schema)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate data it materialized."""
    temp_location = allocate_temp_location(spark)
    with scratch_scope(spark):
        df = build_df()
        temp_location.write_parquet(df)
    return temp_location.read_parquet(df.schema)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute an aggregate metric in the same pass."""
    temp_location = allocate_temp_location(df.sparkSession)
    metric_value = temp_location.write_measured(df, metric)
    return temp_location.read_parquet(df.schema), metric_value


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    return materialize_with_metric(df, F.count(F.lit(1)))
