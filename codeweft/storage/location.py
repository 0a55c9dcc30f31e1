"""Path abstraction over the file systems configured for the Spark session."""

import re
from collections.abc import Mapping
from functools import cache, cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

PARQUET_OPTIONS = {
    # Zstandard's entropy coding halves the size of hexadecimal IDs, even at the fastest level.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Records compress about 10x, so row groups must be small to balance the load across read tasks.
    "parquet.block.size": str(32 << 20),
    # Statistics don't help JSON columns, and dictionary encoding doesn't help high-cardinality ones.
    "parquet.column.statistics.enabled#record_value": "false",
    "parquet.column.statistics.enabled#sent": "false",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in (
            "record_key",
            "record_value",
            "node_id",
            "edge_id",
            "source_id",
            "target_id",
        )
    },
}
# Enables delta encoding, for tables whose consecutive rows have similar values.
DELTA_ENCODING_OPTIONS = PARQUET_OPTIONS | {"parquet.writer.version": "v2"}

type Options = Mapping[str, str]


class Location:
    """A file or directory, accessed through the same Hadoop FileSystem API that Spark uses.

    Only listings and small metadata files pass through this class. Table data I/O is left to Spark.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/") or path

    def __truediv__(self, name: str) -> "Location":
        child = Location(self.spark, f"{self.path}/{name}")
        child._file_system = self._file_system
        return child

    def __repr__(self) -> str:
        return self.path

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark readers treat paths as globs."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def qualified(self) -> "Location":
        """Return the fully qualified location, with an absolute path and file system scheme."""
        return Location(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM to avoid several Py4J calls per entry.
        listing = (
            self._java("scala.runtime.ScalaRunTime")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        return [line.rpartition("/")[2] for line in listing.splitlines()]

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.pattern)

    def write_parquet(
        self, df: DataFrame, *partition_by: str, options: Options = PARQUET_OPTIONS
    ) -> None:
        """Write a DataFrame as Parquet. The directory must not already exist."""
        writer = df.write.options(**options)
        writer.parquet(self.path, partitionBy=list(partition_by) or None)

    def write_measured(
        self,
        df: DataFrame,
        metric: Column,
        *partition_by: str,
        options: Options = PARQUET_OPTIONS,
    ) -> Any:
        """Write a DataFrame as Parquet and return an aggregate metric observed in the same pass."""
        observation = Observation()
        observed_df = df.observe(observation, metric.alias("value"))
        self.write_parquet(observed_df, *partition_by, options=options)
        return observation.get["value"]

    def read_json(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).json(self.pattern, mode="FAILFAST")

    def write_json(self, df: DataFrame) -> None:
        """Write JSON Lines, including null fields. The directory must not already exist."""
        df.write.json(self.path, ignoreNullFields=False)

    def write_joined(self, text_df: DataFrame, compression: str | None = None) -> None:
        """Write each partition as space-separated text. The directory must not already exist."""
        text_df.write.option("maxRecordsPerFile", 0).text(
            self.path, compression, lineSep=" "
        )

    def _java(self, class_name: str):
        return _get_java_class(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


@cache
def _get_java_class(jvm, name: str):
    return getattr(jvm, name)
