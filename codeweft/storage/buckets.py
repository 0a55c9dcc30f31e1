"""Read and write tables using Spark's native bucketing.

Bucketing lets Spark prune buckets when filtering on the keys, and join and aggregate on the keys
without shuffling the table. Spark gets bucket metadata from its catalog, so a folder is registered
as an external table only for as long as it takes to write it or to plan its scan.

Bucketed operations run one task per bucket. A bucket skewed by a hot key is therefore better read
separately as plain Parquet, which can be split across any number of tasks.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft import schemas
from codeweft.storage.location import PARQUET_OPTIONS, Location

# The largest power of two that Spark accepts by default.
_MAX_BUCKETS = 1 << 16
_BUCKET_SKEW_FACTOR = 2


def round_up_bucket_count(num_buckets: int) -> int:
    """Round up to a power of two, so that for any two tables one bucket count divides the other."""
    return min(1 << (max(num_buckets, 1) - 1).bit_length(), _MAX_BUCKETS)


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing by ``keys`` into ``count`` buckets. One bucket or no keys means plain Parquet."""

    keys: Sequence[str]
    count: int

    @property
    def is_plain(self) -> bool:
        return self.count == 1 or not self.keys

    def write(self, folder: Location, df: DataFrame) -> None:
        """Write to a new folder. A bucket with a hot key is split over several tasks and files."""
        if self.is_plain:
            folder.write_parquet(
                df.sortWithinPartitions(*self.keys) if self.keys else df
            )
            return
        folder.make_folder()
        with self._registered(folder, dict(df.dtypes)) as table_name:
            df.hint("rebalance", self.count, *self.keys).write.insertInto(table_name)

    def read(self, folder: Location, fields: schemas.Fields) -> DataFrame:
        if self.is_plain:
            return folder.read_parquet(schemas.to_ddl(fields))
        with self._registered(folder, fields) as table_name:
            return folder.spark.table(table_name)

    def crowded(self, folder: Location, min_bytes: int) -> list[int]:
        """Return the IDs of skewed buckets across the identically bucketed tables under a folder.

        A bucket is skewed if it exceeds both twice the mean bucket size and ``min_bytes``. Only
        file sizes are read.
        """
        if self.is_plain or (total_bytes := folder.size()) <= min_bytes:
            return []
        files_df = folder.spark.read.load(
            folder.pattern, "binaryFile", recursiveFileLookup=True
        )
        sizes_df = files_df.groupBy(_bucket_id_from_file_name()).agg(
            F.sum("length").alias("bytes")
        )
        skew_threshold = max(min_bytes, _BUCKET_SKEW_FACTOR * total_bytes // self.count)
        return sorted(
            bucket_id
            for bucket_id, _ in sizes_df.where(
                F.col("bytes") > skew_threshold
            ).collect()
        )

    def read_apart(
        self, folder: Location, fields: schemas.Fields, skewed_buckets: Sequence[int]
    ) -> tuple[DataFrame, DataFrame]:
        """Return a bucketed scan of the non-skewed buckets and a plain scan of ``skewed_buckets``.

        Each scan opens only its own files.
        """
        is_skewed = _bucket_id_from_file_name().isin(*skewed_buckets)
        unbucketed_df = folder.read_parquet(schemas.to_ddl(fields))
        return self.read(folder, fields).where(~is_skewed), unbucketed_df.where(
            is_skewed
        )

    @contextmanager
    def _registered(self, folder: Location, fields: schemas.Fields) -> Iterator[str]:
        """Temporarily register a folder as an external table. Dropping it keeps the files."""
        table_name = f"codeweft_{uuid.uuid4().hex}"
        key_list = ", ".join(self.keys)
        options = ", ".join(
            " ".join(map(_quote_sql_string, option))
            for option in PARQUET_OPTIONS.items()
        )
        folder.spark.sql(
            f"""CREATE TABLE {table_name} ({schemas.to_ddl(fields)}) USING parquet OPTIONS ({options})
                CLUSTERED BY ({key_list}) SORTED BY ({key_list}) INTO {self.count} BUCKETS
                LOCATION {_quote_sql_string(folder.qualified().pattern)}"""
        )
        try:
            yield table_name
        finally:
            folder.spark.sql(f"DROP TABLE {table_name}")


def _bucket_id_from_file_name() -> Column:
    return F.regexp_extract("_metadata.file_name", r"_(\d+)\.[^_]*$", 1).try_cast("int")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
