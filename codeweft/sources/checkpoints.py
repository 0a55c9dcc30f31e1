"""Inspect Structured Streaming checkpoint folders. Spark-managed files are never modified."""

import json
from collections.abc import Sequence
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft import schemas
from codeweft.errors import DataLossError, require_non_blank
from codeweft.operators.joins import union_all
from codeweft.storage.location import Location
from codeweft.storage.tables import read_folders

_CHECKPOINT_LOG_DIRS = ("offsets", "commits")


class StreamCheckpoint:
    """Provides the checkpoint metadata that a running job needs."""

    def __init__(self, spark: SparkSession, path: str):
        require_non_blank(checkpoint=path)
        self.folder = Location(spark, path)

    def stream_id(self) -> str:
        """Return the query ID that Spark assigned when it created this checkpoint."""
        return json.loads((self.folder / "metadata").read_text())["id"]

    def last_committed_batch(self) -> int | None:
        return max(self._batches("commits"), default=None)

    def pending_batches(self) -> list[int]:
        """List the batches that were planned after the last commit and have not finished."""
        last_committed = max(self._batches("commits"), default=-1)
        return sorted(
            batch_id
            for batch_id in self._batches("offsets")
            if batch_id > last_committed
        )

    def committed_offsets(self) -> dict | None:
        """Return the source's offsets after the last committed batch."""
        batch_id = self.last_committed_batch()
        return None if batch_id is None else self._offsets(batch_id)

    def pinned(self, name: str) -> Any:
        """Return a setting persisted in this checkpoint, or None if it is not set."""
        setting_file = self.folder / name
        return json.loads(setting_file.read_text()) if setting_file.exists() else None

    def pin[T](self, name: str, value: T) -> T:
        """Persist a setting unless it is already set, and return the stored value."""
        if self.pinned(name) is None:
            (self.folder / name).write_text(json.dumps(value))
        return self.pinned(name)

    def files_of(self, batch_ids: range) -> list[str]:
        """List the input files recorded in the file source log for a range of batches."""
        if not batch_ids:
            return []
        # A batch that only fires timers reads no data and repeats the previous batch's offset.
        prev_offset = (
            self._offsets(batch_ids[0] - 1)["logOffset"] if batch_ids[0] else -1
        )
        log_offsets, entries = (
            range(prev_offset + 1, self._offsets(batch_ids[-1])["logOffset"] + 1),
            [],
        )
        for log_offset in reversed(log_offsets):
            # Spark periodically compacts all earlier log entries into a single file.
            compact_file = self.folder / f"sources/0/{log_offset}.compact"
            log_file = (
                compact_file
                if compact_file.exists()
                else self.folder / f"sources/0/{log_offset}"
            )
            entries += map(json.loads, log_file.read_text().splitlines()[1:])
            if log_file is compact_file:
                break
        return [
            unquote(entry["path"])
            for entry in entries
            if entry["batchId"] in log_offsets
        ]

    def require_planned_files(self) -> None:
        """Raise if an input file of a pending batch is missing, as Spark would silently skip it."""
        for batch_id in self.pending_batches():
            for path in self.files_of(range(batch_id, batch_id + 1)):
                if not Location(self.folder.spark, path).exists():
                    raise DataLossError(f"unread records are gone with {path}")

    def _offsets(self, batch_id: int) -> dict:
        return json.loads(
            (self.folder / f"offsets/{batch_id}").read_text().splitlines()[-1]
        )

    def _batches(self, log_name: str) -> list[int]:
        return [
            int(name) for name in (self.folder / log_name).names() if name.isdecimal()
        ]


def read_checkpoint_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read checkpoint folders into a DataFrame with the ``checkpoint_files`` schema.

    An existing folder always yields a row, even if it has no batches; a missing one yields none.
    """
    existing_paths = (path for path in folders if Location(spark, path).exists())
    empty_df = read_folders(spark, [], schemas.CHECKPOINT_FILES)
    return union_all(
        [empty_df, *(_read_checkpoint_files(spark, path) for path in existing_paths)]
    )


def _read_checkpoint_files(spark: SparkSession, path: str) -> DataFrame:
    # List the file names separately because Spark's reader skips empty files.
    log_folders = {
        log_name: Location(spark, path) / log_name for log_name in _CHECKPOINT_LOG_DIRS
    }
    file_paths = [
        f"{log_name}/{name}"
        for log_name, folder in log_folders.items()
        for name in folder.names()
    ]
    listing_df = spark.createDataFrame(pa.table({"file_path": [".", *file_paths]}))
    listing_df = listing_df.withColumn("checkpoint_dir", F.lit(path))
    if not file_paths:
        return listing_df
    patterns = [folder.pattern for folder in log_folders.values() if folder.exists()]
    files_df = spark.read.format("binaryFile").load(patterns)
    return listing_df.join(
        files_df, F.expr("file_path = substring_index(path, '/', -2)"), "left"
    ).select(
        *listing_df.columns,
        F.expr("try_validate_utf8(coalesce(string(content), '')) AS content"),
        F.col("modificationTime").alias("modified_at"),
    )
