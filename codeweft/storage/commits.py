"""Atomic, append-only commit log for output locations.

An output location holds numbered directories, ``commit=000001`` and so on. Each is written to a
hidden staging path and renamed when complete, so readers never see a failed or partial write.
Like a streaming checkpoint, this requires a file system with atomic renames and a single writer
at a time.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from codeweft.errors import require_non_blank
from codeweft.storage.location import Location

_COMMIT_METADATA_FILE = "_receipt.json"
_METADATA_ARCHIVE_DIR = "_receipts"
_COMMIT_DIR_PREFIX = "commit="


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch or a part of one.

    The stream ID is needed because batch numbers restart with a new checkpoint.
    """

    stream_id: str
    number: int
    part: int = 0


@dataclass(frozen=True)
class PendingCommit:
    """An in-progress commit. Write data to ``folder`` and update the metadata in ``receipt``."""

    number: int
    folder: Location
    receipt: dict[str, Any]


class CommitLog:
    """The log of commits at one output location.

    Each commit has a small metadata file initialized from the previous commit's metadata, so a
    writer only needs to read the latest one.
    """

    def __init__(self, spark: SparkSession, path: str):
        require_non_blank(path=path)
        self.root = Location(spark, path)

    def numbers(self) -> list[int]:
        """List the numbers of the existing commits, oldest first."""
        return _list_commit_numbers(self.root)

    def last_number(self) -> int:
        """Return the highest commit number, even if that commit's directory has been expired."""
        return max(
            self.numbers() + _list_commit_numbers(self.root / _METADATA_ARCHIVE_DIR),
            default=0,
        )

    def folder(self, number: int) -> Location:
        return self.root / _commit_dir_name(number)

    def receipt(self, number: int | None = None) -> dict[str, Any]:
        """Return a commit's metadata, defaulting to the latest commit."""
        number = self.last_number() if number is None else number
        if number == 0:
            return {"number": 0, "batches": {}}
        metadata_file = self.folder(number) / _COMMIT_METADATA_FILE
        if not metadata_file.exists():
            metadata_file = self.root / _METADATA_ARCHIVE_DIR / _commit_dir_name(number)
        return json.loads(metadata_file.read_text())

    def has(self, batch: Batch | None) -> bool:
        """Return whether a micro-batch is already committed, e.g. when Spark retries it."""
        if batch is None:
            return False
        return [batch.number, batch.part] <= self.receipt()["batches"].get(
            batch.stream_id, []
        )

    @contextmanager
    def commit(self, batch: Batch | None = None) -> Iterator[PendingCommit]:
        """Yield a pending commit and publish it atomically only if the block succeeds."""
        metadata = self.receipt()
        metadata["number"] += 1
        if batch is not None:
            metadata["batches"][batch.stream_id] = [batch.number, batch.part]
        pending = PendingCommit(
            metadata["number"], self.root / f"_drafts/{uuid.uuid4().hex}", metadata
        )
        yield pending
        metadata_json = json.dumps(metadata)
        (pending.folder / _COMMIT_METADATA_FILE).write_text(metadata_json)
        pending.folder.move_to(self.folder(pending.number))
        (
            self.root / _METADATA_ARCHIVE_DIR / _commit_dir_name(pending.number)
        ).write_text(metadata_json)


def _commit_dir_name(number: int) -> str:
    return f"{_COMMIT_DIR_PREFIX}{number:06d}"


def _list_commit_numbers(directory: Location) -> list[int]:
    names = (name for name in directory.names() if name.startswith(_COMMIT_DIR_PREFIX))
    return sorted(int(name.removeprefix(_COMMIT_DIR_PREFIX)) for name in names)
