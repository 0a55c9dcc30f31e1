"""A common interface to three topic backends: Kafka, a Parquet folder, and an exported log.

Consumers receive rows with the ``schemas.TOPIC_LOG`` schema regardless of the backend.
"""

import json
import math
import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft import schemas
from codeweft.errors import DataLossError, require_non_blank
from codeweft.functions.graph import partition_for_key
from codeweft.session import run_concurrently, estimate_task_count
from codeweft.sources.checkpoints import StreamCheckpoint
from codeweft.sources.tables import default_batch_bytes, stream_parquet
from codeweft.storage.commits import Batch, CommitLog, PendingCommit
from codeweft.storage.location import DELTA_ENCODING_OPTIONS, Location
from codeweft.storage.records import KEY_PLACE, fold_keys, unfold_keys

EARLIEST = "earliest"
_KAFKA_SCHEME = "kafka://"
# Approximate record size in Parquet, used to size micro-batches before records are counted.
_STORED_RECORD_BYTES = 64
_RECORDS_PER_TASK = 1_000_000
_END_OFFSET_EXPR = "zeroifnull(max(record_offset) + 1)"

_RECORD_FIELDS = {
    name: dtype for name, dtype in schemas.TOPIC_LOG.items() if name != "topic"
}
# The last two columns are partition columns, derived from folder names.
_FOLDER_FIELDS = {**_RECORD_FIELDS, **KEY_PLACE, "commit": "INT", "topic": "STRING"}

# Maps each topic to rows of ``topic``, ``record_key``, ``record_value``, ``revision`` and optional
# ``headers``. ``revision`` is omitted if each key's rows are already in order in one partition.
type Records = Mapping[str, DataFrame]
# Maps (topic, partition) to an offset.
type Offsets = dict[tuple[str, int], int]


@dataclass(frozen=True)
class Subscription:
    """A consumer's record stream and the data loss check to run before each micro-batch."""

    records: DataFrame
    checkpoint: StreamCheckpoint
    records_per_batch: int | None = None
    require_no_loss: Callable[[], None] = lambda: None


class TopicSource(Protocol):
    def stream(
        self,
        names: Sequence[str],
        checkpoint: StreamCheckpoint,
        starting_offsets: str = EARLIEST,
    ) -> Subscription:
        """Stream the given topics, failing on data loss rather than skipping unread records.

        ``starting_offsets`` is ``earliest`` or JSON such as ``{"cpg.metadata": {"0": 41}}``.
        It only applies when the checkpoint is new.
        """


class TopicSink(Protocol):
    def publish(
        self, records: Records, batch: Batch | None = None, ordered: bool = False
    ) -> None:
        """Write all records synchronously, in revision order per key if ``ordered`` is set."""


class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    Each topic partition is split across tasks according to its backlog, so that a hot key does not
    delay a batch. Consumers rely only on record positions, never on read order.
    """

    def __init__(
        self, spark: SparkSession, servers: str, records_per_batch: int | None = None
    ):
        require_non_blank(servers=servers)
        self.spark = spark
        self.servers = servers
        self.records_per_batch = records_per_batch

    def reader_options(
        self, names: Sequence[str], starting_offsets: str
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(names),
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "true",
            "includeHeaders": "true",
            "minPartitions": str(estimate_task_count(self.spark)),
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
        }
        if self.records_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return options

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "kafka.compression.type": "zstd",
        }

    def stream(
        self,
        names: Sequence[str],
        checkpoint: StreamCheckpoint,
        starting_offsets: str = EARLIEST,
    ) -> Subscription:
        options = self.reader_options(names, starting_offsets)
        messages_df = self.spark.readStream.format("kafka").options(**options).load()
        return Subscription(
            from_kafka(messages_df).select(*schemas.TOPIC_LOG), checkpoint
        )

    def read_topic(self, topic: str) -> DataFrame:
        """Read all retained records of a topic, including ``headers``."""
        options = self.reader_options([topic], EARLIEST)
        return from_kafka(self.spark.read.format("kafka").options(**options).load())

    def publish(
        self, records: Records, batch: Batch | None = None, ordered: bool = False
    ) -> None:
        for df in records.values():
            to_kafka(df, ordered).write.format("kafka").options(
                **self.writer_options()
            ).save()


def from_kafka(messages_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the topic log schema."""
    return messages_df.selectExpr(
        "topic",
        "`partition` AS partition_no",
        "`offset` AS record_offset",
        "`timestamp` AS logged_at",
        "string(`key`) AS record_key",
        "string(`value`) AS record_value",
        *_get_header_columns(messages_df),
    )


def to_kafka(records_df: DataFrame, ordered: bool) -> DataFrame:
    """Format records for Spark's Kafka sink, which only preserves order within a task."""
    if ordered and "revision" in records_df.columns:
        records_df = records_df.repartition("record_key").sortWithinPartitions(
            "revision"
        )
    message_exprs = ("topic", "record_key AS `key`", "record_value AS `value`")
    return records_df.selectExpr(*message_exprs, *_get_header_columns(records_df))


def _get_header_columns(df: DataFrame) -> list[str]:
    return [name for name in schemas.HEADERS if name in df.columns]


class TopicExport:
    """A read-only topic log exported as a Parquet table.

    An export has no manifest, so a missing file is only detected if Spark has already listed it.
    """

    def __init__(
        self, spark: SparkSession, path: str, records_per_batch: int | None = None
    ):
        self.spark = spark
        self.path = path
        self.records_per_batch = records_per_batch

    def stream(
        self,
        names: Sequence[str],
        checkpoint: StreamCheckpoint,
        starting_offsets: str = EARLIEST,
    ) -> Subscription:
        batch_size = self.records_per_batch
        records_df = stream_parquet(
            self.spark, self.path, schemas.TOPIC_LOG, _estimate_record_bytes(batch_size)
        )
        filtered_df = records_df.where(
            _build_subscription_filter(
                names, _get_or_save_starting_offsets(checkpoint, starting_offsets)
            )
        )
        return Subscription(
            filtered_df, checkpoint, batch_size, checkpoint.require_planned_files
        )

    def publish(
        self, records: Records, batch: Batch | None = None, ordered: bool = False
    ) -> None:
        raise ValueError(
            f"{self.path} names an exported log, which cannot be published to"
        )


class TopicFolder:
    """Topics stored as Parquet, with one commit per publish call, partitioned by topic.

    Offsets are increasing but not contiguous, so publishers need no shuffle or coordination between
    tasks. Each commit's receipt records its file counts and sizes so consumers can detect data
    loss. Unless ``records_per_batch`` is set, micro-batches are sized to fit the largest unread
    commit, since applying part of one would leave a graph store with many dangling edges.
    """

    def __init__(
        self, spark: SparkSession, path: str, records_per_batch: int | None = None
    ):
        self.spark = spark
        self.records_per_batch = records_per_batch
        self.commits = CommitLog(spark, path)

    def publish(
        self, records: Records, batch: Batch | None = None, ordered: bool = False
    ) -> None:
        if self.commits.has(batch):
            return
        with self.commits.commit(batch) as pending_commit:
            first_offset = pending_commit.receipt.get("end_offset", 0)
            now_micros = max(
                time.time_ns() // 1000, pending_commit.receipt.get("logged_at", 0) + 1
            )
            pending_commit.receipt["logged_at"] = now_micros
            position_cols = {
                "partition_no": partition_for_key(),
                "record_offset": F.monotonically_increasing_id() + first_offset,
                "logged_at": F.timestamp_micros(F.lit(now_micros)),
            }

            def write_topic(topic: str, df: DataFrame) -> int:
                if ordered and "revision" in df.columns:
                    df = df.orderBy("revision", "record_key")
                log_df = df.withColumns(position_cols).select(
                    *_RECORD_FIELDS, *_get_header_columns(df)
                )
                folder = pending_commit.folder / f"topic={topic}"
                end_offset_expr = F.expr(_END_OFFSET_EXPR)
                return folder.write_measured(
                    fold_keys(log_df), end_offset_expr, options=DELTA_ENCODING_OPTIONS
                )

            end_offsets = run_concurrently(
                self.spark, *(partial(write_topic, *item) for item in records.items())
            )
            _finalize_commit(pending_commit, max(end_offsets))

    def append_log(self, records_df: DataFrame) -> None:
        """Append records that already have partitions and offsets, such as part of another log."""
        with self.appending(records_df):
            pass

    @contextmanager
    def appending(self, records_df: DataFrame) -> Iterator[PendingCommit]:
        """Stage records as in ``append_log``, and commit them when the context exits."""
        with self.commits.commit() as pending_commit:
            log_df = records_df.select(*schemas.TOPIC_LOG)
            _finalize_commit(
                pending_commit,
                pending_commit.folder.write_measured(
                    log_df, F.expr(_END_OFFSET_EXPR), "topic"
                ),
            )
            yield pending_commit

    def read(self) -> DataFrame:
        """Read all retained records."""
        return self._read_commits().select(*schemas.TOPIC_LOG)

    def read_topic(self, topic: str) -> DataFrame:
        """Read all retained records of a topic, including ``headers``."""
        records_df = self._read_commits().where(F.col("topic") == topic)
        return records_df.select(*schemas.TOPIC_LOG, *schemas.HEADERS)

    def consumed(self, checkpoint: StreamCheckpoint, topic: str) -> DataFrame:
        """Read a topic's records from the commits that a consumer has fully processed."""
        first_commit = checkpoint.pinned("first_commit") or 1
        unread = _Backlog(self.commits, checkpoint, [topic], first_commit).unread()
        is_consumed = (F.col("commit") >= first_commit) & ~F.col("commit").isin(
            [commit_id for commit_id, _ in unread]
        )
        records_df = self._read_commits().where(is_consumed & (F.col("topic") == topic))
        return records_df.select(*schemas.TOPIC_LOG)

    def stream(
        self,
        names: Sequence[str],
        checkpoint: StreamCheckpoint,
        starting_offsets: str = EARLIEST,
    ) -> Subscription:
        offsets = _get_or_save_starting_offsets(checkpoint, starting_offsets)
        batch_size = self.records_per_batch
        first_commit = checkpoint.pin("first_commit", self._first_needed(offsets))
        backlog = _Backlog(self.commits, checkpoint, names, first_commit)
        backlog.require_intact()
        root = self.commits.root
        root.make_folder()
        max_bytes = _estimate_record_bytes(batch_size) or max(
            default_batch_bytes(self.spark), backlog.largest_commit_bytes()
        )
        records_df = unfold_keys(
            stream_parquet(self.spark, root.path, _FOLDER_FIELDS, max_bytes)
        )
        filtered_df = records_df.where(
            _build_subscription_filter(names, offsets)
        ).select(*schemas.TOPIC_LOG)
        return Subscription(filtered_df, checkpoint, batch_size, backlog.require_intact)

    def _read_commits(self) -> DataFrame:
        self.commits.root.make_folder()
        schema_ddl = schemas.to_ddl(schemas.HEADERS | _FOLDER_FIELDS)
        return unfold_keys(self.commits.root.read_parquet(schema_ddl))

    def _first_needed(self, offsets: Offsets) -> int:
        """Return the ID of the first commit that a new consumer needs, even if it has expired."""
        first_commit = min(
            self.commits.numbers(), default=self.commits.last_number() + 1
        )
        min_offset = min(
            (offset for offset in offsets.values() if offset >= 0), default=math.inf
        )
        while (
            first_commit > 1
            and self.commits.receipt(first_commit - 1)["end_offset"] > min_offset
        ):
            first_commit -= 1
        return first_commit


class _Backlog:
    """Tracks a consumer's unread files: those counted in receipts minus those already processed."""

    def __init__(
        self,
        commits: CommitLog,
        checkpoint: StreamCheckpoint,
        names: Sequence[str],
        first_commit: int,
    ):
        self._commits = commits
        self._checkpoint = checkpoint
        self._names = names
        self._next_commit = first_commit
        self._next_batch = 0
        self._files: Counter[tuple[int, str]] = Counter()

    def unread(self) -> list[tuple[int, str]]:
        """List the (commit ID, topic) pairs with unread files, updating counts incrementally."""
        commit_ids = range(self._next_commit, self._commits.last_number() + 1)
        for commit_id in commit_ids:
            file_counts = self._commits.receipt(commit_id)["files"]
            self._files.update(
                {(commit_id, topic): file_counts.get(topic, 0) for topic in self._names}
            )
        last_committed = self._checkpoint.last_committed_batch()
        batch_ids = range(
            self._next_batch, 0 if last_committed is None else last_committed + 1
        )
        for path in self._checkpoint.files_of(batch_ids):
            commit_id, topic = re.findall(r"/commit=(\d+)/topic=([^/]+)/", path)[-1]
            self._files[int(commit_id), topic] -= 1
        self._next_commit += len(commit_ids)
        self._next_batch += len(batch_ids)
        self._files = +self._files
        return sorted(self._files)

    def largest_commit_bytes(self) -> int:
        receipts = map(
            self._commits.receipt, {commit_id for commit_id, _ in self.unread()}
        )
        return max((sum(receipt["bytes"].values()) for receipt in receipts), default=0)

    def require_intact(self) -> None:
        for commit_id, topic in self.unread():
            folder = self._commits.folder(commit_id)
            expected = self._commits.receipt(commit_id)
            for metric, actual in _get_commit_stats(folder).items():
                if actual.get(topic, 0) < expected[metric][topic]:
                    raise DataLossError(
                        f"unread {topic} records are gone from {folder}"
                    )


def open_topics(
    spark: SparkSession, address: str, records_per_batch: int | None = None
) -> KafkaTopics | TopicExport | TopicFolder:
    """Open ``kafka://HOST:PORT``, an export whose name ends in ``.parquet``, or a folder.

    Consumers apply and commit at most ``records_per_batch`` records at a time.
    """
    require_non_blank(address=address)
    if records_per_batch is not None and records_per_batch < 1:
        raise ValueError("records_per_batch must be at least 1")
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopics(
            spark, address.removeprefix(_KAFKA_SCHEME), records_per_batch
        )
    backend_cls = (
        TopicExport if address.rstrip("/").endswith(".parquet") else TopicFolder
    )
    return backend_cls(spark, address, records_per_batch)


def _estimate_record_bytes(num_records: int | None) -> int | None:
    return num_records and num_records * _STORED_RECORD_BYTES


def _finalize_commit(pending_commit: PendingCommit, end_offset: int) -> None:
    pending_commit.receipt["end_offset"] = max(
        end_offset, pending_commit.receipt.get("end_offset", 0)
    )
    pending_commit.receipt.update(_get_commit_stats(pending_commit.folder))


def _get_commit_stats(commit_folder: Location) -> dict[str, dict[str, int]]:
    """Return a commit's file count (``files``) and total size (``bytes``) per topic."""
    stats = {"files": {}, "bytes": {}}
    for entry in commit_folder.names():
        if entry.startswith("topic="):
            folder, topic = commit_folder / entry, entry.removeprefix("topic=")
            stats["files"][topic] = sum(
                name.startswith("part-") for name in folder.names()
            )
            stats["bytes"][topic] = folder.size()
    return stats


def _get_or_save_starting_offsets(
    checkpoint: StreamCheckpoint, starting_offsets: str
) -> Offsets:
    """Return the starting offsets stored in the checkpoint, saving the given ones on first use."""
    _parse_offsets(starting_offsets)
    return _parse_offsets(checkpoint.pin("starting_offsets", starting_offsets))


def _build_subscription_filter(names: Sequence[str], offsets: Offsets) -> Column:
    """Build a filter on topic and starting offset. Partitions without one are read in full."""
    topic_filter = F.col("topic").isin(*names)
    if not offsets:
        return topic_filter
    map_entries = ",".join(
        f"{topic}/{partition}:{offset}"
        for (topic, partition), offset in offsets.items()
    )
    start_offset = F.str_to_map(F.lit(map_entries))[
        F.concat_ws("/", "topic", "partition_no")
    ].cast("bigint")
    return topic_filter & F.coalesce(
        F.col("record_offset") >= start_offset, F.lit(True)
    )


def _parse_offsets(text: str) -> Offsets:
    if text == EARLIEST:
        return {}
    try:
        return {
            (topic, int(partition)): int(offset)
            for topic, partitions in json.loads(text).items()
            for partition, offset in partitions.items()
        }
    except (AttributeError, TypeError, ValueError) as error:
        raise ValueError(
            f"starting offsets are neither '{EARLIEST}' nor JSON: {text}"
        ) from error
