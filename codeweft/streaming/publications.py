"""Report when a publication is complete or overdue.

A publication is one version of a file's content. Its progress is kept in Spark's state store, and
an event-time timer fires at its deadline. Each task pre-aggregates its records to one row per
publication, so only the distinct ids of a repeatedly republished file reach the state store.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from codeweft import schemas, topics
from codeweft.operators.decoding import decode_valid_events
from codeweft.operators.ordering import latest_per_key
from codeweft.session import overriding, estimate_task_count
from codeweft.sources.checkpoints import StreamCheckpoint
from codeweft.sources.topics import TopicSource
from codeweft.storage.commits import Batch
from codeweft.storage.scratch import materialize
from codeweft.storage.tables import KeyedTable, AppendTable
from codeweft.streaming import runner

_KEY = ["file_id", "file_hash"]
REPORT_FIELDS = {
    **dict.fromkeys(_KEY, "STRING"),
    "opened_at": "TIMESTAMP",
    "expected_nodes": "BIGINT",
    "expected_edges": "BIGINT",
    "completed_at": "TIMESTAMP",
    "status": "STRING",
}
_STATUS_FIELDS = {**REPORT_FIELDS, "last_at": "TIMESTAMP", "version": "BIGINT"}
# Timestamps are passed to Python as epoch microseconds to avoid time zone conversion.
_TIMESTAMP_COLUMNS = [
    name for name, dtype in _STATUS_FIELDS.items() if dtype == "TIMESTAMP"
]
_OUTPUT_FIELDS = {
    **_STATUS_FIELDS,
    **dict.fromkeys(_TIMESTAMP_COLUMNS, "BIGINT"),
    "is_news": "BOOLEAN",
}
_STATE_SCHEMA = (
    "opened_at BIGINT, last_at BIGINT, announcement STRING, first_seen MAP<STRING, BIGINT>,"
    " completed_at BIGINT, status STRING, version BIGINT"
)
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MICROSECOND = timedelta(microseconds=1)


class PublicationTracker:
    """Consumes the graph topics and appends to ``reports`` whenever a status changes.

    A publication opens with its first record. Its announcement, the first metadata event with all
    totals, sets the expected node and edge counts. It is ``complete`` if that many distinct nodes
    and edges arrive within ``timeout``, and ``late`` if they arrive afterwards. Until then it is
    ``waiting``, or ``overdue`` once log time passes its deadline. Wall-clock time is not used.

    All ids are kept in state, so the final status is independent of batch boundaries and batch
    order. ``forget_after`` evicts the ids that long after completion, which is safe as long as no
    record lags log time by more than that. The timeout and the number of state ``partitions``
    (one per core by default) are fixed when the checkpoint is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        timeout: timedelta = timedelta(seconds=60),
        forget_after: timedelta | None = None,
        partitions: int | None = None,
    ):
        if timeout < timedelta(0):
            raise ValueError("timeout must not be negative")
        self.spark = spark
        self.checkpoint = StreamCheckpoint(spark, checkpoint)
        self.reports = AppendTable(spark, f"{output}/reports", REPORT_FIELDS)
        self._standings = KeyedTable(
            spark, f"{output}/standings", _STATUS_FIELDS, _KEY, _get_latest_statuses
        )
        self._timeout = self.checkpoint.pin("timeout_micros", timeout // _MICROSECOND)
        self._forget_after = (
            None if forget_after is None else forget_after // _MICROSECOND
        )
        self._partitions = partitions or estimate_task_count(spark)

    def start(
        self,
        source: TopicSource,
        trigger_interval: str | None = None,
        history: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. For a new checkpoint, ``history`` seeds the initial state."""
        subscription = source.stream(topics.GRAPH_TOPICS, self.checkpoint)
        status_updates = (
            _with_log_time_watermark(_preaggregate_records(subscription.records))
            .groupBy(*_KEY)
            .transformWithState(
                _PublicationProcessor(self._timeout, self._forget_after),
                schemas.to_ddl(_OUTPUT_FIELDS),
                outputMode="Append",
                timeMode="EventTime",
                initialState=(
                    None
                    if history is None
                    else _preaggregate_records(history).groupBy(*_KEY)
                ),
            )
            .withColumns(
                {name: F.timestamp_micros(name) for name in _TIMESTAMP_COLUMNS}
            )
        )

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            subscription.require_no_loss()
            # Evaluating the batch is what updates the state store, so it must run on retries too.
            batch_df = materialize(batch_df)
            self.reports.append(batch_df.where("is_news"), batch)
            self._standings.upsert(batch_df, batch)

        spark_conf = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.noDataMicroBatches.enabled": "true",
            "spark.sql.shuffle.partitions": str(self._partitions),
        }
        with overriding(self.spark, spark_conf):
            return runner.start(
                status_updates, self.checkpoint, write_batch, trigger_interval
            )

    def status(self) -> DataFrame:
        """Return the current status of every publication, including those still ``waiting``."""
        statuses = self._standings.read()
        deadline = F.timestamp_micros(F.unix_micros("opened_at") + self._timeout)
        # Timers have millisecond resolution, so the last report may lag log time by a millisecond.
        log_time = statuses.select(F.max("last_at")).scalar()
        status = (
            F.when(F.col("completed_at") <= deadline, "complete")
            .when(F.col("completed_at") > deadline, "late")
            .when(log_time > deadline, "overdue")
            .otherwise("waiting")
        )
        return statuses.withColumn("status", status).select(*REPORT_FIELDS)


def _get_latest_statuses(standings: DataFrame) -> DataFrame:
    return latest_per_key(standings, _KEY, ["version"])


def _preaggregate_records(records: DataFrame) -> DataFrame:
    """Partially aggregate records by publication, without a shuffle."""
    is_metadata = F.col("topic") == topics.METADATA
    total_edges = sum(
        F.col(name).cast("decimal(20)") for name in schemas.EDGE_TOTALS.values()
    )
    logged_at = F.unix_micros("logged_at")
    totals = (F.col("total_nodes"), total_edges.try_cast("long"))
    # Encode as a hex string that sorts by arrival and ends in the totals. Null if any field is null.
    fields = (
        logged_at,
        F.col("record_offset"),
        F.col("partition_no").cast("long"),
        *totals,
    )
    hex_fields = (
        F.lpad(F.hex(column.bitwiseXOR(-(2**63))), 16, "0") for column in fields
    )
    element_sql = f"""CASE topic WHEN '{topics.NODES}' THEN concat('n', md5(node_id))
                             WHEN '{topics.EDGES}' THEN concat('e', md5(edge_id)) ELSE '' END"""
    events = (
        decode_valid_events(records, *topics.GRAPH_TOPICS)
        .where(
            F.isnotnull("file_hash")
            & (~is_metadata | (F.col("parse_status") == "success"))
        )
        .select(
            *_KEY,
            F.expr(element_sql).alias("element"),
            logged_at.alias("at"),
            F.when(is_metadata, F.concat(*hex_fields)).alias("announcement"),
        )
    )
    value_schema = "elements ARRAY<STRING>, times ARRAY<BIGINT>, last_at BIGINT, announcement STRING"
    return events.mapInArrow(
        _aggregate_batches, f"file_id STRING, file_hash STRING, {value_schema}"
    )


def _aggregate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    element_aggs = [("at", "min"), ("at", "max"), ("announcement", "min")]
    publication_aggs = {
        "elements": ("element", "list"),
        "times": ("at_min", "list"),
        "last_at": ("at_max", "max"),
        "announcement": ("announcement_min", "min"),
    }
    for batch in batches:
        table = pa.table(batch)
        for keys, aggs in (
            ([*_KEY, "element"], element_aggs),
            (_KEY, publication_aggs.values()),
        ):
            table = table.group_by(keys, use_threads=False).aggregate(list(aggs))
        yield from table.rename_columns([*_KEY, *publication_aggs]).to_batches()


def _with_log_time_watermark(df: DataFrame) -> DataFrame:
    """Add a watermark on log time without dropping late rows.

    Each row is duplicated. The timestamped copy advances the watermark and is then filtered out.
    """
    event_times = F.explode(F.array(F.timestamp_micros("last_at"), F.lit(None)))
    duplicated_df = df.withColumn("clock", event_times).withWatermark(
        "clock", "0 seconds"
    )
    return duplicated_df.where("clock IS NULL")


@dataclass
class _PublicationState:
    """State of one publication. ``first_seen`` is None once its ids have been evicted."""

    opened_at: int = 2**63 - 1
    last_at: int = -(2**63)
    announcement: str | None = None
    first_seen: dict[str, int] | None = field(default_factory=dict)
    completed_at: int | None = None
    status: str = "waiting"
    version: int = 0

    def announced(self) -> tuple[int | None, int | None, int | None]:
        """Decode the announcement into its timestamp and the expected node and edge counts."""
        if self.announcement is None:
            return None, None, None
        return tuple(
            int(self.announcement[16 * i : 16 * i + 16], 16) - 2**63 for i in (0, 3, 4)
        )

    def absorb(self, rows: Iterable[Row]) -> None:
        for row in rows:
            self.last_at = max(self.last_at, int(row.last_at))
            if self.first_seen is not None:
                for element, seen_at in zip(row.elements, map(int, row.times)):
                    self.first_seen[element] = min(
                        seen_at, self.first_seen.get(element, seen_at)
                    )
                candidates = filter(None, (self.announcement, row.announcement))
                self.announcement = min(candidates, default=None)
        if self.first_seen is not None:
            self.opened_at, self.completed_at = (
                min(self.first_seen.values()),
                self._completion(),
            )

    def _completion(self) -> int | None:
        announced_at, *expected_counts = self.announced()
        required_times = [announced_at]
        for prefix, count in zip("ne", expected_counts):
            times = [
                seen_at
                for element, seen_at in self.first_seen.items()
                if element[:1] == prefix
            ]
            if count is None or len(times) < count:
                return None
            required_times += heapq.nsmallest(max(count, 0), times)
        return max(required_times)


class _PublicationProcessor(StatefulProcessor):
    def __init__(self, timeout: int, forget_after: int | None):
        self._timeout = timeout
        self._forget_after = forget_after

    def init(self, handle) -> None:
        self._handle, self._state = handle, handle.getValueState(
            "progress", _STATE_SCHEMA
        )

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self._save(self._absorbing([initialState]))
        # This callback cannot emit rows, so register an already expired timer to emit the report.
        self._handle.registerTimer(0)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        yield self._report(
            key, self._absorbing(rows), _get_watermark_micros(timerValues)
        )

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        state = _PublicationState(*self._state.get())
        watermark = _get_watermark_micros(timerValues)
        timer_ms = self._alarm(state)
        if (
            state.completed_at is not None
            and timer_ms is not None
            and timer_ms * 1000 <= watermark
        ):
            state.first_seen = None
        yield self._report(key, state, watermark)

    def _absorbing(self, rows: Iterable[Row]) -> _PublicationState:
        state = _PublicationState(*(stored := self._state.get() or ()))
        old_timer_ms = self._alarm(state) if stored else None
        state.absorb(rows)
        if (timer_ms := self._alarm(state)) != old_timer_ms:
            if old_timer_ms is not None:
                self._handle.deleteTimer(old_timer_ms)
            if timer_ms is not None:
                self._handle.registerTimer(timer_ms)
        return state

    def _alarm(self, state: _PublicationState) -> int | None:
        """Return the first millisecond at which a publication is overdue or its ids can be evicted."""
        if state.completed_at is None:
            return (state.opened_at + self._timeout) // 1000 + 1
        if self._forget_after is None:
            return None
        return (state.completed_at + self._forget_after) // 1000 + 1

    def _report(self, key: tuple, state: _PublicationState, watermark: int) -> Row:
        previous_status = state.status
        deadline = state.opened_at + self._timeout
        if state.completed_at is not None:
            state.status = "complete" if state.completed_at <= deadline else "late"
        elif max(watermark, state.last_at) > deadline:
            state.status = "overdue"
        state.version += 1
        self._save(state)
        progress_values = (state.opened_at, *state.announced()[1:], state.completed_at)
        status_values = (
            state.status,
            state.last_at,
            state.version,
            state.status != previous_status,
        )
        return Row(
            **dict(
                zip(
                    _OUTPUT_FIELDS,
                    (*key, *progress_values, *status_values),
                    strict=True,
                )
            )
        )

    def _save(self, state: _PublicationState) -> None:
        self._state.update(tuple(vars(state).values()))


def _get_watermark_micros(timer_values) -> int:
    return 1000 * timer_values.getCurrentWatermarkInMs()
