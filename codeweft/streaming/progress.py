"""Track ingestion progress for the graph topics and route invalid records to a dead-letter topic."""

import time
import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from codeweft import schemas, topics
from codeweft.operators.decoding import decode
from codeweft.session import run_concurrently
from codeweft.sources.checkpoints import StreamCheckpoint
from codeweft.sources.topics import KafkaTopics, TopicFolder, TopicSource
from codeweft.storage.commits import Batch
from codeweft.storage.tables import AppendTable
from codeweft.streaming import runner

type Carrier = KafkaTopics | TopicFolder

# Name of the observed metrics that hold the latest micro-batch's counts in the query progress.
METRICS = "ingest"
COUNT_EXPRS = {
    "input_records": "count(*)",
    "sound_records": "count_if(reason IS NULL)",
    "rejected_records": "count(reason)",
}
PROGRESS_FIELDS = {
    "run_id": "STRING",
    "batch_no": "BIGINT",
    "part_no": "INT",
    "topic": "STRING",
    "partition_no": "INT",
    **dict.fromkeys(
        [*COUNT_EXPRS, "first_offset", "next_offset", "duration_ms"], "BIGINT"
    ),
    "finished_at": "TIMESTAMP",
}
# Standard Kafka Connect headers that identify a dead-letter record's origin and error.
ORIGIN_HEADERS = {
    "topic": "__connect.errors.topic",
    "partition_no": "__connect.errors.partition",
    "record_offset": "__connect.errors.offset",
    "reason": "__connect.errors.exception.message",
}


def _build_count_columns() -> list[Column]:
    return [F.expr(count_expr).alias(name) for name, count_expr in COUNT_EXPRS.items()]


class IngestMonitor:
    """Consumes the graph topics, forwards valid records, and counts every record exactly once.

    Invalid records are published unchanged to the dead-letter topic of ``rejects``. As the last
    step of each batch, one row per topic partition is appended to the ``progress`` table. Retries
    do not duplicate progress rows or file-based dead letters, but Kafka may receive duplicate
    dead letters with identical headers.
    """

    def __init__(
        self, spark: SparkSession, progress: str, checkpoint: str, rejects: Carrier
    ):
        self.spark = spark
        self.rejects = rejects
        self.run_id = None
        self.progress = AppendTable(spark, progress, PROGRESS_FIELDS)
        self.checkpoint = StreamCheckpoint(spark, checkpoint)

    def start(
        self,
        source: TopicSource,
        sink: runner.Sink,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query with a new ``run_id``. ``sink`` must be idempotent per batch."""
        self.run_id = run_id = uuid.uuid4().hex
        subscription = source.stream(topics.GRAPH_TOPICS, self.checkpoint)
        validated_df = decode(subscription.records, *topics.GRAPH_TOPICS).select(
            *schemas.DEAD_LETTERS
        )

        def process_batch(records_df: DataFrame, batch: Batch) -> None:
            if self.progress.has(batch):
                return
            start_time = time.monotonic()
            run_concurrently(
                self.spark,
                lambda: sink(records_df.where("reason IS NULL").drop("reason"), batch),
                lambda: self._reject(_build_dead_letter_records(records_df), batch),
            )
            audit_columns = {
                "run_id": F.lit(run_id),
                "batch_no": F.lit(batch.number).cast("long"),
                "part_no": F.lit(batch.part),
                "duration_ms": F.lit(1000 * (time.monotonic() - start_time)).cast(
                    "long"
                ),
                "finished_at": F.now(),
            }
            partition_stats_df = records_df.groupBy("topic", "partition_no").agg(
                *_build_count_columns(),
                F.min("record_offset").alias("first_offset"),
                (F.max("record_offset") + 1).alias("next_offset"),
            )
            self.progress.append(partition_stats_df.withColumns(audit_columns), batch)

        observed = replace(
            subscription, records=validated_df.observe(METRICS, *_build_count_columns())
        )
        return runner.consume(observed, process_batch, trigger_interval, read_once=True)

    def _reject(self, dead_letters_df: DataFrame, batch: Batch) -> None:
        if not dead_letters_df.isEmpty():
            self.rejects.publish({topics.DEAD_LETTERS: dead_letters_df}, batch)

    def dead_letters(self) -> DataFrame:
        """Read the dead-letter topic, adding an ``origin`` struct parsed from the record headers."""

        def extract_header(name: str) -> Column:
            matching_headers = F.filter(
                "headers", lambda header: header["key"] == ORIGIN_HEADERS[name]
            )
            header_value = F.try_element_at(matching_headers, F.lit(-1))["value"].cast(
                "string"
            )
            return header_value.try_cast(schemas.DEAD_LETTERS[name]).alias(name)

        dead_letters_df = self.rejects.read_topic(topics.DEAD_LETTERS)
        return dead_letters_df.withColumn(
            "origin", F.struct(*map(extract_header, ORIGIN_HEADERS))
        )


def _build_dead_letter_records(records_df: DataFrame) -> DataFrame:
    headers = (
        F.struct(
            F.lit(key).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name, key in ORIGIN_HEADERS.items()
    )
    return records_df.where("reason IS NOT NULL").select(
        F.array(*headers).alias("headers"),
        F.lit(topics.DEAD_LETTERS).alias("topic"),
        "record_key",
        "record_value",
    )


class ProgressListener(StreamingQueryListener):
    """Passes each monitored micro-batch's counts and Spark-reported duration to ``callback``.

    Intended for logs and dashboards. Unlike progress table rows, these notifications can be lost
    or duplicated after a crash.
    """

    def __init__(self, callback: Callable[[dict], None]):
        self._notify = callback

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if counts := progress.observedMetrics.get(METRICS):
            timing = {
                "batch_no": progress.batchId,
                "duration_ms": progress.batchDuration,
            }
            self._notify(timing | counts.asDict())

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
