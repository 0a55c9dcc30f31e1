"""Streaming data quality monitors for the topics.

Records count no matter how late they arrive, so a watermark cannot bound the state. Each monitor
therefore keeps its state in keyed tables under its ``state`` directory, not in executor memory.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from codeweft import schemas, topics
from codeweft.functions.identity import EXTERNAL_PREFIX
from codeweft.functions.times import utc_date
from codeweft.operators.arrival_order import apply_revision_guard
from codeweft.operators.decoding import as_baseline_versions, decode_valid_events
from codeweft.operators.joins import skewed_join
from codeweft.operators.ordering import latest_per_key
from codeweft.sources.checkpoints import StreamCheckpoint
from codeweft.sources.topics import TopicSource
from codeweft.storage.commits import Batch
from codeweft.storage.scratch import materialize, materialize_with_metric
from codeweft.storage.tables import KeyedTable, AppendTable
from codeweft.streaming import runner


class Monitor(ABC):
    """Base class for monitors that consume valid records from topics and report on demand."""

    topic_names: Sequence[str]

    def __init__(self, spark: SparkSession, state: str):
        self.checkpoint = StreamCheckpoint(spark, f"{state}/checkpoint")

    def start(
        self, source: TopicSource, trigger_interval: str | None = None
    ) -> StreamingQuery:
        def process_batch(records_df: DataFrame, batch: Batch) -> None:
            self.apply(decode_valid_events(records_df, *self.topic_names), batch)

        return runner.consume(
            source.stream(self.topic_names, self.checkpoint),
            process_batch,
            trigger_interval,
        )

    @abstractmethod
    def apply(self, events_df: DataFrame, batch: Batch) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def report(self) -> DataFrame:
        """Return the results for all batches processed so far."""


class LateRevisionMonitor(Monitor):
    """Reports records that arrive after a newer revision of their file.

    Batches may be out of arrival order. The monitor keeps an event history with only the columns
    it needs, and re-evaluates each file starting from its earliest arrival in the current batch.
    """

    topic_names = topics.GRAPH_TOPICS
    _EVENT = {
        "topic": "STRING",
        "file_id": "STRING",
        "file_hash": "STRING",
        **schemas.RECENCY_FIELDS,
        # Parquet predicate pushdown can skip old history on an integer, but not on a timestamp.
        "logged_micros": "BIGINT",
    }
    _REJECTED = {
        **schemas.RECORD_POSITION,
        "file_id": "STRING",
        "file_hash": "STRING",
        "event_ts": "TIMESTAMP",
        "state_hash": "STRING",
        "state_ts": "TIMESTAMP",
    }
    _VERDICT = {**_REJECTED, "accepted": "BOOLEAN", "hearing": "BIGINT"}

    def __init__(self, spark: SparkSession, state: str):
        super().__init__(spark, state)
        self.states = AppendTable(spark, f"{state}/states", self._EVENT)
        self.elements = AppendTable(spark, f"{state}/elements", self._EVENT)
        keys = list(schemas.RECORD_POSITION)
        self.verdicts = KeyedTable(
            spark, f"{state}/verdicts", self._VERDICT, keys, self._last
        )

    @staticmethod
    def _last(results_df: DataFrame) -> DataFrame:
        return latest_per_key(results_df, list(schemas.RECORD_POSITION), ["hearing"])

    @classmethod
    def _narrowed(cls, events_df: DataFrame) -> DataFrame:
        logged_micros = F.coalesce(F.unix_micros("arrival.logged_at"), F.lit(-(2**63)))
        return events_df.withColumn("logged_micros", logged_micros).select(*cls._EVENT)

    def load(self, files: DataFrame) -> None:
        """Bootstrap the file states from an exported graph."""
        states_df = as_baseline_versions(files).withColumn(
            "topic", F.lit(topics.METADATA)
        )
        self.states.append(self._narrowed(states_df))

    def apply(self, events_df: DataFrame, batch: Batch) -> None:
        events_df, min_micros = materialize_with_metric(
            self._narrowed(events_df), F.min("logged_micros")
        )
        # Write the results first, so a retry never evaluates a batch against its own events.
        if not self.verdicts.has(batch):
            self.verdicts.upsert(self._judged(events_df, min_micros), batch)
        self.states.append(events_df.where(F.col("topic") == topics.METADATA), batch)
        self.elements.append(events_df.where(F.col("topic") != topics.METADATA), batch)

    def _judged(self, events_df: DataFrame, min_micros: int | None) -> DataFrame:
        """Return new rejections, plus re-evaluated stored records that arrived after a new one."""
        recent_df = self.elements.read().where(
            F.col("logged_micros") >= F.lit(min_micros)
        )
        min_arrival_df = events_df.groupBy("file_id").agg(
            F.min("arrival").alias("since")
        )
        history_df = materialize(
            skewed_join(
                self.states.read().union(recent_df), min_arrival_df, ["file_id"]
            )
        )
        prior_states_df = history_df.where(
            f"(arrival >= since) IS NOT TRUE AND topic = '{topics.METADATA}'"
        )
        evaluated_df = apply_revision_guard(
            history_df.where("arrival >= since").unionByName(
                events_df, allowMissingColumns=True
            ),
            latest_per_key(prior_states_df, ["file_id"], list(schemas.RECENCY_FIELDS)),
        )
        return evaluated_df.where("NOT accepted OR since IS NOT NULL").selectExpr(
            "arrival.*",
            "file_id",
            "file_hash",
            "event_ts",
            "state.file_hash AS state_hash",
            "state.event_ts AS state_ts",
            "accepted",
            f"{self.verdicts.layers.commits.last_number()}L AS hearing",
        )

    def report(self) -> DataFrame:
        return self.verdicts.read().where("NOT accepted").select(*self._REJECTED)


class EndpointMonitor(Monitor):
    """Classifies edge endpoints as ``ready`` (on time), ``filled`` (late) or ``open`` (missing)."""

    topic_names = topics.ELEMENT_TOPICS
    # A node has one row for each edge that references it, and one for its own node record.
    _KEY = {"node_id": "STRING", "is_edge": "BOOLEAN", "edge_id": "STRING"}

    def __init__(self, spark: SparkSession, state: str):
        super().__init__(spark, state)
        keys = list(self._KEY)
        fields = {**self._KEY, "logged_at": "TIMESTAMP"}
        self.sightings = KeyedTable(
            spark, f"{state}/sightings", fields, keys, self._first
        )

    @classmethod
    def _first(cls, node_refs_df: DataFrame) -> DataFrame:
        return node_refs_df.groupBy(*cls._KEY).agg(
            F.min("logged_at").alias("logged_at")
        )

    def apply(self, events_df: DataFrame, batch: Batch) -> None:
        node_refs_df = events_df.withColumn(
            "is_edge", F.col("topic") == topics.EDGES
        ).selectExpr(
            "explode(IF(is_edge, array(source_id, target_id), array(node_id))) AS node_id",
            "is_edge",
            "IF(is_edge, edge_id, '') AS edge_id",
            "logged_at",
        )
        self.sightings.upsert(
            node_refs_df.where(~F.col("node_id").startswith(EXTERNAL_PREFIX)), batch
        )

    def report(self) -> DataFrame:
        endpoints_df = (
            self.sightings.read()
            .groupBy("node_id")
            .agg(
                F.expr("count_if(is_edge) AS edges"),
                F.expr("min(logged_at) FILTER (WHERE is_edge) AS first_edge_at"),
                F.expr("min(logged_at) FILTER (WHERE NOT is_edge) AS node_at"),
            )
        )
        return endpoints_df.where("edges > 0").selectExpr(
            "*",
            """CASE WHEN node_at IS NULL THEN 'open' WHEN node_at > first_edge_at THEN 'filled'
                    ELSE 'ready' END AS state""",
        )


class ErrorMonitor(Monitor):
    """Counts parser errors by UTC day and type, distinguishing redeliveries from new failures."""

    topic_names = (topics.ERRORS,)
    _DAY = {"error_day": "DATE", "error_type": "STRING"}
    _FAILURE = {**_DAY, "file_id": "STRING", "event_ts": "TIMESTAMP"}
    _COUNTS = {
        **_DAY,
        "records": "BIGINT",
        "failures": "BIGINT",
        "files": "BIGINT",
        "last_error_at": "TIMESTAMP",
    }

    def __init__(self, spark: SparkSession, state: str):
        super().__init__(spark, state)
        failure_keys = list(self._FAILURE)
        daily_keys = list(self._DAY)
        fields = {**self._FAILURE, "records": "BIGINT"}
        self.failures = KeyedTable(
            spark, f"{state}/failures", fields, failure_keys, self._sum
        )
        self.daily = KeyedTable(
            spark, f"{state}/daily", self._COUNTS, daily_keys, self._largest
        )

    @classmethod
    def _sum(cls, failures_df: DataFrame) -> DataFrame:
        return failures_df.groupBy(*cls._FAILURE).agg(F.sum("records").alias("records"))

    @classmethod
    def _largest(cls, counts_df: DataFrame) -> DataFrame:
        return latest_per_key(counts_df, list(cls._DAY), ["records"])

    def apply(self, events_df: DataFrame, batch: Batch) -> None:
        errors_df = events_df.withColumns(
            {
                "error_day": utc_date(F.col("event_ts")),
                "error_type": F.expr("coalesce(nullif(error_type, ''), 'unknown')"),
                "records": F.lit(1),
            }
        )
        batch_failures_df = materialize(self._sum(errors_df))
        self.failures.upsert(batch_failures_df, batch)
        affected_keys_df = batch_failures_df.select(*self._DAY).distinct()
        affected_df = skewed_join(
            self.failures.read(), affected_keys_df, list(self._DAY)
        )
        daily_counts_df = affected_df.groupBy(*self._DAY).agg(
            F.sum("records").alias("records"),
            F.expr("count(*) AS failures"),
            F.countDistinct("file_id").alias("files"),
            F.max("event_ts").alias("last_error_at"),
        )
        self.daily.upsert(daily_counts_df, batch)

    def report(self) -> DataFrame:
        return self.daily.read()
