"""Shared entry points for starting and awaiting all of the library's streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from codeweft import schemas
from codeweft.errors import CodeweftError
from codeweft.operators.ordering import with_row_number
from codeweft.sources.checkpoints import StreamCheckpoint
from codeweft.sources.topics import Subscription
from codeweft.storage.commits import Batch
from codeweft.storage.scratch import (
    materialize,
    materialize_with_count,
    allocate_temp_location,
    scratch_scope,
)

type Sink = Callable[[DataFrame, Batch], None]

# Spark reports sink errors only as text, so library exceptions are saved here to be re-raised.
_errors_by_query_id: dict[str, CodeweftError] = {}


def start(
    stream: DataFrame,
    checkpoint: StreamCheckpoint,
    sink: Sink,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``sink``, with a batch id for detecting retries.

    The query polls every ``trigger_interval``, such as ``"10 seconds"``. Without an interval it
    processes the available data and stops.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = checkpoint.stream_id()
        try:
            with scratch_scope(spark):
                sink(batch_df, Batch(stream_id, batch_id))
        except CodeweftError as error:
            _errors_by_query_id[stream_id] = error
            raise

    writer = stream.writeStream.foreachBatch(process_batch)
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint.folder.path)


def consume(
    subscription: Subscription,
    sink: Sink,
    trigger_interval: str | None = None,
    read_once: bool = False,
) -> StreamingQuery:
    """Like ``start``, but enforce the batch size limit and fail before writing if records were lost.

    With ``read_once``, each micro-batch is materialized first so that ``sink`` can reuse it.
    """

    def process_in_parts(records: DataFrame, batch: Batch) -> None:
        subscription.require_no_loss()
        records = materialize(records) if read_once else records
        for part, part_df in enumerate(
            _split_micro_batch(records, batch, subscription)
        ):
            with scratch_scope(records.sparkSession):
                sink(part_df, replace(batch, part=part))

    return start(
        subscription.records,
        subscription.checkpoint,
        process_in_parts,
        trigger_interval,
    )


def _split_micro_batch(
    records: DataFrame, batch: Batch, subscription: Subscription
) -> Iterator[DataFrame]:
    """Split an oversized micro-batch, such as a single large file, into parts in arrival order.

    Only the arrival order columns are sorted to find the boundaries. The records are then written
    once, partitioned by part. Sinks commit each part separately, so a retry must use the same
    boundaries even if the configured batch size has changed.
    """
    checkpoint = subscription.checkpoint
    size_key = f"part_sizes/{batch.number}"
    part_size = checkpoint.pinned(size_key) or subscription.records_per_batch
    if part_size is not None:
        positions, count = materialize_with_count(
            records.select(*schemas.ARRIVAL_ORDER_FIELDS)
        )
    if part_size is None or count <= part_size:
        yield records
        return
    checkpoint.pin(size_key, part_size)
    position = F.struct(*schemas.ARRIVAL_ORDER_FIELDS)
    temp_dir = allocate_temp_location(records.sparkSession)
    boundary_df = with_row_number(positions, [], positions.columns, "place").where(
        f"place % {part_size} = 0"
    )
    boundaries = boundary_df.select(F.collect_list(position)).scalar()
    part_column = F.size(F.filter("cuts", lambda boundary: boundary < position)).alias(
        "part"
    )
    temp_dir.write_parquet(
        records.withColumn("cuts", boundaries).select(*records.columns, part_column),
        "part",
    )
    for part in sorted(
        int(name[5:]) for name in temp_dir.names() if name.startswith("part=")
    ):
        yield (temp_dir / f"part={part}").read_parquet(records.schema)


def process_all_available(query: StreamingQuery) -> None:
    """Block until a running query has processed all available data, or raise its error."""
    with _unwrap_query_errors(query):
        # The first call may return based on a source listing that predates the latest records.
        query.processAllAvailable()
        query.processAllAvailable()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        with _unwrap_query_errors(*queries):
            while any(query.isActive for query in queries):
                for query in queries:
                    query.awaitTermination(1)
            for query in queries:
                query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _unwrap_query_errors(*queries: StreamingQuery) -> Iterator[None]:
    try:
        yield
    except StreamingQueryException:
        if errors := [
            _errors_by_query_id.pop(query.id)
            for query in queries
            if query.id in _errors_by_query_id
        ]:
            raise errors[0] from None
        raise
