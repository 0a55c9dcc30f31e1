"""Compact, repartition and profile a topic log without decoding record values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft import schemas, topics
from codeweft.functions.graph import partition_for_key
from codeweft.functions.times import utc_date
from codeweft.operators.ordering import (
    latest_per_key,
    scan_slices,
    slice_count,
    assign_range_slices,
    total,
)

_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000
_PARTITIONED_KEY = ["topic", "new_partition", "record_key"]
_TOPIC_ARRIVAL_ORDER = ["logged_at", "record_offset", "partition_no"]


def compact(records: DataFrame) -> DataFrame:
    """Apply each topic's retention and compaction policy and return the remaining records.

    Age is measured relative to the newest record. An expired record still supersedes earlier
    records with the same key, so it is shuffled too, but with its value set to null.
    """
    topic = F.col("topic")
    logged_micros = F.unix_micros("logged_at")
    retention_micros = F.coalesce(
        *(
            F.when(topic == name, policy.retention_days * _MICROS_PER_DAY)
            for name, policy in topics.POLICIES.items()
        )
    )
    latest_micros = records.agg(F.unix_micros(F.max("logged_at"))).first()[0]
    is_expired = (F.lit(latest_micros) - logged_micros > retention_micros).eqNullSafe(
        True
    )

    compacted_topics = [
        name for name, policy in topics.POLICIES.items() if policy.compacted
    ]
    is_compactable = topic.isin(compacted_topics) & F.isnotnull("record_key")
    latest_records = latest_per_key(
        records.where(is_compactable).withColumn(
            "record_value", F.when(~is_expired, F.col("record_value"))
        ),
        ["topic", "partition_no", "record_key"],
        ["record_offset"],
    )
    return latest_records.unionByName(records.where(~is_compactable)).where(~is_expired)


def assign_partitions_by_key(records: DataFrame) -> DataFrame:
    """Assign each record a ``new_partition`` by key and sort by partition, key and arrival.

    Range partitioning spreads a hot key across consecutive files instead of a single task.
    """
    partitioned = records.withColumn("new_partition", partition_for_key())
    sliced = assign_range_slices(partitioned, _PARTITIONED_KEY, _TOPIC_ARRIVAL_ORDER)
    return sliced.sortWithinPartitions(*_PARTITIONED_KEY, *_TOPIC_ARRIVAL_ORDER)


def number_records_per_key(partitioned: DataFrame) -> DataFrame:
    """Number each key's records from 1, given materialized ``assign_partitions_by_key`` output."""
    num_slices = partitioned.agg(slice_count()).first()[0]
    counted = scan_slices(
        partitioned,
        num_slices,
        _PARTITIONED_KEY,
        _TOPIC_ARRIVAL_ORDER,
        earlier=total(F.lit(1)),
    )
    return counted.selectExpr(
        *schemas.RECORD_POSITION,
        "record_key",
        "new_partition",
        "earlier + 1 AS key_position",
    )


def estimate_key_cardinality(records: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate each topic's distinct key count per UTC day and over ``all`` days.

    Only HyperLogLog sketches are shuffled. The default precision has a relative error of about 0.8%.
    """
    daily_sketches = (
        records.where("record_key IS NOT NULL")
        .groupBy("topic", utc_date(F.col("logged_at")).alias("day"))
        .agg(
            F.expr("count(*) AS records"),
            F.hll_sketch_agg(F.xxhash64("record_key"), precision_bits).alias("keys"),
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(array(string(day), 'all')) AS period")
        .groupBy("topic", "period")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("distinct_keys"),
        )
    )


def find_hot_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all keys with at least ``min_share`` of their topic's records, and none below half that.

    A single pass builds a frequent-items sketch per topic. The sketch is sized for an error below
    ``min_share / 20``, so a threshold of ``0.75 * min_share`` satisfies both guarantees.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(100 / min_share)
    topic_stats = (
        records.where("record_key IS NOT NULL")
        .groupBy("topic")
        .agg(
            F.expr(
                f"approx_top_k(record_key, {top_k}, {max_items_tracked}) AS leaders"
            ),
            F.expr("count(*) AS topic_records"),
        )
    )
    top_keys = topic_stats.selectExpr(
        "topic", "inline(leaders) AS (record_key, records)", "topic_records"
    )
    return top_keys.where(
        F.col("records") >= F.col("topic_records") * (0.75 * min_share)
    )
