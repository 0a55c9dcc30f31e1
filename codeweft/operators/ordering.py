"""Order-dependent operators that stay parallel under heavy key skew.

A plain window sends all rows of a key to one task. These operators first range-partition the rows
into slices by key and sort order, so a hot key spans many tasks. Each slice is scanned
independently, then combined with the key's aggregate over the preceding slices (the carry).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeweft.storage.scratch import materialize_with_metric

SLICE_COLUMN = "slice_no"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over ``value`` and a function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum of the preceding values, 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum of the preceding values, null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Build a running minimum of the preceding values, null if there are none."""
    return RunningAggregate(value, F.min, F.least)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, using partial aggregation before the shuffle."""
    value_struct = F.struct(*(name for name in rows.columns if name not in keys))
    latest = rows.groupBy(*keys).agg(
        F.max_by(value_struct, F.struct(*order_by)).alias("_row")
    )
    return latest.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_column``.

    For limits up to 1000, Spark also applies the rank limit in each task before the shuffle.
    """
    ranked = rows.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_column) <= n)


def assign_range_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition into numbered slices. Bounds are sampled, so materialize before reuse."""
    return rows.repartitionByRange(*keys, *order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def slice_count() -> Column:
    """Return an aggregate expression for the number of slices."""
    return F.zeroifnull(F.max(SLICE_COLUMN)) + 1


def scan_slices(
    sliced: DataFrame,
    num_slices: int,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Compute ``with_running_aggregates`` on materialized ``assign_range_slices`` output."""
    frame = (Window.unboundedPreceding, -1)
    preceding_rows = (
        Window.partitionBy(SLICE_COLUMN, *keys).orderBy(*order_by).rowsBetween(*frame)
    )
    preceding_slices = (
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(*frame)
    )
    join_key = F.struct(SLICE_COLUMN, *keys)

    per_slice = sliced.groupBy(SLICE_COLUMN, *keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carry_columns = [
        agg.aggregate(name).over(preceding_slices).alias(name)
        for name, agg in aggregates.items()
    ]
    carries = per_slice.select(
        join_key.alias("_group"),
        F.struct(*carry_columns).alias("_carry"),
        F.count(SLICE_COLUMN).over(preceding_slices).alias("_earlier_slices"),
    ).where("_earlier_slices > 0")

    partials = sliced.repartitionById(num_slices, SLICE_COLUMN).withColumns(
        {
            name: agg.aggregate(agg.value).over(preceding_rows)
            for name, agg in aggregates.items()
        }
    )
    # Safe to broadcast: only a slice's first key can span earlier slices, so it has at most one carry.
    joined = partials.join(F.broadcast(carries), join_key == F.col("_group"), "left")
    return joined.withColumns(
        {
            name: agg.combine(F.col(name), F.col(f"_carry.{name}"))
            for name, agg in aggregates.items()
        }
    ).drop(SLICE_COLUMN, *carries.columns)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the key's rows preceding the current row.

    ``rows`` is evaluated twice, once for sampling, so materialize it first if it is expensive.
    The result is partitioned by slice in order, so sorting within partitions gives a global sort.
    """
    sliced, num_slices = materialize_with_metric(
        assign_range_slices(rows, keys, order_by), slice_count()
    )
    return scan_slices(sliced, num_slices, keys, order_by, **aggregates)


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number within each key."""
    counted = with_running_aggregates(
        rows, keys, order_by, **{output_column: total(F.lit(1))}
    )
    return counted.withColumn(output_column, F.col(output_column) + 1)
