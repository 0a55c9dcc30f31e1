"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skewed_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    Adaptive query execution broadcasts a small lookup and otherwise splits a hot key across tasks.
    However, it does not split a join that shares its partitioning with an upstream or downstream
    aggregation, so the whole key ends up in one task. Adding a hash of the keys as an extra
    join key gives this join its own partitioning.
    """
    key_hash = F.xxhash64(*keys)
    left, right = (side.withColumn("_spread", key_hash) for side in (df, lookup))
    return left.join(right, ["_spread", *keys], how).drop("_spread")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
