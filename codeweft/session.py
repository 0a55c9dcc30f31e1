"""SparkSession defaults and helpers for task sizing and job concurrency."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Above this limit, scheduling overhead outweighs the benefit of smaller tasks.
_MAX_TASKS = 500_000
_UNKNOWN_SIZE = 2**63 - 1

# Tuning only: job results do not depend on session settings.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "codeweft", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def estimate_task_count(
    spark: SparkSession, work_units: int = 0, units_per_task: int = 1
) -> int:
    """Estimate the task count for a stage that is compute-heavy relative to its input size.

    Adaptive query execution sizes tasks by input bytes, which would assign too much parsing to
    each. Use one task per ``units_per_task`` of ``work_units`` instead, and at least one per core.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        min(-(-work_units // units_per_task), _MAX_TASKS),
    )


def _get_source_table_sizes(df: DataFrame) -> list[tuple[Any, int]]:
    """Return each source table of ``df`` with its size in bytes, or 0 if the size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = [leaves.apply(idx) for idx in range(leaves.size())]
    sizes = (int(str(table.stats().sizeInBytes())) for table in tables)
    return [
        (table, size if size < _UNKNOWN_SIZE else 0)
        for table, size in zip(tables, sizes)
    ]


def estimate_scan_bytes(df: DataFrame, column: str) -> int:
    """Return the source size in bytes if ``df`` scans one stored table with ``column``, else 0."""
    (table, size), *other_tables = _get_source_table_sizes(df)
    is_stored = (
        table.nodeName() == "LogicalRelation" and column in table.schema().fieldNames()
    )
    return size if is_stored and not other_tables else 0


def estimate_task_count_by_size(df: DataFrame, stored_bytes_per_task: int) -> int:
    """Estimate the task count from the largest source table of ``df``, without scanning it."""
    max_table_bytes = max(size for _, size in _get_source_table_sizes(df))
    return estimate_task_count(df.sparkSession, max_table_bytes, stored_bytes_per_task)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each action, in this context and any streams it starts.

    Otherwise, shuffle files stay on disk until garbage collection runs on the driver.
    """
    return overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to improve core utilization.

    Waits for all actions to finish, then returns their results or raises the first error.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
