"""Persistent tables stored as a base commit (a full copy) plus subsequent delta commits."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from codeweft import schemas
from codeweft.session import run_concurrently
from codeweft.storage.buckets import BucketSpec, round_up_bucket_count
from codeweft.storage.commits import Batch, CommitLog
from codeweft.storage.location import Location

_SMALL_DELTA_RATIO = 0.1


@dataclass(frozen=True)
class CompactionPolicy:
    """Thresholds for major compaction (rewrite the base) and minor compaction (combine deltas).

    Major compaction runs once the deltas exceed ``size_share`` of the base size, which keeps
    write amplification constant. The base size is treated as at least ``floor_bytes``, since
    merge-on-read is cheaper than a rewrite for so little data. Minor compaction combines small
    deltas into one whenever the delta count reaches ``max_additions``, without touching the
    base. The base is bucketed by key as soon as it exceeds ``bucket_bytes``. ``defers_buckets``
    postpones that until the next major compaction, so the initial load is not written twice.
    """

    size_share: float = 0.5
    max_additions: int = 100
    floor_bytes: int = 64 << 20
    bucket_bytes: int = 256 << 20
    defers_buckets: bool = False

    def buckets_for(self, size_bytes: int) -> int:
        return round_up_bucket_count(math.ceil(size_bytes / self.bucket_bytes))


@dataclass
class PendingTableCommit:
    """An in-progress table commit. A base supersedes all earlier commits; a delta adds to them."""

    folder: Location
    is_full_copy: bool
    buckets: int = 1


@dataclass(frozen=True)
class TableSnapshot:
    """The commits that make up a table at a point in time: at most one base, plus any deltas."""

    full_copy: list[Location]
    additions: list[Location]
    full_bytes: int = 0
    # Size of each delta in bytes, keyed by commit number.
    sizes: Mapping[int, int] = field(default_factory=dict)
    buckets: int = 1

    @property
    def added_bytes(self) -> int:
        return sum(self.sizes.values())

    def is_empty(self) -> bool:
        return not self.full_copy and not self.additions

    @property
    def spares_untouched(self) -> bool:
        """Whether to merge only affected keys: the table is bucketed or its deltas are small."""
        return (
            self.buckets > 1 or self.added_bytes < _SMALL_DELTA_RATIO * self.full_bytes
        )

    def lacks_buckets(self, policy: CompactionPolicy) -> bool:
        return self.buckets == 1 < policy.buckets_for(self.full_bytes)

    def needs_compaction(self, policy: CompactionPolicy) -> bool:
        threshold = policy.size_share * max(self.full_bytes, policy.floor_bytes)
        return (
            self.added_bytes > threshold
            or self.lacks_buckets(policy)
            and not policy.defers_buckets
        )


def merge_affected_keys(
    base_df: DataFrame,
    delta_df: DataFrame,
    keys_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge delta rows with the base rows matching ``keys_df``, leaving other rows unchanged.

    If the join keys are the bucketing keys, the base is not shuffled, however many keys there are.
    """
    matched_df, unmatched_df = (
        base_df.join(keys_df, keys_df.columns, how) for how in ("semi", "anti")
    )
    return merge_fn(delta_df.unionByName(matched_df)).unionByName(unmatched_df)


class TableLog:
    """Tracks a table's current base commit and the delta commits that follow it."""

    def __init__(self, spark: SparkSession, path: str):
        self.commits = CommitLog(spark, path)

    @contextmanager
    def add(
        self,
        batch: Batch | None = None,
        is_full_copy: bool = False,
        replacing: Sequence[int] = (),
    ) -> Iterator[PendingTableCommit]:
        """Commit the data written in the block, superseding any deltas listed in ``replacing``."""
        with self.commits.commit(batch) as pending:
            table_commit = PendingTableCommit(pending.folder, is_full_copy)
            yield table_commit
            metadata = pending.receipt
            size_bytes = pending.folder.size()
            if table_commit.is_full_copy:
                metadata.update(
                    full_copy=pending.number, full_bytes=size_bytes, additions=[]
                )
                metadata.update(buckets=table_commit.buckets)
            else:
                retained = [
                    delta
                    for delta in metadata.get("additions", [])
                    if delta[0] not in replacing
                ]
                metadata.update(additions=[*retained, [pending.number, size_bytes]])

    def current(self) -> TableSnapshot:
        metadata = self.commits.receipt()
        base_number = metadata.get("full_copy")
        delta_sizes = dict(metadata.get("additions", []))
        return TableSnapshot(
            full_copy=[self.commits.folder(base_number)] if base_number else [],
            additions=[self.commits.folder(number) for number in delta_sizes],
            full_bytes=metadata.get("full_bytes", 0),
            sizes=delta_sizes,
            buckets=metadata.get("buckets", 1),
        )

    def tidy(
        self,
        policy: CompactionPolicy,
        compact: Callable[[], None],
        combine_deltas: Callable[[list[Location], Location], None],
    ) -> None:
        """Run a major or minor compaction if the policy requires one.

        ``combine_deltas`` writes the rows of several delta commits to a single directory.
        """
        snapshot = self.current()
        if snapshot.needs_compaction(policy):
            compact()
        elif len(snapshot.sizes) >= policy.max_additions:
            # Skip large deltas to avoid rewriting them repeatedly.
            threshold = 2 * snapshot.added_bytes / len(snapshot.sizes)
            small_deltas = [
                number for number, size in snapshot.sizes.items() if size <= threshold
            ]
            with self.add(replacing=small_deltas) as commit:
                combine_deltas(
                    [self.commits.folder(number) for number in small_deltas],
                    commit.folder,
                )

    def superseded(self) -> list[Location]:
        """List the commits that new readers no longer need, so a retention job can expire them."""
        numbers = self.commits.numbers()
        metadata = self.commits.receipt()
        active_numbers = {
            metadata.get("full_copy"),
            *dict(metadata.get("additions", [])),
        }
        return [
            self.commits.folder(number)
            for number in numbers
            if number not in active_numbers
        ]


def read_folders(
    spark: SparkSession, locations: Sequence[Location], fields: schemas.Fields
) -> DataFrame:
    """Read zero or more Parquet directories as a single DataFrame."""
    if not locations:
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in fields.items()
        )
        # Catalyst prunes limit(0) from the plan, but not an empty range.
        return spark.range(1).selectExpr(*null_exprs).limit(0)
    return spark.read.schema(schemas.to_ddl(fields)).parquet(
        *(location.pattern for location in locations)
    )


def write_tables(output_dir: Location, tables: Mapping[str, DataFrame]) -> None:
    """Write tables concurrently, each to its own subdirectory of ``output_dir``."""
    write_tasks = (
        partial((output_dir / name).write_parquet, df) for name, df in tables.items()
    )
    run_concurrently(output_dir.spark, *write_tasks)


def write_version(df: DataFrame, output_path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame as the next Parquet version at ``output_path`` and read it back."""
    table_log = TableLog(df.sparkSession, output_path)
    with table_log.add(is_full_copy=True) as commit:
        commit.folder.write_parquet(df, *partition_by)
    (version_dir,) = table_log.current().full_copy
    return version_dir.read_parquet(df.schema).select(*df.columns)


def write_versions(
    tables: Mapping[str, DataFrame], output_path: str
) -> dict[str, DataFrame]:
    """Write several named tables as a single version at ``output_path`` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    table_log = TableLog(spark, output_path)
    with table_log.add(is_full_copy=True) as commit:
        write_tables(commit.folder, tables)
    (version_dir,) = table_log.current().full_copy
    return {
        name: (version_dir / name).read_parquet(df.schema)
        for name, df in tables.items()
    }


def write_json_version(
    df: DataFrame, output_path: str, validate: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Write a DataFrame as the next JSON Lines version at ``output_path`` and read it back.

    ``validate`` runs on the written data before it is published and can raise to abort the commit.
    """
    table_log = TableLog(df.sparkSession, output_path)
    with table_log.add(is_full_copy=True) as commit:
        commit.folder.write_json(df)
        if validate is not None:
            validate(commit.folder.read_json(df.schema))
    (version_dir,) = table_log.current().full_copy
    return version_dir.read_json(df.schema)


class AppendTable:
    """An append-only table that commits each micro-batch exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: schemas.Fields,
        policy: CompactionPolicy = CompactionPolicy(
            size_share=math.inf, bucket_bytes=math.inf
        ),
    ):
        self.spark = spark
        self.fields = fields
        self.policy = policy
        self.layers = TableLog(spark, path)

    def has(self, batch: Batch | None) -> bool:
        return self.layers.commits.has(batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, skipping the write if ``batch`` is already committed."""
        if self.has(batch):
            return
        with self.layers.add(
            batch, is_full_copy=self.layers.current().is_empty()
        ) as commit:
            commit.folder.write_parquet(df.select(*self.fields))
        self.layers.tidy(self.policy, self.compact, self._gather)

    def read(self) -> DataFrame:
        """Read a snapshot as of the latest commit; later commits do not affect the result."""
        snapshot = self.layers.current()
        return read_folders(
            self.spark, snapshot.full_copy + snapshot.additions, self.fields
        )

    def compact(self) -> None:
        df = self.read()
        with self.layers.add(is_full_copy=True) as commit:
            commit.folder.write_parquet(df)

    def _gather(self, delta_dirs: list[Location], target: Location) -> None:
        target.write_parquet(read_folders(self.spark, delta_dirs, self.fields))


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key. Upsert cost scales with batch size, not table size.

    ``merge_fn`` reduces rows to one per key and must give the same result however the rows are
    split into batches. An upsert writes its merged batch as a delta; readers merge the deltas
    with the matching base rows until a compaction persists the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: schemas.Fields,
        key_columns: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        policy: CompactionPolicy = CompactionPolicy(),
    ):
        super().__init__(spark, path, fields, policy)
        self.keys, self.merge = key_columns, merge_fn

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        self.append(self.merge(df.select(*self.fields)), batch)

    def read(self) -> DataFrame:
        return self._merged(self.layers.current())

    def compact(self) -> None:
        snapshot = self.layers.current()
        with self.layers.add(is_full_copy=True) as commit:
            commit.buckets = self.policy.buckets_for(
                snapshot.full_bytes + snapshot.added_bytes
            )
            BucketSpec(self.keys, commit.buckets).write(
                commit.folder, self._merged(snapshot)
            )

    def _merged(self, snapshot: TableSnapshot) -> DataFrame:
        delta_df = read_folders(self.spark, snapshot.additions, self.fields)
        if not snapshot.full_copy:
            return delta_df
        base_df = BucketSpec(self.keys, snapshot.buckets).read(
            *snapshot.full_copy, self.fields
        )
        if not snapshot.additions:
            return base_df
        if snapshot.spares_untouched:
            return merge_affected_keys(
                base_df, delta_df, delta_df.select(*self.keys), self.merge
            )
        return self.merge(base_df.unionByName(delta_df))
