"""Spark data source for repository checkouts: ``spark.read.format("checkouts").load(root)``.

Options:

- ``repo_id`` is the ID of the checkout at the loaded path. Defaults to the folder name.
- ``roots`` is a JSON object that maps multiple repository IDs to their root folders.
- ``names`` and ``skip_folders`` are slash-separated, case-insensitive glob patterns for the files
  to include and the folders to exclude, respectively.
- ``partitions`` is the minimum number of partitions, provided there are enough splits.
- ``planned_folders`` is the maximum number of folders listed during planning. Tasks traverse the
  remaining folders.
- ``push_filters`` enables filter pushdown on ``repo_id`` and ``file_path`` to prune folder
  listings. Reload the DataFrame for each filter: Spark 4.1 caches pushed filters on the loaded
  DataFrame and would apply them to every other query on it. It is therefore disabled by default.
"""

import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringEndsWith,
    StringStartsWith,
)

from codeweft.sources.checkouts import (
    FILES_SCHEMA,
    default_repo_id,
    list_folder,
    read_file_batches,
)

_FILES_PER_SPLIT = 500
_SPLITS_PER_PARTITION = 200
_LISTING_THREADS = 16
_FILTER_PREDICATES = {
    EqualTo: str.__eq__,
    In: lambda value, values: value in values,
    StringStartsWith: str.startswith,
    StringEndsWith: str.endswith,
}


def register_checkout_source(spark: SparkSession) -> None:
    """Register the ``checkouts`` format and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(CheckoutSource)


class CheckoutSource(DataSource):
    """Data source equivalent of ``read_checkouts``. Fails if a root is missing or not a folder."""

    @classmethod
    def name(cls) -> str:
        return "checkouts"

    def schema(self) -> str:
        return FILES_SCHEMA

    def reader(self, schema) -> "CheckoutReader":
        pushdown_enabled = self.options.get("push_filters", "false").lower() == "true"
        return (_FilterPushdownReader if pushdown_enabled else CheckoutReader)(
            self.options
        )


class _ScanSplit(NamedTuple):
    """A folder to scan recursively or, if ``share`` is set, one hash shard of its direct files."""

    repo_id: str
    root: str
    folder: str = ""
    share: tuple[int, int] | None = None


class CheckoutReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self._roots = json.loads(options.get("roots", "{}"))
        if path := options.get("path"):
            self._roots[options.get("repo_id") or default_repo_id(path)] = path
        elif "roots" not in options:
            raise ValueError("give a checkout's path, or several as the option roots")
        self._names = options.get("names", "*").casefold().split("/")
        self._skipped = options.get("skip_folders", "").casefold().split("/")
        self._partitions = int(options.get("partitions", 16))
        self._planned_folders = int(options.get("planned_folders", 20_000))
        self._filters = {"repo_id": [], "file_path": []}

    def partitions(self) -> list[InputPartition]:
        """List folders breadth-first to divide large checkouts and folders into many splits."""
        pending = [
            _ScanSplit(*root)
            for root in self._roots.items()
            if self._admits("repo_id", root[0])
        ]
        splits, budget = [], self._planned_folders
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            while pending and budget > 0:
                level, pending, budget = (
                    pending[:budget],
                    pending[budget:],
                    budget - len(pending),
                )
                for split, (paths, child_splits) in zip(
                    level, pool.map(self._list, level)
                ):
                    num_shards = -(-len(paths) // _FILES_PER_SPLIT)
                    splits += [
                        split._replace(share=(shard, num_shards))
                        for shard in range(num_shards)
                    ]
                    pending += child_splits
        splits += pending
        num_partitions = max(
            1, min(self._partitions, len(splits)), len(splits) // _SPLITS_PER_PARTITION
        )
        return [
            InputPartition(splits[i::num_partitions]) for i in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return read_file_batches(self._places(list(partition.value)))

    def _places(self, splits: list[_ScanSplit]) -> Iterator[dict]:
        while splits:
            paths, child_splits = self._list(split := splits.pop())
            shard, num_shards = split.share or (0, 1)
            splits += [] if split.share else child_splits
            for path in paths:
                if zlib.crc32(path.encode()) % num_shards == shard:
                    yield {
                        "repo_id": split.repo_id,
                        "root": split.root,
                        "file_path": path,
                    }

    def _list(self, split: _ScanSplit) -> tuple[list[str], list[_ScanSplit]]:
        """Return a folder's matching files and a split for each subfolder that is not pruned."""
        paths, child_splits = [], []
        for name, kind in list_folder(split.root, split.folder):
            path = posixpath.join(split.folder, name)
            if (
                kind == "file"
                and _matches_any_glob(name, self._names)
                and self._admits("file_path", path)
            ):
                paths.append(path)
            elif (
                kind == "folder"
                and not _matches_any_glob(name, self._skipped)
                and self._may_hold(path)
            ):
                child_splits.append(_ScanSplit(split.repo_id, split.root, path))
        return paths, child_splits

    def _admits(self, column: str, value: str) -> bool:
        return all(
            _FILTER_PREDICATES[type(f)](value, f.value) for f in self._filters[column]
        )

    def _may_hold(self, folder: str) -> bool:
        def may_match(f: Filter) -> bool:
            if isinstance(f, StringStartsWith) and f"{folder}/".startswith(f.value):
                return True
            paths = filter(None, f.value) if isinstance(f, In) else [f.value]
            return isinstance(f, StringEndsWith) or any(
                p.startswith(f"{folder}/") for p in paths
            )

        return all(map(may_match, self._filters["file_path"]))


class _FilterPushdownReader(CheckoutReader):
    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Store the filters that can prune listings or reads. Spark still evaluates all filters."""
        for f in filters:
            if type(f) in _FILTER_PREDICATES and f.attribute[0] in self._filters:
                self._filters[f.attribute[0]].append(f)
        return filters


def _matches_any_glob(name: str, patterns: list[str]) -> bool:
    return any(fnmatchcase(name.casefold(), pattern) for pattern in patterns)
