"""Read repository checkouts from folders that are accessible to every executor.

Spark's built-in file sources are unsuitable because they silently skip empty files and names that
start with ``_`` or ``.``, including ``__init__.py``. This module instead lists folders
breadth-first and distributes both the listing of each level and the file reads across all tasks,
so that one very large checkout does not become a straggler.
"""

import os
import posixpath
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.session import estimate_task_count
from codeweft.storage.scratch import materialize_with_metric

ErrorTypes = tuple[type[OSError], ...]

MISSING_PATH_ERRORS = (FileNotFoundError, NotADirectoryError)
FILES_SCHEMA = "repo_id STRING, file_path STRING, absolute_path STRING, content BINARY"
_LOCATION_COLUMNS = ["repo_id", "root", "file_path"]
_ENTRY_SCHEMA = pa.schema(dict.fromkeys([*_LOCATION_COLUMNS, "kind"], pa.string()))
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_BATCH = 64
_PATHS_PER_TASK = 5000
_ROOT_ERRORS = {"missing": FileNotFoundError, "not a folder": NotADirectoryError}


def default_repo_id(root: str) -> str:
    """Derive a repository ID from the name of the checkout's root folder."""
    return posixpath.basename(open_file_system(root)[1].rstrip("/")) or "repository"


def create_checkout_roots_df(
    spark: SparkSession, roots: Mapping[str, str]
) -> DataFrame:
    """Build the input DataFrame for ``read_checkouts`` from a map of repository IDs to folders."""
    folders = [
        root if _is_uri(root) else open_file_system(root)[1] for root in roots.values()
    ]
    table = pa.table([list(roots), folders], schema=pa.schema(list(_ENTRY_SCHEMA)[:2]))
    return spark.createDataFrame(table)


def open_file_system(root: str) -> tuple[fs.FileSystem, str]:
    """Split a path or URI into its file system and the absolute path within it."""
    if _is_uri(root):
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), os.path.abspath(os.path.expanduser(root))


def read_checkouts(
    roots_df: DataFrame,
    keep: Callable[[Column], Column],
    folder_filter: Callable[[Column], Column] = lambda path: F.lit(True),
    skipping: ErrorTypes = (OSError,),
) -> DataFrame:
    """Read ``repo_id``, ``file_path``, ``absolute_path`` and ``content`` under each ``root``.

    ``keep`` and ``folder_filter`` filter files and folders, respectively, by relative path before
    they are opened. Symlinks to folders are not followed. A deleted or unreadable file has null
    content, and a subfolder is skipped if listing it raises one of the errors in ``skipping``.
    A root that is missing or not a folder raises, so it is not mistaken for an empty checkout.
    """
    kind, path = F.col("kind"), F.col("file_path")
    entry_filter = (
        F.when(kind == "folder", folder_filter(path))
        .when(kind == "file", keep(path))
        .otherwise(True)
    )
    metrics_expr = F.struct(
        F.count_if(kind == "folder").alias("folders"),
        F.count_if(kind == "file").alias("files"),
        F.min(F.when(kind.isin(*_ROOT_ERRORS), F.struct("root", "kind"))).alias(
            "bad_root"
        ),
    )

    folders_df = roots_df.select("repo_id", "root", F.lit("").alias("file_path"))
    files_df = folders_df.limit(0)
    entry_ddl = ", ".join(f"{name} STRING" for name in _ENTRY_SCHEMA.names)
    num_folders, num_files = roots_df.count(), 0
    while num_folders:
        listing_df = _spread(folders_df, num_folders).mapInArrow(
            partial(_list_folders, skipping), entry_ddl
        )
        entries_df, metrics = materialize_with_metric(
            listing_df.where(entry_filter), metrics_expr
        )
        if bad_root := metrics["bad_root"]:
            raise _build_root_error(*bad_root)
        files_df = files_df.union(
            entries_df.where(kind == "file").select(*_LOCATION_COLUMNS)
        )
        folders_df = entries_df.where(kind == "folder").select(*_LOCATION_COLUMNS)
        num_folders = metrics["folders"]
        num_files = num_files + metrics["files"]
    return read_files(files_df, num_files)


def read_files(locations_df: DataFrame, num_files: int) -> DataFrame:
    """Read the ``num_files`` files identified by ``repo_id``, ``root`` and ``file_path``."""
    return _spread(locations_df, num_files).mapInArrow(
        lambda batches: read_file_batches(_iter_rows(batches)), FILES_SCHEMA
    )


def validate_root(root: str) -> None:
    """Raise if a checkout's root is missing or not a folder."""
    if reason := _check_root(*open_file_system(root)):
        raise _build_root_error(root, reason)


def list_folder(root: str, folder: str) -> list[tuple[str, str]]:
    """List a checkout folder as ``(name, kind)`` pairs. A deleted subfolder is treated as empty."""
    if not folder:
        validate_root(root)
    system, base_path = open_file_system(root)
    try:
        return _list_children(
            system, posixpath.normpath(posixpath.join(base_path, folder))
        )
    except MISSING_PATH_ERRORS:
        validate_root(root)
        return []


def _spread(locations_df: DataFrame, num_paths: int) -> DataFrame:
    num_tasks = estimate_task_count(
        locations_df.sparkSession, num_paths, _PATHS_PER_TASK
    )
    return locations_df.select(*_LOCATION_COLUMNS).repartition(
        num_tasks, *_LOCATION_COLUMNS
    )


def _is_uri(root: str) -> bool:
    return ":/" in root and not root.startswith("/")


def _check_root(system: fs.FileSystem, folder: str) -> str | None:
    reason_by_type = {fs.FileType.Directory: None, fs.FileType.NotFound: "missing"}
    return reason_by_type.get(system.get_file_info(folder).type, "not a folder")


def _build_root_error(root: str, reason: str) -> OSError:
    return _ROOT_ERRORS[reason](f"checkout root is {reason}: {root}")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _resolve_locations(
    locations: Iterable[dict],
) -> Iterator[tuple[dict, fs.FileSystem, str]]:
    fs_cache = {}
    for location in locations:
        if location["root"] not in fs_cache:
            fs_cache[location["root"]] = open_file_system(location["root"])
        system, base_path = fs_cache[location["root"]]
        yield location, system, posixpath.normpath(
            posixpath.join(base_path, location["file_path"])
        )


def _list_folders(
    skipping: ErrorTypes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for folder in _resolve_locations(_iter_rows(batches))
        for entry in _iter_folder_entries(*folder, skipping)
    )
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)


def _iter_folder_entries(
    location: dict, system: fs.FileSystem, folder: str, skipping: ErrorTypes
) -> Iterator[dict]:
    is_root = not location["file_path"]
    if is_root and (reason := _check_root(system, folder)):
        yield {**location, "kind": reason}
        return
    try:
        children = _list_children(system, folder)
    except skipping:
        if is_root:
            raise
        return
    for name, kind in children:
        yield {
            **location,
            "file_path": posixpath.join(location["file_path"], name),
            "kind": kind,
        }


def _list_children(system: fs.FileSystem, folder: str) -> list[tuple[str, str]]:
    """List a folder's files and non-symlink subfolders. Only local file systems have symlinks."""
    if not isinstance(system, fs.LocalFileSystem):
        infos = system.get_file_info(fs.FileSelector(folder))
        return [
            (info.base_name, "file" if info.is_file else "folder") for info in infos
        ]
    with os.scandir(os.fsencode(folder)) as entries:
        return [
            (
                entry.name.decode(errors="replace"),
                "folder" if entry.is_dir() else "file",
            )
            for entry in entries
            if entry.is_dir(follow_symlinks=False) or os.path.isfile(entry.path)
        ]


def read_file_batches(file_locations: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Read the given files into Arrow batches matching ``FILES_SCHEMA``. Runs within a task."""
    for chunk in batched(_resolve_locations(file_locations), _FILES_PER_BATCH):
        locations, file_systems, paths = zip(*chunk)
        yield pa.record_batch(
            {
                "repo_id": [location["repo_id"] for location in locations],
                "file_path": [location["file_path"] for location in locations],
                "absolute_path": paths,
                "content": pa.array(
                    map(_try_read_bytes, file_systems, paths), pa.binary()
                ),
            }
        )


def _try_read_bytes(system: fs.FileSystem, path: str) -> bytes | None:
    try:
        with system.open_input_file(path) as stream:
            return stream.read()
    except OSError:
        return None
