"""Helpers for building small tables and comparing results."""

import inspect
import math
import re
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from codeweft import schemas
from tests.models import analytics, audits, ingestion, log, programs, sources

MODELS = {
    name: function
    for module in (sources, programs, log, ingestion, audits, analytics)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}


def make_arrow_table(rows, fields):
    """Build an Arrow table from dicts or tuples. Missing dict keys become nulls."""
    ddl = fields if isinstance(fields, str) else schemas.to_ddl(fields)
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        dict(row) if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, rows, fields):
    return spark.createDataFrame(make_arrow_table(rows, fields))


def write_table(path, rows, fields):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, fields), path)
    return str(path)


def write_files(root, contents):
    """Write files under ``root``, skipping entries whose content is None."""
    root.mkdir(parents=True, exist_ok=True)
    for path, content in contents.items():
        if content is not None:
            (root / path).parent.mkdir(parents=True, exist_ok=True)
            (root / path).write_bytes(content)
    return root


def collect_tuples(result):
    """Return the rows of a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        _plain(row) for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def _plain(value):
    if isinstance(value, list | tuple):
        return tuple(map(_plain, value))
    if isinstance(value, dict):
        return _plain(list(value.values()))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def assert_same_rows(result, expected):
    """Assert that rows match as multisets, comparing floats with a tolerance.

    Rows must be identifiable by their non-float columns.
    """
    actual_counts = Counter(collect_tuples(result))
    expected_counts = Counter(map(_plain, expected))
    unexpected, missing = (
        sorted(rows.elements(), key=_exact_part)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    rows_match = len(unexpected) == len(missing) and all(
        map(_close, unexpected, missing)
    )
    assert (
        rows_match
    ), f"{len(unexpected)} unexpected: {unexpected[:2]}; {len(missing)} missing: {missing[:2]}"


def _exact_part(row):
    return repr([value for value in row if not isinstance(value, float)])


def _close(left, right):
    return len(left) == len(right) and all(
        math.isclose(a, b, rel_tol=1e-9) if type(a) is type(b) is float else a == b
        for a, b in zip(left, right)
    )


def get_physical_plan(df):
    """Execute a query and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_shuffled_scans(df):
    """Execute a query and return the file scans that are shuffled with no prior semi join."""
    scans, ancestors = [], []
    for line in get_physical_plan(df).splitlines():
        depth = len(re.match(r"[ :+|-]*", line)[0])
        ancestors = [entry for entry in ancestors if entry[0] < depth] + [(depth, line)]
        operators = re.findall(
            "Exchange hash|LeftSemi", " ".join(text for _, text in ancestors)
        )
        if "FileScan" in line and operators[-1:] == ["Exchange hash"]:
            scans.append(line)
    return scans
