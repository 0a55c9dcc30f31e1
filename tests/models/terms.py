"""Plain-Python reference implementations of ID generation, timestamp parsing and decoding."""

import hashlib
import json
import posixpath
import re
from collections import defaultdict
from datetime import UTC, datetime
from functools import cached_property

import pyarrow.parquet as pq

NODES = "cpg.nodes"
EDGES = "cpg.edges"
METADATA = "cpg.metadata"
ERRORS = "cpg.errors"
EDGE_TYPES = ("ast", "cfg", "dfg", "call")
EDGE_TOTAL_COLUMNS = " ".join(f"total_{edge_type}_edges" for edge_type in EDGE_TYPES)
ENVELOPE_COLUMNS = (
    "schema_version event_time topic repo_id file_id file_path file_hash parse_status"
)
PROVENANCE_COLUMNS = "repo_id file_id file_path file_hash event_time"
SPAN_COLUMNS = "line_number col_offset end_lineno end_col_offset"
LOG_POSITION_COLUMNS = "topic partition_no record_offset"
MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)


class Row(dict):
    """A dict with attribute access. Missing attributes return None."""

    __getattr__ = dict.get

    def pick(self, columns):
        return tuple(self.get(name) for name in columns.split())


class Tables:
    """Lazily load the Parquet tables in a data directory as lists of rows."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        rows = [
            Row(row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows

    @cached_property
    def events(self):
        return sorted(map(decode, self.topic_log), key=lambda event: event.arrival)

    def sound(self, *topics):
        return [e for e in self.events if e.topic in topics and e.reason is None]

    @cached_property
    def complete(self):
        return [e for e in self.events if e.is_complete]

    @cached_property
    def nodes(self):
        return {row.node_id: row for row in self.graph_nodes}

    @cached_property
    def edges(self):
        return {row.edge_id: row for row in self.graph_edges}

    @cached_property
    def files(self):
        return {row.file_id: row for row in self.graph_files}


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def distinct_non_null(values):
    return {value for value in values if value is not None}


def sum_or_null(values):
    values = list(values)
    return None if None in values else sum(values)


def sql_not_equal(a, b):
    return a is not None and b is not None and a != b


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def content_hash(content):
    return "" if content is None else hashlib.sha256(content).hexdigest()


def normal(path):
    return posixpath.normpath(re.sub(r"[\\/]+", "/", path))


def hash_labelled_parts(**parts):
    return sha256_hex("\x1f".join(f"{label}={value}" for label, value in parts.items()))


def file_id(repo, path):
    return "file_" + hash_labelled_parts(repo=repo, path=normal(path))


def edge_id(repo, file, path, kind, source, target, site):
    file_parts = {"repo": repo, "file": file, "path": normal(path)}
    return "edge_" + hash_labelled_parts(
        **file_parts, type=kind, source=source, target=target, occurrence=site
    )


def parse_timestamp(text):
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
    if not isinstance(text, str) or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        return datetime.fromisoformat(text).astimezone(UTC)
    except ValueError:
        return None


def _reject_json_constant(constant):
    raise ValueError(constant)


def strict_json(text):
    return json.loads(text, parse_constant=_reject_json_constant)


def parse_json_object(text):
    try:
        value = strict_json(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def extract_integers(value):
    if isinstance(value, dict | list):
        items = value.values() if isinstance(value, dict) else value
        return [number for item in items for number in extract_integers(item)]
    return [value] if type(value) is int else []


def _to_compact_json(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _int_or_null(value, bits):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def decode(record):
    raw = parse_json_object(record.record_value)
    payload = Row(raw or {})
    properties = Row(payload.properties if isinstance(payload.properties, dict) else {})
    edge_totals = Row(
        payload.total_edges if isinstance(payload.total_edges, dict) else {}
    )
    string_fields = f"{ENVELOPE_COLUMNS} node_id edge_id source_id target_id parser_version error_type"
    property_fields = (
        "code_snippet child_type exception_type variable_name callee_name call_site_id"
    )
    duration = payload.parse_duration_ms
    event = Row(
        {name: _to_compact_json(payload.get(name)) for name in string_fields.split()}
        | {
            name: _to_compact_json(properties.get(name))
            for name in property_fields.split()
        }
        | {
            name: _int_or_null(properties.get(name), 32)
            for name in f"{SPAN_COLUMNS} call_site_line".split()
        }
        | {
            name: _int_or_null(payload.get(name), 64)
            for name in ("file_size_bytes", "total_nodes")
        }
        | {
            f"total_{name}_edges": _int_or_null(edge_totals.get(name), 64)
            for name in EDGE_TYPES
        }
        | record,
        raw=raw,
        arrival=record.pick("logged_at record_offset partition_no topic"),
        event_ts=parse_timestamp(payload.event_time),
        ast_label=_to_compact_json(payload.label),
        edge_type=_to_compact_json(payload.type),
        node_type=_to_compact_json(properties.type),
        node_name=_to_compact_json(properties.name),
        scope_name=_to_compact_json(properties.scope),
        sequence_no=_int_or_null(properties.sequence, 32),
        is_external=(
            properties.is_external if type(properties.is_external) is bool else None
        ),
        parse_duration_ms=float(duration) if type(duration) in (int, float) else None,
    )
    id_fields = {NODES: "node_id", EDGES: "edge_id source_id target_id"}.get(
        record.topic, ""
    )
    reject_conditions = {
        "no_value": record.record_value is None,
        "not_object": raw is None,
        "no_id": None in event.pick(f"file_id {id_fields}"),
        "bad_time": event.event_ts is None,
        "no_properties": id_fields and not isinstance(payload.properties, dict),
    }
    required_fields = f"""{ENVELOPE_COLUMNS} file_size_bytes total_nodes {EDGE_TOTAL_COLUMNS}
        parser_version parse_duration_ms"""
    event["reason"] = first_matching_label(reject_conditions, None)
    event["is_complete"] = (
        record.topic == payload.topic == METADATA
        and None not in event.pick(required_fields)
    )
    return event


def first_matching_label(conditions, default):
    return next((label for label, matches in conditions.items() if matches), default)
