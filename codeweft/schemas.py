"""Explicit schemas for events and tables. The library never uses schema inference."""

from collections.abc import Mapping

type Fields = Mapping[str, str]

EVENT_SCHEMA_VERSION = "1.0"
SNAPSHOT_SCHEMA_VERSION = "2.0"

FUNCTION_TYPES = ("FunctionDef", "AsyncFunctionDef")
EDGE_FAMILIES = ("ast", "cfg", "dfg", "call")
EDGE_TYPES = (
    "AST_CHILD",
    "CFG_NEXT",
    "CFG_BRANCH_TRUE",
    "CFG_BRANCH_FALSE",
    "CFG_EXCEPT",
    "DFG_USE",
    "CALL",
    "CALL_EXTERNAL",
)
EDGE_TOTALS = {family: f"total_{family}_edges" for family in EDGE_FAMILIES}


def to_ddl(fields: Fields) -> str:
    """Render fields as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def to_struct_type(fields: Fields) -> str:
    """Render fields as a ``STRUCT<...>`` type string."""
    return f"STRUCT<{to_ddl(fields)}>"


# Events

ENVELOPE_FIELDS = {
    "schema_version": "STRING",
    "event_time": "STRING",
    "topic": "STRING",
    "repo_id": "STRING",
    "file_id": "STRING",
    "file_path": "STRING",
    "file_hash": "STRING",
    "parse_status": "STRING",
}
SPAN_FIELDS = {
    "line_number": "INT",
    "col_offset": "INT",
    "end_lineno": "INT",
    "end_col_offset": "INT",
}
NODE_PROPERTIES = {
    "type": "STRING",
    **SPAN_FIELDS,
    "name": "STRING",
    "code_snippet": "STRING",
    "scope": "STRING",
}
EDGE_PROPERTIES = {
    "child_type": "STRING",
    "sequence": "INT",
    "exception_type": "STRING",
    "variable_name": "STRING",
    "callee_name": "STRING",
    "call_site_id": "STRING",
    "call_site_line": "INT",
    "is_external": "BOOLEAN",
}
NODE_PAYLOAD = {
    "node_id": "STRING",
    "label": "STRING",
    "properties": to_struct_type(NODE_PROPERTIES),
}
EDGE_PAYLOAD = {
    "edge_id": "STRING",
    "type": "STRING",
    "source_id": "STRING",
    "target_id": "STRING",
    "properties": to_struct_type(EDGE_PROPERTIES),
}
METADATA_PAYLOAD = {
    "file_size_bytes": "BIGINT",
    "total_nodes": "BIGINT",
    "total_edges": to_struct_type(dict.fromkeys(EDGE_FAMILIES, "BIGINT")),
    "parser_version": "STRING",
    "parse_duration_ms": "DOUBLE",
}
ERROR_PAYLOAD = {
    "error_type": "STRING",
    "error_message": "STRING",
    "line_number": "INT",
    "col_offset": "INT",
}

_RENAMED_PROPERTIES = {
    "type": "node_type",
    "name": "node_name",
    "scope": "scope_name",
    "sequence": "sequence_no",
}


def property_column(name: str) -> str:
    """Return the table column name for a node or edge property."""
    return _RENAMED_PROPERTIES.get(name, name)


# Tables

REPO_FILES = {"repo_id": "STRING", "file_path": "STRING", "content": "BINARY"}
FILE_EDITS = {
    "edit_id": "BIGINT",
    "repo_id": "STRING",
    "file_path": "STRING",
    "edited_at": "TIMESTAMP",
    "content": "BINARY",
}
PUBLISH_REQUESTS = {
    "request_id": "BIGINT",
    "repo_id": "STRING",
    "paths": "ARRAY<STRING>",
    "requested_at": "TIMESTAMP",
}
RECORD_POSITION = {"topic": "STRING", "partition_no": "INT", "record_offset": "BIGINT"}
TOPIC_LOG = {
    **RECORD_POSITION,
    "logged_at": "TIMESTAMP",
    "record_key": "STRING",
    "record_value": "STRING",
}
HEADERS = {"headers": "ARRAY<STRUCT<key: STRING, value: BINARY>>"}
DEAD_LETTERS = {**TOPIC_LOG, "reason": "STRING"}

# Sort key that defines the arrival order of records.
ARRIVAL_ORDER_FIELDS = {
    "logged_at": "TIMESTAMP",
    "record_offset": "BIGINT",
    "partition_no": "INT",
    "topic": "STRING",
}
# Sort key that orders versions of the same entity. Nulls sort first.
RECENCY_FIELDS = {
    "event_ts": "TIMESTAMP",
    "arrival": to_struct_type(ARRIVAL_ORDER_FIELDS),
}

PROVENANCE = {
    "repo_id": "STRING",
    "file_id": "STRING",
    "file_path": "STRING",
    "file_hash": "STRING",
    "event_time": "STRING",
}
GRAPH_NODES = {
    "node_id": "STRING",
    **PROVENANCE,
    "is_placeholder": "BOOLEAN",
    "is_external": "BOOLEAN",
    "ast_label": "STRING",
    **{property_column(name): data_type for name, data_type in NODE_PROPERTIES.items()},
}
GRAPH_EDGES = {
    "edge_id": "STRING",
    "edge_type": "STRING",
    "source_id": "STRING",
    "target_id": "STRING",
    **PROVENANCE,
    **{property_column(name): data_type for name, data_type in EDGE_PROPERTIES.items()},
}
FILE_TOTALS = {"total_nodes": "BIGINT", **dict.fromkeys(EDGE_TOTALS.values(), "BIGINT")}
GRAPH_FILES = {
    "file_id": "STRING",
    **PROVENANCE,
    "parse_status": "STRING",
    "file_size_bytes": "BIGINT",
    **FILE_TOTALS,
    "parser_version": "STRING",
}
METADATA_DOCS = {"document_id": "STRING", **ENVELOPE_FIELDS, **METADATA_PAYLOAD}
AUDIT_TARGETS = {
    "audit_id": "BIGINT",
    "file_path": "STRING",
    "repo_id": "STRING",
    "file_id": "STRING",
    "checkpoint_dir": "STRING",
}
CHECKPOINT_FILES = {
    "checkpoint_dir": "STRING",
    "file_path": "STRING",
    "content": "STRING",
    "modified_at": "TIMESTAMP",
}
REPLAY_SNAPSHOTS = {"run_id": "BIGINT", "phase": "STRING", "snapshot_json": "STRING"}


# Snapshots


def _element_summary_fields(element_type: str) -> Fields:
    return {
        f"{element_type}s": "BIGINT",
        f"distinct_{element_type}_ids": "BIGINT",
        f"duplicate_{element_type}_ids": "BIGINT",
        f"{element_type}_file_hashes": "ARRAY<STRING>",
    }


SNAPSHOT_DOCUMENT = {"_id": "STRING", **ENVELOPE_FIELDS, **METADATA_PAYLOAD}
SNAPSHOT_SECTIONS = {
    "target": {"repo_id": "STRING", "file_id": "STRING", "file_path": "STRING"},
    "graph": {
        "file_id": "STRING",
        "source_file_count": "BIGINT",
        "source_file": to_struct_type(GRAPH_FILES),
        **_element_summary_fields("node"),
        **_element_summary_fields("edge"),
        "edge_types": "MAP<STRING, BIGINT>",
    },
    "docs": {
        "document_count": "BIGINT",
        "documents": f"ARRAY<{to_struct_type(SNAPSHOT_DOCUMENT)}>",
        "duplicate_file_ids": "BIGINT",
        "collection_document_count": "BIGINT",
        "collection_fingerprint": "STRING",
    },
    "checkpoint": {
        "exists": "BOOLEAN",
        "offset_batches": "ARRAY<BIGINT>",
        "committed_batches": "ARRAY<BIGINT>",
        "latest_committed_batch": "BIGINT",
        "committed_offsets": "VARIANT",
        "committed_offset_total": "BIGINT",
        "pending_offset_batches": "ARRAY<BIGINT>",
        "errors": "ARRAY<STRING>",
    },
}
SNAPSHOT = {
    "schema_version": "STRING",
    "captured_at": "STRING",
    **{name: to_struct_type(fields) for name, fields in SNAPSHOT_SECTIONS.items()},
}
