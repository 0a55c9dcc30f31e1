"""Reference models for the merge and streaming queries, applying records one at a time."""

import json
from datetime import timedelta

from tests.models.terms import (
    EDGE_TOTAL_COLUMNS,
    EDGES,
    ENVELOPE_COLUMNS,
    ERRORS,
    METADATA,
    NODES,
    MIN_TIMESTAMP,
    LOG_POSITION_COLUMNS,
    PROVENANCE_COLUMNS,
    SPAN_COLUMNS,
    Row,
    sql_not_equal,
    first_matching_label,
    group_by,
    parse_timestamp,
    sum_or_null,
)

DOCUMENT_COLUMNS = f"{ENVELOPE_COLUMNS} file_size_bytes total_nodes {EDGE_TOTAL_COLUMNS} parser_version parse_duration_ms"
STORED_PROPERTIES = {
    "file": "",
    "node": f"type {SPAN_COLUMNS} name code_snippet scope",
    "edge": """child_type sequence exception_type variable_name callee_name call_site_id
        call_site_line is_external""",
}
PROPERTY_TO_COLUMN = {
    "type": "node_type",
    "name": "node_name",
    "scope": "scope_name",
    "sequence": "sequence_no",
}


def _get_event_time(row):
    return parse_timestamp(row.event_time) or MIN_TIMESTAMP


def _classify_revision(event, state):
    if state is None:
        return "first_load"
    cases = {
        "same_hash": event.file_hash is not None and event.file_hash == state.file_hash,
        "newer": MIN_TIMESTAMP < _get_event_time(state) < event.event_ts,
    }
    return first_matching_label(cases, "rejected")


def _get_accepted_events(tables, topic):
    return [
        e
        for e in tables.sound(topic)
        if _classify_revision(e, tables.files.get(e.file_id)) != "rejected"
    ]


def _iter_events_with_state(tables):
    """Yield each event, the file state at its arrival and whether the event is accepted."""
    states = dict(tables.files)
    for event in tables.sound(NODES, EDGES, METADATA):
        state = states.get(event.file_id)
        if event.topic != METADATA:
            yield event, state, _classify_revision(event, state) != "rejected"
        elif state is None or _get_event_time(state) <= event.event_ts:
            states[event.file_id] = event
            yield event, state, True
        else:
            yield event, state, False


def guard_revisions(tables):
    for event in tables.sound(NODES, EDGES):
        status = _classify_revision(event, tables.files.get(event.file_id))
        yield *event.pick(
            f"{LOG_POSITION_COLUMNS} file_id"
        ), status, status != "rejected"


def merge_nodes(tables):
    nodes = dict(tables.nodes)
    for event in _get_accepted_events(tables, NODES):
        is_external = nodes.get(event.node_id, Row()).is_external
        nodes[event.node_id] = Row(event, is_placeholder=False, is_external=is_external)
    columns = f"""node_id {PROVENANCE_COLUMNS} is_placeholder is_external ast_label node_type {SPAN_COLUMNS}
        node_name code_snippet scope_name"""
    return [node.pick(columns) for node in nodes.values()]


def merge_edges(tables):
    edges = tables.edges | {
        event.edge_id: event for event in _get_accepted_events(tables, EDGES)
    }
    columns = f"""edge_id edge_type source_id target_id {PROVENANCE_COLUMNS} child_type sequence_no
        exception_type variable_name callee_name call_site_id call_site_line is_external"""
    return [edge.pick(columns) for edge in edges.values()]


def merge_edge_endpoints(tables):
    upserted_nodes = {}
    for event in _get_accepted_events(tables, EDGES):
        for node_id, is_external in (
            (event.source_id, False),
            (event.target_id, event.is_external),
        ):
            placeholder = Row(node_id=node_id, is_placeholder=True)
            node = upserted_nodes.setdefault(
                node_id,
                Row(
                    tables.nodes.get(node_id, placeholder),
                    created=node_id not in tables.nodes,
                ),
            )
            if is_external:
                node.update(
                    is_external=True, is_placeholder=False, node_name=event.callee_name
                )
            else:
                null_columns = [
                    name
                    for name in ("repo_id", "file_id", "file_path")
                    if node.get(name) is None
                ]
                node.update(
                    {name: event[name] for name in (*null_columns, "file_hash")}
                )
    columns = """node_id created is_placeholder is_external node_name
        repo_id file_id file_path file_hash"""
    return [node.pick(columns) for node in upserted_nodes.values()]


def get_merged_file_states(tables):
    accepted_events = (
        event
        for event, _, is_accepted in _iter_events_with_state(tables)
        if is_accepted and event.topic == METADATA
    )
    return tables.files | {event.file_id: event for event in accepted_events}


def merge_file_states(tables):
    columns = f"""file_id repo_id file_path file_hash event_time parse_status file_size_bytes
        total_nodes {EDGE_TOTAL_COLUMNS} parser_version"""
    for file_id, state in get_merged_file_states(tables).items():
        cases = {
            "inserted": file_id not in tables.files,
            "kept": state is tables.files.get(file_id),
        }
        yield *state.pick(columns), first_matching_label(cases, "updated")


def purge_stale_revisions(tables):
    def is_stale(element):
        state = tables.files.get(element.file_id, Row())
        is_superseded = state.parse_status == "success" and sql_not_equal(
            state.file_hash, element.file_hash
        )
        return is_superseded and not MIN_TIMESTAMP < _get_event_time(
            state
        ) < _get_event_time(element)

    stale_node_ids = {node.node_id for node in tables.nodes.values() if is_stale(node)}
    yield from (
        ("node", *tables.nodes[node_id].pick("node_id file_id file_hash"), "stale")
        for node_id in stale_node_ids
    )
    for edge in tables.edges.values():
        cases = {
            "stale": is_stale(edge),
            "detached": {edge.source_id, edge.target_id} & stale_node_ids,
        }
        if reason := first_matching_label(cases, None):
            yield "edge", *edge.pick("edge_id file_id file_hash"), reason


def replay_graph_in_arrival_order(tables):
    accepted_events = group_by(
        (
            event
            for event, _, is_accepted in _iter_events_with_state(tables)
            if is_accepted
        ),
        "file_id",
    )
    stored_nodes = group_by(tables.graph_nodes, "file_id")
    stored_edges = group_by(tables.graph_edges, "file_id")
    for file_id in {*accepted_events, *stored_nodes, *stored_edges} - {None}:
        nodes = {
            n.node_id: (n.file_hash, bool(n.is_placeholder))
            for n in stored_nodes[file_id]
        }
        edges = {edge.edge_id: edge for edge in stored_edges[file_id]}
        for event in accepted_events[file_id]:
            if event.topic == NODES:
                nodes[event.node_id] = event.file_hash, False
            elif event.topic == EDGES:
                edges[event.edge_id] = event
                for endpoint in [event.source_id] + [event.target_id] * (
                    not event.is_external
                ):
                    nodes[endpoint] = (
                        event.file_hash,
                        nodes.get(endpoint, (None, True))[1],
                    )
            elif event.parse_status == "success":
                stale_node_ids = {
                    key
                    for key, (file_hash, _) in nodes.items()
                    if sql_not_equal(file_hash, event.file_hash)
                }
                nodes = {
                    key: node
                    for key, node in nodes.items()
                    if key not in stale_node_ids
                }
                edges = {
                    key: edge
                    for key, edge in edges.items()
                    if not sql_not_equal(edge.file_hash, event.file_hash)
                    and not {edge.source_id, edge.target_id} & stale_node_ids
                }
        yield from ((file_id, "node", key, *node) for key, node in nodes.items())
        yield from (
            (file_id, "edge", key, edge.file_hash, False) for key, edge in edges.items()
        )


def stream_metadata_documents(tables):
    documents = {
        d.document_id: Row(
            d | {f"total_{k}_edges": v for k, v in (d.total_edges or {}).items()}
        )
        for d in tables.metadata_docs
    }
    documents |= {event.file_id: event for event in tables.complete}
    return [
        (key, *document.pick(DOCUMENT_COLUMNS)) for key, document in documents.items()
    ]


def stream_from_offsets(tables):
    partitions = group_by(
        [e for e in tables.events if e.topic == METADATA], "partition_no"
    )
    offsets = {
        partition: [e.record_offset for e in events]
        for partition, events in partitions.items()
    }
    starting_offsets = {
        partition: (min(values) + max(values)) // 2
        for partition, values in offsets.items()
    }
    documents = {
        e.file_id: e
        for e in tables.complete
        if e.record_offset >= starting_offsets[e.partition_no]
    }
    columns = "file_id partition_no record_offset file_hash parse_status event_time"
    return [document.pick(columns) for document in documents.values()]


def stream_metadata_restart(tables):
    records = [event for event in tables.events if event.topic == METADATA]
    first_half = [
        e
        for e in records
        if e.logged_at - records[0].logged_at <= records[-1].logged_at - e.logged_at
    ]
    previous_rows = set()
    for phase_no, phase in enumerate(("first", "resumed", "retried", "idle"), 1):
        consumed = first_half if phase == "first" else records
        documents = {e.file_id: e for e in consumed if e.is_complete}.values()
        current_rows = {document.pick(DOCUMENT_COLUMNS) for document in documents}
        yield (
            phase_no,
            phase,
            len(consumed),
            len(current_rows),
            sum(d.total_nodes for d in documents),
            len(current_rows - previous_rows),
        )
        previous_rows = current_rows


def stream_lost_records(tables):
    records = [event for event in tables.events if event.topic == METADATA]
    start_time = records[0].logged_at
    duration = records[-1].logged_at - records[0].logged_at
    first_third, first_two_thirds = (
        [e for e in records if 3 * (e.logged_at - start_time) <= n * duration]
        for n in (1, 2)
    )
    for phase_no, phase in enumerate(("healthy", "lost", "restarted", "restored"), 1):
        failed = phase in ("lost", "restarted") and len(first_two_thirds) > len(
            first_third
        )
        consumed = first_third if failed or phase == "healthy" else records
        node_counts = {e.file_id: e.total_nodes for e in consumed if e.is_complete}
        yield phase_no, phase, failed, len(consumed), len(node_counts), sum(
            node_counts.values()
        )


def _get_unpurged_versions(tables):
    """Return the versions not purged by a successful parse, grouped by kind and oldest first."""
    files = tables.graph_files + tables.sound(METADATA)
    successful_parses = [
        f for f in files if f.parse_status == "success" and f.file_hash is not None
    ]
    deduplicated_parses = {
        (f.file_id, _get_event_time(f)): Row(f, at=_get_event_time(f))
        for f in successful_parses
    }
    parses_by_file = group_by(deduplicated_parses.values(), "file_id")

    def is_retained(version):
        event_time = _get_event_time(version)
        return not any(
            p.at >= event_time and sql_not_equal(p.file_hash, version.file_hash)
            for p in parses_by_file[version.file_id]
        )

    stored_nodes = [
        node
        for node in tables.graph_nodes
        if not node.is_placeholder and not node.is_external
    ]
    versions = {
        "file": files,
        "node": filter(is_retained, stored_nodes + tables.sound(NODES)),
        "edge": filter(is_retained, tables.graph_edges + tables.sound(EDGES)),
    }
    return {kind: sorted(rows, key=_get_event_time) for kind, rows in versions.items()}


class _RawJsonNumber(str):
    """A JSON number that preserves its original text."""


def _to_compact_json(value):
    if isinstance(value, list):
        return f"[{','.join(map(_to_compact_json, value))}]"
    if isinstance(value, tuple):
        return f"{{{','.join(':'.join(map(_to_compact_json, member)) for member in value)}}}"
    return (
        str(value)
        if isinstance(value, _RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _extract_properties(kind, version):
    if version.record_value is None:
        names = STORED_PROPERTIES[kind].split()
        values = {name: version[PROPERTY_TO_COLUMN.get(name, name)] for name in names}
        return {name: value for name, value in values.items() if value is not None}
    decoder_options = {
        "parse_int": _RawJsonNumber,
        "parse_float": _RawJsonNumber,
        "object_pairs_hook": tuple,
    }
    payload = dict(json.loads(version.record_value, **decoder_options))
    properties = {} if kind == "file" else dict(payload["properties"])
    return {"schema_version": payload.get("schema_version")} | properties


def stream_open_properties(tables):
    json_types = {str: "string", bool: "boolean", list: "array", tuple: "object"}
    for kind, versions in _get_unpurged_versions(tables).items():
        latest_values = {
            (version[f"{kind}_id"], name): value
            for version in versions
            for name, value in _extract_properties(kind, version).items()
        }
        for key, value in latest_values.items():
            if value is not None:
                serialized = value if type(value) is str else _to_compact_json(value)
                yield kind, *key, json_types.get(type(value), "number"), serialized


def stream_graph_ingest(tables):
    latest_versions = {
        kind: {version[f"{kind}_id"]: version for version in versions}
        for kind, versions in _get_unpurged_versions(tables).items()
    }
    for kind, rows in latest_versions.items():
        yield from (
            (kind, key, *row.pick("file_id file_hash event_time"))
            for key, row in rows.items()
        )
    endpoints = {
        endpoint
        for edge in latest_versions["edge"].values()
        for endpoint in (edge.source_id, edge.target_id)
    }
    for endpoint in endpoints - set(latest_versions["node"]):
        yield (
            "external" if endpoint.startswith("external::") else "placeholder"
        ), endpoint, None, None, None


def stream_late_revisions(tables):
    for event, state, is_accepted in _iter_events_with_state(tables):
        if not is_accepted:
            event_fields = event.pick(
                f"{LOG_POSITION_COLUMNS} file_id file_hash event_ts"
            )
            yield *event_fields, state.file_hash, parse_timestamp(state.event_time)


def stream_endpoint_resolution(tables):
    node_events = group_by(tables.sound(NODES), "node_id")
    references_by_node = group_by(
        [
            (endpoint, e)
            for e in tables.sound(EDGES)
            for endpoint in (e.source_id, e.target_id)
        ],
        0,
    )
    for node_id, references in references_by_node.items():
        if not node_id.startswith("external::"):
            referenced_at = references[0][1].logged_at
            defined_at = (
                node_events[node_id][0].logged_at if node_events[node_id] else None
            )
            status = (
                "open"
                if defined_at is None
                else "filled" if defined_at > referenced_at else "ready"
            )
            yield node_id, len(
                {edge.edge_id for _, edge in references}
            ), referenced_at, defined_at, status


def stream_error_monitor(tables):
    daily_errors = group_by(
        tables.sound(ERRORS), lambda e: (e.event_ts.date(), e.error_type or "unknown")
    )
    for key, events in daily_errors.items():
        distinct_counts = (
            len({e.pick(columns) for e in events})
            for columns in ("file_id event_ts", "file_id")
        )
        yield *key, len(events), *distinct_counts, max(
            event.event_ts for event in events
        )


def stream_publication_status(tables):
    events = [
        e for e in tables.sound(NODES, EDGES, METADATA) if e.file_hash is not None
    ]
    eligible_events = [
        e for e in events if e.topic != METADATA or e.parse_status == "success"
    ]
    for key, rows in group_by(
        eligible_events, lambda e: e.pick("file_id file_hash")
    ).items():
        expected_counts, completed_at, seen_ids = (
            (None, None),
            None,
            {NODES: set(), EDGES: set()},
        )
        for e in rows:
            total_edges = sum_or_null(e.pick(EDGE_TOTAL_COLUMNS))
            if e.topic != METADATA:
                seen_ids[e.topic].add(e.node_id if e.topic == NODES else e.edge_id)
            elif (
                None in expected_counts
                and None not in (e.total_nodes, total_edges)
                and abs(total_edges) < 2**63
            ):
                expected_counts = e.total_nodes, total_edges
            if None not in expected_counts and all(
                len(ids) >= n for ids, n in zip(seen_ids.values(), expected_counts)
            ):
                completed_at = completed_at or e.logged_at
        deadline = rows[0].logged_at + timedelta(seconds=60)
        cases = {
            "complete": completed_at and completed_at <= deadline,
            "late": completed_at,
            "overdue": eligible_events[-1].logged_at > deadline,
        }
        yield *key, rows[
            0
        ].logged_at, *expected_counts, completed_at, first_matching_label(
            cases, "waiting"
        )


def stream_ingest_progress(tables):
    events = [e for e in tables.events if e.topic in (NODES, EDGES, METADATA)]
    start_time = events[0].logged_at
    end_time = events[-1].logged_at
    for topic_partition, rows in group_by(
        events, lambda e: e.pick("topic partition_no")
    ).items():
        first_half = [
            e for e in rows if e.logged_at - start_time <= end_time - e.logged_at
        ]
        for run_no, run_events, cumulative_events in (
            (1, first_half, first_half),
            (2, rows[len(first_half) :], rows),
        ):
            rejected_count, dead_letter_count = (
                sum(bool(e.reason) for e in subset)
                for subset in (run_events, cumulative_events)
            )
            next_offset = max(
                (e.record_offset + 1 for e in cumulative_events), default=0
            )
            yield run_no, *topic_partition, len(run_events), len(
                run_events
            ) - rejected_count, rejected_count, next_offset, dead_letter_count
