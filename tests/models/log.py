"""Reference models for topic log validation and maintenance."""

import re
from collections import Counter
from datetime import timedelta
from itertools import groupby

from tests.models.terms import (
    EDGE_TOTAL_COLUMNS,
    EDGES,
    ENVELOPE_COLUMNS,
    ERRORS,
    EDGE_TYPES,
    METADATA,
    NODES,
    LOG_POSITION_COLUMNS,
    Row,
    sql_not_equal,
    first_matching_label,
    group_by,
    parse_timestamp,
    distinct_non_null,
    sum_or_null,
)

TOPIC_FIELDS = {
    NODES: "node_id label properties",
    EDGES: "edge_id type source_id target_id properties",
    METADATA: "file_size_bytes total_nodes total_edges parser_version parse_duration_ms",
    ERRORS: "error_type error_message",
}
SHA256_PATTERN = "[0-9a-f]{64}"
EDGE_TYPE_PATTERN = (
    "AST_CHILD|CFG_(NEXT|BRANCH_TRUE|BRANCH_FALSE|EXCEPT)|DFG_USE|CALL|CALL_EXTERNAL"
)


def _get_expected_key(event):
    return event[{NODES: "node_id", EDGES: "edge_id"}.get(event.topic, "file_id")]


def _regex_rule(pattern):
    return lambda value: isinstance(value, str) and re.fullmatch(
        pattern, value, re.DOTALL
    )


def _is_utc_timestamp(value):
    return parse_timestamp(value) and value.endswith("Z")


def _is_non_negative_number(value):
    return type(value) in (int, float) and value >= 0


def _min_integer_rule(minimum):
    return (
        lambda value: _is_non_negative_number(value)
        and value >= minimum
        and value % 1 == 0
    )


def _optional_rule(rule):
    return lambda value: value is None or rule(value)


def _is_object(value):
    return isinstance(value, dict)


def _is_flat(value):
    return not any(
        isinstance(v, dict | list)
        for v in (value if isinstance(value, list) else [value])
    )


def _find_invalid_fields(fields, rules, closed=True):
    invalid = {
        name
        for name, rule in rules.items()
        if name not in fields or not rule(fields[name])
    }
    return invalid | (set(fields) - set(rules) if closed else set())


ENVELOPE_RULES = {
    "schema_version": _regex_rule(r"1\.0"),
    "event_time": _is_utc_timestamp,
    "topic": _regex_rule(r"cpg\.(nodes|edges|metadata|errors)"),
    "repo_id": _regex_rule(".+"),
    "file_id": _regex_rule(f"file_{SHA256_PATTERN}"),
    "file_path": _regex_rule(".+"),
    "file_hash": _regex_rule(f"({SHA256_PATTERN})?"),
    "parse_status": _regex_rule("success|error"),
}
PARSED_EVENT_RULES = {
    "parse_status": _regex_rule("success"),
    "file_hash": _regex_rule(SHA256_PATTERN),
    "properties": _is_object,
}
SOURCE_POSITION_RULES = {
    "line_number": _optional_rule(_min_integer_rule(1)),
    "col_offset": _optional_rule(_min_integer_rule(0)),
}


def _check_topic_schema(tables, topic, rules, nested_field=None, inner=None):
    for event in tables.events:
        if event.topic == topic:
            violations = {"$"}
            if event.raw is not None:
                violations = _find_invalid_fields(
                    event.raw,
                    ENVELOPE_RULES | rules | {"topic": _regex_rule(re.escape(topic))},
                )
                if _is_object(event.raw.get(nested_field)):
                    violations |= {
                        f"{nested_field}.{name}"
                        for name in inner(event.raw[nested_field])
                    }
            yield event.partition_no, event.record_offset, not violations, sorted(
                violations
            )


def validate_events(tables):
    for event in tables.events:
        raw = Row(event.raw or {})
        missing = sorted(
            set(f"{ENVELOPE_COLUMNS} {TOPIC_FIELDS.get(event.topic)}".split())
            - set(raw)
        )
        failure_conditions = {
            "unknown_topic": event.topic not in TOPIC_FIELDS,
            "not_object": event.raw is None,
            "missing_fields": missing,
            "topic": raw.topic != event.topic,
            "schema_version": raw.schema_version != "1.0",
            **{
                name: not _regex_rule(".+")(raw.get(name))
                for name in ("repo_id", "file_id", "file_path")
            },
            "file_hash": not isinstance(raw.file_hash, str),
            "event_time": not _is_utc_timestamp(raw.event_time),
        }
        status = first_matching_label(failure_conditions, "ok")
        yield *event.pick(LOG_POSITION_COLUMNS), status, (
            missing if status == "missing_fields" else []
        )


def check_envelope_schema(tables):
    for event in tables.events:
        if event.topic in TOPIC_FIELDS:
            violations = (
                {"$"}
                if event.raw is None
                else _find_invalid_fields(event.raw, ENVELOPE_RULES, closed=False)
            )
            yield *event.pick(LOG_POSITION_COLUMNS), not violations, sorted(violations)


def check_node_schema(tables):
    property_rules = SOURCE_POSITION_RULES | {
        "type": _regex_rule(".+"),
        "end_lineno": SOURCE_POSITION_RULES["line_number"],
        "end_col_offset": SOURCE_POSITION_RULES["col_offset"],
        "name": _optional_rule(_regex_rule(".*")),
        "scope": _optional_rule(_regex_rule(".*")),
        "code_snippet": _optional_rule(_regex_rule(".{0,120}")),
    }
    rules = PARSED_EVENT_RULES | {
        "node_id": _regex_rule(f"node_{SHA256_PATTERN}"),
        "label": _regex_rule(".+"),
    }
    return _check_topic_schema(
        tables,
        NODES,
        rules,
        "properties",
        lambda props: _find_invalid_fields(props, property_rules),
    )


def check_edge_schema(tables):
    rules = PARSED_EVENT_RULES | {
        "edge_id": _regex_rule(f"edge_{SHA256_PATTERN}"),
        "type": _regex_rule(EDGE_TYPE_PATTERN),
        "source_id": _regex_rule(f"node_{SHA256_PATTERN}"),
        "target_id": _regex_rule(f"node_{SHA256_PATTERN}|external::.+"),
    }
    return _check_topic_schema(
        tables,
        EDGES,
        rules,
        "properties",
        lambda props: [k for k in props if not _is_flat(props[k])],
    )


def check_metadata_schema(tables):
    rules = {
        "file_size_bytes": _min_integer_rule(0),
        "total_nodes": _min_integer_rule(0),
        "total_edges": _is_object,
        "parser_version": _regex_rule(".+"),
        "parse_duration_ms": _is_non_negative_number,
    }
    edge_total_rules = dict.fromkeys(EDGE_TYPES, _min_integer_rule(0))
    return _check_topic_schema(
        tables,
        METADATA,
        rules,
        "total_edges",
        lambda totals: _find_invalid_fields(totals, edge_total_rules),
    )


def check_error_schema(tables):
    rules = {
        "parse_status": _regex_rule("error"),
        "error_type": _regex_rule(".+"),
        "error_message": _regex_rule(".*"),
    }
    return _check_topic_schema(tables, ERRORS, rules | SOURCE_POSITION_RULES)


def decode_metadata_records(tables):
    columns = f"""partition_no record_offset file_id schema_version event_time event_ts repo_id
        file_path file_hash parse_status file_size_bytes total_nodes {EDGE_TOTAL_COLUMNS} parser_version
        parse_duration_ms"""
    return [event.pick(columns) for event in tables.complete]


def dead_letter_records(tables):
    rejected = [
        e for e in tables.events if e.topic in (NODES, EDGES, METADATA) and e.reason
    ]
    return [
        event.pick(f"{LOG_POSITION_COLUMNS} record_key record_value reason")
        for event in rejected
    ]


def audit_record_keys(tables):
    events = [event for event in tables.events if event.topic in TOPIC_FIELDS]
    partitions_per_key = Counter(
        key_partition[:2]
        for key_partition in {e.pick("topic record_key partition_no") for e in events}
    )
    for (topic, partition), rows in group_by(
        events, lambda e: (e.topic, e.partition_no)
    ).items():
        keys = distinct_non_null(e.record_key for e in rows)
        null_key_count = sum(e.record_key is None for e in rows)
        mismatched_key_count = sum(
            not e.reason and sql_not_equal(e.record_key, _get_expected_key(e))
            for e in rows
        )
        yield (
            topic,
            partition,
            len(rows),
            null_key_count,
            mismatched_key_count,
            len(keys),
            sum(partitions_per_key[topic, k] > 1 for k in keys),
        )


def compact_topics(tables):
    retention_days = {NODES: 7, EDGES: 7, ERRORS: 7, METADATA: 30, "cpg.neo4j.dlq": 14}
    now = max((record.logged_at for record in tables.topic_log), default=None)
    for (topic, _, key), records in group_by(
        tables.topic_log, lambda r: r.pick("topic partition_no record_key")
    ).items():
        if key is not None and topic in (NODES, EDGES, METADATA):
            records = [max(records, key=lambda record: record.record_offset)]
        for record in records:
            if topic not in retention_days or now - record.logged_at <= timedelta(
                days=retention_days[topic]
            ):
                yield record.pick(
                    f"{LOG_POSITION_COLUMNS} logged_at record_key record_value"
                )


def partition_by_key(tables):
    for events in group_by(
        tables.events, lambda event: (event.topic, event.record_key)
    ).values():
        for position, event in enumerate(events, 1):
            yield *event.pick(f"{LOG_POSITION_COLUMNS} record_key"), position


def repeated_element_ids(tables):
    revisions = group_by(
        tables.sound(NODES, EDGES), lambda e: (e.topic, e.file_id, e.file_hash or "")
    )
    for revision, events in revisions.items():
        id_counts = Counter(map(_get_expected_key, events))
        if duplicate_ids := sorted(key for key in id_counts if id_counts[key] > 1):
            yield *revision, len(events), len(duplicate_ids), len(events) - len(
                id_counts
            ), duplicate_ids[:3]


def revision_history(tables):
    for file_id, events in group_by(tables.sound(METADATA), "file_id").items():
        sorted_events = sorted(events, key=lambda event: event.event_ts)
        runs = [
            (file_hash, list(run))
            for file_hash, run in groupby(sorted_events, lambda e: e.file_hash or "")
        ]
        previous_hashes = [None]
        end_times = [run[0].event_ts for _, run in runs[1:]] + [None]
        for (file_hash, run), end_time in zip(runs, end_times):
            validity_interval = run[0].event_ts, end_time
            yield (
                file_id,
                len(previous_hashes),
                file_hash,
                previous_hashes[-1],
                *validity_interval,
                len(run),
                run[-1].parse_status,
                file_hash in previous_hashes,
            )
            previous_hashes.append(file_hash)


def publication_completeness(tables):
    events = tables.sound(NODES, EDGES) + [
        e for e in tables.sound(METADATA) if e.parse_status == "success"
    ]
    for (file_id, file_hash), rows in group_by(
        events, lambda e: (e.file_id, e.file_hash)
    ).items():
        if file_hash is not None:
            by_topic = group_by(rows, "topic")
            actual_counts = tuple(
                len(set(map(_get_expected_key, by_topic[topic])))
                for topic in (NODES, EDGES)
            )
            latest_metadata = ([Row()] + by_topic[METADATA])[-1]
            expected_counts = latest_metadata.total_nodes, sum_or_null(
                latest_metadata.pick(EDGE_TOTAL_COLUMNS)
            )
            status_conditions = {
                "no_metadata": not latest_metadata,
                "no_elements": actual_counts == (0, 0),
                "complete": actual_counts == expected_counts,
            }
            yield file_id, file_hash, *actual_counts, *expected_counts, first_matching_label(
                status_conditions, "mismatch"
            )


def sink_divergence(tables):
    for file_id, events in group_by(
        [e for e in tables.complete if e.event_ts], "file_id"
    ).items():
        last_delivered, latest_event = (
            events[-1],
            sorted(events, key=lambda event: event.event_ts)[-1],
        )
        if last_delivered.file_hash != latest_event.file_hash:
            newer_count = sum(
                event.event_ts > last_delivered.event_ts for event in events
            )
            yield (
                file_id,
                last_delivered.file_hash,
                last_delivered.event_ts,
                latest_event.file_hash,
                latest_event.event_ts,
                newer_count,
            )
