"""Reference models for the store, checkpoint and replay audits."""

import json
import re
from collections import Counter
from itertools import pairwise

from tests.models import terms
from tests.models.terms import (
    EDGE_TOTAL_COLUMNS,
    EDGE_TYPES,
    Row,
    sql_not_equal,
    first_matching_label,
    group_by,
    parse_timestamp,
    extract_integers,
    parse_json_object,
    distinct_non_null,
    sha256_hex,
    sum_or_null,
)

PHASES = ("baseline", "exact_replay", "modified", "modified_replay", "restart")
REVISION_FIELDS = """_id file_id repo_id file_path file_hash file_size_bytes total_nodes total_edges
    parser_version parse_status"""


def _all_equal_non_null(*values):
    return None not in values and all(value == values[0] for value in values)


def _count_ids(rows, kind):
    """Return the number of rows, distinct ids and duplicated ids."""
    id_counts = Counter(row[f"{kind}_id"] for row in rows)
    return len(rows), len(id_counts), sum(count > 1 for count in id_counts.values())


def _distinct_file_hashes(rows):
    return sorted(distinct_non_null(row.file_hash for row in rows))


def _only(rows):
    return Row(rows[0]) if len(rows or []) == 1 else Row()


def _sum_document_edges(document):
    return sum_or_null(
        (document.total_edges or {}).get(family) for family in EDGE_TYPES
    )


def verify_graph_store(tables):
    internal_nodes = [node for node in tables.graph_nodes if not node.is_external]
    node_counts = (
        *_count_ids(internal_nodes, "node")[:2],
        _count_ids(tables.graph_nodes, "node")[2],
    )
    edge_counts = _count_ids(tables.graph_edges, "edge")
    placeholder_count = sum(bool(n.is_placeholder) for n in internal_nodes)
    yield len(
        tables.graph_files
    ), *node_counts, *edge_counts, placeholder_count, node_counts[2] == edge_counts[
        2
    ] == placeholder_count == 0


def reconcile_stores(tables):
    nodes, edges, files = (
        group_by(rows, "file_id")
        for rows in (tables.graph_nodes, tables.graph_edges, tables.graph_files)
    )
    for file_id in distinct_non_null(
        [*nodes, *edges, *files, *(d.file_id for d in tables.metadata_docs)]
    ):
        state = _only(files[file_id])
        document = _only(
            [d for d in tables.metadata_docs if file_id in (d.document_id, d.file_id)]
        )
        current_hashes = {state.file_hash, document.file_hash} - {None, ""}
        checks = (
            bool(state),
            bool(document),
            _count_ids(nodes[file_id], "node")[2] == 0,
            _count_ids(edges[file_id], "edge")[2] == 0,
            _all_equal_non_null(document.document_id, document.file_id, file_id),
            _all_equal_non_null(state.parse_status, document.parse_status, "success"),
            _all_equal_non_null(
                state.total_nodes, document.total_nodes, len(nodes[file_id])
            ),
            _all_equal_non_null(
                sum_or_null(state.pick(EDGE_TOTAL_COLUMNS)),
                _sum_document_edges(document),
                len(edges[file_id]),
            ),
            len(current_hashes) == 1
            and current_hashes
            >= set(_distinct_file_hashes(nodes[file_id] + edges[file_id])),
        )
        yield file_id, *checks, all(checks)


def file_graph_summary(tables):
    by_kind = {
        "node": group_by(tables.graph_nodes, "file_id"),
        "edge": group_by(tables.graph_edges, "file_id"),
    }
    for file_id in distinct_non_null([*by_kind["node"], *by_kind["edge"]]):
        row = [file_id]
        for kind, rows_by_file in by_kind.items():
            total, distinct, duplicated = _count_ids(rows_by_file[file_id], kind)
            row += [
                total,
                distinct,
                duplicated,
                total - distinct,
                _distinct_file_hashes(rows_by_file[file_id]),
            ]
        yield tuple(row)


def duplicate_store_ids(tables):
    ids = [("node", row.node_id) for row in tables.graph_nodes] + [
        ("edge", row.edge_id) for row in tables.graph_edges
    ]
    ids += [("file", row.file_id) for row in tables.graph_files]
    ids += [
        ("document", row.file_id)
        for row in tables.metadata_docs
        if row.file_id is not None
    ]
    return [
        (*key, count, count - 1) for key, count in Counter(ids).items() if count > 1
    ]


def document_fingerprint(tables):
    def hash_document(document):
        fields = {
            name: document.get(name) for name in f"{REVISION_FIELDS} event_time".split()
        }
        fields["_id"] = document.document_id
        return sha256_hex(
            json.dumps(
                fields, sort_keys=True, separators=(",", ":"), ensure_ascii=False
            )
        )

    buckets = group_by(
        sorted(map(hash_document, tables.metadata_docs)), lambda digest: digest[:2]
    )
    rows = [
        (bucket, len(digests), sha256_hex("".join(digests)))
        for bucket, digests in buckets.items()
    ]
    return [
        *rows,
        ("all", len(tables.metadata_docs), sha256_hex("".join(row[2] for row in rows))),
    ]


def verify_stored_ids(tables):
    id_checks = [
        ("file", stored_id, terms.file_id, row.pick("repo_id file_path"))
        for stored_id, row in tables.files.items()
    ]
    for stored_id, edge in tables.edges.items():
        call_site_id = (
            edge.call_site_id if edge.edge_type in ("CALL", "CALL_EXTERNAL") else ""
        )
        key_parts = edge.pick("repo_id file_id file_path edge_type source_id target_id")
        id_checks.append(("edge", stored_id, terms.edge_id, (*key_parts, call_site_id)))
    for kind, stored_id, compute_id, key_parts in id_checks:
        expected_id = None if None in key_parts else compute_id(*key_parts)
        if expected_id != stored_id:
            yield kind, stored_id, expected_id


def orphans_and_dangling_edges(tables):
    degree = Counter(
        endpoint
        for edge in tables.edges.values()
        for endpoint in {edge.source_id, edge.target_id}
    )
    for node_id, node in tables.nodes.items():
        if node.is_external and not degree[node_id]:
            yield "orphan_symbol", node_id, node.file_id, 0
        if node.is_placeholder and not node.is_external:
            yield "open_placeholder", node_id, node.file_id, degree[node_id]
    for edge_id, edge in tables.edges.items():
        for endpoint in ("source", "target"):
            if edge[f"{endpoint}_id"] not in tables.nodes:
                yield f"missing_{endpoint}", edge_id, edge.file_id, None


def _parse_checkpoint_states(tables):
    states = {}
    for checkpoint_dir, files in group_by(
        tables.checkpoint_files, "checkpoint_dir"
    ).items():
        logs = {"offsets": {}, "commits": {}}
        for file in files:
            if path_match := re.fullmatch("(offsets|commits)/([0-9]+)", file.file_path):
                logs[path_match[1]][int(path_match[2])] = file.content
        state = states[checkpoint_dir] = Row(
            latest_offset_batch=max(logs["offsets"], default=None),
            latest_committed_batch=max(logs["commits"], default=None),
            pending_offset_batches=sorted(
                logs["offsets"].keys() - logs["commits"].keys()
            ),
        )
        try:
            lines = logs["offsets"][state.latest_committed_batch].split("\n")[1:]
            state["committed_offsets"] = [
                None,
                *map(terms.strict_json, filter(str.strip, lines)),
            ][-1]
        except KeyError:
            state["problem"] = "missing" if logs["commits"] else None
        except (AttributeError, ValueError):
            state["problem"] = "unreadable"
    return states


def checkpoint_state(tables):
    for checkpoint_dir, state in _parse_checkpoint_states(tables).items():
        batches = state.pick(
            "latest_offset_batch latest_committed_batch pending_offset_batches"
        )
        offsets = state.committed_offsets
        yield checkpoint_dir, *batches, offsets is not None, sum(
            extract_integers(offsets)
        ), state.problem


def consumer_lag(tables):
    def items_or_empty(value):
        return value.items() if isinstance(value, dict) else []

    partitions = group_by(
        tables.topic_log, lambda record: (record.topic, record.partition_no)
    )
    for checkpoint_dir, state in _parse_checkpoint_states(tables).items():
        for topic, offsets in items_or_empty(state.committed_offsets):
            for partition, offset in items_or_empty(offsets):
                if partition.isdigit() and type(offset) is int:
                    records = partitions[topic, int(partition)]
                    end_offset = max(
                        (record.record_offset + 1 for record in records), default=0
                    )
                    pending_times = [
                        r.logged_at for r in records if r.record_offset >= offset
                    ]
                    lag_metrics = (
                        len(pending_times),
                        min(pending_times, default=None),
                        not pending_times,
                    )
                    yield checkpoint_dir, topic, int(
                        partition
                    ), offset, end_offset, *lag_metrics


def _drop_nulls(value):
    if isinstance(value, dict):
        return Row(
            {key: _drop_nulls(item) for key, item in value.items() if item is not None}
        )
    return [_drop_nulls(item) for item in value] if isinstance(value, list) else value


def _flatten_snapshot(snapshot):
    """Flatten a snapshot's sections into one row."""
    snapshot = _drop_nulls(snapshot)
    flat = Row(
        snapshot
        | snapshot.get("graph", {})
        | snapshot.get("docs", {})
        | snapshot.get("checkpoint", {})
    )
    state = flat.source_file or Row()
    document = _only(flat.documents)
    return Row(
        flat,
        state=state,
        document=document,
        target_id=flat.get("target", Row()).file_id or flat.file_id or None,
        hash=state.file_hash or document.file_hash or None,
        listed=flat.get("node_file_hashes", []) + flat.get("edge_file_hashes", []),
        state_edges=sum_or_null(state.pick(EDGE_TOTAL_COLUMNS)),
        counts=flat.pick("nodes edges distinct_node_ids distinct_edge_ids edge_types"),
        revision=(
            document.pick(REVISION_FIELDS) if len(flat.documents or []) == 1 else None
        ),
        progress=(
            flat.committed_offset_total
            if type(flat.committed_offset_total) is int
            else -1
        ),
    )


def _snapshot_checks(snapshot):
    state = snapshot.state
    document = snapshot.document
    is_committed = None not in snapshot.pick("latest_committed_batch committed_offsets")
    return {
        "snapshot_schema": snapshot.schema_version == "2.0",
        "stable_file_id": snapshot.target_id is not None,
        "one_source_file": snapshot.source_file_count == 1,
        "node_ids_unique": _all_equal_non_null(
            snapshot.nodes, snapshot.distinct_node_ids
        )
        and snapshot.duplicate_node_ids == 0,
        "edge_ids_unique": _all_equal_non_null(
            snapshot.edges, snapshot.distinct_edge_ids
        )
        and snapshot.duplicate_edge_ids == 0,
        "one_mongo_document": _all_equal_non_null(
            snapshot.document_count, len(snapshot.documents or []), 1
        ),
        "mongo_file_ids_unique": snapshot.duplicate_file_ids == 0,
        "mongo_uses_stable_id": _all_equal_non_null(
            document._id, document.file_id, snapshot.target_id
        ),
        "successful_revision": _all_equal_non_null(
            state.parse_status, document.parse_status, "success"
        ),
        "node_count_matches_metadata": _all_equal_non_null(
            state.total_nodes, document.total_nodes, snapshot.nodes
        ),
        "edge_count_matches_metadata": _all_equal_non_null(
            snapshot.state_edges, _sum_document_edges(document), snapshot.edges
        ),
        "one_current_hash_everywhere": _all_equal_non_null(
            snapshot.hash, document.file_hash or snapshot.hash, *snapshot.listed
        ),
        "checkpoint_committed": snapshot.exists is True
        and is_committed
        and not snapshot.errors,
        "checkpoint_has_no_pending_batch": snapshot.pending_offset_batches == [],
    }


def _failed_check_names(checks):
    return sorted(name for name, passed in checks if not passed)


def _filter_by_target(rows, target, file):
    """Filter rows by file id, falling back to the target's path and repository if it is None."""
    if file is not None:
        return [row for row in rows if file in (row["file_id"], row.get("document_id"))]
    path_matches = [row for row in rows if row["file_path"] == target["file_path"]]
    return [row for row in path_matches if target.repo_id in (None, row.repo_id)]


def _resolve_file_id(tables, target):
    if target.file_id is not None:
        return target.file_id
    return _only(_filter_by_target(tables.graph_files, target, None)).file_id


def _look_up(tables, rows, columns):
    for target in tables.audit_targets:
        for row in _filter_by_target(rows, target, _resolve_file_id(tables, target)):
            yield target.audit_id, *row.pick(columns)


def lookup_file_graphs(tables):
    for kind, rows in (("node", tables.nodes), ("edge", tables.edges)):
        columns = f"""kind {kind}_id {terms.PROVENANCE_COLUMNS} is_placeholder is_external ast_label
            node_type {terms.SPAN_COLUMNS} node_name code_snippet scope_name edge_type source_id target_id
            child_type sequence_no exception_type variable_name callee_name call_site_id
            call_site_line"""
        yield from _look_up(
            tables, [Row(row, kind=kind) for row in rows.values()], columns
        )


def lookup_documents(tables):
    columns = f"""document_id {terms.ENVELOPE_COLUMNS} file_size_bytes total_nodes parser_version
        parse_duration_ms ast cfg dfg call"""
    return _look_up(
        tables, [Row(d | (d.total_edges or {})) for d in tables.metadata_docs], columns
    )


def capture_snapshots(tables):
    checkpoints = _parse_checkpoint_states(tables)
    duplicate_count = sum(
        kind == "document" for kind, *_ in duplicate_store_ids(tables)
    )
    for target in tables.audit_targets:
        states, file_id = _filter_by_target(
            tables.graph_files, target, target.file_id
        ), _resolve_file_id(tables, target)
        documents = [
            Row(d, _id=d.document_id)
            for d in _filter_by_target(tables.metadata_docs, target, file_id)
        ]
        checkpoint = checkpoints.get(
            target.checkpoint_dir, Row(pending_offset_batches=[])
        )
        snapshot = Row(
            checkpoint,
            schema_version="2.0",
            file_id=file_id,
            source_file_count=len(states),
            source_file=_only(states),
            document_count=len(documents),
            documents=documents,
            duplicate_file_ids=duplicate_count,
            exists=target.checkpoint_dir in checkpoints,
            errors=checkpoint.problem,
        )
        for kind, table in (("node", tables.graph_nodes), ("edge", tables.graph_edges)):
            rows = _filter_by_target(table, target, file_id)
            snapshot.update(
                zip(
                    (f"{kind}s", f"distinct_{kind}_ids", f"duplicate_{kind}_ids"),
                    _count_ids(rows, kind),
                )
            )
            snapshot[f"{kind}_file_hashes"] = _distinct_file_hashes(rows)
        summary = snapshot.pick(
            "file_id source_file_count nodes edges document_count latest_committed_batch"
        )
        yield target.audit_id, *summary, _failed_check_names(
            _snapshot_checks(_flatten_snapshot(snapshot)).items()
        )


def _iter_runs(tables):
    """Yield each run id with its flattened snapshots by phase (None if not a JSON object)."""
    for run_id, rows in group_by(tables.replay_snapshots, "run_id").items():
        snapshots = {row.phase: parse_json_object(row.snapshot_json) for row in rows}
        yield run_id, Row(
            {
                phase: None if s is None else _flatten_snapshot(s)
                for phase, s in snapshots.items()
            }
        )


def _is_usable(phases):
    return all(phases.get(phase, phase == "modified_replay") for phase in PHASES)


def _replay_checks(phases):
    for original_phase, replay_phase in (PHASES[:2], PHASES[2:4]):
        before = phases.get(original_phase)
        after = phases.get(replay_phase)
        if before and after:
            yield f"{replay_phase}.stable_file_id", _all_equal_non_null(
                before.target_id, after.target_id
            )
            yield f"{replay_phase}.same_content_hash", _all_equal_non_null(
                before.hash, after.hash
            )
            yield f"{replay_phase}.graph_counts_unchanged", before.counts == after.counts
            yield f"{replay_phase}.mongo_revision_unchanged", before.revision == after.revision
            yield f"{replay_phase}.metadata_offset_advanced", before.progress < after.progress


def _edit_checks(phases):
    before = phases.exact_replay
    after = phases.modified
    if before and after:
        hashes = distinct_non_null(
            [*after.listed, after.state.file_hash, after.document.file_hash]
        )
        yield "modified.stable_file_id", _all_equal_non_null(
            before.target_id, after.target_id
        )
        yield "modified.content_hash_changed", sql_not_equal(before.hash, after.hash)
        yield "modified.old_hash_reconciled", before.hash != after.hash and _all_equal_non_null(
            after.hash, *hashes
        )
        yield (
            "modified.mongo_cardinality_unchanged",
            before.collection_document_count == after.collection_document_count,
        )
        yield "modified.metadata_offset_advanced", before.progress < after.progress


def _restart_checks(phases):
    before = phases.get("modified_replay", phases.modified)
    after = phases.restart
    fields_by_check = {
        "restart.graph_unchanged": "counts",
        "restart.mongo_target_unchanged": "documents",
        "restart.mongo_collection_unchanged": "collection_document_count collection_fingerprint",
        "restart_checkpoint.skipped_committed_offsets": "latest_committed_batch committed_offsets",
    }
    return [
        (name, before.pick(fields) == after.pick(fields))
        for name, fields in fields_by_check.items()
        if before and after
    ]


def validate_snapshots(tables):
    for run_id, phases in _iter_runs(tables):
        yield from (
            (run_id, phase, *check)
            for phase, s in phases.items()
            if s
            for check in _snapshot_checks(s).items()
        )


def compare_exact_replay(tables):
    return [
        (run_id, *check)
        for run_id, phases in _iter_runs(tables)
        for check in _replay_checks(phases)
    ]


def compare_modified_revision(tables):
    return [
        (run_id, *check)
        for run_id, phases in _iter_runs(tables)
        for check in _edit_checks(phases)
    ]


def compare_restart(tables):
    return [
        (run_id, *check)
        for run_id, phases in _iter_runs(tables)
        for check in _restart_checks(phases)
    ]


def verify_replay_sequence(tables):
    for run_id, phases in _iter_runs(tables):
        if not _is_usable(phases):
            yield run_id, "unusable", 0, 0, []
            continue
        checks = [
            *_replay_checks(phases),
            *_edit_checks(phases),
            *_restart_checks(phases),
        ]
        for phase in set(PHASES) & set(phases):
            checks += [
                (f"{phase}.{name}", passed)
                for name, passed in _snapshot_checks(phases[phase]).items()
            ]
        failures = _failed_check_names(checks)
        yield run_id, "failed" if failures else "passed", len(checks), len(
            failures
        ), failures


def run_invariants(tables):
    def subtract_or_null(after, before):
        return None if None in (after, before) else after - before

    for run_id, phases in _iter_runs(tables):
        if _is_usable(phases):
            snapshots, baseline, modified = (
                [phases[p] for p in PHASES if p in phases],
                phases.baseline,
                phases.modified,
            )
            capture_times = [parse_timestamp(s.captured_at) for s in snapshots]
            node_delta = subtract_or_null(modified.nodes, baseline.nodes)
            edge_delta = subtract_or_null(modified.edges, baseline.edges)
            yield (
                run_id,
                None not in capture_times
                and all(earlier < later for earlier, later in pairwise(capture_times)),
                all(
                    s.committed_offset_total
                    == sum(extract_integers(s.committed_offsets))
                    for s in snapshots
                ),
                node_delta,
                edge_delta,
                _all_equal_non_null(
                    node_delta,
                    subtract_or_null(
                        modified.state.total_nodes, baseline.state.total_nodes
                    ),
                )
                and _all_equal_non_null(
                    edge_delta,
                    subtract_or_null(modified.state_edges, baseline.state_edges),
                ),
                subtract_or_null(phases.restart.latest_committed_batch, -1),
            )


def reconcile_bucketed_stores(tables):
    return reconcile_stores(tables)


def store_differences(tables):
    documents = {
        d.document_id: Row(
            d | {f"total_{k}_edges": v for k, v in (d.total_edges or {}).items()}
        )
        for d in tables.metadata_docs
    }
    for record_id in tables.files.keys() | documents.keys():
        state, document = (
            store.get(record_id, Row()) for store in (tables.files, documents)
        )
        changed_columns = sorted(
            name for name in state if document and state[name] != document.get(name)
        )
        cases = {
            "only_state": not document,
            "only_document": not state,
            "changed": changed_columns,
        }
        if difference := first_matching_label(cases, None):
            yield record_id, difference, changed_columns, state.file_hash, document.file_hash
