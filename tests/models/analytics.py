"""Reference models for the graph statistics and traversal queries."""

from collections import Counter, defaultdict

from tests.models.ingestion import get_merged_file_states
from tests.models.terms import (
    EDGE_TYPES,
    sql_not_equal,
    first_matching_label,
    group_by,
    distinct_non_null,
)


def _get_edge_family(kind):
    cases = {
        "ast": kind == "AST_CHILD",
        "cfg": kind[:3] == "CFG",
        "dfg": kind == "DFG_USE",
    }
    return first_matching_label(cases | {"call": "CALL" in kind}, "other")


def _filter_edges_by_type(tables, *edge_types):
    return [edge for edge in tables.edges.values() if edge.edge_type in edge_types]


def _get_function_nodes(tables):
    return {
        k: n
        for k, n in tables.nodes.items()
        if n.node_type in ("FunctionDef", "AsyncFunctionDef")
    }


def build_adjacency(pairs):
    adjacency = defaultdict(set)
    for source, target in pairs:
        adjacency[source].add(target)
    return adjacency


def shortest_distances(adjacency, *sources):
    """Return the BFS distance to every vertex reachable from the sources, sources included."""
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for vertex in queue:
        for target in adjacency[vertex]:
            if target not in distances:
                distances[target] = distances[vertex] + 1
                queue.append(target)
    return distances


def _build_call_graph(tables):
    functions = _get_function_nodes(tables)
    pairs = [
        (edge.source_id, edge.target_id)
        for edge in _filter_edges_by_type(tables, "CALL")
    ]
    pairs += [(link[1], link[4]) for link in link_cross_file_calls(tables)]
    return functions, build_adjacency(
        p for p in pairs if p[0] in functions and p[1] in functions
    )


def node_type_histogram(tables):
    typed_nodes = [
        node
        for node in tables.nodes.values()
        if None not in node.pick("repo_id node_type")
    ]
    for repo_id, nodes in group_by(typed_nodes, "repo_id").items():
        counts = Counter(sorted(node.node_type for node in nodes))
        for rank, (node_type, count) in enumerate(counts.most_common(15), 1):
            yield repo_id, rank, node_type, count, count / len(nodes)


def edge_type_counts(tables):
    typed_edges = [
        edge
        for edge in tables.edges.values()
        if None not in edge.pick("repo_id edge_type")
    ]
    for repo_id, edges in group_by(typed_edges, "repo_id").items():
        for edge_type, rows in group_by(edges, "edge_type").items():
            file_ids = distinct_non_null(edge.file_id for edge in rows)
            yield repo_id, edge_type, _get_edge_family(edge_type), len(rows), len(
                file_ids
            ), len(rows) / len(edges)


def corpus_totals(tables):
    by_repo = group_by(tables.metadata_docs, lambda d: ("repository", d.repo_id or ""))
    for level, documents in (by_repo | {("corpus", ""): tables.metadata_docs}).items():
        by_status = group_by(documents, "parse_status")
        metrics = [d | (d.total_edges or {}) for d in by_status["success"]]
        totals = [
            sum(m.get(name) or 0 for m in metrics)
            for name in ("file_size_bytes", "total_nodes", *EDGE_TYPES)
        ]
        yield *level, len(documents), len(by_status["error"]), *totals, sum(totals[2:])


def edge_family_samples(tables):
    families = group_by(
        tables.edges.values(),
        lambda edge: (edge.repo_id, _get_edge_family(edge.edge_type or "")),
    )
    for (repo_id, family), edges in families.items():
        if repo_id is not None and family in ("cfg", "dfg", "call"):
            edge = min(
                edges, key=lambda e: (e.file_path is None, e.file_path or "", e.edge_id)
            )
            snippet = tables.nodes.get(edge.source_id, {}).get("code_snippet")
            yield (
                repo_id,
                family,
                *edge.pick("edge_id edge_type file_path source_id target_id"),
                snippet,
            )


def external_symbol_usage(tables):
    calls_by_symbol = group_by(
        _filter_edges_by_type(tables, "CALL_EXTERNAL"), "target_id"
    )
    for symbol, calls in calls_by_symbol.items():
        distinct_counts = (
            len(distinct_non_null(c[name] for c in calls))
            for name in ("source_id", "file_id", "repo_id")
        )
        yield symbol, len(calls), *distinct_counts, 1 + sum(
            len(other) > len(calls) for other in calls_by_symbol.values()
        )


def function_metrics(tables):
    calls = {
        (edge.source_id, edge.target_id)
        for edge in _filter_edges_by_type(tables, "CALL")
    }
    fan_out = Counter(source for source, _ in calls)
    fan_in = Counter(target for _, target in calls)
    external_calls = Counter(
        edge.source_id for edge in _filter_edges_by_type(tables, "CALL_EXTERNAL")
    )
    branch_nodes = (
        tables.nodes.get(edge.source_id)
        for edge in _filter_edges_by_type(tables, "CFG_BRANCH_TRUE", "CFG_EXCEPT")
    )
    branches_by_file = group_by(
        [n for n in branch_nodes if n and None not in n.pick("file_id line_number")],
        "file_id",
    )
    for node_id, function in _get_function_nodes(tables).items():
        start_line, end_line = function.line_number, function.end_lineno
        line_count = (
            None if None in (start_line, end_line) else end_line - start_line + 1
        )
        branch_count = sum(
            line_count is not None and start_line <= b.line_number <= end_line
            for b in branches_by_file[function.file_id]
        )
        yield (
            *function.pick("node_id file_id node_name"),
            line_count,
            fan_in[node_id],
            fan_out[node_id],
            external_calls[node_id],
            1 + branch_count,
        )


def unused_definitions(tables):
    assigned_ids = {
        edge.source_id
        for edge in _filter_edges_by_type(tables, "AST_CHILD")
        if edge.child_type == "Store"
    }
    unused_ids = assigned_ids - {
        edge.source_id for edge in _filter_edges_by_type(tables, "DFG_USE")
    }
    columns = "node_id repo_id file_path line_number node_name scope_name code_snippet"
    return [
        n.pick(columns)
        for node_id, n in tables.nodes.items()
        if node_id in unused_ids and n.node_type == "Name"
    ]


def link_cross_file_calls(tables):
    functions_by_name = group_by(
        _get_function_nodes(tables).values(),
        lambda function: function.pick("repo_id node_name"),
    )
    for edge in _filter_edges_by_type(tables, "CALL_EXTERNAL"):
        join_key = edge.pick("repo_id callee_name")
        candidates = [
            f
            for f in functions_by_name[join_key]
            if None not in join_key and sql_not_equal(f.file_id, edge.file_id)
        ]
        match = (
            candidates[0].pick("node_id file_id")
            if len(candidates) == 1
            else (None, None)
        )
        yield *edge.pick("edge_id source_id callee_name"), len(candidates), *match


def call_reachability(tables):
    functions, callees = _build_call_graph(tables)
    for node_id in functions:
        distances = shortest_distances(callees, node_id)
        file_ids = distinct_non_null(
            functions[other].file_id for other in distances if other != node_id
        )
        yield node_id, len(distances) - 1, len(file_ids), max(distances.values())


def recursive_call_groups(tables):
    functions, callees = _build_call_graph(tables)
    reachable = {
        node_id: shortest_distances(callees, *callees[node_id]) for node_id in functions
    }
    for node_id in functions:
        if members := [
            other for other in reachable[node_id] if node_id in reachable[other]
        ]:
            yield (
                node_id,
                min(members),
                len(members),
                len(distinct_non_null(functions[m].file_id for m in members)),
            )


def function_rank(tables):
    functions, callees = _build_call_graph(tables)
    callers = build_adjacency(
        (target, source) for source in functions for target in callees[source]
    )
    scores = {node_id: 1 / len(functions) for node_id in functions}
    for _ in range(20):
        dangling_mass = sum(
            score for node_id, score in scores.items() if not callees[node_id]
        )
        scores = {
            node_id: (0.15 + 0.85 * dangling_mass) / len(functions)
            + 0.85
            * sum(scores[caller] / len(callees[caller]) for caller in callers[node_id])
            for node_id in functions
        }
    return [
        (node_id, len(callers[node_id]), score) for node_id, score in scores.items()
    ]


def change_impact(tables):
    merged_states = get_merged_file_states(tables)
    changed_files = {
        file_id
        for file_id, state in tables.files.items()
        if sql_not_equal(state.file_hash, merged_states[file_id].file_hash)
    }
    functions, callees = _build_call_graph(tables)
    for node_id, function in functions.items():
        reachable = [
            (distance, functions[other].file_id)
            for other, distance in shortest_distances(callees, node_id).items()
        ]
        if matches := [entry for entry in reachable if entry[1] in changed_files]:
            yield node_id, function.file_id, *min(matches)


def syntax_tree_depths(tables):
    children = build_adjacency(
        (edge.source_id, edge.target_id)
        for edge in _filter_edges_by_type(tables, "AST_CHILD")
    )
    depths = shortest_distances(
        children,
        *(node_id for node_id, n in tables.nodes.items() if n.node_type == "Module"),
    )
    internal_ids = (
        node_id for node_id, node in tables.nodes.items() if not node.is_external
    )
    return [
        (node_id, depths.get(node_id), len(shortest_distances(children, node_id)) - 1)
        for node_id in internal_ids
    ]


def forward_slices(tables):
    locations = {
        node_id: node.pick("file_id line_number")
        for node_id, node in tables.nodes.items()
    }
    line_by_node = {
        node_id: location
        for node_id, location in locations.items()
        if None not in location
    }
    edges = _filter_edges_by_type(
        tables, "DFG_USE", "CFG_BRANCH_TRUE", "CFG_BRANCH_FALSE", "CFG_EXCEPT"
    )
    pairs = [
        (line_by_node.get(edge.source_id), line_by_node.get(edge.target_id))
        for edge in edges
    ]
    dependents = build_adjacency(pair for pair in pairs if sql_not_equal(*pair))
    for line in list(dependents):
        distances = shortest_distances(dependents, line)
        slice_lines = [
            line_number
            for file_id, line_number in distances
            if (file_id, line_number) != line
        ]
        yield *line, len(dependents[line]), len(slice_lines), max(slice_lines), max(
            distances.values()
        )
