"""Reference models for control flow, class hierarchy and edit analyses, built on Python's AST."""

import ast
import warnings
from collections import defaultdict
from functools import cache

from tests.models import sources
from tests.models.analytics import shortest_distances
from tests.models.sources import (
    _sort_by_edit_time,
    _get_deduplicated_edits,
    _iter_import_candidates,
    _iter_ancestor_chains,
    _parsed,
    _get_file_key,
)
from tests.models.terms import Row, group_by

FUNCTION_NODE_TYPES = (ast.FunctionDef, ast.AsyncFunctionDef)
BLOCK_FIELDS = ("body", "handlers", "orelse", "finalbody", "cases")
EXIT = "exit"


def parse_annotated_tree(row):
    """Parse a file and annotate each AST node with its IDs and ``path``. Return None on failure."""
    if (parsed := _parsed(row)).failed:
        return None
    with warnings.catch_warnings(action="ignore"):
        tree = ast.parse(row.content.decode())
    for (occurrence, *_), node_row in zip(_iter_ancestor_chains(tree), parsed.nodes):
        occurrence.node.path, occurrence.node.node_id = (
            occurrence.path,
            node_row.node_id,
        )
        occurrence.node.file_id, occurrence.node.function_id = node_row.pick(
            "file_id function_id"
        )
    return tree


def parse_repo_trees(tables):
    return {
        _get_file_key(file): parse_annotated_tree(file)
        for file in tables.repo_files
        if file.file_path.endswith(".py")
    }


def _build_control_flow_graph(function):
    successors = defaultdict(set)
    finally_jumps = defaultdict(set)

    def link_block(block, next_nodes, jump_targets):
        """Add the edges of a block that continues at ``next_nodes``, and return its entry nodes."""
        for statement in reversed(block):
            successors[statement] |= link_statement(statement, next_nodes, jump_targets)
            next_nodes = {statement}
        return next_nodes

    def link_statement(statement, next_nodes, jump_targets):
        match statement:
            case ast.If():
                return link_block(
                    statement.body, next_nodes, jump_targets
                ) | link_block(statement.orelse, next_nodes, jump_targets)
            case ast.While() | ast.For() | ast.AsyncFor():
                loop_targets = jump_targets | {
                    ast.Break: next_nodes,
                    ast.Continue: {statement},
                }
                return link_block(
                    statement.body, {statement}, loop_targets
                ) | link_block(statement.orelse, next_nodes, jump_targets)
            case ast.With() | ast.AsyncWith():
                return link_block(statement.body, next_nodes, jump_targets)
            case ast.Match():
                for case, no_match_targets in zip(
                    statement.cases, [*({c} for c in statement.cases[1:]), next_nodes]
                ):
                    successors[case] |= (
                        link_block(case.body, next_nodes, jump_targets)
                        | no_match_targets
                    )
                return {statement.cases[0]}
            case ast.Try() | ast.TryStar():
                if statement.finalbody:
                    next_nodes = link_block(
                        statement.finalbody,
                        next_nodes.union(
                            *map(jump_targets.get, finally_jumps[statement])
                        ),
                        jump_targets,
                    )
                    jump_targets = {
                        jump_type: next_nodes | {(statement, jump_type)}
                        for jump_type in jump_targets
                    }
                for handler in statement.handlers:
                    successors[handler] |= link_block(
                        handler.body, next_nodes, jump_targets
                    )
                return link_block(
                    statement.body + statement.orelse, next_nodes, jump_targets
                ) | set(statement.handlers)
            case ast.Assert():
                return next_nodes | jump_targets[ast.Raise]
        return jump_targets.get(type(statement), next_nodes)

    # A (try statement, jump type) marker records that a jump of that type enters the finally block.
    while True:
        exit_targets = dict.fromkeys(
            [ast.Return, ast.Raise, ast.Break, ast.Continue], {EXIT}
        )
        reachable = shortest_distances(
            successors, *link_block(function.body, {EXIT}, exit_targets)
        )
        markers = {node for node in reachable if isinstance(node, tuple)}
        if all(jump_type in finally_jumps[try_node] for try_node, jump_type in markers):
            return {
                node: successors[node] - markers for node in reachable.keys() - markers
            }
        for try_node, jump_type in markers:
            finally_jumps[try_node].add(jump_type)


def _compute_dominators(graph, root):
    """Map each node to its strict dominators: other nodes whose removal makes it unreachable."""
    dominators = {node: set() for node in graph}
    for removed in graph:
        for node in (
            graph.keys() - shortest_distances(graph | {removed: ()}, root).keys()
        ):
            dominators[node].add(removed)
    return dominators


def control_dependence(tables):
    nodes = (
        node
        for tree in parse_repo_trees(tables).values()
        if tree
        for node in ast.walk(tree)
    )
    for function in (node for node in nodes if isinstance(node, FUNCTION_NODE_TYPES)):
        graph = _build_control_flow_graph(function)
        reverse_graph = {
            node: {other for other in graph if node in graph[other]} for node in graph
        }
        dominators, post_dominators = _compute_dominators(
            graph, function.body[0]
        ), _compute_dominators(reverse_graph, EXIT)
        for node in graph.keys() - {EXIT}:
            immediate_dominators = (
                max(doms[node], key=lambda n: len(doms[n]), default=None)
                for doms in (dominators, post_dominators)
            )
            controlling_branch_ids = sorted(
                branch.node_id
                for branch, successors in graph.items()
                if node not in post_dominators[branch]
                and any(
                    node in {successor} | post_dominators[successor]
                    for successor in successors
                )
            )
            immediate_dominator_ids = (
                getattr(dominator, "node_id", None)
                for dominator in immediate_dominators
            )
            yield node.node_id, function.node_id, node.file_id, *immediate_dominator_ids, controlling_branch_ids


def smallest_longest_common_subsequence(old, new):
    lcs = defaultdict(tuple)
    for i in reversed(range(len(old))):
        for j in reversed(range(len(new))):
            with_match = ((i, j), *lcs[i + 1, j + 1]) if old[i] == new[j] else ()
            lcs[i, j] = min(
                with_match,
                lcs[i + 1, j],
                lcs[i, j + 1],
                key=lambda pairs: (-len(pairs), pairs),
            )
    return list(lcs[0, 0])


def _dump_tree(node):
    """Serialize an AST without recursing into child nodes."""

    def dump_shallow(value):
        if isinstance(value, list):
            return [*map(dump_shallow, value)]
        return type(value).__name__ if isinstance(value, ast.AST) else (value,)

    return repr(
        [
            dump_shallow([current, *dict(ast.iter_fields(current)).values()])
            for current in ast.walk(node)
        ]
    )


def _diff_trees(old_tree, new_tree):
    changes, unmatched = [], ([], [])

    def match_nodes(action, old_nodes, new_nodes, match_key):
        for old_node in list(old_nodes):
            if new_node := next(
                (
                    candidate
                    for candidate in new_nodes
                    if match_key(candidate) == match_key(old_node)
                ),
                None,
            ):
                old_nodes.remove(old_node)
                new_nodes.remove(new_node)
                changes.append(
                    (action, type(old_node).__name__, old_node.path, new_node.path)
                )
                if action == "update":
                    diff_blocks(old_node, new_node)

    def diff_blocks(*parents):
        for field in BLOCK_FIELDS:
            blocks = [getattr(parent, field, []) for parent in parents]
            unchanged_pairs = smallest_longest_common_subsequence(
                *([*map(_dump_tree, block)] for block in blocks)
            )
            old_nodes, new_nodes = (
                [
                    node
                    for index, node in enumerate(block)
                    if index not in {pair[side] for pair in unchanged_pairs}
                ]
                for side, block in enumerate(blocks)
            )
            match_nodes("move", old_nodes, new_nodes, _dump_tree)
            match_nodes(
                "update",
                old_nodes,
                new_nodes,
                lambda n: (type(n), "Def" in type(n).__name__ and n.name),
            )
            unmatched[0].extend(old_nodes)
            unmatched[1].extend(new_nodes)

    def get_position(node):
        node = getattr(node, "pattern", node)
        return node.lineno, node.col_offset

    diff_blocks(old_tree, new_tree)
    old_nodes, new_nodes = (sorted(nodes, key=get_position) for nodes in unmatched)
    match_nodes("move", old_nodes, new_nodes, _dump_tree)
    changes += [("delete", type(node).__name__, node.path, "") for node in old_nodes]
    return changes + [
        ("insert", type(node).__name__, "", node.path) for node in new_nodes
    ]


def revision_tree_changes(tables):
    files_by_key = {_get_file_key(file): file for file in tables.repo_files}
    for file_key, edits in group_by(
        _get_deduplicated_edits(tables), _get_file_key
    ).items():
        old_tree = (
            file_key in files_by_key
            and parse_annotated_tree(files_by_key[file_key])
            or ast.parse("")
        )
        for edit in _sort_by_edit_time(edits):
            if new_tree := parse_annotated_tree(edit):
                yield from (
                    (edit.edit_id, new_tree.file_id, *row)
                    for row in _diff_trees(old_tree, new_tree)
                )
                old_tree = new_tree


def resolve_method_calls(tables):
    """Resolve ``self`` and ``super()`` calls, building real classes so Python computes the MRO."""
    trees = parse_repo_trees(tables)

    def resolve_import(file_key, module, member=None):
        candidates = (
            (file_key[0], path)
            for path in _iter_import_candidates(file_key[1], module, member)
        )
        return next((candidate for candidate in candidates if candidate in trees), None)

    def find_binding(file_key, matches_name, before_index=None):
        bindings = [
            (statement, item)
            for statement in getattr(trees.get(file_key), "body", [])[:before_index]
            if isinstance(statement, ast.ClassDef | ast.Import | ast.ImportFrom)
            for item in getattr(statement, "names", [statement])
            if matches_name(getattr(item, "asname", None) or item.name)
        ]
        statement, item = bindings[-1] if bindings else (None, None)
        if isinstance(statement, ast.ImportFrom):
            return Row(
                module="." * statement.level + (statement.module or ""),
                member=item.name,
            )
        return (
            Row(module=item.name)
            if isinstance(statement, ast.Import)
            else Row(own=statement)
        )

    def resolve_class_name(file_key, name, before_index=None, seen=()):
        binding = find_binding(
            file_key, lambda bound_name: bound_name.split(".")[0] == name, before_index
        )
        if binding.member and (file_key, name, before_index) not in seen:
            imported_key = resolve_import(file_key, binding.module, binding.member)
            return resolve_class_name(
                imported_key,
                binding.member,
                None,
                (*seen, (file_key, name, before_index)),
            )
        return binding.own and (file_key, binding.own)

    def resolve_base_class(file_key, base, before_index):
        parts = []
        while isinstance(base, ast.Attribute | ast.Subscript):
            parts = [base.attr, *parts] if hasattr(base, "attr") else parts
            base = base.value
        if not isinstance(base, ast.Name):
            return None
        *module, name = base.id, *parts
        if not module:
            return resolve_class_name(file_key, name, before_index)
        binding = find_binding(file_key, ".".join(module).__eq__, before_index)
        imported_key = binding.module and resolve_import(
            file_key, binding.module, binding.member
        )
        is_module = imported_key and (
            not binding.member
            or imported_key != resolve_import(file_key, binding.module)
        )
        return resolve_class_name(imported_key, name) if is_module else None

    visited = set()

    @cache
    def build_class(file_key, node):
        if node in visited:
            return None
        visited.add(node)
        resolved_bases = (
            resolve_base_class(file_key, base, trees[file_key].body.index(node))
            for base in node.bases
        )
        bases = tuple(build_class(*base) for base in resolved_bases if base)
        methods = {
            item.name: item.node_id
            for item in node.body
            if isinstance(item, FUNCTION_NODE_TYPES)
        }
        try:
            return type("Made", bases, {"methods": methods})
        except TypeError:
            return None

    for file_key, tree in trees.items():
        for node in (
            item for item in getattr(tree, "body", []) if isinstance(item, ast.ClassDef)
        ):
            method_ids = {
                item.node_id
                for item in node.body
                if isinstance(item, FUNCTION_NODE_TYPES)
            }
            calls = (
                c
                for c in ast.walk(node)
                if isinstance(c, ast.Call) and c.function_id in method_ids
            )
            for call in (
                call for call in calls if isinstance(call.func, ast.Attribute)
            ):
                supported_receivers = [
                    _dump_tree(ast.parse(text).body[0].value)
                    for text in ("self", "super()")
                ]
                if (receiver := _dump_tree(call.func.value)) in supported_receivers:
                    cls, name = build_class(file_key, node), call.func.attr
                    search_order = (
                        cls.__mro__[supported_receivers.index(receiver) : -1]
                        if cls
                        else ()
                    )
                    target_id = next(
                        (
                            candidate.methods[name]
                            for candidate in search_order
                            if name in candidate.methods
                        ),
                        None,
                    )
                    status = (
                        "resolved"
                        if target_id
                        else "unresolved" if cls else "bad_hierarchy"
                    )
                    yield call.node_id, call.file_id, node.node_id, name, target_id, status


def expected_index_sync(*snapshots):
    """Yield the expected rows of the final run when syncing an index to each snapshot in order."""
    current, graphs = {}, {}
    for files in snapshots:
        discovered = sources._discover_files(Row(repo_files=files))
        previous, current = current, {
            _get_file_key(file): _parsed(file) for file in discovered
        }
        graphs = {
            file_key: graphs.get(file_key, file) if file.failed else file
            for file_key, file in current.items()
        }
    for file_key, file in (previous | current).items():
        if file_key not in current:
            yield *file_key, file.file_id, "removed", None, None, None, 0, 0
            continue
        change = (
            "added"
            if file_key not in previous
            else "unchanged" if previous[file_key] == file else "modified"
        )
        indexed_state = file.pick("file_hash parse_status file_hash")
        graph = graphs[file_key]
        yield *file_key, file.file_id, change, *indexed_state, len(graph.nodes), len(
            graph.edges
        )
