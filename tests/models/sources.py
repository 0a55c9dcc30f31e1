"""Reference models for file discovery, parsing, publishing and indexing."""

import ast
import warnings
from collections import Counter
from fnmatch import fnmatchcase
from functools import cache

from tests.models import terms
from tests.models.analytics import shortest_distances, build_adjacency
from tests.models.terms import (
    EDGE_TYPES,
    SPAN_COLUMNS,
    Row,
    content_hash,
    file_id,
    first_matching_label,
    group_by,
    normal,
)

FUNCTION_NODE_TYPES = ("FunctionDef", "AsyncFunctionDef")
# These values are defined independently of the library so that tests catch a wrong entry there.
EXCLUDED_FOLDERS = (
    """.eggs .git .github .mypy_cache .nox .pytest_cache .tox .venv __pycache__
    _generated auto_generated autogenerated build dist env examples generated htmlcov node_modules
    test testing tests venv test_* *_test *_tests""".split()
)
EXCLUDED_STEMS = (
    """conftest setup test tests test_* *_test *_tests *_generated *_gen *_pb2
    *_pb2_grpc""".split()
)
GENERATED_MARKERS = [
    "@generated",
    "auto-generated file",
    "autogenerated file",
    "automatically generated",
    "code generated by",
    "generated by the protocol buffer compiler",
    "this file was generated by",
]
LABELLED_TYPES = (
    """FunctionDef AsyncFunctionDef ClassDef If For AsyncFor While Try TryStar With
    AsyncWith Return Yield YieldFrom Import ImportFrom Call Assign AugAssign AnnAssign Name
    Attribute""".split()
)


def _is_python_name(path):
    name = path.casefold().split("/")[-1]
    return name.endswith(".py") and bool(name[:-3].strip("."))


def _classify_file(file):
    *folders, name = file.file_path.casefold().split("/")
    header = (file.content or b"")[:4096].decode(errors="ignore").casefold()
    exclusion_conditions = {
        "excluded_folder": any(
            fnmatchcase(f, pattern) for f in folders for pattern in EXCLUDED_FOLDERS
        ),
        "not_python": not _is_python_name(name),
        "excluded_name": any(
            fnmatchcase(name[:-3], pattern) for pattern in EXCLUDED_STEMS
        ),
        "unreadable": file.content is None,
        "generated_header": any(marker in header for marker in GENERATED_MARKERS),
    }
    return first_matching_label(exclusion_conditions, "included")


def _discover_files(tables):
    included = [
        file for file in tables.repo_files if _classify_file(file) == "included"
    ]
    return sorted(
        included, key=lambda file: (file.file_path.casefold(), file.file_path)
    )


def _get_file_key(row):
    return row.repo_id, normal(row.file_path)


def _iter_ancestor_chains(node, path="root", field=None, index=None, ancestors=()):
    """Yield a tuple for each AST node occurrence: itself, then its ancestors up to the root."""
    chain = (
        Row(node=node, kind=type(node).__name__, path=path, field=field, index=index),
        *ancestors,
    )
    yield chain
    for name in node._fields:
        value = getattr(node, name)
        for child_index, child in (
            enumerate(value) if isinstance(value, list) else [(None, value)]
        ):
            if isinstance(child, ast.AST):
                segment = name if child_index is None else f"{name}[{child_index}]"
                yield from _iter_ancestor_chains(
                    child, f"{path}.{segment}", name, child_index, chain
                )


def _iter_edges(chains):
    """Yield the family, type, source ID, target ID and properties of every edge."""
    occurrences = [chain[0] for chain in chains]
    children_by_position = {
        (chain[1].path, chain[0].field, chain[0].index): chain[0]
        for chain in chains[1:]
    }
    loads_by_name = group_by(
        [o for o in occurrences if o.kind == "Name" and type(o.node.ctx) is ast.Load],
        _get_node_name,
    )
    functions_by_name = group_by(
        [c for c in chains if c[0].kind in FUNCTION_NODE_TYPES],
        lambda c: _get_node_name(c[0]),
    )
    for current, parent, *ancestors in chains[1:]:
        yield "ast", "AST_CHILD", parent.id, current.id, {"child_type": current.kind}
        if (
            current.field in ("body", "orelse", "handlers", "finalbody")
            and current.index
        ):
            previous = children_by_position[
                parent.path, current.field, current.index - 1
            ]
            yield "cfg", "CFG_NEXT", previous.id, current.id, {
                "sequence": previous.index
            }
        if parent.kind in ("If", "For", "AsyncFor", "While") and current.index == 0:
            edge_type = {"body": "CFG_BRANCH_TRUE", "orelse": "CFG_BRANCH_FALSE"}[
                current.field
            ]
            yield "cfg", edge_type, parent.id, current.id, {}
        if parent.kind == "Try" and current.field == "handlers":
            exception_type = (
                current.node.type.id
                if type(current.node.type) is ast.Name
                else "Exception"
            )
            yield "cfg", "CFG_EXCEPT", parent.id, current.id, {
                "exception_type": exception_type
            }
        if current.kind == "Name" and type(current.node.ctx) is ast.Store:
            for use in loads_by_name[current.node.id]:
                if use.node.lineno >= current.node.lineno:
                    yield "dfg", "DFG_USE", current.id, use.id, {
                        "variable_name": current.node.id
                    }
        if (
            parent.kind == "Call"
            and current.field == "func"
            and current.kind in ("Name", "Attribute")
        ):
            name = _get_node_name(current)
            caller = next(
                (o for o in ancestors if o.kind in FUNCTION_NODE_TYPES), parent
            )
            definitions = sorted(functions_by_name[name], key=len)
            call_site = {
                "callee_name": name,
                "call_site_id": parent.id,
                "call_site_line": parent.node.lineno,
            }
            edge_type, target_id = (
                ("CALL", definitions[-1][0].id)
                if definitions
                else ("CALL_EXTERNAL", f"external::{name}")
            )
            yield "call", edge_type, caller.id, target_id, call_site | {
                "is_external": not definitions
            }


def _get_node_name(occurrence):
    name_attributes = {
        "Name": "id",
        "Attribute": "attr",
        "arg": "arg",
        "alias": "asname name",
    }
    name_attributes |= dict.fromkeys((*FUNCTION_NODE_TYPES, "ClassDef"), "name")
    names = (
        getattr(occurrence.node, attribute)
        for attribute in name_attributes.get(occurrence.kind, "").split()
    )
    return next(filter(None, names), None)


@cache
def parse(repo, path, content):
    """Return the expected parse result for a file: its IDs, any error, and its nodes and edges."""
    file = Row(
        repo_id=repo,
        file_path=path,
        file_id=file_id(repo, path),
        file_hash=content_hash(content),
        file_size_bytes=len(content or b""),
        parse_status="error",
        parser_version="ast-stdlib",
        failed=1,
        nodes=[],
        edges=[],
    )
    try:
        with warnings.catch_warnings(action="ignore"):
            tree = ast.parse(content.decode())
    except SyntaxError as error:
        return Row(file, error=("SyntaxError", error.lineno, error.offset))
    except Exception as error:
        return Row(
            file,
            error=("OSError" if content is None else type(error).__name__, None, None),
        )

    chains = list(_iter_ancestor_chains(tree))
    lines = content.decode().splitlines()
    for current, *ancestors in chains:
        current["id"] = "node_" + terms.hash_labelled_parts(
            repo=repo,
            file=file.file_id,
            path=path,
            ast_path=current.path,
            type=current.kind,
        )
        span = [
            getattr(current.node, name, None)
            for name in SPAN_COLUMNS.replace("line_number", "lineno").split()
        ]
        file.nodes.append(
            Row(
                zip(SPAN_COLUMNS.split(), span),
                node_id=current.id,
                file_id=file.file_id,
                node_type=current.kind,
                label=current.kind if current.kind in LABELLED_TYPES else "AST_Node",
                node_name=_get_node_name(current),
                place=(
                    current.path,
                    ancestors[0].path if ancestors else None,
                    current.field,
                    current.index,
                    len(ancestors),
                ),
                code_snippet=span[0] and lines[span[0] - 1].strip()[:120],
                scope_name=next(
                    (
                        _get_node_name(o)
                        for o in ancestors
                        if o.kind in (*FUNCTION_NODE_TYPES, "ClassDef")
                    ),
                    None,
                ),
                function_id=next(
                    (
                        o.id
                        for o in (current, *ancestors)
                        if o.kind in FUNCTION_NODE_TYPES
                    ),
                    None,
                ),
            )
        )
    for family, edge_type, source_id, target_id, properties in _iter_edges(chains):
        call_site_id = properties.get("call_site_id", "")
        file.edges.append(
            Row(
                properties,
                properties=properties,
                edge_id=terms.edge_id(
                    repo,
                    file.file_id,
                    path,
                    edge_type,
                    source_id,
                    target_id,
                    call_site_id,
                ),
                file_id=file.file_id,
                family=family,
                edge_type=edge_type,
                source_id=source_id,
                target_id=target_id,
            )
        )
    return Row(file, parse_status="success", parser_version="ast-stdlib-3.x", failed=0)


def _parsed(row):
    return parse(*_get_file_key(row), row.content)


def parse_python_files(tables):
    return [
        _parsed(file) for file in tables.repo_files if file.file_path.endswith(".py")
    ]


def _iter_import_candidates(path, module, member):
    """Yield the file paths that an import could resolve to, in priority order."""
    name = module.lstrip(".")
    level = len(module) - len(name)
    path_parts = path.split("/")
    search_roots = (
        [[], ["src"]]
        if not level
        else [path_parts[:-level]] if level <= len(path_parts) else []
    )
    module_parts = name.split(".") if name else []
    for root in search_roots:
        for parts in [module_parts + [member]] * (member not in (None, "*")) + [
            module_parts
        ]:
            yield "/".join([*root, *parts, "__init__.py"])
            if parts:
                yield "/".join(root + parts) + ".py"


def module_dependencies(tables):
    files = {
        _get_file_key(file): file
        for file in tables.repo_files
        if file.file_path.endswith(".py")
    }
    rows = []
    for (repo, path), file in files.items():
        parsed = _parsed(file)
        with warnings.catch_warnings(action="ignore"):
            chains = (
                ()
                if parsed.failed
                else _iter_ancestor_chains(ast.parse(file.content.decode()))
            )
        for (current, *ancestors), node in zip(chains, parsed.nodes):
            if current.kind == "alias":
                statement, names = ancestors[0].node, (current.node.name, None)
                if isinstance(statement, ast.ImportFrom):
                    names = (
                        "." * statement.level + (statement.module or ""),
                        current.node.name,
                    )
                matching_paths = (
                    candidate
                    for candidate in _iter_import_candidates(path, *names)
                    if (repo, candidate) in files
                )
                target_id = next(
                    (file_id(repo, candidate) for candidate in matching_paths), None
                )
                rows.append((node.node_id, parsed.file_id, *names, target_id))
    import_graph = build_adjacency((row[1], row[-1]) for row in rows if row[-1])
    for node_id, importer_id, module, member, target_id in rows:
        status = (
            "internal"
            if target_id
            else "broken" if module.startswith(".") else "external"
        )
        in_cycle = bool(target_id) and importer_id in shortest_distances(
            import_graph, target_id
        )
        yield node_id, importer_id, module, member, target_id, status, in_cycle


def _get_deduplicated_edits(tables, python_only=True):
    unique_edits = sorted({edit.edit_id: edit for edit in tables.file_edits}.items())
    return [
        edit
        for _, edit in unique_edits
        if not python_only or normal(edit.file_path).endswith(".py")
    ]


def _sort_by_edit_time(edits):
    return sorted(edits, key=lambda edit: (edit.edited_at, edit.edit_id))


def _get_file_totals(file):
    family_counts = Counter(edge.family for edge in file.edges)
    return len(file.nodes), *(family_counts[family] for family in EDGE_TYPES)


def _count_nodes_and_edges(files):
    return sum(len(file.nodes) for file in files), sum(
        len(file.edges) for file in files
    )


def _select_node_columns(tables, columns):
    return [
        node.pick(columns) for file in parse_python_files(tables) for node in file.nodes
    ]


def _edges(tables, family, columns):
    return [
        e.pick(columns)
        for file in parse_python_files(tables)
        for e in file.edges
        if e.family == family
    ]


def discover_manifest(tables):
    for repo, files in group_by(_discover_files(tables), "repo_id").items():
        for position, file in enumerate(files, 1):
            yield repo, file.file_path, position, len(file.content), content_hash(
                file.content
            )


def classify_files(tables):
    return [(*_get_file_key(file), _classify_file(file)) for file in tables.repo_files]


def discovery_summary(tables):
    for repo, files in group_by(tables.repo_files, "repo_id").items():
        python_file_count = sum(_is_python_name(file.file_path) for file in files)
        sizes = [
            len(file.content) for file in files if _classify_file(file) == "included"
        ]
        yield repo, len(files), python_file_count, len(sizes), python_file_count - len(
            sizes
        ), sum(sizes), sum(sizes) / 1024


def directory_histogram(tables):
    for repo, files in group_by(_discover_files(tables), "repo_id").items():
        folders = group_by(files, lambda file: file.file_path.split("/")[0])
        for rank, name in enumerate(
            sorted(folders, key=lambda n: (-len(folders[n]), n)), 1
        ):
            yield repo, name, len(folders[name]), sum(
                len(f.content) for f in folders[name]
            ), rank


def resolve_requested_paths(tables):
    file_keys = set(map(_get_file_key, tables.repo_files))
    for request in tables.publish_requests:
        for position, raw_path in enumerate(request.paths or [], 1):
            path = None if raw_path is None else normal(raw_path)
            failure_conditions = {
                "not_python": not path
                or not path.endswith(".py")
                or path.split("/")[-1] == ".py",
                "outside_root": path and path.startswith(("/", "../")),
                "missing": (request.repo_id, path) not in file_keys,
            }
            yield request.request_id, position, path, first_matching_label(
                failure_conditions, "ok"
            )


def stable_file_ids(tables):
    path_variants = {
        (row.repo_id, row.file_path) for row in tables.repo_files + tables.file_edits
    }
    variant_counts = Counter(file_id(*variant) for variant in path_variants)
    for repo, path in path_variants:
        yield repo, path, normal(path), file_id(repo, path), variant_counts[
            file_id(repo, path)
        ]


def detect_changed_files(tables):
    hashes = {
        _get_file_key(file): content_hash(file.content) for file in tables.repo_files
    }
    for file_key, edits in group_by(
        _get_deduplicated_edits(tables, python_only=False), _get_file_key
    ).items():
        latest_edit = _sort_by_edit_time(edits)[-1]
        old_hash = hashes.get(file_key)
        new_hash = content_hash(latest_edit.content)
        change_conditions = {
            "unreadable": latest_edit.content is None,
            "added": old_hash is None,
            "unchanged": old_hash == new_hash,
        }
        yield *file_key, len(
            edits
        ), latest_edit.edit_id, old_hash, new_hash, first_matching_label(
            change_conditions, "modified"
        )


def flatten_syntax_trees(tables):
    return [
        (source_file_id, *tree_position, node_type)
        for source_file_id, tree_position, node_type in _select_node_columns(
            tables, "file_id place node_type"
        )
    ]


def extract_nodes(tables):
    return _select_node_columns(
        tables, f"node_id file_id node_type label node_name {SPAN_COLUMNS}"
    )


def node_snippets(tables):
    return [
        row
        for row in _select_node_columns(
            tables, "node_id file_id line_number code_snippet"
        )
        if row[2]
    ]


def node_scopes(tables):
    return _select_node_columns(tables, "node_id file_id scope_name function_id")


def syntax_child_edges(tables):
    return _edges(tables, "ast", "edge_id file_id source_id target_id child_type")


def control_flow_edges(tables):
    return _edges(
        tables,
        "cfg",
        "edge_id file_id edge_type source_id target_id sequence exception_type",
    )


def data_flow_edges(tables):
    line_numbers = dict(_select_node_columns(tables, "node_id line_number"))
    edges = _edges(tables, "dfg", "edge_id file_id source_id target_id variable_name")
    return [(*edge, line_numbers[edge[2]], line_numbers[edge[3]]) for edge in edges]


def call_edges(tables):
    property_columns = "callee_name call_site_id call_site_line is_external"
    return _edges(
        tables,
        "call",
        f"edge_id file_id edge_type source_id target_id {property_columns}",
    )


def parse_errors(tables):
    failed_files = [file for file in parse_python_files(tables) if file.failed]
    return [
        (*file.pick("repo_id file_path file_id file_hash"), *file.error)
        for file in failed_files
    ]


def parse_source_files(tables):
    columns = "repo_id file_path file_id file_hash file_size_bytes parse_status parser_version"
    return [
        (*file.pick(columns), *_get_file_totals(file))
        for file in parse_python_files(tables)
    ]


def preview_files(tables):
    for repo, files in group_by(_discover_files(tables), "repo_id").items():
        candidates = [file for file in files if len(file.content) > 1000] or files
        for position, file in enumerate(map(_parsed, candidates[:5]), 1):
            yield (
                repo,
                position,
                *file.pick("file_path file_size_bytes parse_status"),
                *_get_file_totals(file),
            )


def id_stability(tables):
    for file in parse_python_files(tables):
        if not file.failed:
            id_lists = [node.node_id for node in file.nodes], [
                edge.edge_id for edge in file.edges
            ]
            yield (
                *_get_file_key(file),
                *_count_nodes_and_edges([file]),
                *(terms.sha256_hex("".join(sorted(ids))) for ids in id_lists),
                True,
            )


def revision_graph_diff(tables):
    files_by_key = {_get_file_key(file): file for file in tables.repo_files}
    for file_key, edits in group_by(
        _get_deduplicated_edits(tables), _get_file_key
    ).items():
        old = parse(*file_key, files_by_key.get(file_key, Row()).content)
        for edit in _sort_by_edit_time(edits):
            new = _parsed(edit)
            if not new.failed:
                counts = []
                for kind in ("node", "edge"):
                    old_ids, new_ids = (
                        {e[f"{kind}_id"] for e in f[f"{kind}s"]} for f in (old, new)
                    )
                    counts += [
                        len(new_ids - old_ids),
                        len(old_ids - new_ids),
                        len(old_ids & new_ids),
                    ]
                old_hash = None if old.failed else old.file_hash
                yield edit.edit_id, new.file_id, old_hash, new.file_hash, *counts
                old = new


def route_topic_records(tables):
    for file in parse_python_files(tables):
        keys = [(terms.METADATA, file.file_id)] + [
            (terms.ERRORS, file.file_id)
        ] * file.failed
        keys += [(terms.NODES, node.node_id) for node in file.nodes]
        keys += [(terms.EDGES, edge.edge_id) for edge in file.edges]
        yield from (
            (*key, *file.pick("file_id file_hash parse_status")) for key in keys
        )


def publish_repositories(tables):
    for file in map(_parsed, _discover_files(tables)):
        yield *_get_file_key(file), file.file_id, *_count_nodes_and_edges(
            [file]
        ), 1, file.failed


def publish_requested_files(tables):
    files_by_key = {_get_file_key(f): f for f in tables.repo_files}
    discovered_by_repo = group_by(_discover_files(tables), "repo_id")
    repos = {repo for repo, _ in files_by_key}
    paths_by_request = group_by(resolve_requested_paths(tables), 0)
    for request in tables.publish_requests:
        paths = paths_by_request[request.request_id]
        if request.repo_id not in repos:
            yield request.request_id, "unknown_repo", 0, 0, 0, 0
        elif any(status != "ok" for *_, status in paths):
            yield request.request_id, "refused", 0, 0, 0, 0
        else:
            requested_files = [
                files_by_key[request.repo_id, path] for _, _, path, _ in paths
            ]
            files = [
                _parsed(file)
                for file in requested_files or discovered_by_repo[request.repo_id]
            ]
            yield (
                request.request_id,
                "published",
                len(files),
                *_count_nodes_and_edges(files),
                sum(f.failed for f in files),
            )


def stream_publish_edits(tables):
    for edit in _get_deduplicated_edits(tables):
        file = _parsed(edit)
        yield (
            edit.edit_id,
            *file.pick("file_id file_hash parse_status"),
            *_count_nodes_and_edges([file]),
            file.failed,
        )


def index_repositories(tables):
    for repo, files in group_by(
        map(_parsed, _discover_files(tables)), "repo_id"
    ).items():
        external_symbols = {
            edge.target_id for file in files for edge in file.edges if edge.is_external
        }
        failed_count = sum(file.failed for file in files)
        yield repo, len(files), failed_count, len(files), *_count_nodes_and_edges(
            files
        ), len(external_symbols), 0


def reindex_edited_files(tables):
    baseline = group_by(_discover_files(tables), _get_file_key)
    edits = group_by(_get_deduplicated_edits(tables), _get_file_key)
    for file_key in {*baseline, *edits}:
        revisions = [
            _parsed(row)
            for row in baseline[file_key] + _sort_by_edit_time(edits[file_key])
        ]
        last_successful = [revision for revision in revisions if not revision.failed][
            -1:
        ]
        last_delivered = _parsed((baseline[file_key] + edits[file_key])[-1])
        latest_state = revisions[-1].pick("file_id file_hash parse_status")
        yield (
            *file_key,
            *latest_state,
            last_successful[0].file_hash if last_successful else None,
            *_count_nodes_and_edges(last_successful),
            last_delivered.file_hash,
        )


def replay_experiment(tables):
    last_edits = {
        _get_file_key(edit): edit
        for edit in _get_deduplicated_edits(tables, python_only=False)
    }
    target_files = [
        file for file in _discover_files(tables) if _get_file_key(file) in last_edits
    ]
    modified_files = [last_edits[_get_file_key(file)] for file in target_files]
    phases = {
        "baseline": _discover_files(tables),
        "exact_replay": target_files,
        "modified": modified_files,
        "modified_replay": modified_files,
        "restart": [],
    }
    graphs, failed_by_file, consumed_count = {}, {}, 0
    for phase_number, (phase, rows) in enumerate(phases.items(), 1):
        for file in map(_parsed, rows):
            failed_by_file[file.file_id] = file.failed
            if not file.failed:
                graphs[file.file_id] = file
        consumed_count += len(rows)
        yield phase_number, phase, *_count_nodes_and_edges(graphs.values()), len(
            failed_by_file
        ), sum(failed_by_file.values()), consumed_count
