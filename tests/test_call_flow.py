"""Tests for context-sensitive parameter flow: values must not leak between callers."""

import ast
from collections import defaultdict
from random import Random

import pytest

from codeweft import schemas
from codeweft.operators.call_flow import STEPS_PER_PARTITION, trace_parameter_flow
from codeweft.operators.reaching.definitions import compute_reaching_definitions
from codeweft.operators.syntax import as_sources
from tests.models.analytics import shortest_distances
from tests.models.programs import FUNCTION_NODE_TYPES, parse_repo_trees
from tests.models.terms import group_by
from tests.programs import generate_block, make_checkout, indent_block
from tests.support import assert_same_rows, make_df, collect_tuples

HANDWRITTEN_SOURCES = {
    "helpers.py": "def first(kept, dropped): return kept\n"
    "def spread(only, /, *rest, flag=0, **more): yield more\n"
    "def spin(n): return spin(n)",
    "app.py": "def one(a): return first(a, 0)\n"
    "def two(b): first(b, 0); return first(0, dropped=b)\n"
    "def three(c, d, e): return spread(0, c, only=d) + first(0, 0, e, kept=e)\n"
    "def even(f, g): return odd(g, f)\n"
    "def odd(h, i): return h or even(h, i)\n"
    "def lost(j, k): j = 0; return j, lambda: k\n"
    "def unknown(m): return first(*m)",
}
EXPECTED_FLOWS = {
    **dict.fromkeys(("kept", "more", "m"), (True, 0)),
    **dict.fromkeys(
        ("dropped", "only", "rest", "flag", "n", "e", "j", "k"), (False, 0)
    ),
    **dict.fromkeys("ad", (True, 1)),
    **dict.fromkeys("fghi", (True, 3)),
    "b": (False, 2),
    "c": (False, 1),
}


def walk_scope(nodes):
    for node in nodes:
        if not isinstance(node, (*FUNCTION_NODE_TYPES, ast.ClassDef, ast.Lambda)):
            yield node
            yield from walk_scope(ast.iter_child_nodes(node))


def iter_operands(node):
    for child in ast.iter_child_nodes(node):
        yield from [child] if isinstance(child, ast.expr) else iter_operands(child)


def bind_arguments(call, function):
    signature, seen_keywords = function.args, set()
    positional = signature.posonlyargs + signature.args
    yield from zip(call.args, positional + [signature.vararg] * len(call.args))
    for keyword in call.keywords:
        matches = [
            param
            for param in signature.args + signature.kwonlyargs
            if param.arg == keyword.arg
        ]
        if keyword.arg not in seen_keywords and not set(matches) & set(
            positional[: len(call.args)]
        ):
            yield keyword.value, (*matches, signature.kwarg)[0]
        seen_keywords.add(keyword.arg)


def compute_expected_flows(tables, def_use_edges):
    """Compute expected parameter flows for one repository by propagating taint to a fixed point."""
    trees = parse_repo_trees(tables).values()
    edges_by_use = group_by(def_use_edges, 1)
    top_level_functions = (
        node
        for tree in trees
        for node in tree.body
        if isinstance(node, FUNCTION_NODE_TYPES)
    )
    functions_by_name = group_by(top_level_functions, lambda function: function.name)
    functions = [
        node
        for tree in trees
        for node in ast.walk(tree)
        if isinstance(node, FUNCTION_NODE_TYPES)
    ]
    function_by_param = {
        p: f
        for f in functions
        for p in ast.iter_child_nodes(f.args)
        if type(p) is ast.arg
    }
    tainted_by_param = {p: {p.node_id} for p in function_by_param}
    returned_params = set()
    passed_to = defaultdict(set)

    def resolve_callee(node):
        if isinstance(node, ast.Call) and isinstance(node.func, ast.Name):
            if ast.Starred not in map(type, node.args) and all(
                keyword.arg for keyword in node.keywords
            ):
                candidates = functions_by_name[node.func.id]
                same_file = [f for f in candidates if f.file_id == node.file_id]
                return (
                    (same_file or candidates)[-1]
                    if same_file or len(candidates) == 1
                    else None
                )
        return None

    def propagate_taint(parameter, node, tainted_ids):
        if function := resolve_callee(node):
            reached_params = {
                param
                for arg, param in bind_arguments(node, function)
                if param and arg.node_id in tainted_ids
            }
            passed_to[parameter] |= reached_params
            return [node] if reached_params & returned_params else []
        source = getattr(
            node, "iter", getattr(node, "context_expr", getattr(node, "value", None))
        )
        tainted_nodes = (
            [node]
            if any(edge[0] in tainted_ids for edge in edges_by_use[node.node_id])
            else []
        )
        if isinstance(node, ast.expr) and any(
            operand.node_id in tainted_ids for operand in iter_operands(node)
        ):
            tainted_nodes.append(node)
        if getattr(source, "node_id", None) in tainted_ids:
            if isinstance(node, ast.Return | ast.Yield | ast.YieldFrom):
                returned_params.add(parameter)
            targets = (
                getattr(node, name, None) for name in ("target", "optional_vars")
            )
            target_nodes = (
                n
                for t in filter(None, getattr(node, "targets", targets))
                for n in ast.walk(t)
            )
            tainted_nodes += [
                n
                for n in target_nodes
                if type(n) is ast.Name and type(n.ctx) is ast.Store
            ]
        return tainted_nodes

    size = None
    while size != (
        size := len(returned_params) + sum(map(len, tainted_by_param.values()))
    ):
        for parameter, tainted_ids in tainted_by_param.items():
            for node in walk_scope(function_by_param[parameter].body):
                tainted_ids |= {
                    n.node_id for n in propagate_taint(parameter, node, tainted_ids)
                }
    for p, function in function_by_param.items():
        yield p.node_id, function.node_id, p.arg, p in returned_params, len(
            shortest_distances(passed_to, p)
        ) - 1


def test_flow_is_context_sensitive_and_terminates_on_recursion(spark):
    other_repo_df = make_df(
        spark, [("another/repository", "a.py", b"def first(): 1")], schemas.REPO_FILES
    )
    files_df = make_checkout(spark, HANDWRITTEN_SOURCES)[0].union(other_repo_df)
    rows = collect_tuples(trace_parameter_flow(as_sources(files_df)).summary())
    assert {row[2]: row[3:] for row in rows} == EXPECTED_FLOWS


@pytest.fixture(scope="module")
def random_repository(spark):
    rng = Random(1)

    def generate_expression(depth=2):
        templates = [
            "f{n}({0})",
            "f{n}({0}, {1})",
            "f{n}({0}, b={1})",
            "f{n}(a={0}, x={1})",
        ]
        templates += [
            "f{n}(*{0})",
            "{0}.m(k={1})",
            "[x for x in {0}]",
            "(lambda: {0})",
            "(x := {0})",
        ]
        if not depth or rng.random() < 0.3:
            return rng.choice(["a", "b", "x", "None"])
        return rng.choice(templates).format(
            generate_expression(depth - 1),
            generate_expression(depth - 1),
            n=rng.randrange(40),
        )

    def generate_statement():
        templates = ["x = {}", "a, *b = x.y = {}", "x += {}", "b: a = {}", "{}"]
        templates += ["return {}", "yield {}"]
        return rng.choice(templates).format(generate_expression())

    def generate_function():
        signature = rng.choice(["a, b", "a, /, *b, **x", "x, *, a, b=x", "b", ""])
        return f"async def f{rng.randrange(40)}({signature}):\n{indent_block(generate_block(rng, 1, generate_statement))}"

    sources = {
        f"{n}.py": "".join(generate_function() for _ in range(5)) for n in range(12)
    }
    files_df, tables = make_checkout(spark, sources)
    def_use_edges = collect_tuples(
        compute_reaching_definitions(as_sources(files_df)).select(
            "source_id", "target_id"
        )
    )
    return files_df, list(compute_expected_flows(tables, def_use_edges))


@pytest.mark.parametrize(
    "steps_per_part", [STEPS_PER_PARTITION, 300], ids=["whole", "cut by file"]
)
def test_random_programs_match_reference_model(random_repository, steps_per_part):
    files_df, expected = random_repository
    assert max(row[-1] for row in expected) > 3
    assert_same_rows(
        trace_parameter_flow(as_sources(files_df), steps_per_part).summary(), expected
    )
