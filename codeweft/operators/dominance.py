"""Dominators, post-dominators and control dependence within each function.

Spark derives all control-flow transitions from the syntax table, between the program points
defined in ``reaching.flow``. Each task then only has to analyze a plain graph per function.

Every branch is treated as feasible, regardless of its condition. A ``try`` may jump directly to
any handler. Otherwise only ``raise`` and ``assert`` raise exceptions, and both exit the function.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.functions import identity
from codeweft.operators.parts import per_part
from codeweft.operators.reaching.flow import (
    explode_transitions_by_kind,
    explode_enclosures,
    resolve_point,
    with_block_lengths,
)
from codeweft.operators.syntax import REVISION_KEY, flatten, is_statement
from codeweft.operators.traversal import post_order
from codeweft.storage.scratch import materialize

DEPENDENCE_SCHEMA = (
    "node_id STRING, function_id STRING, file_id STRING,"
    " dominator_id STRING, post_dominator_id STRING, controller_ids ARRAY<STRING>"
)
_EXIT = "exit"
_JUMP_KINDS = ("leave", "break", "continue")

# Transitions within each statement type, written as "from>to". "before" is the statement itself.
_BRANCH_TRANSITIONS = "before>body before>orelse orelse_end>next"
_TRANSITIONS = {
    "If": f"{_BRANCH_TRANSITIONS} body_end>next",
    **dict.fromkeys(
        ("While", "For", "AsyncFor"), f"{_BRANCH_TRANSITIONS} body_end>before done>next"
    ),
    **dict.fromkeys(("With", "AsyncWith"), "before>body body_end>next"),
    **dict.fromkeys(
        ("Try", "TryStar"),
        "before>body body_end>orelse orelse_end>done done>finalbody finalbody_end>next",
    ),
    "ExceptHandler": "parent>before before>body body_end>parent_done",
    "Match": "before>cases cases_end>next done>next",
    "match_case": "before>body before>next body_end>parent_done",
    **dict.fromkeys(("Return", "Raise"), "before>leave"),
    "Assert": "before>leave before>next",
    "Break": "before>break",
    "Continue": "before>continue",
}
# Path suffix of the point where an enclosing statement handles a jump out of one of its blocks.
_JUMP_TARGET = """CASE
    WHEN kind LIKE '%FunctionDef' THEN '#exit'
    WHEN kind RLIKE 'For|While' AND rest LIKE '.body%' AND way != 'leave'
    THEN IF(way = 'break', '#done', '')
    WHEN kind LIKE 'Try%' AND rest NOT LIKE '.finalbody%' THEN concat('#', way) END"""
_INNERMOST_FUNCTION_PATTERN = r"(\d+):(\w*FunctionDef)(?!.*Def)"


def compute_control_dependence(sources: DataFrame) -> DataFrame:
    """Return a row per statement, handler and match case reachable from its function's entry.

    ``dominator_id`` is the immediate dominator and ``post_dominator_id`` the immediate
    post-dominator; either may be null. ``controller_ids`` are the branches the statement is control
    dependent on, which for a loop include itself. A nested function or class is one statement.
    ``sources`` is the output of ``as_sources``.
    """
    syntax = flatten(
        sources, ("parent_path", "depth", "enclosures", "field_name", "list_index")
    )
    function_statements = syntax.where(
        is_statement() & F.col("enclosures").rlike(_INNERMOST_FUNCTION_PATTERN)
    )
    statements = materialize(with_block_lengths(materialize(function_statements)))
    transitions = _build_local_transitions(statements).unionByName(
        _build_jump_transitions(statements), allowMissingColumns=True
    )
    hashed_points = {
        name: F.when(F.isnotnull(name), F.xxhash64(name))
        for name in ("src", "dst", "needs")
    }
    transitions_by_file = transitions.withColumns(
        {"part": F.struct(*REVISION_KEY), **hashed_points}
    ).drop(*REVISION_KEY)
    return per_part(transitions_by_file, _solve_file, DEPENDENCE_SCHEMA)


def _build_local_transitions(statements: DataFrame) -> DataFrame:
    """Build each statement's transitions, tagging those that start at the statement itself.

    These carry its ``node_id`` and, for a function's first statement, that function in ``opens``.
    """
    function_depth, function_type = (
        f"regexp_extract(enclosures, r'{_INNERMOST_FUNCTION_PATTERN}', {n})"
        for n in (1, 2)
    )
    is_function_entry = F.expr(f"list_index = 0 AND depth = int({function_depth}) + 1")
    starts_at_statement = F.col("src") == "before"
    transitions = explode_transitions_by_kind(
        _TRANSITIONS, "before>next", kind="node_type"
    ).alias("src", "dst")
    return statements.select("*", transitions).select(
        *REVISION_KEY,
        F.when(
            starts_at_statement, identity.node_id("structural_path", "node_type")
        ).alias("node_id"),
        F.when(
            starts_at_statement & is_function_entry,
            F.array(identity.node_id("parent_path", function_type), "file_id"),
        ).alias("opens"),
        resolve_point("src"),
        resolve_point("dst"),
    )


def _build_jump_transitions(statements: DataFrame) -> DataFrame:
    """Connect each jump point ``PATH#way`` to the innermost enclosing statement that handles it.

    A ``try`` runs its ``finally`` block first. The transition out of that block is conditional: it
    applies only if the jump point in ``needs`` is reachable.
    """
    jump_statements = statements.where(
        "node_type RLIKE '^(Try|Return|Raise|Assert|Break|Continue)'"
    )
    jump_kinds_sql = f"""CASE WHEN node_type LIKE 'Try%' THEN array{_JUMP_KINDS}
                    WHEN node_type IN ('Break', 'Continue') THEN array(lower(node_type))
                    ELSE array('leave') END"""
    jumps = jump_statements.withColumn("way", F.explode(F.expr(jump_kinds_sql)))
    resolved_jumps = (
        explode_enclosures(jumps)
        .withColumn("dst", F.concat("path", F.expr(_JUMP_TARGET)))
        .where("dst IS NOT NULL")
        .groupBy(*REVISION_KEY, "structural_path", "finalbody", "way")
        .agg(F.max_by("dst", "level").alias("outer"))
        .withColumn("own", F.expr("concat(structural_path, '#', way)"))
    )
    finally_path = "concat(structural_path, '.finalbody[', {}, ']')".format
    transitions_sql = f"""IF(finalbody > 0,
        array(array(own, {finally_path(0)}, NULL), array({finally_path("finalbody")}, outer, own)),
        array(array(own, outer, NULL)))"""
    return resolved_jumps.withColumn(
        "move", F.explode(F.expr(transitions_sql))
    ).selectExpr(*REVISION_KEY, "move[0] AS src", "move[1] AS dst", "move[2] AS needs")


def _solve_file(
    node_id: list, opens: list, src: list, dst: list, needs: list
) -> Iterator[tuple]:
    id_by_point = {
        point: statement_id for point, statement_id in zip(src, node_id) if statement_id
    }
    successors = defaultdict(set)
    conditional_transitions = defaultdict(list)
    for source, target, condition in zip(src, dst, needs):
        if condition is None:
            successors[source].add(target)
        else:
            conditional_transitions[condition].append((source, target))

    for entry, function_key in {
        point: key for point, key in zip(src, opens) if key
    }.items():
        statements = [
            point
            for point in _find_reachable_points(
                entry, successors, conditional_transitions
            )
            if point in id_by_point
        ]
        cfg = defaultdict(set)
        reverse_cfg = defaultdict(set)
        for statement in statements:
            for successor in _iter_successor_statements(
                statement, successors, id_by_point
            ):
                cfg[statement].add(successor)
                reverse_cfg[successor].add(statement)
        idom = _compute_immediate_dominators(entry, cfg, reverse_cfg)
        ipdom = _compute_immediate_dominators(_EXIT, reverse_cfg, cfg)

        controllers = defaultdict(set)
        for branch in statements:
            for dependent in cfg[branch]:
                while dependent != ipdom[branch]:
                    controllers[dependent].add(id_by_point[branch])
                    dependent = ipdom[dependent]
        for point in statements:
            dominator_ids = id_by_point.get(idom[point]), id_by_point.get(ipdom[point])
            yield id_by_point[point], *function_key, *dominator_ids, sorted(
                controllers[point]
            )


def _find_reachable_points(
    entry: int, successors: dict[int, set], conditional_transitions: dict[int, list]
) -> set[int]:
    """Return the points reachable from ``entry``, adding enabled transitions to ``successors``."""
    visited, stack = set(), [entry]
    while stack:
        if (point := stack.pop()) not in visited:
            visited.add(point)
            for source, target in conditional_transitions[point]:
                successors[source].add(target)
                if source in visited:
                    stack.append(target)
            stack += successors[point]
    return visited


def _iter_successor_statements(
    statement: int, successors: dict[int, set], id_by_point: dict
) -> Iterator:
    """Yield successor statements, skipping intermediate points. A dead end yields ``_EXIT``."""
    worklist = list(successors[statement])
    for point in worklist:
        if point in id_by_point:
            yield point
        elif successors[point]:
            worklist += successors[point]
        else:
            yield _EXIT


def _compute_immediate_dominators(
    root: int | str, successors: dict, predecessors: dict
) -> dict:
    """Find each vertex's immediate dominator (Cooper, Harvey and Kennedy, 2001)."""
    postorder_index = {
        vertex: index
        for index, vertex in enumerate(post_order(successors, root, set()))
    }
    idom, previous_idom = {root: None}, None

    def find_common_dominator(left, right):
        while left != right:
            if postorder_index[left] > postorder_index[right]:
                left, right = right, left
            left = idom[left]
        return left

    while idom != previous_idom:
        previous_idom = dict(idom)
        for vertex in list(postorder_index)[-2::-1]:
            idom[vertex] = reduce(
                find_common_dominator, filter(idom.__contains__, predecessors[vertex])
            )
    return idom
