"""Build the full control-flow graph between program points from the syntax table.

A program point is a string. A statement's path is the point just before it, and the path one past
a block's last statement is the block's end, so an empty block has the same start and end point.
Other points of a statement have the form ``PATH#role``: ``#at`` evaluates its own expressions,
``#bind`` assigns its targets, and ``#entry`` starts the body of a module, class or function.

Transitions into a ``finally`` block record the pending jump in ``defers``, and transitions out of
it record that jump in ``resumes``, which keeps the paths through the block distinct. An exception
handler has an implicit empty ``finally`` block, where its exception variable is deleted.

The graph is conservative: any branch with a non-constant condition may be taken, any statement
that evaluates something may raise, and any context manager except ``open`` may suppress exceptions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.operators.syntax import BLOCK_FIELDS, REVISION_KEY, is_statement

# Transitions within each statement kind, as "from>to". "next" is the point after the statement.
_BRANCH_END_TRANSITIONS = "body_end>next orelse_end>next"
_LOOP_TRANSITIONS = "body_end>again orelse_end>next done>next"
_TRY_TRANSITIONS = (
    "at>body body_end>orelse raised>handlers orelse_end>done handlers_end>finalbody"
)
_FINALLY_TRANSITIONS = "done>finalbody finalbody_end>next"
_TRANSITIONS = {
    "Module": "entry>body",
    **dict.fromkeys(
        ("FunctionDef", "AsyncFunctionDef"), "at>bind bind>next entry>body"
    ),
    "ClassDef": "at>entry entry>body body_end>bind bind>next",
    **dict.fromkeys(("Return", "Raise", "Break", "Continue"), ""),
    "If": f"at>body at>orelse {_BRANCH_END_TRANSITIONS}",
    "If Always": f"at>body {_BRANCH_END_TRANSITIONS}",
    "If Never": f"at>orelse {_BRANCH_END_TRANSITIONS}",
    "While": f"at>body at>orelse again>before {_LOOP_TRANSITIONS}",
    "While Always": f"at>body again>before {_LOOP_TRANSITIONS}",
    "While Never": f"at>orelse {_LOOP_TRANSITIONS}",
    **dict.fromkeys(
        ("For", "AsyncFor"),
        f"at>again again>bind bind>body again>orelse {_LOOP_TRANSITIONS}",
    ),
    **dict.fromkeys(("With", "AsyncWith"), "at>body body_end>raised raised>next"),
    "With Files": "at>body body_end>next",
    "Try": f"{_TRY_TRANSITIONS} {_FINALLY_TRANSITIONS}",
    "TryStar": f"{_TRY_TRANSITIONS} {_FINALLY_TRANSITIONS} done>handlers",
    "ExceptHandler": "at>next at>bind bind>body body_end>finalbody finalbody_end>parent_done",
    "Match": "at>cases cases_end>next done>next",
    "match_case": "before>next at>next at>body body_end>parent_done",
    "match_case Unguarded": "before>next at>body body_end>parent_done",
    "match_case Always": "at>body body_end>parent_done",
}
# Jumps from each statement kind to an enclosing statement, as "from>jump_kind".
# Points with the same jump kind are grouped so that the target is resolved only once.
_JUMP_KINDS = ("raise", "return", "break", "continue")
_RESUME_TRANSITIONS = " ".join(
    f"finalbody_end>{jump_kind}" for jump_kind in _JUMP_KINDS
)
_RAISE_TRANSITIONS = "before,at>raise"
_EXIT_TRANSITIONS = {
    "Pass": "before>nowhere",
    "Break": "at>break",
    "Continue": "at>continue",
    "Return": f"{_RAISE_TRANSITIONS} at>return",
    **dict.fromkeys(("For", "AsyncFor"), f"again,{_RAISE_TRANSITIONS}"),
    **dict.fromkeys(("With", "AsyncWith"), f"raised,{_RAISE_TRANSITIONS}"),
    "With Files": f"body_end,{_RAISE_TRANSITIONS}",
    **dict.fromkeys(("Try", "TryStar", "ExceptHandler"), _RESUME_TRANSITIONS),
}
_STATEMENT_KIND = "concat_ws(' ', node_type, name_context)"
_POINT_EXPRESSIONS = {
    "before": "structural_path",
    "next": "concat(parent_path, '.', field_name, '[', list_index + 1, ']')",
    "parent": "parent_path",
    "parent_done": "concat(parent_path, '#done')",
}
# The path of the enclosing node at ``level``, and the path of the row's node relative to it.
ENCLOSURE_PATH = "substring_index(structural_path, '.', int(level) + 1)"
RELATIVE_PATH = f"substr(structural_path, length({ENCLOSURE_PATH}) + 1)"
_IS_IN_BODY = f"startswith({RELATIVE_PATH}, '.body')"
# The target of a jump out of a block of an enclosing node. Jumps never cross a function boundary.
_JUMP_TARGET = f"""CASE
    WHEN kind LIKE '%FunctionDef' THEN '#exit'
    WHEN way = 'raise' AND (kind LIKE 'Try%' OR kind LIKE '%With') AND {_IS_IN_BODY} THEN '#raised'
    WHEN way = 'break' AND kind RLIKE 'For|While' AND {_IS_IN_BODY} THEN '#done'
    WHEN way = 'continue' AND kind RLIKE 'For|While' AND {_IS_IN_BODY} THEN '#again'
    WHEN kind IN ('Try', 'TryStar', 'ExceptHandler') AND {RELATIVE_PATH} NOT LIKE '.finalbody%'
    THEN '.finalbody[0]' END"""


def explode_enclosures(df: DataFrame) -> DataFrame:
    """Explode ``enclosures`` into one row per enclosing node.

    Adds the enclosing node's ``level``, ``kind`` and ``path``, plus ``rest``, the path of the
    row's node relative to it.
    """
    return (
        df.selectExpr("*", "explode(str_to_map(enclosures)) AS (level, kind)")
        .withColumn("level", F.col("level").cast("int"))
        .withColumn("path", F.expr(ENCLOSURE_PATH))
        .withColumn("rest", F.expr("substr(structural_path, length(path) + 1)"))
    )


def transform_enclosures(expr: str) -> str:
    """Return SQL that evaluates ``expr`` on the ``level`` and ``kind`` of each enclosing node.

    The resulting array is ordered outermost first and excludes nulls.
    """
    transformed = f"transform_values(str_to_map(enclosures), (level, kind) -> {expr})"
    return f"array_compact(map_values({transformed}))"


def build_transitions(syntax: DataFrame) -> DataFrame:
    """Build each file's transitions from ``src`` to ``dst``, with ``defers`` and ``resumes``.

    A statement's transitions depend only on its own row, so no shuffle is needed.
    """
    statements = syntax.where(is_statement() | (F.col("depth") == 0)).withColumns(
        {
            block: F.col("block_lengths")[index]
            for index, block in enumerate(BLOCK_FIELDS)
        }
        | {"statement_kind": F.expr(_STATEMENT_KIND)}
    )
    transitions_by_kind = {
        kind: f"before>at {spec}" for kind, spec in _TRANSITIONS.items()
    }
    roles = explode_transitions_by_kind(
        transitions_by_kind, "before>at at>bind bind>next", "statement_kind"
    ).alias("src", "dst")
    local_transitions = statements.select("*", roles).select(
        *REVISION_KEY,
        F.expr(
            "IF(dst = 'finalbody', IF(src = 'handlers_end', 'raise', 'next'), NULL) AS defers"
        ),
        F.expr("IF(src = 'finalbody_end', 'next', NULL) AS resumes"),
        resolve_point("src"),
        resolve_point("dst"),
    )
    return local_transitions.unionByName(_build_jump_transitions(statements))


def explode_transitions_by_kind(
    transitions: dict[str, str], default: str, kind: str = _STATEMENT_KIND
) -> Column:
    """Explode each statement into one row per "a>b" transition defined for its kind."""

    def to_array_sql(spec: str) -> str:
        structs = (
            f"struct{tuple(transition.split('>'))}" for transition in spec.split()
        )
        return f"array({', '.join(structs)})"

    cases = " ".join(
        f"WHEN '{kind}' THEN {to_array_sql(spec)}" for kind, spec in transitions.items()
    )
    return F.inline(F.expr(f"CASE {kind} {cases} ELSE {to_array_sql(default)} END"))


def resolve_point(role_col: str) -> Column:
    """Resolve the statement role in the column ``role_col`` to its program point.

    All block fields share the same CASE branches. With separate branches per block, the generated
    code is too large for the JVM to compile.
    """
    named_cases = " ".join(
        f"WHEN {role_col} = '{name}' THEN {point}"
        for name, point in _POINT_EXPRESSIONS.items()
    )
    end_roles = tuple(f"{block}_end" for block in BLOCK_FIELDS)
    length_cases = " ".join(
        f"WHEN '{end_role}' THEN {block}"
        for end_role, block in zip(end_roles, BLOCK_FIELDS)
    )
    return F.expr(f"""CASE {named_cases}
            WHEN {role_col} IN {BLOCK_FIELDS} THEN concat(structural_path, '.', {role_col}, '[0]')
            WHEN {role_col} IN {end_roles} THEN concat(structural_path, '.',
                substring_index({role_col}, '_', 1), '[', CASE {role_col} {length_cases} END, ']')
            ELSE concat(structural_path, '#', {role_col}) END AS {role_col}""")


def with_block_lengths(syntax: DataFrame) -> DataFrame:
    """Return modules and statements with one length column per block field."""
    block_lengths = (
        syntax.where(is_statement())
        .groupBy(*REVISION_KEY, F.col("parent_path").alias("structural_path"))
        .agg(
            *(
                F.expr(f"count_if(field_name = '{block}') AS {block}")
                for block in BLOCK_FIELDS
            )
        )
    )
    statements = syntax.where(is_statement() | (F.col("depth") == 0))
    return statements.join(block_lengths, [*REVISION_KEY, "structural_path"], "left")


def _build_jump_transitions(statements: DataFrame) -> DataFrame:
    """Connect each jump out of a statement to the innermost enclosing node that handles it."""
    jump_sources = statements.where(
        "enclosures RLIKE 'Try|With' OR node_type IN ('Break', 'Continue', 'Try', 'TryStar')"
    )
    exits = jump_sources.select(
        "*",
        explode_transitions_by_kind(
            _EXIT_TRANSITIONS, _RAISE_TRANSITIONS, "statement_kind"
        ).alias("roles", "way"),
    )
    jump_targets = transform_enclosures(f"concat({ENCLOSURE_PATH}, {_JUMP_TARGET})")
    return (
        exits.where(F.col("way").isin(*_JUMP_KINDS))
        .withColumn("dst", F.expr(f"explode(slice({jump_targets}, -1, 1))"))
        .withColumn("defers", F.expr("IF(endswith(dst, ']'), way, NULL)"))
        .withColumn("src", F.explode(F.split("roles", ",")))
        .withColumn("resumes", F.expr("IF(src = 'finalbody_end', way, NULL)"))
        .select(*REVISION_KEY, resolve_point("src"), "dst", "defers", "resumes")
    )
