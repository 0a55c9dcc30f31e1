"""Resolve every read and binding of a name to its variable using Python's scoping rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeweft.operators.reaching.flow import (
    ENCLOSURE_PATH,
    RELATIVE_PATH,
    transform_enclosures,
)
from codeweft.operators.syntax import BLOCK_FIELDS, REVISION_KEY

_SCOPE_KIND = """CASE kind
    WHEN 'Module' THEN 'module' WHEN 'ClassDef' THEN 'class' WHEN 'Lambda' THEN 'lambda'
    WHEN 'FunctionDef' THEN 'function' WHEN 'AsyncFunctionDef' THEN 'function'
    ELSE IF(kind LIKE '%Comp' OR kind = 'GeneratorExp', 'comprehension', NULL) END"""

# Decorators, defaults, annotations, base classes and a comprehension's first iterable are
# nested under a scope's AST node but evaluated in the enclosing scope.
_IS_IN_SCOPE = rf"""CASE
    WHEN kind = 'Module' THEN true
    WHEN kind IN ('FunctionDef', 'AsyncFunctionDef', 'ClassDef', 'Lambda')
    THEN startswith({RELATIVE_PATH}, '.body') OR (node_type = 'arg' AND {RELATIVE_PATH} RLIKE r'^\.args\.[^.]+$')
    WHEN kind LIKE '%Comp' OR kind = 'GeneratorExp'
    THEN NOT startswith({RELATIVE_PATH}, '.generators[0].iter') END"""
_SCOPE_STRUCT = rf"""struct(
    int(level) AS level,
    {_SCOPE_KIND} AS kind,
    kind = 'GeneratorExp' AND {ENCLOSURE_PATH} NOT RLIKE r'\.(iter|args\[\d+\])$' AS is_lazy)"""

_NAME_ACTIONS = """CASE
    WHEN node_type = 'Global' THEN array('global')
    WHEN node_type = 'Nonlocal' THEN array('nonlocal')
    WHEN name_context = 'Load' THEN array('read')
    WHEN name_context = 'Del' THEN array('delete')
    WHEN name_context IS NULL THEN array('bind')
    WHEN parent_type = 'NamedExpr' THEN array()
    WHEN parent_type = 'AugAssign' THEN array('read', 'bind')
    WHEN parent_context = 'Bare' THEN array('annotate')
    ELSE array('bind') END"""

_STATEMENT_PATH_PATTERN = rf"^root(?:\.(?:{'|'.join(BLOCK_FIELDS)})\[\d+\])*+"
# A node's fields in Python's evaluation order. Unlisted fields sort between the two groups.
_EARLY_FIELDS = (
    "decorator_list",
    "generators",
    "iter",
    "test",
    "context_expr",
    "pattern",
    "func",
    "left",
    "key",
    "value",
    "lower",
    "upper",
    "exc",
    "target",
    "defaults",
)
_LATE_FIELDS = ("elt", "optional_vars", "returns")

# Matches the path of the innermost subexpression that short-circuiting or a conditional may skip.
# Skipping an operand also skips all later ones, so their whole chain counts as one subexpression.
_SHORT_CIRCUIT_PATTERN = (
    r"^.*(?:\.(?:body|orelse|msg)\b|(?=\.(?:values|comparators)\[[1-9]))"
)
# Targets are evaluated last, from left to right, except that "x += y" reads x first.
_IS_AUG_ASSIGN_READ = (
    "(parent_type = 'AugAssign' AND way = '.target' AND action = 'read')"
)
# These bindings take effect immediately. All others apply after their statement is evaluated.
_BINDS_IMMEDIATELY = (
    "node_type RLIKE '^(NamedExpr|Match)' OR contains(way, '.optional_vars')"
)

_NAME_KEY = [*REVISION_KEY, "name"]


def _extract_name_references(syntax: DataFrame) -> DataFrame:
    """Return one row per node, ``name`` and ``action``, with the enclosing ``scopes``."""

    def innermost_scope(condition: str) -> str:
        return f"try_element_at(filter(scopes, scope -> {condition}), -1)"

    has_names = (
        "declared_names IS NOT NULL OR (node_name != '*' AND node_type != 'Attribute')"
    )
    names = "coalesce(declared_names, array(substring_index(node_name, '.', 1)))"
    scope_exprs = {
        # Comprehensions and classes execute as part of the enclosing body.
        "unit": innermost_scope("scope.kind NOT IN ('comprehension', 'class')"),
        # ":=" binds outside any comprehension.
        "own_level": f"""IF(node_type = 'NamedExpr',
            {innermost_scope("scope.kind != 'comprehension'")}, try_element_at(scopes, -1)).level""",
        "inner_loop": "try_element_at(loops, -1).level",
        "outer_loop": "try_element_at(loops, 1).level",
        "is_deferred": "array_contains(loops.is_lazy, true)",
    }
    return (
        syntax.where(has_names)
        .withColumn("name", F.expr(f"explode({names})"))
        .withColumn("action", F.expr(f"explode({_NAME_ACTIONS})"))
        .withColumn(
            "scopes",
            F.expr(transform_enclosures(f"IF({_IS_IN_SCOPE}, {_SCOPE_STRUCT}, NULL)")),
        )
        .withColumn(
            "loops", F.expr("filter(scopes, scope -> scope.kind = 'comprehension')")
        )
        .withColumns({name: F.expr(expr) for name, expr in scope_exprs.items()})
    )


def _with_declaring_scope(references: DataFrame, num_partitions: int) -> DataFrame:
    """Add the innermost visible scope that declares each name, dropping unresolved references.

    Both windows reuse a single shuffle by file. Their partition keys start with a numeric hash of
    the file and name, which lets the sorts avoid almost all long string comparisons.
    """
    sort_prefix = F.shiftleft(F.xxhash64(*REVISION_KEY), 32).bitwiseOR(F.crc32("name"))
    scope_window = Window.partitionBy("lead", "path", *_NAME_KEY)
    reference_window = Window.partitionBy(
        "lead", "structural_path", "action", *_NAME_KEY
    )
    scope_aggs = {
        # max() prefers "nonlocal", then "global", because they sort after all other actions.
        "declared": "max(IF(level = own_level AND action != 'read', action, NULL))",
        "is_captured": "max(unit.level != level OR is_deferred)",
    }
    return (
        references.repartition(num_partitions, *REVISION_KEY)
        .select("*", F.inline_outer("scopes"))
        .where("kind != 'class' OR level = own_level")
        .withColumns({"lead": sort_prefix, "path": F.expr(ENCLOSURE_PATH)})
        .withColumns(
            {name: F.expr(expr).over(scope_window) for name, expr in scope_aggs.items()}
        )
        .where("declared != 'nonlocal'")
        .withColumn("home_level", F.max("level").over(reference_window))
        .where("level = home_level")
    )


def _evaluation_end_key(relative_path: str) -> str:
    """Return SQL for the position just after the node at ``relative_path`` is evaluated."""
    return f"concat({relative_path}, '/')"


def turn(moment: str) -> str:
    """Return the evaluation-order sort key of a position in a statement; empty sorts first."""
    relative_path, separator, suffix = moment.partition("/")
    return (
        separator
        and ".".join(map(_step_sort_key, relative_path.split("."))) + separator + suffix
    )


def _step_sort_key(step: str) -> str:
    field, _, index = step.removesuffix("]").partition("[")
    # Dict keys and values are evaluated alternately, so sort them by index first.
    if field in ("keys", "values"):
        return f"m{index:0>9}{field}"
    if field in _EARLY_FIELDS:
        return f"a{_EARLY_FIELDS.index(field):02}{index:0>9}"
    return f"{'z' if field in _LATE_FIELDS else 'm'}{field}{index:0>9}"


def resolve_names(syntax: DataFrame, num_partitions: int) -> DataFrame:
    """Return the reads, bindings and deletions of variables defined in the same file.

    ``home`` is the path of the scope that owns the variable. ``unit`` is the path of the module,
    function or lambda whose control flow contains the reference, ``point`` is its program point,
    and ``moment`` is its evaluation position at that point, sortable with ``turn``.
    A conditional binding is guaranteed only up to the position ``sure_until``, and a binding in a
    comprehension may already have executed from ``repeats_from`` onwards.
    ``is_deferred`` marks reads in a generator that is not consumed immediately.
    ``is_private`` marks variables referenced only by their own body and never by a deferred read.
    """

    def path_at(level: str) -> str:
        return f"substring_index(structural_path, '.', {level} + 1)"

    def relative_to_statement(path: str) -> str:
        return f"substr({path}, length(statement) + 1)"

    unit_path = path_at("unit.level")
    skippable_path = f"nullif(regexp_extract(way, r'{_SHORT_CIRCUIT_PATTERN}', 0), '')"
    innermost_skippable = (
        f"greatest({skippable_path}, {relative_to_statement(path_at('inner_loop'))})"
    )
    first_iterable = (
        f"concat({relative_to_statement(path_at('outer_loop'))}, '.generators[0].iter')"
    )
    return (
        _with_declaring_scope(_extract_name_references(syntax), num_partitions)
        .where("action IN ('read', 'bind', 'delete')")
        .withColumn(
            "statement", F.regexp_extract("structural_path", _STATEMENT_PATH_PATTERN, 0)
        )
        .withColumn("way", F.expr(relative_to_statement("structural_path")))
        .selectExpr(
            *_NAME_KEY,
            "structural_path",
            "node_type",
            "line_number",
            "action",
            "is_deferred",
            "NOT is_captured AND declared != 'global' AS is_private",
            f"IF(node_type = 'arg' OR {_IS_AUG_ASSIGN_READ}, '', {_evaluation_end_key('way')}) AS moment",
            f"IF(node_type = 'NamedExpr', {_evaluation_end_key(innermost_skippable)}, NULL) AS sure_until",
            f"IF(node_type = 'NamedExpr', {_evaluation_end_key(first_iterable)}, NULL) AS repeats_from",
            f"""CASE WHEN node_type = 'arg' OR unit.kind = 'lambda' THEN concat({unit_path}, '#entry')
                     WHEN way LIKE '.target%' AND NOT {_IS_AUG_ASSIGN_READ} THEN statement || '#bind'
                     WHEN action != 'bind' OR {_BINDS_IMMEDIATELY} THEN concat(statement, '#at')
                     ELSE concat(statement, '#bind') END AS point""",
            "IF(declared = 'global', 'root', path) AS home",
            "IF(declared = 'global', 'module', kind) AS home_kind",
            f"{unit_path} AS unit",
        )
    )
