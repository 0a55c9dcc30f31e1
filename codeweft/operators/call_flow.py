"""Trace parameter data flow through assignments, calls and returns across a repository's files.

Joins over the syntax table build a data-flow graph for each function. The edge (or step) from an
argument to its call's value is enabled only if the parameter it binds reaches the callee's result.
These function summaries are computed by iterating to the least fixed point, so the analysis
terminates on recursion, and values never leak between two callers of the same helper (Reps, Horwitz
and Sagiv, 1995). Each graph is first condensed to the few steps that lead from a parameter to an
argument or a result.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.functions import identity
from codeweft.functions.graph import is_function
from codeweft.operators.joins import skewed_join, union_all
from codeweft.operators.parts import per_part, with_parts
from codeweft.operators.reaching import definitions
from codeweft.operators.syntax import flatten, is_statement
from codeweft.operators.traversal import Digraph
from codeweft.session import run_concurrently, estimate_task_count
from codeweft.storage.scratch import materialize, materialize_with_count

STEPS_PER_PARTITION = 400_000
# Use several file groups per task to reduce skew from hash partitioning.
_GROUPS_PER_TASK = 4

_SYNTAX_COLUMNS = (
    *definitions.SYNTAX_COLUMNS,
    "function_path",
    "function_type",
    "operand_name",
)
_IS_IN_FUNCTION_BODY = """startswith(structural_path, concat(function_path, '.body'))
    AND enclosures NOT RLIKE '(ClassDef|Lambda)(?!.*FunctionDef)'"""
# AST fields whose value a function returns or yields, and those that a node binds to its targets.
_RESULT_FIELDS = ("Return.value", "Yield.value", "YieldFrom.value")
_BOUND_VALUE_FIELDS = (
    "Assign.value",
    "AugAssign.value",
    "AnnAssign.value",
    "NamedExpr.value",
    "For.iter",
    "AsyncFor.iter",
    "comprehension.iter",
    "withitem.context_expr",
)
_TARGET_PATH_PATTERN = (
    r"\.(?:targets\[\d+\]|target|optional_vars)(?:\.elts\[\d+\]|\.value)*+$"
)
_STEP_SCHEMA = "repo_id BIGINT, file_id BIGINT, src BIGINT, dst BIGINT, callee STRING, parameter STRING"
_PROPAGATION_SCHEMA = "home BIGINT, parameter STRING, callee STRING, is_open BOOLEAN"


@dataclass(frozen=True)
class ParameterFlow:
    """All ``parameters``, with ``reaches_return``, and the ``passes`` from ``src`` to ``dst``.

    A pass is a call that binds a value derived from one parameter to another parameter.
    """

    parameters: DataFrame
    passes: DataFrame

    def summary(self) -> DataFrame:
        """Add the number of other parameters transitively reachable from each parameter."""
        edges = self.passes.selectExpr(
            "*", "string(NULL) AS tag", "int(NULL) AS weight"
        )
        reach_counts = Digraph(edges).reach().selectExpr("vertex AS node_id", "reached")
        return self.parameters.join(reach_counts, "node_id", "left").selectExpr(
            *self.parameters.columns, "zeroifnull(reached) AS reached_parameters"
        )


def trace_parameter_flow(
    sources: DataFrame, steps_per_partition: int = STEPS_PER_PARTITION
) -> ParameterFlow:
    """Trace every function's parameters. ``sources`` comes from ``as_sources``, one row per file.

    A value flows from a definition to the uses it reaches, from an expression to its enclosing
    expression, and from an assigned or iterated value to the target names. Nested definitions and
    lambdas are not traversed.

    A call to a plain name without argument unpacking resolves to the last top-level function of
    that name in the same file, or else to the only one in the repository. Any other call
    propagates all of its inputs to its result.
    """
    syntax = materialize(flatten(sources, _SYNTAX_COLUMNS))
    parameters = syntax.where(
        "node_type = 'arg' AND parent_path = concat(function_path, '.args')"
    )
    parameters = parameters.withColumn(
        "node_id", identity.node_id("structural_path", "node_type")
    )
    body_nodes = syntax.where(_IS_IN_FUNCTION_BODY)
    bindings, def_use_links = run_concurrently(
        sources.sparkSession,
        lambda: materialize(
            _bind_call_arguments(body_nodes, _build_signatures(syntax, parameters))
        ),
        lambda: definitions.build_def_use_links(syntax),
    )
    steps = _condense_steps(
        _build_flow_steps(syntax, parameters, body_nodes, bindings, def_use_links)
    )
    flow_facts = _solve_flow(steps, steps_per_partition)

    returned_parameters = flow_facts.where("callee IS NULL").selectExpr(
        "parameter AS node_id", "is_open"
    )
    annotated_parameters = parameters.join(
        returned_parameters, "node_id", "left"
    ).select(
        "node_id",
        identity.node_id("function_path", "function_type").alias("function_id"),
        F.col("node_name").alias("parameter_name"),
        F.isnotnull("is_open").alias("reaches_return"),
    )
    passes = flow_facts.where("callee IS NOT NULL")
    return ParameterFlow(
        annotated_parameters,
        passes.selectExpr("parameter AS src", "callee AS dst", "string(home) AS home"),
    )


def _build_signatures(syntax: DataFrame, parameters: DataFrame) -> DataFrame:
    """Return the ``signature`` of the last top-level function with each ``name`` in each file."""
    function_key = ["file_id", "function_path"]
    parameter_struct = "struct(field_name != 'posonlyargs', list_index, field_name AS kind, node_name, node_id)"
    parameter_lists = (
        parameters.where("depth = 3")
        .groupBy(*function_key)
        .agg(F.expr(f"sort_array(collect_list({parameter_struct})) AS signature"))
    )
    return (
        syntax.where(is_function() & (F.col("depth") == 1))
        .join(parameter_lists, function_key, "left")
        .groupBy("repo_id", "file_id", F.col("node_name").alias("name"))
        .agg(
            F.expr("count(*) AS namesakes"),
            F.expr("max_by(signature, list_index) AS signature"),
        )
    )


def _bind_call_arguments(body_nodes: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return each child node of a resolved call, with the parameter it binds as ``callee``."""
    unique_signatures = (
        signatures.groupBy("repo_id", "name")
        .agg(F.sum("namesakes").alias("elsewhere"), F.first("signature").alias("other"))
        .where("elsewhere = 1")
    )
    calls = body_nodes.where("name_context = 'Plain'").selectExpr(
        "repo_id", "file_id", "structural_path AS parent_path", "operand_name AS name"
    )
    calls = calls.join(signatures, ["repo_id", "file_id", "name"], "left")
    resolved_calls = (
        skewed_join(calls, unique_signatures, ["repo_id", "name"], "left")
        .where("namesakes > 0 OR elsewhere = 1")
        .selectExpr(
            "file_id", "parent_path", "IF(namesakes > 0, signature, other) AS signature"
        )
    )

    def find_parameter_sql(condition: str, candidates: str = "signature") -> str:
        return f"get(filter({candidates}, p -> {condition}), 0).node_id"

    call_window = "PARTITION BY file_id, parent_path"
    matches_keyword = "p.node_name = operand_name AND p.kind IN ('args', 'kwonlyargs')"
    derived_columns = {
        "positional": "filter(signature, p -> p.kind IN ('posonlyargs', 'args'))",
        "given": f"int(count_if(field_name = 'args') OVER ({call_window}))",
        "is_repeat": f"list_index > min(list_index) OVER ({call_window}, field_name, operand_name)",
    }
    callee = f"""CASE
        WHEN field_name = 'args'
        THEN coalesce(get(positional, list_index).node_id, {find_parameter_sql("p.kind = 'vararg'")})
        WHEN field_name = 'keywords' AND NOT is_repeat
             AND {find_parameter_sql(matches_keyword, candidates="slice(positional, 1, given)")} IS NULL
        THEN coalesce({find_parameter_sql(matches_keyword)}, {find_parameter_sql("p.kind = 'kwarg'")}) END"""
    return (
        body_nodes.where("parent_type = 'Call'")
        .join(resolved_calls, ["file_id", "parent_path"])
        .withColumns(
            {name: F.expr(expression) for name, expression in derived_columns.items()}
        )
        .selectExpr(
            "file_id", "structural_path", f"{callee} AS callee", "true AS is_resolved"
        )
    )


def _vertex_id(path: Column | str, role: str = "") -> Column:
    return F.xxhash64("file_id", path, F.lit(role))


def _build_flow_steps(
    syntax: DataFrame,
    parameters: DataFrame,
    body_nodes: DataFrame,
    bindings: DataFrame,
    def_use_links: DataFrame,
) -> DataFrame:
    """Build the data-flow steps from ``src`` to ``dst``.

    A step with a ``callee`` is enabled only if that parameter reaches its function's result. A row
    with a ``parameter`` is a seed, not a step: it holds the parameter's vertex and its function's
    result vertex.
    """
    node_vertex = _vertex_id("structural_path")
    result_vertex = _vertex_id("function_path", "result")
    parent_field = F.concat_ws(".", "parent_type", "field_name")
    binding_vertex = _vertex_id(
        F.regexp_replace("structural_path", _TARGET_PATH_PATTERN, ""), "bound"
    )
    is_bound_name = F.expr("node_type = 'Name' AND name_context = 'Store'")

    def build_step(
        condition: Column, src: Column, dst: Column, callee: Column | None = None
    ) -> Column:
        callee_column = F.lit(callee).cast("string").alias("callee")
        return F.when(
            condition, F.struct(src.alias("src"), dst.alias("dst"), callee_column)
        )

    flows_to_parent = F.isnull("is_resolved") | F.isnotnull("callee")
    candidate_steps = F.array(
        build_step(
            flows_to_parent, node_vertex, _vertex_id("parent_path"), F.col("callee")
        ),
        build_step(parent_field.isin(*_RESULT_FIELDS), node_vertex, result_vertex),
        build_step(
            parent_field.isin(*_BOUND_VALUE_FIELDS),
            node_vertex,
            _vertex_id("parent_path", "bound"),
        ),
        build_step(is_bound_name, binding_vertex, node_vertex),
    )
    can_propagate = "node_type = 'comprehension' OR line_number IS NOT NULL AND node_type != 'Constant'"
    expression_steps = (
        body_nodes.where(F.expr(can_propagate) & ~is_statement())
        .join(bindings, ["file_id", "structural_path"], "left")
        .select("repo_id", "file_id", F.inline(F.array_compact(candidate_steps)))
    )
    def_use_steps = (
        def_use_links.where("unit != 'root' AND NOT across_bodies")
        .where("source.node_type IN ('arg', 'Name', 'NamedExpr')")
        .join(syntax.where("depth = 0").select("repo_id", "file_id"), "file_id")
        .select(
            "repo_id",
            "file_id",
            _vertex_id("source.structural_path").alias("src"),
            _vertex_id("target.structural_path").alias("dst"),
        )
    )
    seeds = parameters.select(
        "repo_id",
        "file_id",
        node_vertex.alias("src"),
        result_vertex.alias("dst"),
        F.expr("node_id AS parameter"),
    )
    return union_all([expression_steps, def_use_steps, seeds])


def _condense_steps(steps: DataFrame) -> DataFrame:
    """Condense the steps in arbitrary groups of files. Hashed ids are sufficient for grouping."""
    hashed_steps, step_count = materialize_with_count(
        steps.withColumns({name: F.xxhash64(name) for name in ("repo_id", "file_id")})
    )
    num_groups = (
        estimate_task_count(steps.sparkSession, step_count, STEPS_PER_PARTITION)
        * _GROUPS_PER_TASK
    )
    grouped_steps = hashed_steps.withColumn(
        "part", F.pmod("file_id", F.lit(num_groups))
    )
    return materialize(per_part(grouped_steps, _condense_group, _STEP_SCHEMA))


def _condense_group(
    repo_id: list, file_id: list, src: list, dst: list, callee: list, parameter: list
) -> Iterator[tuple]:
    """Keep steps on a path from a parameter to a call or result, skipping pass-through vertices."""
    rows = list(zip(repo_id, file_id, src, dst, callee, parameter))
    seeds, steps = [row for row in rows if row[-1]], [
        row for row in rows if not row[-1]
    ]
    parameter_vertices = {source for _, _, source, *_ in seeds}
    forward_reachable = _transitive_closure(
        parameter_vertices, (row[2:4] for row in steps)
    )
    steps = {row for row in steps if row[2] in forward_reachable}

    sinks = {result for _, _, _, result, *_ in seeds}
    sinks |= {source for _, _, source, _, callee_id, _ in steps if callee_id}
    backward_reachable = _transitive_closure(
        sinks, ((target, source) for _, _, source, target, *_ in steps)
    )
    successors = defaultdict(set)
    for _, _, source, target, _, _ in steps:
        if (
            target in backward_reachable
            and source not in parameter_vertices
            and source not in sinks
        ):
            successors[source].add(target)
    pass_through = {
        source: targets.pop()
        for source, targets in successors.items()
        if len(targets) == 1
    }

    def compress_path(vertex: int) -> int:
        path = []
        while vertex in pass_through:
            path.append(vertex)
            vertex = pass_through[vertex]
        pass_through.update(dict.fromkeys(path, vertex))
        return vertex

    yield from seeds
    yield from {
        (repo, file, source, compress_path(target), callee_id, None)
        for repo, file, source, target, callee_id, _ in steps
        if source not in pass_through and (callee_id or target in backward_reachable)
    }


def _transitive_closure(start_vertices: set[int], edges: Iterable[tuple]) -> set[int]:
    successors = defaultdict(list)
    visited = set(start_vertices)
    queue = list(start_vertices)
    for source, target in edges:
        successors[source].append(target)
    for vertex in queue:
        for target in successors.get(vertex, ()):
            if target not in visited:
                visited.add(target)
                queue.append(target)
    return visited


def _solve_flow(steps: DataFrame, steps_per_partition: int) -> DataFrame:
    """Solve repositories that fit in one partition in a single pass, iterating only on the rest."""
    large_repos, large_repo_count = materialize_with_count(
        steps.groupBy("repo_id").count().where(F.col("count") > steps_per_partition)
    )
    small_repo_steps = skewed_join(
        steps, large_repos, ["repo_id"], "left_anti"
    ).selectExpr(
        "repo_id AS part", "repo_id AS home", "src", "dst", "callee", "parameter"
    )
    flow_facts = materialize(
        per_part(small_repo_steps, _propagate_parameters, _PROPAGATION_SCHEMA)
    )
    if not large_repo_count:
        return flow_facts
    large_repo_steps = with_parts(
        skewed_join(steps, large_repos, ["repo_id"], "left_semi"), steps_per_partition
    )
    return flow_facts.unionByName(
        _iterate_to_fixed_point(materialize(large_repo_steps))
    )


def _iterate_to_fixed_point(steps: DataFrame) -> DataFrame:
    """Solve all partitions, then recompute those blocked on a parameter returned in another one."""
    steps = steps.withColumn("home", F.col("part"))
    flow_facts = materialize(
        per_part(steps, _propagate_parameters, _PROPAGATION_SCHEMA)
    )
    updates = []
    while True:
        returned_parameters = flow_facts.where("callee IS NULL").selectExpr(
            "parameter AS callee"
        )
        blocked = flow_facts.where("NOT is_open").selectExpr(
            "home AS part", "home", "callee"
        )
        unblocked, unblocked_count = materialize_with_count(
            skewed_join(blocked.distinct(), returned_parameters, ["callee"])
        )
        if not unblocked_count:
            return flow_facts
        updates.append(unblocked)
        stale_partitions = unblocked.select("home").distinct()
        recomputed = per_part(
            union_all([steps, *updates]).join(stale_partitions, "home"),
            _propagate_parameters,
            _PROPAGATION_SCHEMA,
        )
        flow_facts = materialize(
            flow_facts.join(stale_partitions, "home", "left_anti").unionByName(
                recomputed
            )
        )


def _propagate_parameters(
    home: list, src: list, dst: list, callee: list, parameter: list
) -> Iterator[tuple]:
    """Propagate each function's parameters along the steps as a bitmask, one bit per parameter.

    A row with a null ``src`` marks its ``callee`` as known to reach its function's result.
    """
    returned_parameters = set()
    successors = defaultdict(list)
    arguments_by_callee = defaultdict(list)
    masks = defaultdict(int)
    result_by_vertex = {}
    parameters_by_result = defaultdict(list)
    for source, target, callee_id, parameter_id in zip(src, dst, callee, parameter):
        if parameter_id:
            masks[source], result_by_vertex[source] = (
                1 << len(parameters_by_result[target]),
                target,
            )
            parameters_by_result[target].append(parameter_id)
        elif source is None:
            returned_parameters.add(callee_id)
        else:
            successors[source].append((target, callee_id))
            if callee_id:
                arguments_by_callee[callee_id].append(source)

    def get_reaching_parameters(vertex: int) -> set[str]:
        indexed_parameters = enumerate(
            parameters_by_result[result_by_vertex.get(vertex)]
        )
        return {
            node_id for bit, node_id in indexed_parameters if masks[vertex] >> bit & 1
        }

    worklist = deque(masks)
    while worklist:
        vertex = worklist.popleft()
        if result_by_vertex.get(vertex) == vertex:
            for node_id in get_reaching_parameters(vertex) - returned_parameters:
                returned_parameters.add(node_id)
                worklist += arguments_by_callee.get(node_id, ())
        for target, callee_id in successors[vertex]:
            if masks[vertex] & ~masks[target] and (
                not callee_id or callee_id in returned_parameters
            ):
                masks[target] |= masks[vertex]
                result_by_vertex[target] = result_by_vertex[vertex]
                worklist.append(target)

    yield from (
        (home[0], node_id, None, True)
        for node_id in returned_parameters.intersection(parameter)
    )
    for callee_id, arguments in arguments_by_callee.items():
        for node_id in set().union(*map(get_reaching_parameters, arguments)):
            yield home[0], node_id, callee_id, callee_id in returned_parameters
