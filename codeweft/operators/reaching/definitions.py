"""Link each read of a variable to its reaching definitions.

A variable with thousands of definitions and reads has millions of def-use links. To avoid expanding
them in one task, definitions are split into tiles and repartitioned before being paired with reads.
"""

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from codeweft.functions import identity
from codeweft.operators.reaching import flow, names
from codeweft.operators.syntax import REVISION_KEY, flatten, rare_garbage_collection
from codeweft.session import estimate_task_count_by_size
from codeweft.storage.scratch import materialize

# Sentinel for the value a variable has on entry to its scope.
_ENTRY_DEFINITION = -1
_STORED_BYTES_PER_TASK = 8 << 20
# Python's per-group overhead exceeds the cost of solving a typical file, so files are sent in bundles.
_BUNDLES_PER_TASK = 64
# One definition per bit of a long, excluding the sign bit.
_TILE_SIZE = 63
_TILE_SCHEMA = pa.schema(
    dict.fromkeys(("definitions", "reads", "masks"), pa.list_(pa.int64()))
)
_VARIABLE_KEY = [*REVISION_KEY, "home", "name"]
SYNTAX_COLUMNS = (
    "parent_path",
    "parent_type",
    "depth",
    "enclosures",
    "field_name",
    "list_index",
    "node_name",
    "name_context",
    "declared_names",
    "line_number",
    "parent_context",
    "block_lengths",
)


def compute_reaching_definitions(sources: DataFrame) -> DataFrame:
    """Return the def-use pairs that some execution path can connect.

    Within a module or function body, including its classes, a definition reaches along control flow
    until another one kills it. Call order between bodies is unknown, so definitions in other bodies
    may also reach; those pairs are flagged ``across_bodies``. Parameters, imports, ``def`` and
    ``class`` statements, exception handlers and patterns all count as definitions; star imports and
    type parameters do not. ``sources`` is the output of ``as_sources``.
    """
    syntax = materialize(flatten(sources, SYNTAX_COLUMNS, skeleton=True))
    pairs = build_def_use_links(syntax).distinct()
    files = syntax.where("depth = 0").select(*REVISION_KEY, "repo_id", "file_path")
    return pairs.join(files, list(REVISION_KEY)).select(
        "repo_id",
        "file_path",
        "file_id",
        identity.node_id("source.structural_path", "source.node_type").alias(
            "source_id"
        ),
        identity.node_id("target.structural_path", "target.node_type").alias(
            "target_id"
        ),
        F.col("name").alias("variable_name"),
        F.col("source.line_number").alias("def_line"),
        F.col("target.line_number").alias("use_line"),
        F.col("source.node_type").alias("definition_type"),
        F.col("home_kind").alias("variable_scope"),
        "across_bodies",
    )


def build_def_use_links(syntax: DataFrame) -> DataFrame:
    """Pair each definition (``source``) with the reads it reaches. May return duplicates.

    ``syntax`` is a materialized syntax table, or its skeleton, with ``SYNTAX_COLUMNS``. ``unit`` is
    the path of the module or function that contains the read.
    """
    num_tasks = estimate_task_count_by_size(syntax, _STORED_BYTES_PER_TASK)
    resolved = names.resolve_names(syntax, num_tasks)
    occurrences = materialize(
        resolved.withColumn("id", F.monotonically_increasing_id())
    )
    flow_sensitive_pairs = materialize(
        _find_flow_sensitive_pairs(
            occurrences, flow.build_transitions(syntax), num_tasks
        )
    )

    definitions, reads = _split_definitions_and_reads(occurrences)
    pair_columns = [*REVISION_KEY, "name", "home_kind", "unit", "source", "target"]
    shared_occurrences = _split_definitions_and_reads(
        occurrences.where("NOT is_private")
    )
    flow_insensitive_pairs = _find_flow_insensitive_pairs(
        *shared_occurrences, flow_sensitive_pairs, num_tasks
    )
    return (
        flow_sensitive_pairs.where(F.col("definition") != _ENTRY_DEFINITION)
        .join(definitions.select("definition", "source"), "definition")
        .join(reads, "read")
        .selectExpr(*pair_columns, "false AS across_bodies")
        .union(
            flow_insensitive_pairs.selectExpr(*pair_columns, "unit != defining_unit")
        )
    )


def _split_definitions_and_reads(occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
    node_struct = "struct(structural_path, node_type, line_number)"
    definitions = occurrences.where("action = 'bind'").selectExpr(
        *_VARIABLE_KEY,
        "id AS definition",
        "unit AS defining_unit",
        f"{node_struct} AS source",
    )
    reads = occurrences.where("action = 'read'").selectExpr(
        *_VARIABLE_KEY,
        "id AS read",
        "unit",
        "home_kind",
        "is_deferred",
        f"{node_struct} AS target",
    )
    return definitions, reads


def _hash_point(point: str) -> str:
    """Return SQL that hashes a program point with its revision key to distinguish it across files."""
    return f"xxhash64({', '.join(REVISION_KEY)}, {point})"


def _find_flow_sensitive_pairs(
    occurrences: DataFrame, moves: DataFrame, num_tasks: int
) -> DataFrame:
    """Pair each ``read`` ID with the ID of every ``definition`` that reaches it via control flow."""
    # A binding may imply actions besides its own. The suffixes sort those after the given moment.
    steps_expr = """stack(5,
        IF(action = 'delete' AND home_kind = 'class', 'reset', action), point, moment,
        'repeat', point, concat(repeats_from, '1'),
        'doubt', point, concat(sure_until, '2'),
        'reset', concat(home, '#entry'), IF(home_kind = 'class', '', NULL),
        'delete', structural_path || '.finalbody[0]', IF(node_type = 'ExceptHandler', '', NULL)
    ) AS (step, step_point, step_moment)"""
    steps = (
        occurrences.where("home_kind != 'comprehension'")
        .selectExpr("*", steps_expr)
        .where("step_moment IS NOT NULL")
        .selectExpr(
            *REVISION_KEY,
            "id",
            "step AS action",
            "step_moment AS moment",
            _hash_point("step_point") + " AS point",
            _hash_point("concat(unit, '#entry')") + " AS entry",
            "xxhash64(home, name) AS variable",
            # A class body falls back to module scope for names it has not bound yet.
            "xxhash64(IF(home_kind = 'class', 'root', home), name) AS fallback",
        )
    )
    moves = moves.selectExpr(
        *REVISION_KEY,
        _hash_point("src") + " AS src",
        _hash_point("dst") + " AS dst",
        "IF(contains(dst, 'finalbody'), regexp_count(dst, 'finalbody'), 0) AS clean_ups",
        "defers",
        "resumes",
    )

    bundle_id = F.pmod(F.xxhash64(*REVISION_KEY), F.lit(num_tasks * _BUNDLES_PER_TASK))

    def group_by_bundle(df: DataFrame) -> GroupedData:
        keyed = df.withColumn("bundle", bundle_id).drop(*REVISION_KEY)
        return keyed.repartition(num_tasks, "bundle").groupBy("bundle")

    tiles = (
        group_by_bundle(steps)
        .cogroup(group_by_bundle(moves))
        .applyInArrow(_solve_data_flow, from_arrow_schema(_TILE_SCHEMA))
    )
    return (
        tiles.repartition(num_tasks, "definitions", "reads")
        .select(
            "definitions",
            F.inline(F.arrays_zip("reads", "masks")).alias("read", "mask"),
        )
        .select(F.posexplode("definitions").alias("bit", "definition"), "read", "mask")
        .where("getbit(mask, bit) = 1")
        .select("definition", "read")
    )


def _find_flow_insensitive_pairs(
    definitions: DataFrame,
    reads: DataFrame,
    flow_sensitive_pairs: DataFrame,
    num_tasks: int,
) -> DataFrame:
    """Pair reads with definitions that may reach them without a control-flow path.

    A read matches every definition of its variable if an outer variable's entry value reaches it,
    if it is deferred, or if it reads a comprehension variable. Any other read matches only those
    made in other bodies through ``global`` or ``nonlocal``, since a call may have executed them.
    """
    entry_pairs = flow_sensitive_pairs.where(F.col("definition") == _ENTRY_DEFINITION)
    reads = (
        reads.join(entry_pairs.selectExpr("read", "true AS on_entry"), "read", "left")
        .withColumn(
            "home", F.expr("IF(on_entry AND home_kind = 'class', 'root', home)")
        )
        .withColumn("home_kind", F.expr("IF(home = 'root', 'module', home_kind)"))
    )
    matches_all = (
        "home_kind = 'comprehension' OR is_deferred OR (on_entry AND home != unit)"
    )
    # Tile definitions from other bodies separately to avoid pairing purely local occurrences.
    tile_key = [*_VARIABLE_KEY, "is_foreign", "tile"]
    definitions = definitions.selectExpr(
        "*",
        "defining_unit != home AS is_foreign",
        f"definition DIV {_TILE_SIZE} AS tile",
    )
    return (
        reads.join(definitions.select(*tile_key).distinct(), _VARIABLE_KEY)
        .where(f"{matches_all} OR is_foreign")
        .repartition(num_tasks, *tile_key)
        .join(definitions, tile_key)
        .where(f"{matches_all} OR defining_unit != unit")
    )


def _solve_data_flow(steps: pa.Table, moves: pa.Table) -> pa.Table:
    """Propagate definitions along transitions to a fixed point for each body in a bundle."""
    if not steps.num_rows:
        return _TILE_SCHEMA.empty_table()
    sorted_moments = pa.array(
        sorted(steps["moment"].unique().to_pylist(), key=names.turn)
    )
    steps = steps.append_column("turn", pc.index_in(steps["moment"], sorted_moments))
    steps = steps.sort_by([(name, "ascending") for name in ("entry", "turn", "id")])
    moves = _contract_transitions(
        moves, np.concatenate([steps["point"], steps["entry"]])
    )
    with rare_garbage_collection():
        successors = defaultdict(list)
        steps_by_entry = defaultdict(list)
        for src, transition in _iter_keyed_rows(
            moves, "src", "dst", "clean_ups", "defers", "resumes"
        ):
            successors[src].append(transition)
        for entry, step in _iter_keyed_rows(
            steps, "entry", "point", "id", "action", "variable", "fallback"
        ):
            steps_by_entry[entry].append(step)
        tiles = [
            tile
            for body in steps_by_entry.items()
            for tile in _solve_body(*body, successors)
        ]
    return (
        pa.table(list(zip(*tiles)), schema=_TILE_SCHEMA)
        if tiles
        else _TILE_SCHEMA.empty_table()
    )


def _iter_keyed_rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    """Iterate over rows as ``(key, values)`` pairs, using the first of ``columns`` as the key."""
    keys, *values = (table[name].to_numpy().tolist() for name in columns)
    return zip(keys, zip(*values))


def _contract_transitions(moves: pa.Table, required_points: np.ndarray) -> pa.Table:
    """Contract transitions through points with one successor that are not in ``required_points``.

    Transitions into, within and out of a ``finally`` block are never contracted.
    """
    src = moves["src"].to_numpy()
    dst = moves["dst"].to_numpy()
    is_outside_finally = moves["clean_ups"].to_numpy() == 0
    _, src_index, out_degree = np.unique(src, return_inverse=True, return_counts=True)
    is_plain = is_outside_finally & moves["resumes"].is_null().to_numpy()
    is_contractible = (
        is_plain & (out_degree[src_index] == 1) & (_index_in(src, required_points) < 0)
    )

    chain_end = np.arange(len(src))
    next_index = _index_in(dst, src)
    chain_end = np.where(
        is_outside_finally & (next_index >= 0) & is_contractible[next_index],
        next_index,
        chain_end,
    )
    for _ in range(len(chain_end).bit_length()):
        chain_end = chain_end[chain_end]
    is_needed = ~is_contractible | (_index_in(src, dst[chain_end]) >= 0)
    return (
        moves.drop_columns("dst")
        .append_column("dst", pa.array(dst[chain_end]))
        .filter(is_needed)
    )


def _index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the first index of each value in ``value_set``, or -1 if it is absent."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def _solve_body(
    entry: int, steps: list[tuple], successors: dict[int, list]
) -> Iterator[tuple]:
    """Run the worklist algorithm on one body, storing definition sets as integer bitsets."""
    variables = {variable for step in steps for variable in step[-2:]}
    entry_masks = {variable: 1 << bit for bit, variable in enumerate(variables)}
    variable_masks = dict(entry_masks)
    definition_ids = [_ENTRY_DEFINITION] * len(variables)
    steps_by_point = defaultdict(list)
    for point, occurrence_id, action, variable, fallback in steps:
        gen_mask = entry_masks[variable] if action == "reset" else 0
        if action in ("bind", "repeat"):
            gen_mask = 1 << len(definition_ids)
            definition_ids.append(occurrence_id)
            variable_masks[variable] |= gen_mask
        steps_by_point[point].append(
            (occurrence_id, action, variable, fallback, gen_mask)
        )

    start = (entry, ())
    in_sets = {start: (1 << len(variables)) - 1}
    reaching_by_read = defaultdict(int)
    worklist, queued = deque([start]), {start}
    while worklist:
        point, finally_stack = state = worklist.popleft()
        queued.remove(state)
        reaching, killed = in_sets[state], {}
        for occurrence_id, action, variable, fallback, gen_mask in steps_by_point.get(
            point, ()
        ):
            if action == "read":
                fallback_mask = (
                    variable_masks[fallback] if reaching & entry_masks[variable] else 0
                )
                reaching_by_read[occurrence_id] |= reaching & (
                    variable_masks[variable] | fallback_mask
                )
            elif action == "doubt":
                reaching |= killed[occurrence_id]
            elif action != "repeat":
                killed[occurrence_id] = reaching & variable_masks[variable]
                reaching &= ~variable_masks[variable]
            reaching |= gen_mask
        for dst, depth, defers, resumes in successors.get(point, ()):
            if resumes and finally_stack[-1][1] != resumes:
                continue
            next_state = (
                dst,
                _update_finally_stack(depth, defers, finally_stack) if depth else (),
            )
            in_set = in_sets.get(next_state)
            if in_set is None or reaching & ~in_set:
                in_sets[next_state] = reaching | (in_set or 0)
                if next_state not in queued:
                    queued.add(next_state)
                    worklist.append(next_state)

    return _iter_tiles(definition_ids, reaching_by_read)


def _iter_tiles(
    definition_ids: list[int], reaching_by_read: dict[int, int]
) -> Iterator[tuple]:
    """Yield tiles of definitions, each with the reads it reaches and a bitmask per read."""
    reads_by_offset = defaultdict(list)
    for read_id, bits in reaching_by_read.items():
        while bits:
            offset = (bits.bit_length() - 1) // _TILE_SIZE * _TILE_SIZE
            reads_by_offset[offset].append((read_id, bits >> offset))
            bits &= (1 << offset) - 1
    return (
        (definition_ids[offset : offset + _TILE_SIZE], *zip(*tile_reads))
        for offset, tile_reads in reads_by_offset.items()
    )


def _update_finally_stack(
    depth: int, defers: str | None, finally_stack: tuple
) -> tuple:
    """Apply a transition to the stack of ``(depth, continuation)`` for each entered ``finally``."""
    outer_frames = tuple(
        frame for frame in finally_stack if frame[0] <= depth - bool(defers)
    )
    return (*outer_frames, (depth, defers)) if defers else outer_frames
