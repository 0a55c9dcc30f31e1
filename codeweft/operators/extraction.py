"""Derive graph nodes and edges from the syntax table.

Each edge family scans the syntax table once. Nodes, AST edges and control-flow edges are derived
row by row. Data-flow and call edges match on names, so they shuffle the named nodes by file.

IDs are hashes and do not compress, while the paths they are derived from compress very well. Each
edge therefore starts as a *link*, which identifies its endpoints by path and type. IDs are computed
only after the last shuffle and materialization.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeweft import schemas
from codeweft.functions import identity
from codeweft.functions.graph import edge_family, is_function
from codeweft.operators.joins import union_all
from codeweft.operators.syntax import REVISION_KEY, SOURCE_COLUMNS, filter_parsed_nodes
from codeweft.session import estimate_task_count_by_size

# Node types that use their type name as their label.
LABELLED_TYPES = (
    "FunctionDef",
    "AsyncFunctionDef",
    "ClassDef",
    "If",
    "For",
    "AsyncFor",
    "While",
    "Try",
    "TryStar",
    "With",
    "AsyncWith",
    "Return",
    "Yield",
    "YieldFrom",
    "Import",
    "ImportFrom",
    "Call",
    "Assign",
    "AugAssign",
    "AnnAssign",
    "Name",
    "Attribute",
)
DEFAULT_LABEL = "AST_Node"
# The parser version reported for each parse status.
PARSER_VERSIONS = {"success": "ast-stdlib-3.x", "error": "ast-stdlib"}

DEFINITIONS_PER_TILE = 64
_STORED_BYTES_PER_TASK = 16 << 20
# This much stored syntax data yields about as many IDs as one task can sort without spilling.
STORED_BYTES_PER_ID_TASK = 4 << 20
_IS_STATEMENT = (
    "field_name IN ('body', 'orelse', 'handlers', 'finalbody') AND list_index >= 0"
)

# The syntax columns that each edge family reads.
CHILD_COLUMNS = ("parent_path", "parent_type")
CONTROL_FLOW_COLUMNS = (
    *CHILD_COLUMNS,
    "field_name",
    "list_index",
    "previous_type",
    "operand_name",
)
DATA_FLOW_COLUMNS = ("node_name", "name_context", "line_number")
FUNCTION_COLUMNS = ("function_path", "function_type")
CALL_COLUMNS = (
    *FUNCTION_COLUMNS,
    "node_name",
    "operand_name",
    "depth",
    *schemas.SPAN_FIELDS,
)
EDGE_COLUMNS = (*CONTROL_FLOW_COLUMNS, *DATA_FLOW_COLUMNS, *CALL_COLUMNS)
_ENDPOINT_COLUMNS = ("source_path", "source_type", "target_path", "target_type")


def _get_source_columns(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name in SOURCE_COLUMNS]


def function_id() -> Column:
    """Return the ID of the nearest function at or above an AST node, or null if there is none."""
    return identity.node_id(*FUNCTION_COLUMNS)


def _select_link_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Select the source columns plus an edge's type, endpoints and properties."""
    return rows.select(
        *_get_source_columns(rows),
        *(column.alias(name) for name, column in columns.items()),
    )


def with_ids(link_rows: DataFrame) -> DataFrame:
    """Convert links to edges by adding endpoint and edge IDs. Spark prunes any unused IDs."""
    id_columns = {
        f"{endpoint}_id": identity.node_id(f"{endpoint}_path", f"{endpoint}_type")
        for endpoint in ("source", "target")
    }
    call_site = "''"
    if "call_site_path" in link_rows.columns:
        call_site = "call_site_id"
        id_columns["target_id"] = F.coalesce(
            id_columns["target_id"], identity.external_id("callee_name")
        )
        id_columns[call_site] = identity.node_id("call_site_path", "'Call'")
    with_endpoint_ids = link_rows.withColumns(id_columns).drop(
        *_ENDPOINT_COLUMNS, "call_site_path"
    )
    return with_endpoint_ids.withColumn(
        "edge_id", identity.edge_id(call_site=call_site)
    )


def nodes(syntax: DataFrame) -> DataFrame:
    """Return every parsed AST node with its ``node_id`` and ``label``."""
    node_type = F.col("node_type")
    label = F.when(node_type.isin(*LABELLED_TYPES), node_type).otherwise(DEFAULT_LABEL)
    node_id = identity.node_id("structural_path", "node_type")
    return filter_parsed_nodes(syntax).withColumns({"node_id": node_id, "label": label})


def _build_parent_links(syntax: DataFrame) -> DataFrame:
    """Build a parent-to-child link for every AST node. The source is null for root nodes."""
    return _select_link_columns(
        filter_parsed_nodes(syntax),
        edge_type=F.lit("AST_CHILD"),
        source_path=F.col("parent_path"),
        source_type=F.col("parent_type"),
        target_path=F.col("structural_path"),
        target_type=F.col("node_type"),
        child_type=F.col("node_type"),
    )


def extract_child_edges(syntax: DataFrame) -> DataFrame:
    """Return an edge from every node to each of its children."""
    return with_ids(_build_parent_links(syntax.where("parent_type IS NOT NULL")))


def extract_control_flow_edges(syntax: DataFrame) -> DataFrame:
    """Link consecutive statements, branches to their first statements and a try to its handlers.

    A statement can therefore have an incoming edge from the previous statement, its parent or both.
    """
    return with_ids(_build_control_flow_links(syntax))


def _build_control_flow_links(
    syntax: DataFrame, with_children: bool = False
) -> DataFrame:
    """Build control-flow links, plus AST child links in the same pass if ``with_children``."""
    from_previous = F.expr("""struct(
            IF(list_index > 0, 'CFG_NEXT', NULL) AS edge_type,
            concat(parent_path, '.', field_name, '[', list_index - 1, ']') AS source_path,
            previous_type AS source_type)""")
    from_parent = F.expr(
        """struct(
            CASE WHEN parent_type = 'Try' AND field_name = 'handlers' THEN 'CFG_EXCEPT'
                 WHEN parent_type IN ('If', 'For', 'AsyncFor', 'While') AND list_index = 0
                 THEN IF(field_name = 'body', 'CFG_BRANCH_TRUE', 'CFG_BRANCH_FALSE')
            END AS edge_type, parent_path AS source_path, parent_type AS source_type)"""
    )
    if with_children:
        child_link = F.expr(
            """struct(
                'AST_CHILD' AS edge_type, parent_path AS source_path, parent_type AS source_type)"""
        )
        statement_links = F.when(
            F.expr(_IS_STATEMENT), F.array(child_link, from_previous, from_parent)
        )
        children = syntax.where("parent_type IS NOT NULL")
        incoming_links = children.select(
            "*", F.inline(statement_links.otherwise(F.array(child_link)))
        )
        child_properties = {
            "child_type": F.expr("IF(edge_type = 'AST_CHILD', node_type, NULL)")
        }
    else:
        statements = syntax.where(_IS_STATEMENT)
        incoming_links = statements.select(
            "*", F.inline(F.array(from_previous, from_parent))
        )
        child_properties = {}
    return _select_link_columns(
        incoming_links.where("edge_type IS NOT NULL"),
        edge_type=F.col("edge_type"),
        source_path=F.col("source_path"),
        source_type=F.col("source_type"),
        target_path=F.col("structural_path"),
        target_type=F.col("node_type"),
        **child_properties,
        sequence_no=F.expr("IF(edge_type = 'CFG_NEXT', list_index - 1, NULL)"),
        exception_type=F.expr(
            "IF(edge_type = 'CFG_EXCEPT', coalesce(operand_name, 'Exception'), NULL)"
        ),
    )


def _repartition_by_source(rows: DataFrame, *salt_cols: str) -> DataFrame:
    """Repartition by source revision and optional salt, so that shared values compress well."""
    return rows.repartition(
        estimate_task_count_by_size(rows, _STORED_BYTES_PER_TASK),
        *REVISION_KEY,
        *salt_cols,
    )


def extract_data_flow_edges(
    syntax: DataFrame, tile_size: int = DEFINITIONS_PER_TILE
) -> DataFrame:
    """Link every assignment of a name to each read of it on the same or a later line.

    A name that is assigned and read thousands of times produces millions of edges. To limit
    skew, its definitions are numbered and bucketed into tiles, each read is replicated only to
    the tiles that precede it, and tiles after the first are salted across all tasks.
    """
    return with_ids(_build_data_flow_links(syntax, tile_size))


def _build_data_flow_links(
    syntax: DataFrame, tile_size: int = DEFINITIONS_PER_TILE
) -> DataFrame:
    line_order_window = (
        Window.partitionBy(*REVISION_KEY, "node_name")
        .orderBy("line_number", F.desc("name_context"), "structural_path")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    names = _repartition_by_source(
        syntax.where("name_context IN ('Store', 'Load')")
    ).withColumn(
        "last_definition",
        F.expr("count_if(name_context = 'Store')").over(line_order_window) - 1,
    )
    last_tile = f"last_definition DIV {tile_size}"
    tiles = f"IF(name_context = 'Store', array({last_tile}), sequence(0, {last_tile}))"
    tiled_names = (
        names.where("last_definition >= 0")
        .withColumn("tile", F.expr(f"explode({tiles})"))
        .withColumn("spread", F.expr("IF(tile = 0, 0, xxhash64(node_name, tile))"))
    )
    tile_window = Window.partitionBy(*REVISION_KEY, "spread", "node_name", "tile")
    definition = "struct(structural_path AS def_path, line_number AS def_line)"
    definitions = F.expr(
        f"collect_list(IF(name_context = 'Store', {definition}, NULL))"
    )
    def_use_pairs = (
        _repartition_by_source(tiled_names, "spread")
        .withColumn("definitions", definitions.over(tile_window))
        .where("name_context = 'Load'")
        .select("*", F.inline("definitions"))
    )
    return _select_link_columns(
        def_use_pairs.where("def_line <= line_number"),
        edge_type=F.lit("DFG_USE"),
        source_path=F.col("def_path"),
        source_type=F.lit("Name"),
        target_path=F.col("structural_path"),
        target_type=F.lit("Name"),
        variable_name=F.col("node_name"),
        def_line=F.col("def_line"),
        use_line=F.col("line_number"),
    )


def extract_call_edges(syntax: DataFrame) -> DataFrame:
    """Link each call to the function of that name in its file, or to an external symbol.

    Duplicate names resolve to the most deeply nested function, then to the last one defined. The
    edge starts at the enclosing function, or at the call itself for module-level calls.
    """
    return with_ids(_build_call_links(syntax))


def _build_call_links(syntax: DataFrame) -> DataFrame:
    is_named_call = F.expr("node_type = 'Call' AND operand_name IS NOT NULL")
    candidate = F.struct(
        "depth", "line_number", "col_offset", "structural_path", "node_type"
    )
    callee_window = Window.partitionBy(*REVISION_KEY, "callee_name")
    calls = (
        _repartition_by_source(syntax.where(is_function() | is_named_call))
        .withColumn("callee_name", F.coalesce("operand_name", "node_name"))
        .withColumn(
            "callee", F.max(F.when(is_function(), candidate)).over(callee_window)
        )
        .where(is_named_call)
    )
    return _select_link_columns(
        calls,
        edge_type=F.expr("IF(callee IS NULL, 'CALL_EXTERNAL', 'CALL')"),
        source_path=F.coalesce("function_path", "structural_path"),
        source_type=F.coalesce("function_type", "node_type"),
        target_path=F.col("callee.structural_path"),
        target_type=F.col("callee.node_type"),
        callee_name=F.col("callee_name"),
        call_site_path=F.col("structural_path"),
        call_site_line=F.col("line_number"),
        is_external=F.isnull("callee"),
    )


def build_name_links(syntax: DataFrame) -> DataFrame:
    """Union the data-flow and call links, the two families worth materializing for reuse."""
    return union_all([_build_data_flow_links(syntax), _build_call_links(syntax)])


def edges(syntax: DataFrame, name_links: DataFrame | None = None) -> DataFrame:
    """Return all four edge families, reusing ``name_links`` from ``build_name_links`` if given.

    Materialize ``syntax`` first, or each family will reparse the files. A statement's AST and
    control-flow edges are emitted in adjacent rows, so their shared IDs compress well when stored.
    """
    name_links = build_name_links(syntax) if name_links is None else name_links
    return union_all(
        map(
            with_ids,
            [_build_control_flow_links(syntax, with_children=True), name_links],
        )
    )


def extract_in_revision_order(
    syntax: DataFrame, name_links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``nodes`` and ``edges`` with all revisions of an ID in one partition, oldest first.

    Rows are shuffled before IDs are computed, by the file and path that each ID is derived from. A
    file with many revisions is therefore still distributed across tasks.
    """

    def repartition_and_sort(rows: DataFrame, path_col: Column) -> DataFrame:
        num_partitions = estimate_task_count_by_size(rows, STORED_BYTES_PER_ID_TASK)
        return rows.repartitionByRange(
            num_partitions, "file_id", path_col
        ).sortWithinPartitions(*REVISION_KEY)

    links = union_all(
        [_build_control_flow_links(syntax, with_children=True), name_links]
    )
    return (
        nodes(
            repartition_and_sort(filter_parsed_nodes(syntax), F.col("structural_path"))
        ),
        with_ids(
            repartition_and_sort(links, F.coalesce("call_site_path", "target_path"))
        ),
    )


def select_id_inputs(syntax: DataFrame) -> DataFrame:
    """Select only the inputs to all node and edge IDs, which are much cheaper to shuffle."""
    links = union_all(
        [
            _build_parent_links(syntax),
            _build_control_flow_links(syntax),
            build_name_links(syntax),
        ]
    )
    id_input_cols = ["edge_type", *_ENDPOINT_COLUMNS, "callee_name", "call_site_path"]
    return links.select(*_get_source_columns(syntax), *id_input_cols)


def derive_element_ids(id_inputs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute ``is_node`` and ``element_id`` from ``select_id_inputs`` rows without a shuffle."""
    stacked_ids = """stack(2, true, IF(edge_type = 'AST_CHILD', target_id, NULL), false, edge_id)
        AS (is_node, element_id)"""
    return (
        with_ids(id_inputs)
        .selectExpr(*passthrough_cols, stacked_ids)
        .where("element_id IS NOT NULL")
    )


def union_element_ids(node_rows: DataFrame, edge_rows: DataFrame) -> DataFrame:
    """Union node and edge IDs as ``element_id``, with source columns and an ``is_node`` flag."""
    source_cols = _get_source_columns(node_rows)
    node_ids = node_rows.selectExpr(
        *source_cols, "true AS is_node", "node_id AS element_id"
    )
    return node_ids.union(edge_rows.selectExpr(*source_cols, "false", "edge_id"))


def get_parse_outcomes(syntax: DataFrame) -> DataFrame:
    """Return the parse status, duration and error location for each source."""
    has_error = F.isnotnull("error_type")
    return (
        syntax.where("outcome IS NOT NULL")
        .select(*_get_source_columns(syntax), "outcome.*")
        .withColumns(
            {
                "parse_status": F.when(has_error, "error").otherwise("success"),
                "parser_version": F.when(has_error, PARSER_VERSIONS["error"]).otherwise(
                    PARSER_VERSIONS["success"]
                ),
            }
        )
    )


def with_totals(parse_outcomes: DataFrame, edge_rows: DataFrame) -> DataFrame:
    """Add each source's node count and per-family edge counts to ``get_parse_outcomes`` rows."""
    count_exprs = [
        F.count_if(edge_family() == family).alias(name)
        for family, name in schemas.EDGE_TOTALS.items()
    ]
    edge_counts = edge_rows.groupBy(*REVISION_KEY).agg(*count_exprs)
    return (
        parse_outcomes.join(edge_counts, list(REVISION_KEY), "left")
        .fillna(0, list(schemas.EDGE_TOTALS.values()))
        .withColumn(
            "total_nodes",
            F.expr("IF(parse_status = 'success', total_ast_edges + 1, 0)"),
        )
    )
