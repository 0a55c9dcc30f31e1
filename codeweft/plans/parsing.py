"""Queries that parse checked-out Python files into graphs."""

from pyspark.sql import DataFrame, SparkSession

from codeweft import schemas
from codeweft.functions.graph import flatten_edge_totals
from codeweft.jobs import parsing
from codeweft.operators import (
    call_flow,
    dominance,
    extraction,
    imports,
    inheritance,
    tree_diff,
)
from codeweft.operators.edits import graph_diffs
from codeweft.operators.reaching.definitions import compute_reaching_definitions
from codeweft.operators.syntax import (
    as_sources,
    flatten,
    filter_parsed_nodes,
    filter_python_files,
)
from codeweft.sources.tables import read_table
from codeweft.storage.scratch import ScratchFolder


def _read_python_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_python_files(read_table(spark, data_dir, "repo_files"))


def _syntax(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return flatten(as_sources(_read_python_files(spark, data_dir)), columns)


def flatten_syntax_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per AST node occurrence, with its position in the tree."""
    position_columns = [
        "structural_path",
        "parent_path",
        "field_name",
        "list_index",
        "depth",
    ]
    syntax_df = _syntax(spark, data_dir, *position_columns)
    return filter_parsed_nodes(syntax_df).select(
        "file_id", *position_columns, "node_type"
    )


def extract_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the graph nodes with their ids, labels, names and source positions."""
    nodes_df = extraction.nodes(
        _syntax(spark, data_dir, "node_name", *schemas.SPAN_FIELDS)
    )
    return nodes_df.select(
        "node_id", "file_id", "node_type", "label", "node_name", *schemas.SPAN_FIELDS
    )


def node_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of the source line for each node that has a line number."""
    nodes_df = extraction.nodes(_syntax(spark, data_dir, "line_number", "code_snippet"))
    positioned_df = nodes_df.where("line_number IS NOT NULL")
    return positioned_df.select("node_id", "file_id", "line_number", "code_snippet")


def node_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's enclosing scope and function."""
    nodes_df = extraction.nodes(
        _syntax(spark, data_dir, "scope_name", *extraction.FUNCTION_COLUMNS)
    )
    function_id_col = extraction.function_id().alias("function_id")
    return nodes_df.select("node_id", "file_id", "scope_name", function_id_col)


def syntax_child_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parent-to-child edges of every AST."""
    edges_df = extraction.extract_child_edges(
        _syntax(spark, data_dir, *extraction.CHILD_COLUMNS)
    )
    return edges_df.select("edge_id", "file_id", "source_id", "target_id", "child_type")


def control_flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sequence, branch and exception edges between statements."""
    syntax_df = _syntax(spark, data_dir, *extraction.CONTROL_FLOW_COLUMNS)
    return extraction.extract_control_flow_edges(syntax_df).select(
        "edge_id",
        "file_id",
        "edge_type",
        "source_id",
        "target_id",
        "sequence_no",
        "exception_type",
    )


def data_flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each variable definition to its uses on the same or later lines of the file."""
    syntax_df = _syntax(spark, data_dir, *extraction.DATA_FLOW_COLUMNS)
    return extraction.extract_data_flow_edges(syntax_df).select(
        "edge_id",
        "file_id",
        "source_id",
        "target_id",
        "variable_name",
        "def_line",
        "use_line",
    )


def scope_aware_data_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each use to its reaching definitions, accounting for scopes, branches and loops."""
    return compute_reaching_definitions(as_sources(_read_python_files(spark, data_dir)))


def control_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dominance, post-dominance and control dependence for each statement."""
    return dominance.compute_control_dependence(
        as_sources(_read_python_files(spark, data_dir))
    )


def cross_call_data_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each parameter affects the return value, and how many others it flows to."""
    return call_flow.trace_parameter_flow(
        as_sources(_read_python_files(spark, data_dir))
    ).summary()


def resolve_method_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each call on ``self`` or ``super()`` to its target method in the class hierarchy."""
    return inheritance.ClassHierarchy(
        _read_python_files(spark, data_dir)
    ).method_calls()


def call_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each call by name to a function in the same file, or to an external symbol."""
    return extraction.extract_call_edges(
        _syntax(spark, data_dir, *extraction.CALL_COLUMNS)
    ).select(
        "edge_id",
        "file_id",
        "edge_type",
        "source_id",
        "target_id",
        "callee_name",
        "call_site_id",
        "call_site_line",
        "is_external",
    )


def module_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each import to a file, flagging external modules, broken imports and cycles."""
    return imports.resolve_module_dependencies(_read_python_files(spark, data_dir))


def parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file that cannot be read, decoded or parsed, with the error location."""
    roots_df = flatten(as_sources(_read_python_files(spark, data_dir)), roots_only=True)
    return (
        extraction.get_parse_outcomes(roots_df)
        .where("parse_status = 'error'")
        .select(
            "repo_id",
            "file_path",
            "file_id",
            "file_hash",
            "error_type",
            "line_number",
            "col_offset",
            "error_message",
        )
    )


def parse_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events for every Python file and return per-file metadata."""
    sources_df = as_sources(_read_python_files(spark, data_dir))
    metadata_df = parsing.write_events(sources_df, ScratchFolder(spark).path)
    return metadata_df.withColumns(flatten_edge_totals()).select(
        "repo_id",
        "file_path",
        "file_id",
        "file_hash",
        "file_size_bytes",
        "parse_status",
        "parser_version",
        *schemas.FILE_TOTALS,
    )


def preview_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return graph totals for each repository's first five source files above a minimum size."""
    preview_df = parsing.preview(read_table(spark, data_dir, "repo_files"))
    file_columns = [
        "repo_id",
        "preview_pos",
        "file_path",
        "file_size_bytes",
        "parse_status",
    ]
    return preview_df.select(*file_columns, *schemas.FILE_TOTALS)


def id_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that node and edge ids are deterministic across three separate parses of each file."""
    return parsing.id_stability(_read_python_files(spark, data_dir))


def revision_graph_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes and edges that each edit adds, removes and retains."""
    files_df = read_table(spark, data_dir, "repo_files")
    return graph_diffs(files_df, read_table(spark, data_dir, "file_edits"))


def revision_tree_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statements that each edit inserts, deletes, updates and moves."""
    files_df = read_table(spark, data_dir, "repo_files")
    return tree_diff.compute_tree_changes(
        files_df, read_table(spark, data_dir, "file_edits")
    )
