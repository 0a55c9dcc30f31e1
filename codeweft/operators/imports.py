"""Resolve import dependencies between the files of a repository."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.functions import identity
from codeweft.operators.joins import skewed_join
from codeweft.operators.syntax import as_sources, flatten
from codeweft.operators.traversal import Digraph
from codeweft.storage.scratch import materialize

# Root directories searched for absolute imports, in priority order.
SEARCH_ROOTS = ((), ("src",))
SYNTAX_COLUMNS = ("parent_path", "operand_name")
_IMPORT_COLUMNS = ["node_id", "file_id", "module_name", "member_name"]


def resolve_module_dependencies(files: DataFrame) -> DataFrame:
    """Resolve each name imported by the given Python files to a file in the same repository.

    ``status`` is ``internal`` if the row has a ``target_file_id``, ``broken`` for an unresolved
    relative import and ``external`` otherwise. ``in_cycle`` is true if the import is part of an
    import cycle. Files that fail to parse contribute no imports but can still be imported.
    """
    imports = extract_imported_names(flatten(as_sources(files), SYNTAX_COLUMNS))
    resolved = materialize(
        resolve_import_targets(
            imports.select(*_IMPORT_COLUMNS, "repo_id", "file_path"), files
        )
    )

    import_edges = resolved.selectExpr(
        "file_id AS src", "target_file_id AS dst", "repo_id AS home"
    )
    cycles = materialize(Digraph(import_edges.dropna().distinct()).cycles())
    for join_key in ("file_id", "target_file_id"):
        resolved = skewed_join(
            resolved, cycles.toDF(join_key, f"cycle_of_{join_key}"), [join_key], "left"
        )
    return resolved.selectExpr(
        "node_id",
        "file_id",
        "module_name",
        "member_name",
        "target_file_id",
        """CASE WHEN target_file_id IS NOT NULL THEN 'internal'
                WHEN startswith(module_name, '.') THEN 'broken' ELSE 'external' END AS status""",
        "(cycle_of_file_id = cycle_of_target_file_id) IS TRUE AS in_cycle",
    )


def extract_imported_names(syntax: DataFrame) -> DataFrame:
    """Return each import alias with its ``module_name`` (dots kept) and any ``member_name``."""
    statement_window = (
        "PARTITION BY file_id, IF(node_type = 'alias', parent_path, structural_path)"
    )
    from_module_sql = f"max(IF(node_type = 'ImportFrom', operand_name, NULL)) OVER ({statement_window})"
    return (
        syntax.where("node_type IN ('alias', 'ImportFrom')")
        .withColumn("source", F.expr(from_module_sql))
        .where("node_type = 'alias'")
        .withColumns(
            {
                "node_id": identity.node_id("structural_path", "node_type"),
                "module_name": F.coalesce("source", "operand_name"),
                "member_name": F.when(F.isnotnull("source"), F.col("operand_name")),
            }
        )
    )


def resolve_import_targets(imports: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve ``extract_imported_names`` rows, replacing ``file_path`` with ``target_file_id``.

    ``names_module`` is true if the import binds the target module itself, not one of its members.
    """
    file_lookup = files.select(
        "repo_id", "file_path", identity.file_id().alias("target_file_id")
    )
    candidates = skewed_join(
        _explode_candidate_paths(imports), file_lookup, ["repo_id", "file_path"], "left"
    )
    # Within each directory, the member's two submodule paths rank before its module's one or two.
    is_submodule = (
        "member_name != '*' AND preference % IF(module_name RLIKE '[^.]', 4, 3) < 2"
    )
    match_struct = (
        f"struct(target_file_id, member_name IS NULL OR {is_submodule} AS names_module)"
    )
    best_match = F.expr(
        f"min_by({match_struct}, preference) FILTER (WHERE target_file_id IS NOT NULL) AS hit"
    )
    group_cols = imports.drop("file_path").columns
    return candidates.groupBy(*group_cols).agg(best_match).select(*group_cols, "hit.*")


def _explode_candidate_paths(imports: DataFrame) -> DataFrame:
    """Explode each import into one row per candidate ``file_path``, ranked by ``preference``."""
    stripped_name = F.regexp_replace("module_name", r"^\.+", "")
    relative_level = F.length("module_name") - F.length(stripped_name)
    path_parts = F.split("file_path", "/")
    module_parts = F.array_remove(F.split(stripped_name, r"\."), "")
    submodule_parts = F.concat(module_parts, F.array("member_name"))
    roots = F.array(*(F.lit(list(root)).cast("array<string>") for root in SEARCH_ROOTS))
    passthrough_cols = imports.drop("file_path").columns
    with_search_paths = imports.select(
        *passthrough_cols,
        F.when(relative_level == 0, roots)
        .when(
            relative_level <= F.size(path_parts),
            F.array(F.slice(path_parts, 1, F.size(path_parts) - relative_level)),
        )
        .alias("folders"),
        F.when(F.col("member_name") != "*", F.array(submodule_parts, module_parts))
        .otherwise(F.array(module_parts))
        .alias("modules"),
    )
    paths_sql = """flatten(transform(folders, folder -> flatten(transform(modules, module -> array(
        concat_ws('/', folder, module, '__init__.py'),
        IF(size(module) > 0, concat(concat_ws('/', folder, module), '.py'), NULL))))))"""
    ranked_paths = F.posexplode_outer(F.array_compact(F.expr(paths_sql)))
    return with_search_paths.select(
        *passthrough_cols, ranked_paths.alias("preference", "file_path")
    )
