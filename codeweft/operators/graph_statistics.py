"""Descriptive statistics for a stored graph. Duplicate rows are counted only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft import schemas
from codeweft.functions.graph import edge_family, is_function
from codeweft.graph import Graph
from codeweft.operators.ordering import top_n_per_key, total, with_running_aggregates
from codeweft.storage.scratch import materialize


def compute_node_type_histogram(nodes: DataFrame, top_n: int = 15) -> DataFrame:
    """Rank each repository's most frequent node types, with their share of its total nodes."""
    counts = (
        nodes.select("node_id", "repo_id", "node_type")
        .dropna()
        .distinct()
        .groupBy("repo_id", "node_type")
        .agg(F.expr("count(*) AS nodes"))
        .withColumn("share", F.expr("nodes / sum(nodes) OVER (PARTITION BY repo_id)"))
    )
    ranked = top_n_per_key(
        counts, ["repo_id"], [F.desc("nodes"), "node_type"], top_n, "type_rank"
    )
    return ranked.select("repo_id", "type_rank", "node_type", "nodes", "share")


def count_edges_by_type(edges: DataFrame) -> DataFrame:
    """Count edges, and the files that contain them, by repository and edge type."""
    per_file = (
        edges.select("edge_id", "repo_id", "edge_type", "file_id")
        .dropna(subset=["repo_id", "edge_type"])
        .distinct()
        .groupBy("repo_id", "edge_type", "file_id")
        .count()
    )
    per_type = per_file.groupBy(
        "repo_id", "edge_type", edge_family().alias("family")
    ).agg(F.sum("count").alias("edges"), F.count("file_id").alias("files"))
    return per_type.withColumn(
        "share", F.expr("edges / sum(edges) OVER (PARTITION BY repo_id)")
    )


def compute_corpus_totals(documents: DataFrame) -> DataFrame:
    """Sum the documents' byte, node and edge counts, per repository and for the whole corpus."""
    edge_fields = {
        f"{family}_edges": f"total_edges.{family}" for family in schemas.EDGE_FAMILIES
    }
    size_fields = {
        "total_bytes": "file_size_bytes",
        "nodes": "total_nodes",
        **edge_fields,
    }
    per_repository = documents.groupBy(F.expr("coalesce(repo_id, '') AS repo_id")).agg(
        F.expr("count(*) AS documents"),
        F.expr("count_if(parse_status = 'error') AS failed"),
        *(
            F.expr(f"sum(IF(parse_status = 'success', {field}, 0)) AS {name}")
            for name, field in size_fields.items()
        ),
    )
    metric_cols = per_repository.drop("repo_id").columns
    corpus_totals = per_repository.selectExpr(
        "'corpus'", "''", *(f"sum({name})" for name in metric_cols)
    )
    all_totals = (
        per_repository.selectExpr("'repository' AS level", "*")
        .union(corpus_totals)
        .fillna(0)
    )
    return all_totals.withColumn("edges", F.expr(" + ".join(edge_fields)))


def sample_edge_families(graph: Graph) -> DataFrame:
    """Return each repository's first control-flow, data-flow and call edge, with its snippet."""
    output_cols = [
        "repo_id",
        "family",
        "edge_id",
        "edge_type",
        "file_path",
        "source_id",
        "target_id",
    ]
    candidates = graph.edges.withColumn("family", edge_family()).where(
        "repo_id IS NOT NULL AND family IN ('cfg', 'dfg', 'call')"
    )
    order_by = [F.asc_nulls_last("file_path"), "edge_id"]
    first_edges = top_n_per_key(
        candidates.select(*output_cols), ["repo_id", "family"], order_by, 1, "rank"
    )
    samples = materialize(first_edges)
    snippets = graph.nodes.where("code_snippet IS NOT NULL").selectExpr(
        "node_id AS source_id", "code_snippet AS source_snippet"
    )
    matched_snippets = snippets.join(samples, "source_id", "left_semi")
    return samples.join(matched_snippets.distinct(), "source_id", "left").select(
        *output_cols, "source_snippet"
    )


def count_external_symbol_usage(edges: DataFrame) -> DataFrame:
    """Aggregate usage counts for each external symbol and rank the symbols by call site count."""
    usage = materialize(
        edges.where("edge_type = 'CALL_EXTERNAL'")
        .select("edge_id", "target_id", "source_id", "file_id", "repo_id")
        .distinct()
        .groupBy("target_id")
        .agg(
            F.expr("count(*) AS call_sites"),
            F.countDistinct("source_id").alias("callers"),
            F.countDistinct("file_id").alias("files"),
            F.countDistinct("repo_id").alias("repositories"),
        )
    )
    # Rank the histogram of counts, which is small: n calls have at most sqrt(2n) distinct counts.
    ranks = (
        usage.groupBy("call_sites")
        .count()
        .selectExpr(
            "call_sites",
            "1 + sum(count) OVER (ORDER BY call_sites DESC) - count AS usage_rank",
        )
    )
    return usage.join(F.broadcast(ranks), "call_sites").select(
        *usage.columns, "usage_rank"
    )


def find_unused_definitions(graph: Graph) -> DataFrame:
    """Find assigned names that have no outgoing data-flow edge."""
    is_assignment = "edge_type = 'AST_CHILD' AND child_type = 'Store'"
    unused_ids = (
        graph.edges.where(f"edge_type = 'DFG_USE' OR ({is_assignment})")
        .groupBy(F.col("source_id").alias("node_id"))
        .agg(F.expr("bool_or(edge_type = 'DFG_USE') AS is_read"))
        .where("NOT is_read")
    )
    name_nodes = graph.nodes.where("node_type = 'Name'").select(
        "node_id",
        "repo_id",
        "file_path",
        "line_number",
        "node_name",
        "scope_name",
        "code_snippet",
    )
    return name_nodes.distinct().join(unused_ids, "node_id", "left_semi")


def compute_function_metrics(graph: Graph) -> DataFrame:
    """Compute each function's line count, fan-in, fan-out, external call count and complexity."""
    functions = (
        graph.nodes.where(is_function())
        .select("node_id", "file_id", "node_name", "line_number", "end_lineno")
        .distinct()
    )
    calls = (
        graph.edges.where("edge_type = 'CALL'")
        .select("source_id", "target_id")
        .distinct()
    )
    external_calls = graph.edges.where("edge_type = 'CALL_EXTERNAL'").select(
        "edge_id", "source_id"
    )
    contributions = (
        calls.selectExpr(
            "stack(2, target_id, 'fan_in', source_id, 'fan_out') AS (node_id, metric)",
            "1 AS amount",
        )
        .union(
            external_calls.distinct().selectExpr("source_id", "'external_calls'", "1")
        )
        .union(
            _compute_branch_count_terms(functions, graph).selectExpr(
                "node_id", "'branches'", "amount"
            )
        )
    )
    metrics = ["fan_in", "fan_out", "external_calls", "branches"]
    metric_totals = contributions.groupBy("node_id").agg(
        *(
            F.expr(f"sum(amount) FILTER (WHERE metric = '{name}') AS {name}")
            for name in metrics
        )
    )
    return (
        functions.join(metric_totals, "node_id", "left")
        .fillna(0, metrics)
        .selectExpr(
            "node_id",
            "file_id",
            "node_name",
            "try_add(try_subtract(end_lineno, line_number), 1) AS line_count",
            "fan_in",
            "fan_out",
            "external_calls",
            "branches + 1 AS complexity",
        )
    )


def _compute_branch_count_terms(functions: DataFrame, graph: Graph) -> DataFrame:
    """Return two terms per function that sum to the number of branches in its line range.

    The terms are the file's cumulative branch count at the function's last line, and the negated
    count just before its first line. This avoids a range join between functions and branches.
    """
    node_lines = (
        graph.nodes.select("node_id", "file_id", "line_number").dropna().distinct()
    )
    branches_per_line = (
        graph.edges.where("edge_type IN ('CFG_BRANCH_TRUE', 'CFG_EXCEPT')")
        .selectExpr("edge_id", "source_id AS node_id")
        .distinct()
        .join(node_lines, "node_id")
        .groupBy("file_id", F.expr("bigint(line_number) AS line"))
        .agg(F.expr("count(*) AS branches"))
    )
    function_bounds = functions.where(
        "file_id IS NOT NULL AND line_number <= end_lineno"
    ).selectExpr(
        "node_id",
        "file_id",
        "stack(2, line_number - 1L, -1, bigint(end_lineno), 1) AS (line, sign)",
    )
    cumulative_counts = with_running_aggregates(
        branches_per_line.unionByName(function_bounds, allowMissingColumns=True),
        ["file_id"],
        ["line", F.asc_nulls_first("node_id")],
        so_far=total(F.col("branches")),
    )
    return cumulative_counts.where("node_id IS NOT NULL").selectExpr(
        "node_id", "sign * so_far AS amount"
    )
