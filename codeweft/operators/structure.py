"""Transitive analyses over stored AST, data-flow and branch edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.graph import Graph
from codeweft.operators.traversal import Digraph

INFLUENCE_EDGE_TYPES = ("DFG_USE", "CFG_BRANCH_TRUE", "CFG_BRANCH_FALSE", "CFG_EXCEPT")


def compute_tree_depths(graph: Graph) -> DataFrame:
    """Compute each internal node's ``depth`` below its module and its number of ``descendants``.

    A null depth means that missing edges have made the node unreachable from its module.
    """
    child_edges = graph.edges.where("edge_type = 'AST_CHILD'").selectExpr(
        "source_id AS src",
        "target_id AS dst",
        "file_id AS home",
        "'' AS tag",
        "0 AS weight",
    )
    forest = Digraph(child_edges.distinct())
    modules = graph.nodes.where("node_type = 'Module'")
    roots = modules.selectExpr("node_id AS vertex", "'' AS label").distinct()
    return (
        graph.internal_nodes.selectExpr("node_id AS vertex")
        .distinct()
        .join(forest.nearest(roots), "vertex", "left")
        .join(forest.reach(), "vertex", "left")
        .selectExpr(
            "vertex AS node_id", "hops AS depth", "zeroifnull(reached) AS descendants"
        )
    )


def compute_forward_slices(graph: Graph) -> DataFrame:
    """Compute forward slice metrics for each source line over data-flow and branch edges."""
    node_locations = (
        graph.nodes.select("node_id", "file_id", "line_number").dropna().distinct()
    )
    node_lines = node_locations.withColumn(
        "line", F.concat_ws(":", "line_number", "file_id")
    )
    sources = node_lines.selectExpr(
        "node_id AS source_id", "line AS src", "file_id AS home"
    )
    targets = node_lines.selectExpr(
        "node_id AS target_id", "line AS dst", "line_number AS weight"
    )
    influence_edges = (
        graph.edges.where(F.col("edge_type").isin(*INFLUENCE_EDGE_TYPES))
        .select("source_id", "target_id")
        .distinct()
        .join(sources, "source_id")
        .join(targets, "target_id")
        .where("src != dst")
        .selectExpr("src", "dst", "home", "'' AS tag", "weight")
        .distinct()
    )
    influence_graph = Digraph(influence_edges)
    out_degrees = influence_graph.arcs.groupBy(
        F.col("src").alias("vertex"), "home"
    ).count()
    return out_degrees.join(influence_graph.reach(), "vertex").selectExpr(
        "home AS file_id",
        "int(substring_index(vertex, ':', 1)) AS line_number",
        "count AS direct_lines",
        "reached AS slice_lines",
        "max_weight AS last_line",
        "max_hops",
    )
