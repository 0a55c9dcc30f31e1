"""The three tables that make up a code graph."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Graph:
    """Node, edge and file state tables, with the schemas defined in ``codeweft.schemas``.

    A store export may contain duplicate rows, so operators never assume that ids are unique.
    """

    nodes: DataFrame
    edges: DataFrame
    files: DataFrame

    @property
    def internal_nodes(self) -> DataFrame:
        """All nodes except external symbols."""
        return self.nodes.where("is_external IS NOT TRUE")

    def per_file(self, aggregate: Callable[["Graph"], DataFrame]) -> DataFrame:
        """Apply an aggregation that treats files independently, as suits the graph's storage layout."""
        return aggregate(self)

    def elements(self) -> DataFrame:
        """Union nodes and edges, identified by ``kind`` and ``element_id``, keeping all columns."""
        nodes, edges = (
            df.selectExpr(f"'{kind}' AS kind", "*").withColumnRenamed(
                f"{kind}_id", "element_id"
            )
            for kind, df in (("node", self.nodes), ("edge", self.edges))
        )
        return nodes.unionByName(edges, allowMissingColumns=True)

    def inventory(self) -> DataFrame:
        """List every element by ``kind`` and id, with the file revision that it comes from.

        Placeholders and external symbols exist only as edge endpoints, so their revision is null.
        """
        revision_cols = ["file_id", "file_hash", "event_time"]
        nodes = self.nodes.selectExpr(
            """CASE WHEN is_external THEN 'external' WHEN is_placeholder THEN 'placeholder'
                    ELSE 'node' END AS kind""",
            "node_id AS element_id",
            *(
                f"IF(is_external OR is_placeholder, NULL, {name}) AS {name}"
                for name in revision_cols
            ),
        )
        edges = self.edges.selectExpr("'edge'", "edge_id", *revision_cols)
        return nodes.union(edges).union(
            self.files.selectExpr("'file'", "file_id", *revision_cols)
        )


@dataclass(frozen=True)
class SplitGraph(Graph):
    """A graph split into ``parts`` with disjoint files, so that each gets its own query plan."""

    parts: tuple[Graph, ...]

    @classmethod
    def of(cls, *parts: Graph) -> "SplitGraph":
        tables = zip(*((part.nodes, part.edges, part.files) for part in parts))
        return cls(*(reduce(DataFrame.unionByName, dfs) for dfs in tables), parts)

    def per_file(self, aggregate: Callable[[Graph], DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(aggregate, self.parts))
