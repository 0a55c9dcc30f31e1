"""Graph event topics, with their record keys and cleanup policies."""

from dataclasses import dataclass

NODES = "cpg.nodes"
EDGES = "cpg.edges"
METADATA = "cpg.metadata"
ERRORS = "cpg.errors"
DEAD_LETTERS = "cpg.neo4j.dlq"

ELEMENT_TOPICS = (NODES, EDGES)
GRAPH_TOPICS = (NODES, EDGES, METADATA)
EVENT_TOPICS = (NODES, EDGES, METADATA, ERRORS)

# The event field used as the record key for each topic.
KEY_FIELDS = {
    NODES: "node_id",
    EDGES: "edge_id",
    METADATA: "file_id",
    ERRORS: "file_id",
}


@dataclass(frozen=True)
class TopicPolicy:
    """Partition count, retention and compaction settings for a topic."""

    partitions: int
    retention_days: int
    compacted: bool


POLICIES = {
    NODES: TopicPolicy(partitions=3, retention_days=7, compacted=True),
    EDGES: TopicPolicy(partitions=3, retention_days=7, compacted=True),
    METADATA: TopicPolicy(partitions=3, retention_days=30, compacted=True),
    ERRORS: TopicPolicy(partitions=1, retention_days=7, compacted=False),
    DEAD_LETTERS: TopicPolicy(partitions=1, retention_days=14, compacted=False),
}
