"""Column expression helpers for graph tables and topic records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from codeweft import schemas, topics


def edge_family() -> Column:
    """Classify ``edge_type`` as ``ast``, ``cfg``, ``dfg``, ``call`` or ``other``."""
    return F.expr("""CASE WHEN edge_type = 'AST_CHILD' THEN 'ast'
                WHEN startswith(edge_type, 'CFG') THEN 'cfg'
                WHEN edge_type = 'DFG_USE' THEN 'dfg'
                WHEN contains(edge_type, 'CALL') THEN 'call'
                ELSE 'other' END""")


def is_function() -> Column:
    """Check whether ``node_type`` is a function definition."""
    return F.col("node_type").isin(*schemas.FUNCTION_TYPES)


def flatten_edge_totals() -> dict[str, Column]:
    """Flatten an event's ``total_edges`` struct into one column per edge family."""
    return {
        name: F.col(f"total_edges.{family}")
        for family, name in schemas.EDGE_TOTALS.items()
    }


def nest_edge_totals() -> Column:
    """Build an event's ``total_edges`` struct from the per-family total columns."""
    return F.struct(
        *(F.col(name).alias(family) for family, name in schemas.EDGE_TOTALS.items())
    )


def partition_for_key() -> Column:
    """Compute a record's partition by hashing ``record_key`` over the partitions of its ``topic``."""
    num_partitions = F.lit(1)
    for topic, policy in topics.POLICIES.items():
        num_partitions = F.when(F.col("topic") == topic, policy.partitions).otherwise(
            num_partitions
        )
    return F.pmod(F.xxhash64("record_key"), num_partitions).cast("int")
