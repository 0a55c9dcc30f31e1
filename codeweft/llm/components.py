"""Connected components of an edge list with 64-bit node ids."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.operators.joins import skewed_join
from codeweft.storage.scratch import materialize_with_metric

_BATCHES_PER_MERGE = 100


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the links with one from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def find_component_roots(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its root (``parent``), the smallest node in its component.

    Roots have no row of their own. ``links_df`` is a materialized table of ``node`` and a smaller
    ``parent``. Each iteration applies pointer jumping and then merges the parents of each node,
    along with anything else the task can connect locally. Long chains halve on every iteration,
    and no task has to collect all children of one parent.
    """
    has_changed = True
    while has_changed:
        grandparents_df = links_df.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("above")
        )
        joined_df = skewed_join(links_df, grandparents_df, ["parent"], "left")
        parent_sets_df = joined_df.groupBy("node").agg(
            F.collect_set(F.coalesce("above", "parent")).alias("parents"),
            (F.count("above") > 0).alias("jumped"),
        )
        merged_df = parent_sets_df.mapInArrow(
            _merge_parents, "node long, parent long, changed boolean"
        )
        links_df, has_changed = materialize_with_metric(merged_df, F.bool_or("changed"))
    return links_df.select("node", "parent")


def _merge_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_MERGE):
        batch = pa.concat_batches(batch_group)
        children = batch["node"].take(pc.list_parent_indices(batch["parents"]))
        has_changed = len(children) > len(batch) or bool(
            pc.any(batch["jumped"]).as_py()
        )
        nodes, roots = contract_to_stars(
            children.to_numpy(), batch["parents"].flatten().to_numpy()
        )
        changed_flags = np.full(len(nodes), has_changed)
        yield pa.record_batch(
            {"node": nodes, "parent": roots, "changed": changed_flags}
        )
