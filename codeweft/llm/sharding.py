"""Assign documents to shards by weighted rendezvous hashing over regions, racks and shards.

At each level of the tree, every child gets an exponentially distributed score from a hash of the
key and the child's name, with its weight as the rate, and the lowest score is selected. Scores are
independent of siblings, so changing weights only moves rows into or out of the subtrees whose
weight changed (the "straw" placement of Weil et al., CRUSH, 2006). All steps are Spark expressions.
"""

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.llm.columns import uniform, unwrap_row, wrap_row
from codeweft.operators.ordering import total, with_running_aggregates
from codeweft.storage.scratch import materialize

LEVELS = ("region", "rack", "shard")
_CHILDREN_SCHEMA = "array<struct<number:int,name:string,weight:double>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Racks are numbered per region, and shards across the whole tree."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


class ShardTree:
    """Shards grouped by rack and region. A subtree's weight is the sum of its shard weights."""

    def __init__(self, shards: Iterable[Shard]):
        self.shards = tuple(shards)
        weights = [shard.weight for shard in self.shards]
        if len({shard.shard for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be unique")
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("weights must be finite, not negative and not all zero")

    @classmethod
    def regular(
        cls, num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
    ) -> "ShardTree":
        """Build a tree of ``num_shards`` equally weighted shards, filling racks and regions in order.

        Adding a shard in a new region moves rows only to that shard. Adding one to an existing
        region also moves some rows from other regions to that region's other shards.
        """
        return cls(
            Shard(*divmod(shard_id // shards_per_rack, racks_per_region), shard_id)
            for shard_id in range(num_shards)
        )

    def place(self, key: Column, seed: int = 0) -> Column:
        """Return the struct of ``region``, ``rack`` and ``shard`` assigned to a key.

        Keys are cast to string before hashing, so their type does not matter. All null keys map to
        the same shard.
        """
        key_hash = F.xxhash64(F.lit(seed), key.cast("string"))
        parents, node_index = [()], F.lit(0)
        for depth in range(1, len(LEVELS) + 1):
            weights = self._weights(depth)
            children = {parent: [] for parent in parents}
            for index, (path, weight) in enumerate(weights.items()):
                name = "/".join(map(str, path))
                children[path[:-1]].append(
                    {"number": index, "name": name, "weight": weight}
                )
            children_lookup = _array_literal([*children.values()], _CHILDREN_SCHEMA)
            parents, node_index = list(weights), _rendezvous_select(
                F.get(children_lookup, node_index), key_hash
            )
        leaves = [dict(zip(LEVELS, path)) for path in parents]
        return F.get(
            _array_literal(leaves, "struct<region:int,rack:int,shard:int>"), node_index
        )

    def _weights(self, depth: int) -> dict[tuple[int, ...], float]:
        weights = {}
        for shard in self.shards:
            if shard.weight:
                path = (shard.region, shard.rack, shard.shard)[:depth]
                weights[path] = weights.get(path, 0.0) + shard.weight
        return weights


def _array_literal(elements: list, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(elements)), f"array<{element_type}>")


def _rendezvous_select(children: Column, key_hash: Column) -> Column:
    def score_child(child: Column) -> Column:
        score = -F.ln(uniform(key_hash, child["name"])) / child["weight"]
        return F.struct(score.alias("wait"), child["number"].alias("number"))

    return F.array_min(F.transform(children, score_child))["number"]


def assign_shards(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` to every row, without a shuffle.

    Only the key is read. Rows with equal keys, or with null keys, go to the same shard.
    """
    with_placement = wrap_row(df, place=tree.place(F.col(key), seed))
    return unwrap_row(
        with_placement, **{level: F.col("place")[level] for level in LEVELS}
    )


def assign_slots(
    sharded_df: DataFrame, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``slot``, the zero-based row number within each shard, sorting nulls first.

    Rows that tie on ``order_by`` get consecutive slots. Each shard is numbered by multiple tasks in
    parallel.
    """
    sort_keys = {f"order_{index}": F.col(name) for index, name in enumerate(order_by)}
    serial = F.monotonically_increasing_id()
    materialized = materialize(
        wrap_row(sharded_df, shard=F.col("shard"), serial=serial, **sort_keys)
    )
    numbered = with_running_aggregates(
        materialized, ["shard"], [*sort_keys, "serial"], slot=total(F.lit(1))
    )
    return unwrap_row(numbered, slot=F.col("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned as ``region=R/rack=K/shard=S``. ``path`` must not already exist."""
    sharded_df.hint("rebalance", *LEVELS).write.partitionBy(*LEVELS).parquet(path)
