"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is assigned to one leaf. Oversized leaves
are then split on the executors, each using its own sample, so the tree grows with the data.

Queries traverse the tree in best-bin-first order. The number of leaves to probe (``visits``) is
calibrated by answering a sample of queries exactly and increasing it until they reach the target
recall. Leaves are concatenated and partitioned into equal-sized blocks, so small leaves share a
block and a large leaf spans several. Each query is routed once to every block containing a leaf it
probes, batched with queries from the same region of the tree. The vectors are shuffled once, to be
cogrouped with those query batches. A block is replicated only if it receives too many queries for
one task, in which case each replica serves a subset of them.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.llm.bloom import split_by_bloom_filter
from codeweft.llm.kmeans_tree import KMeansTree
from codeweft.llm.words import get_positions_in_runs, get_run_offsets
from codeweft.operators.joins import skewed_join, union_all
from codeweft.session import estimate_task_count, estimate_task_count_by_size
from codeweft.storage.scratch import (
    ScratchFolder,
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
_HITS_SCHEMA = "query_id long, hits array<struct<distance:double,vec_id:long,leaf:int>>"
_EMPTY_HITS = [np.empty(0, dtype) for dtype in (np.int64, float, np.int64, np.int32)]
_ROUTED_QUERIES_SCHEMA = (
    "block long, query_id array<long>, queries {}, visits array<array<int>>"
)
_QUERIES_PER_BLOCK = 512
_QUERY_BYTES_PER_TASK = 1 << 20
_BLOCKS_PER_TASK = 16
_MAX_PRODUCTS_PER_BATCH = 1 << 20
_SAMPLES_PER_LEAF = 16
_MAX_LEAVES = 1 << 15
_MARGIN_STANDARD_ERRORS = 2


@dataclass(frozen=True)
class IndexSettings:
    """Tuning parameters for building and searching a ``VectorIndex``.

    A training sample has at most ``sample_rows`` vectors and ``sample_values`` components. Leaves
    with more than ``leaf_rows`` vectors are split, unless the vectors are all identical. Every task
    needs the tree, so that limit is raised once the centroids would hold about ``tree_values``
    components. The queries served by one block replica total at most about ``visitor_values``
    components.
    """

    sample_rows: int = 32_768
    sample_values: int = 2 << 20
    leaf_rows: int = 1024
    tree_values: int = 16 << 20
    branching: int = 16
    block_rows: int = 4096
    visitor_values: int = 2 << 20
    seed: int = 0


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe, and its measured recall against brute-force search."""

    visits: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    calibration_queries: int = 256,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs have ``vec_id`` and ``embedding`` columns. The result has the columns of
    ``NEIGHBOURS_SCHEMA`` plus the measured ``calibrated_recall``. Ranks start at 1, ties go to the
    smaller id, and the score is the exact inner product in double precision. If there are fewer
    than ``k`` candidates, all are returned.

    Rows are dropped if the id or vector is null, or the vector is zero or has a null or non-finite
    component. Duplicate ids are resolved by keeping the lexicographically smallest vector. Inner
    products require equal dimensions, so each vector length is indexed and searched separately.
    The result is empty if there are no valid vectors or queries.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    vectors, queries = clean_vectors(vectors), materialize(clean_vectors(queries))
    results = [
        vectors.sparkSession.createDataFrame(
            [], f"{NEIGHBOURS_SCHEMA}, calibrated_recall double"
        )
    ]
    for (length,) in (
        queries.select("length").intersect(vectors.select("length")).collect()
    ):
        has_length = F.col("length") == length
        vector_subset, query_subset = (
            df.where(has_length).drop("length") for df in (vectors, queries)
        )
        index = VectorIndex(vector_subset, length, settings)
        calibration = index.calibrate(query_subset, k, recall, calibration_queries)
        neighbours = index.search(query_subset, k, calibration.visits).drop("leaf")
        results.append(
            neighbours.withColumn("calibrated_recall", F.lit(calibration.recall))
        )
    return union_all(results[1:] or results)


def clean_vectors(rows: DataFrame) -> DataFrame:
    """Return one valid ``vector`` per ``vec_id``, with its ``length``.

    Only the ids and the vectors of potential duplicates are shuffled.
    """
    valid = _filter_valid_vectors(rows)
    id_counts = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).count()
    duplicate_ids, num_duplicates = materialize_with_count(
        id_counts.where("count > 1 AND vec_id IS NOT NULL")
    )
    if num_duplicates:
        candidates, unique = split_by_bloom_filter(valid, duplicate_ids, "vec_id")
        valid = unique.unionByName(
            candidates.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        )
    return valid.withColumn("length", F.size("vector"))


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    # Upcasting float to double is lossless, so it is deferred until a task uses the vectors.
    element_type = (
        "float" if dict(rows.dtypes)["embedding"] == "array<float>" else "double"
    )
    vector = F.col("embedding").cast(f"array<{element_type}>")
    # With null components and no NaN, array_contains returns null, so those rows are dropped too.
    has_no_nan = ~F.array_contains(vector, F.lit(math.nan).cast(element_type))
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_valid = F.isnotnull("vec_id") & has_no_nan & (max_abs > 0) & (max_abs < math.inf)
    return rows.where(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


class VectorIndex:
    """A k-means tree index over a non-empty set of equal-length vectors from ``clean_vectors``."""

    def __init__(
        self, vectors: DataFrame, length: int, settings: IndexSettings = IndexSettings()
    ):
        self.length = length
        self.settings = settings
        count = vectors.count()
        sample_size = max(
            1, min(settings.sample_rows, settings.sample_values // length)
        )
        sample = _to_matrix(
            self._sample(vectors, count, sample_size).toArrow()["vector"], length
        )
        num_leaves = max(1, min(math.isqrt(count), len(sample) // _SAMPLES_PER_LEAF))
        self._folder = None
        self._file(
            vectors,
            KMeansTree.fit(sample, num_leaves, settings.branching, settings.seed),
        )

        # After a split, each new leaf holds about a quarter of the maximum leaf size.
        max_leaves = max(1, min(_MAX_LEAVES, settings.tree_values // length))
        max_leaf_size = max(settings.leaf_rows, 4 * count // max_leaves)
        attempted = set()
        while (
            oversized := set(np.flatnonzero(self.sizes > max_leaf_size).tolist())
            - attempted
        ):
            attempted |= oversized
            if subtrees := self._subtrees(oversized, max_leaf_size, sample_size):
                self._file(self.entries, self.tree.grafted(subtrees))

    def _file(self, vectors: DataFrame, tree: KMeansTree) -> None:
        """Assign the vectors to leaves of ``tree`` and write them, replacing any previous copy."""
        self.tree, previous_folder, self._folder = (
            tree,
            self._folder,
            ScratchFolder(vectors.sparkSession),
        )
        assigned = self._filed(vectors)
        table = self._folder / "entries"
        table.write_parquet(assigned)
        if previous_folder:
            previous_folder.remove()
        self.entries = table.read_parquet(assigned.schema)
        self.sizes = np.zeros(len(tree.children), np.int64)
        for leaf, size in self.entries.groupBy("leaf").count().collect():
            self.sizes[leaf] = size

    def _subtrees(
        self, oversized: set[int], max_leaf_size: int, sample_size: int
    ) -> dict[int, KMeansTree]:
        """Fit a subtree on about ``sample_size`` vectors per oversized leaf; keep those that split."""
        length = self.length
        settings = self.settings
        target_leaves = -(-2 * self.sizes // max_leaf_size)

        def fit_subtree(members: pa.Table) -> pa.Table:
            leaf = members["leaf"][0].as_py()
            sample = _to_matrix(members.sort_by("draw")["vector"][:sample_size], length)
            num_leaves = max(
                2, min(target_leaves[leaf], len(sample) // _SAMPLES_PER_LEAF)
            )
            tree = KMeansTree.fit(sample, num_leaves, settings.branching, settings.seed)
            return pa.table({"leaf": [leaf], "tree": [pickle.dumps(vars(tree))]})

        sample_hash = F.xxhash64(F.lit(settings.seed), "leaf", "vec_id")
        is_sampled = (
            F.pmod(sample_hash, _lookup_by_leaf(self.sizes // sample_size + 1)) == 0
        )
        sampled = self.entries.where(
            F.col("leaf").isin(oversized) & is_sampled
        ).withColumn("draw", sample_hash)
        fitted = (
            sampled.groupBy("leaf")
            .applyInArrow(fit_subtree, "leaf long, tree binary")
            .collect()
        )
        trees = {leaf: KMeansTree(**pickle.loads(tree)) for leaf, tree in fitted}
        return {leaf: tree for leaf, tree in trees.items() if tree.children[0]}

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, count: int
    ) -> Calibration:
        """Find the probe count at which ``count`` sampled queries reach ``recall`` with a margin."""
        num_leaves = int(np.count_nonzero(self.sizes))
        sample = self._sample(queries, queries.count(), count).toArrow()
        query_ids = sample["vec_id"].to_numpy()
        query_vectors = _to_matrix(sample["vector"], self.length)
        exact_search = partial(
            _brute_force_search, query_ids, query_vectors, k, self.settings.block_rows
        )
        ground_truth = self._best_hits(
            self.entries.mapInArrow(exact_search, _HITS_SCHEMA), k
        )
        leaves_by_query = dict(ground_truth.select("query_id", "hits.leaf").collect())

        recall_curves = []
        for query_id, query_vector in zip(query_ids.tolist(), query_vectors):
            if true_leaves := leaves_by_query.get(query_id):
                probe_order = [
                    leaf
                    for leaf in self.tree.best_bins(query_vector)
                    if self.sizes[leaf]
                ]
                hits_per_leaf = np.bincount(true_leaves, minlength=len(self.sizes))[
                    probe_order
                ]
                recall_curves.append(np.cumsum(hits_per_leaf) / len(true_leaves))
        if not recall_curves:
            return Calibration(num_leaves, 1.0)
        mean_recall = np.mean(recall_curves, axis=0)
        lower_bound = mean_recall - _MARGIN_STANDARD_ERRORS * np.std(
            recall_curves, axis=0
        ) / math.sqrt(len(recall_curves))
        visits = int(np.argmax(lower_bound >= recall)) + 1 if recall < 1 else num_leaves
        return Calibration(visits, float(mean_recall[visits - 1]))

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return each query's top ``k`` from its best ``visits`` leaves, probing more if needed.

        The result has the columns of ``NEIGHBOURS_SCHEMA`` plus each neighbour's ``leaf``.
        """
        spark = queries.sparkSession
        block_rows = self.settings.block_rows
        position = _lookup_by_leaf(get_run_offsets(self.sizes)) + F.pmod(
            F.xxhash64("vec_id"), _lookup_by_leaf(self.sizes)
        )
        block_vectors, query_batches, num_replicas = self._shared_out(
            self.entries.withColumn("block", F.floor(position / block_rows)),
            self.route(queries, k, visits),
            queries.count(),
        )
        num_partitions = estimate_task_count(
            spark, self._block_count + num_replicas, _BLOCKS_PER_TASK
        )
        block_vectors, query_batches = (
            df.repartition(num_partitions, "block", "share").groupBy("block", "share")
            for df in (block_vectors, query_batches)
        )
        hits = block_vectors.cogroup(query_batches).applyInArrow(
            partial(_search_block, self.length, k), _HITS_SCHEMA
        )
        top_hits = self._best_hits(hits, k)
        return top_hits.select(
            "query_id", F.posexplode("hits").alias("place", "hit")
        ).select(
            "query_id",
            (F.col("place") + 1).alias("rank"),
            "hit.vec_id",
            (0.0 - F.col("hit.distance")).alias("score"),
            "hit.leaf",
        )

    def route(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return one row per query batch and ``block`` probed by any query in that batch."""
        num_partitions = estimate_task_count_by_size(queries, _QUERY_BYTES_PER_TASK)
        partitioned = materialize(self._filed(queries)).repartitionByRange(
            num_partitions, "leaf", "vec_id"
        )
        route_partition = partial(
            _route_queries, self.tree, self.sizes, self.settings.block_rows, visits, k
        )
        schema = _ROUTED_QUERIES_SCHEMA.format(dict(queries.dtypes)["vector"])
        return partitioned.sortWithinPartitions("leaf", "vec_id").mapInArrow(
            route_partition, schema
        )

    @property
    def _block_count(self) -> int:
        return int(self.sizes.sum()) // self.settings.block_rows + 1

    def _shared_out(
        self, members: DataFrame, parties: DataFrame, queries: int
    ) -> tuple[DataFrame, DataFrame, int]:
        """Salt hot blocks with a ``share`` column to spread their queries over several tasks.

        Returns the block vectors (``members``) replicated once per salt value, the salted query
        batches (``parties``) and the number of hot block replicas.
        """
        max_queries = max(1, self.settings.visitor_values // self.length)
        if queries <= max_queries:
            return *(df.withColumn("share", F.lit(0)) for df in (members, parties)), 0
        num_salts = F.ceil(F.sum(F.size("query_id")) / max_queries).alias("shares")
        hot_blocks, num_replicas = materialize_with_metric(
            parties.groupBy("block").agg(num_salts).where("shares > 1"),
            F.zeroifnull(F.sum("shares")),
        )
        members, parties = (
            skewed_join(df, hot_blocks, ["block"], "left").fillna(1, ["shares"])
            for df in (members, parties)
        )
        return (
            members.withColumn("share", F.expr("explode(sequence(0, shares - 1))")),
            parties.withColumn("share", F.pmod(F.xxhash64("query_id"), "shares")),
            num_replicas,
        )

    def _best_hits(self, hits: DataFrame, k: int) -> DataFrame:
        # Two-stage aggregation limits the hit lists merged in one row to about sqrt(block count).
        salt = F.pmod(F.xxhash64("hits"), F.lit(math.isqrt(self._block_count))).alias(
            "lane"
        )
        return (
            hits.groupBy("query_id", salt)
            .agg(_merged(k))
            .groupBy("query_id")
            .agg(_merged(k))
        )

    def _filed(self, vectors: DataFrame) -> DataFrame:
        tree, length = self.tree, self.length

        @F.arrow_udf("int")
        def assign_leaf(batch: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(_to_matrix(batch, length)))

        return vectors.withColumn("leaf", assign_leaf("vector"))

    def _sample(self, rows: DataFrame, count: int, sample_size: int) -> DataFrame:
        """Take the ``sample_size`` lowest-hash rows after prefiltering to about twice as many."""
        sample_hash = F.xxhash64(F.lit(self.settings.seed), "vec_id")
        prefiltered = rows.where(
            F.pmod(sample_hash, F.lit(max(1, count // (2 * sample_size + 64)))) == 0
        )
        return prefiltered.orderBy(sample_hash).limit(sample_size)


def _lookup_by_leaf(values: np.ndarray) -> Column:
    return F.get(F.from_json(F.lit(str(values.tolist())), "array<long>"), F.col("leaf"))


def _merged(k: int) -> Column:
    return F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(float, copy=False)
        .reshape(-1, length)
    )


def _route_queries(
    tree: KMeansTree,
    sizes: np.ndarray,
    block_rows: int,
    visits: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group batches of queries by target block, with the leaves each query probes in that block."""
    first_block = get_run_offsets(sizes) // block_rows
    last_block = (np.cumsum(sizes) - 1) // block_rows
    column_names = ["block", "query_id", "queries", "visits"]
    for batch in batches:
        for offset in range(0, len(batch), _QUERIES_PER_BLOCK):
            chunk = batch.slice(offset, _QUERIES_PER_BLOCK)
            ids = chunk["vec_id"].to_numpy()
            queries = _to_matrix(chunk["vector"], tree.centres.shape[1])
            query_indices, leaves = _select_probed_leaves(
                tree, sizes.tolist(), queries, visits, k
            )
            block_counts = (last_block - first_block + 1)[leaves]
            query_indices = np.repeat(query_indices, block_counts)
            leaves = np.repeat(leaves, block_counts)
            blocks = first_block[leaves] + get_positions_in_runs(block_counts)
            order = np.argsort(blocks, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
                rows, leaf_lists = _group_sorted(
                    query_indices[group], pa.array(leaves[group], pa.int32())
                )
                fields = (
                    pa.array(ids[rows]),
                    chunk["vector"].take(rows).flatten(),
                    leaf_lists,
                )
                row = [
                    pa.ListArray.from_arrays([0, len(field)], field) for field in fields
                ]
                yield pa.record_batch([blocks[group[:1]], *row], names=column_names)


def _select_probed_leaves(
    tree: KMeansTree, sizes: list[int], queries: np.ndarray, visits: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays that pair each query's row index with every leaf it probes."""
    probed_leaves = []
    for query in queries:
        leaves, num_candidates = [], 0
        for leaf in filter(sizes.__getitem__, tree.best_bins(query)):
            leaves.append(leaf)
            num_candidates += sizes[leaf]
            if len(leaves) >= visits and num_candidates > k:
                break
        probed_leaves.append(np.array(leaves))
    return np.repeat(
        np.arange(len(probed_leaves)), list(map(len, probed_leaves))
    ), np.concatenate(probed_leaves)


def _group_sorted(keys: np.ndarray, values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Group ``values`` by pre-sorted ``keys``; return the distinct keys and their value lists."""
    distinct_keys, starts = np.unique(keys, return_index=True)
    return distinct_keys, pa.ListArray.from_arrays(
        np.append(starts, len(keys)).astype(np.int32), values
    )


class _Block(NamedTuple):
    """A block of vectors, converted to NumPy once and reused across queries."""

    leaves: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, members: pa.Table | pa.RecordBatch, length: int, k: int) -> "_Block":
        """Build a block, keeping only the ``k + 1`` smallest ids among duplicate vectors.

        Ties go to the smaller id, so no others can rank. The extra id may be the query's own.
        """
        vectors = _to_matrix(members["vector"], length)
        leaves = members["leaf"].to_numpy()
        ids = members["vec_id"].to_numpy()
        _, duplicate_groups = np.unique(
            vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
        )
        return cls(
            *_top_k_per_group(
                k + 1,
                leaves.astype(np.int64) << 32 | duplicate_groups,
                leaves,
                ids,
                vectors,
            )[1:]
        )

    def hits(
        self,
        askers: np.ndarray,
        queries: np.ndarray,
        k: int,
        visits: pa.Array | None = None,
    ) -> list[np.ndarray]:
        """Return each query's top ``k`` hits within its leaves in ``visits`` (default: all leaves).

        ``askers`` holds the query ids, which are used to exclude self-matches.
        """
        leaves, ids, vectors = self
        # Matrix multiplication rounding varies by position, so it only selects candidates to rescore.
        approx_scores = (
            queries @ vectors.T if visits is None else self._products(queries, visits)
        )
        approx_scores[askers[:, None] == ids] = -np.inf
        kth = max(len(ids) - k, 0)
        tolerance = (
            1e-11
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(vectors, axis=1).max()
        )
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
        rows, columns = np.nonzero(
            approx_scores >= np.maximum(threshold, -np.finfo(float).max)[:, None]
        )

        scores = np.empty(len(rows))
        chunk_size = max(1, _MAX_PRODUCTS_PER_BATCH // vectors.shape[1])
        for offset in range(0, len(rows), chunk_size):
            chunk = slice(offset, offset + chunk_size)
            scores[chunk] = (queries[rows[chunk]] * vectors[columns[chunk]]).sum(axis=1)
        return _top_k_per_group(k, askers[rows], -scores, ids[columns], leaves[columns])

    def _products(self, queries: np.ndarray, visits: pa.Array) -> np.ndarray:
        query_indices = pc.list_parent_indices(visits).to_numpy()
        probed_leaves = visits.flatten().to_numpy()
        products = np.full((len(queries), len(self.ids)), -np.inf)
        for leaf in np.unique(probed_leaves):
            rows = query_indices[probed_leaves == leaf]
            leaf_slice = slice(*self.leaves.searchsorted([leaf, leaf + 1]))
            products[rows, leaf_slice] = queries[rows] @ self.vectors[leaf_slice].T
        return products


def _search_block(
    length: int, k: int, members: pa.Table, parties: pa.Table
) -> pa.Table:
    """Score query batches (``parties``) against the vectors (``members``) of one block replica."""
    results = [_to_hits_batch(*_EMPTY_HITS)]
    if len(members) and len(parties):
        block = _Block.of(members, length, k)
        for query_batch in (
            batch.slice(i, 1)
            for batch in parties.to_batches()
            for i in range(len(batch))
        ):
            query_ids = query_batch["query_id"].flatten().to_numpy()
            visits = query_batch["visits"].flatten()
            results.append(
                _to_hits_batch(
                    *block.hits(
                        query_ids, _to_matrix(query_batch["queries"], length), k, visits
                    )
                )
            )
    return pa.Table.from_batches(results)


def _brute_force_search(
    askers: np.ndarray,
    queries: np.ndarray,
    k: int,
    rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find the exact top ``k`` in a partition for a few queries, ``rows`` vectors at a time."""
    top_hits = _EMPTY_HITS
    for batch in batches:
        for offset in range(0, len(batch), rows):
            hits = _Block.of(batch.slice(offset, rows), queries.shape[1], k).hits(
                askers, queries, k
            )
            top_hits = _top_k_per_group(k, *map(np.concatenate, zip(top_hits, hits)))
    yield _to_hits_batch(*top_hits)


def _to_hits_batch(askers: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
    hits = pa.StructArray.from_arrays(fields, names=["distance", "vec_id", "leaf"])
    return pa.record_batch(
        list(_group_sorted(askers, hits)), names=["query_id", "hits"]
    )


def _top_k_per_group(
    k: int,
    groups: np.ndarray,
    distances: np.ndarray,
    ids: np.ndarray,
    *extra_columns: np.ndarray,
) -> list[np.ndarray]:
    """Sort parallel arrays by group, distance and id, and keep the first ``k`` of each group."""
    order = np.lexsort((ids, distances, groups))
    top_indices = order[
        get_positions_in_runs(np.unique(groups, return_counts=True)[1]) < k
    ]
    return [column[top_indices] for column in (groups, distances, ids, *extra_columns)]
