import math
from collections import defaultdict

import numpy as np
import pytest

from codeweft.llm import neighbours, queries
from codeweft.llm.kmeans_tree import KMeansTree
from codeweft.llm.neighbours import (
    IndexSettings,
    VectorIndex,
    find_nearest_neighbours,
    clean_vectors,
)
from tests.llm import corpus
from tests.support import make_df, get_physical_plan, collect_tuples


def brute_force_neighbours(vectors, k=20):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    nearest = {}
    for query_id, query in zip(ids, matrix):
        if query_id % 20 == 0:
            scores = (matrix * query).sum(axis=1)
            order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id]
            nearest[query_id] = [(ids[i], scores[i]) for i in order[:k]]
    return nearest


def group_by_query(result):
    hits_by_query = defaultdict(list)
    for query_id, rank, vec_id, score, *_ in sorted(collect_tuples(result)):
        hits_by_query[query_id].append((vec_id, score))
        assert rank == len(hits_by_query[query_id])
    return hits_by_query


def compute_recall(actual, ground_truth):
    assert {query: len(hits) for query, hits in actual.items()} == dict.fromkeys(
        ground_truth, 20
    )
    return np.mean(
        [
            len(set(actual[query]) & set(hits)) / 20
            for query, hits in ground_truth.items()
        ]
    )


def embeddings(spark, rows):
    return make_df(spark, rows, corpus.EMBEDDINGS_SCHEMA).repartition(3)


def search(df, **options):
    return group_by_query(
        find_nearest_neighbours(df, df.where("vec_id % 20 = 0"), **options)
    )


def test_recall_and_exact_scores_on_provided_vectors(spark, provided_tables):
    rows = corpus.read_input_rows(provided_tables, "embeddings")
    actual = group_by_query(queries.embedding_neighbours(spark, provided_tables.folder))
    assert (
        compute_recall(
            actual,
            brute_force_neighbours({row["vec_id"]: row["embedding"] for row in rows}),
        )
        >= 0.9
    )


def test_clustered_vectors_with_varying_norms_need_few_leaf_probes(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=6000)]
    points = (points + 0.2 * rng.normal(size=points.shape)) * rng.uniform(
        0.5, 2, (6000, 1)
    )
    vectors = dict(enumerate(points.tolist()))
    valid_df = clean_vectors(embeddings(spark, vectors.items()))
    index = VectorIndex(valid_df, 16, IndexSettings(sample_rows=1500))
    query_df = valid_df.where("vec_id % 20 = 0")
    num_probes = index.calibrate(query_df, 20, 0.95, count=60).visits
    assert index.sizes.sum() == 6000
    assert num_probes < np.count_nonzero(index.sizes) / 5
    assert (
        compute_recall(
            group_by_query(index.search(query_df, 20, num_probes)),
            brute_force_neighbours(vectors),
        )
        >= 0.9
    )


def test_batching_similar_queries_limits_batches_per_block(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(30, 24))[rng.integers(30, size=6000)]
    points += 0.05 * rng.normal(size=points.shape)
    valid_df = clean_vectors(embeddings(spark, list(enumerate(points.tolist()))))
    index = VectorIndex(valid_df, 24, IndexSettings(block_rows=100))
    batches_per_block = index.route(valid_df, 20, visits=2).groupBy("block").count()
    # If queries were batched arbitrarily, all twelve batches would probe every block.
    assert batches_per_block.selectExpr("avg(count)").first()[0] < 4


def test_oversized_leaf_is_split_and_ties_break_by_smallest_id(spark):
    rng = np.random.default_rng(2)
    repeated_vector = rng.normal(size=7).tolist()
    vectors = {
        n: rng.integers(1, 3, 7).tolist() if n % 3 else repeated_vector
        for n in range(-300, 600)
    }
    df = embeddings(spark, vectors.items())
    assert search(
        df, recall=1, settings=IndexSettings(block_rows=40)
    ) == brute_force_neighbours(vectors)


def test_hot_block_is_replicated_without_changing_results(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 4)
    vectors = dict(
        enumerate(np.random.default_rng(6).normal(1, 1, size=(1200, 5)).tolist())
    )
    df = embeddings(spark, vectors.items())
    settings = IndexSettings(block_rows=200, visitor_values=5 * 16)
    result = find_nearest_neighbours(
        df, df.where("vec_id % 20 = 0"), recall=1, settings=settings
    )
    assert "explode(sequence(0" in get_physical_plan(result)
    assert group_by_query(result) == brute_force_neighbours(vectors)


def test_invalid_and_duplicate_rows_are_ignored(spark):
    valid_vectors = {0: [1.0, 0.0], 1: [0.5, 0.5], 2: [-1.0, 0.0], 20: [0.0, 2.0]}
    edge_cases = [
        (40, None),
        (60, [0.0, 0.0]),
        (80, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, []),
    ]
    edge_cases += [
        (5, [math.inf, 1.0]),
        (100, [1.0, 1.0, 1.0]),
        (None, [9.0, 9.0]),
        (1, [0.5, 0.5]),
    ]
    edge_cases += [(2, [3.0, 3.0]), (6, [1.0, -math.inf]), (7, [-0.0, 0.0]), (0, None)]
    df = corpus.with_clashing_columns(
        embeddings(spark, [*valid_vectors.items(), *edge_cases])
    )
    assert search(df) == brute_force_neighbours(valid_vectors)


def test_clean_vectors_avoids_shuffle_when_ids_are_unique(spark):
    valid_df = clean_vectors(
        make_df(spark, [(1, [1.0]), (2, [1.0])], corpus.EMBEDDINGS_SCHEMA)
    )
    assert "Exchange" not in get_physical_plan(valid_df)


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors_2d = {0: [1.0, 0.0], 1: [0.5, 0.5], 2: [-1.0, 0.0]}
    vectors_3d = {20: [1.0, 1.0, 1.0], 21: [0.0, 1.0, 2.0]}
    df = embeddings(spark, (vectors_2d | vectors_3d).items())
    assert search(df) == brute_force_neighbours(vectors_2d) | brute_force_neighbours(
        vectors_3d
    )


def test_leaf_size_is_bounded_when_row_count_far_exceeds_sample_size(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(60, 12))[rng.integers(60, size=5000)]
    vectors = dict(enumerate((points + 0.2 * rng.normal(size=points.shape)).tolist()))
    valid_df = clean_vectors(embeddings(spark, vectors.items()))
    index = VectorIndex(valid_df, 12, IndexSettings(sample_rows=100, leaf_rows=120))
    assert index.sizes.sum() == 5000 and index.sizes.max() <= 120
    query_df = valid_df.where("vec_id % 20 = 0")
    result = index.search(
        query_df, 20, index.calibrate(query_df, 20, 0.95, count=60).visits
    )
    assert (
        compute_recall(group_by_query(result), brute_force_neighbours(vectors)) >= 0.9
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, rows):
    assert search(embeddings(spark, rows)) == {}


def test_best_bin_first_traversal_visits_each_leaf_once_and_best_leaf_early():
    sample = np.random.default_rng(3).normal(size=(2000, 3))
    tree = KMeansTree.fit(sample, leaves=50, branching=4)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert set(tree.leaves_of(sample)) <= set(leaves)
    for query in sample[:20]:
        visit_order = list(tree.best_bins(query))
        assert sorted(visit_order) == leaves
        assert (
            max(leaves, key=lambda leaf: tree.centres[leaf] @ query) in visit_order[:8]
        )
