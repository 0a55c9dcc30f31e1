import zlib
from collections import Counter, defaultdict
from dataclasses import astuple, replace

import pytest
from pyspark.sql import functions as F

from codeweft.llm import queries
from codeweft.llm.sharding import (
    Shard,
    ShardTree,
    assign_shards,
    assign_slots,
    write_shards,
)
from tests.llm import corpus
from tests.llm.corpus import document, documents
from tests.support import assert_same_rows, collect_tuples

NUM_KEYS = 40_000


def compute_shard_assignments(spark, *trees):
    columns = (tree.place(F.col("id")).alias(f"in_{i}") for i, tree in enumerate(trees))
    return collect_tuples(spark.range(NUM_KEYS).select(*columns))


def reweight_tree(tree, weights):
    return ShardTree(
        replace(shard, weight=weights.get(shard.shard, shard.weight))
        for shard in tree.shards
    )


def test_placement_matches_reference_rendezvous_hashing(spark):
    tree = reweight_tree(ShardTree.regular(19), {0: 3.0, 5: 0.25, 17: 0.5})

    def reference_placement(key):
        key_hash = corpus.reference_hash(bytes(4), str(key))
        path = ()
        for depth in range(3):
            weights = Counter()
            for shard in map(astuple, tree.shards):
                weights[shard[: depth + 1]] += shard[-1] * (shard[:depth] == path)
            scores = {
                child: corpus.reference_uniform(key_hash, "/".join(map(str, child)))
                ** (1 / weight)
                for child, weight in (+weights).items()
            }
            path = max(scores, key=scores.get)
        return path

    placements_df = spark.range(1500).select("id", tree.place(F.col("id")))
    assert_same_rows(
        placements_df, [(key, reference_placement(key)) for key in range(1500)]
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    expected = {(0, 0, 0): 0.1, (0, 0, 1): 0.3, (0, 1, 2): 0.2, (5, 0, 9): 0.4}
    shards = [Shard(*path, weight=10 * share) for path, share in expected.items()]
    counts = Counter(
        path
        for (path,) in compute_shard_assignments(
            spark, ShardTree([*shards, Shard(6, 0, 3, 0)])
        )
    )
    shares = {path: count / NUM_KEYS for path, count in counts.items()}
    assert shares == pytest.approx(expected, abs=0.01)


def test_rebalancing_moves_rows_only_where_weights_change(spark):
    tree = ShardTree.regular(24)
    within_rack = {0: 0.5, 1: 1.5}
    across_racks = {0: 0.5, 4: 1.5}
    increased_weight = {0: 3}
    trees = [
        reweight_tree(tree, weights)
        for weights in (within_rack, across_racks, increased_weight)
    ]
    rows = compute_shard_assignments(
        spark, tree, *trees, ShardTree(reversed(tree.shards))
    )
    moves = [
        {(row[0], row[i]) for row in rows if row[0] != row[i]} for i in range(1, 5)
    ]
    assert {(old[:2], new[:2]) for old, new in moves[0]} == {((0, 0), (0, 0))}
    assert {(old[0], new[0]) for old, new in moves[1]} == {(0, 0)}
    assert {new[0] for _, new in moves[2]} == {0}
    assert not moves[3]


def test_query_shards_consistently_by_key_with_contiguous_slots(spark, tmp_path):
    rows = [document(n, f"text {n % 7}") for n in range(3400)] + [
        document(5, "hot")
    ] * 1500
    rows += corpus.make_edge_case_documents()
    result = queries.shard_placements(
        spark, corpus.write_data_folder(tmp_path, documents=rows)
    )
    corpus.assert_no_python_udfs(result)
    encoded_rows = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in encoded_rows
    ]
    assert_same_rows(result.select("doc_id", "size", "text_crc32", "law"), expected)

    slots_by_shard = defaultdict(list)
    assignments = set()
    placements_df = result.select("doc_id", "shard", "slot", "grown_shard")
    for doc_id, shard, slot, grown_shard in collect_tuples(placements_df):
        slots_by_shard[shard].append(slot)
        assignments.add((doc_id, shard, grown_shard))
    assert sorted(slots_by_shard) == list(range(16))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len(assignments) == len({row[0] for row in rows})
    assert all(grown_shard in (shard, 16) for _, shard, grown_shard in assignments)
    assert sum(grown_shard == 16 for *_, grown_shard in assignments) == pytest.approx(
        200, rel=0.25
    )


def test_write_shards_round_trip_preserves_rows(spark, tmp_path):
    rows = corpus.make_edge_case_documents()
    docs = corpus.with_clashing_columns(documents(spark, rows)).withColumn(
        "SHARD", F.lit("old")
    )
    sharded_df = assign_slots(assign_shards(docs, ShardTree.regular(16)))
    corpus.assert_clashing_columns_preserved(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    columns = [*docs.columns[:5], "region", "rack", "shard", "slot"]
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(*columns)
    assert_same_rows(written_df, collect_tuples(sharded_df.select(*columns)))
    assert_same_rows(written_df.select(*columns[:5]), rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.shard_placements(
        spark, corpus.write_data_folder(tmp_path, documents=[])
    ).isEmpty()


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, 0, 0, -1)], [Shard(0, 0, 0), Shard(1, 0, 0)]]
)
def test_shard_tree_requires_unique_shards_and_positive_weight(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
