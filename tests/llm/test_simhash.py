import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
import xxhash

from codeweft.llm import queries
from codeweft.llm.byte_index import (
    find_near_duplicate_links,
    build_candidate_block_pairs,
)
from codeweft.llm.components import find_component_roots
from codeweft.llm.simhash import drop_near_duplicates
from codeweft.storage.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import document, documents
from tests.support import assert_same_rows, make_df, get_physical_plan


def reference_fingerprint(text):
    words = corpus.words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints, max_distance=4):
    """Map each fingerprint to its connected component, using all-pairs Hamming distance."""
    unvisited, groups = set(fingerprints), {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            members += neighbours
        groups |= dict.fromkeys(members, frozenset(members))
    return groups


def reference_result(texts):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in texts]
    groups = reference_groups(value for _, value in fingerprints)
    ids_by_group = defaultdict(set)
    for doc_id, value in fingerprints:
        ids_by_group[groups[value]] |= {doc_id} - {None}
    return [
        (n, f"{value:016x}", min(ids_by_group[groups[value]], default=None))
        for n, value in fingerprints
    ]


def compute_component_roots(spark, fingerprints, max_distance, **options):
    df = make_df(spark, [(value,) for value in fingerprints], "fingerprint long")
    links = materialize(find_near_duplicate_links(df, max_distance, **options))
    roots = {
        value: min(group)
        for value, group in reference_groups(fingerprints, max_distance).items()
    }
    expected = [(value, root) for value, root in roots.items() if value != root]
    assert_same_rows(find_component_roots(links), expected)
    return links


def flip_bits(value, bits):
    return ((value ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


def test_query_matches_brute_force_on_provided_documents(spark, provided_tables):
    rows = corpus.read_input_rows(provided_tables, "documents")
    expected = reference_result((row["doc_id"], row["text"]) for row in rows)
    assert_same_rows(queries.near_duplicates(spark, provided_tables.folder), expected)


def test_query_matches_brute_force_on_edge_case_rows(spark, tmp_path):
    rows = corpus.make_edge_case_documents()
    rows += [document(n, f"{rows[10][1][:20_000]} edit {n}".upper()) for n in range(20)]
    result = queries.near_duplicates(
        spark, corpus.write_data_folder(tmp_path, documents=rows)
    )
    assert_same_rows(result, reference_result(row[:2] for row in rows))


@pytest.mark.parametrize(
    ("max_distance", "list_length"),
    [(4, 64), (4, 0.1), (4, 0.001), (4, 0), (7, 0), (1, 0)],
)
def test_finds_all_links_regardless_of_index_key_width(
    spark, max_distance, list_length
):
    rng = random.Random(max_distance)
    fingerprints = []
    for _ in range(250):
        base = rng.randrange(-(2**63), 2**63)
        one_bit_per_byte = [
            8 * byte_index + rng.randrange(8) for byte_index in rng.sample(range(8), 8)
        ]
        near_bits = one_bit_per_byte[:max_distance]
        far_bits = one_bit_per_byte[-max_distance - 1 :]
        fingerprints += [
            base,
            base,
            flip_bits(base, near_bits),
            flip_bits(base, far_bits),
        ]
    compute_component_roots(spark, fingerprints, max_distance, list_length=list_length)


def test_skewed_posting_lists_are_split_into_blocks_and_yield_few_links(spark):
    rng = random.Random(1)
    dense = [flip_bits(0, rng.sample(range(52, 64), 4)) for _ in range(300)]
    sparse = [flip_bits(-1, rng.sample(range(40, 64), 8)) for _ in range(300)]
    links = compute_component_roots(spark, dense + sparse, 4, block_size=16)
    assert links.count() < 4 * 600


@pytest.mark.parametrize("noise", [0.2, 0.45])
def test_dense_near_duplicate_cluster_retains_its_outliers(spark, noise):
    sample_normal = np.random.default_rng(4).normal
    bit_scores = sample_normal(size=64) + noise * sample_normal(size=(1500, 64))
    fingerprints = np.packbits(bit_scores > 0, axis=1).view(np.int64).ravel().tolist()
    compute_component_roots(spark, fingerprints, 4, block_size=16)


def test_candidate_pairs_cover_outliers_and_skip_pairs_within_dominant_component(spark):
    dominant, outliers = range(100, 500), range(20)
    postings = [(n, 1) for n in (*dominant, *outliers)] + [(n, 2) for n in dominant]
    roots = make_df(
        spark,
        [(n, dominant[0]) for n in dominant[1:]] + [(1, 0)],
        "node long, parent long",
    )
    block_pairs_df = build_candidate_block_pairs(
        make_df(spark, postings, "fingerprint long, list long"), roots, 8
    )
    block_pairs = block_pairs_df.select(
        "strays.fingerprint", "members.fingerprint"
    ).collect()
    candidate_pairs = {
        frozenset(pair) for block_pair in block_pairs for pair in product(*block_pair)
    }
    assert candidate_pairs == set(
        map(frozenset, product(outliers, (*dominant, *outliers)))
    )


def test_long_chain_forms_single_connected_component(spark):
    nodes = random.Random(2).sample(range(-5000, 5000), 3000)
    pairs = [*zip(nodes, nodes[1:]), *((n, n + 1) for n in range(6000, 6200))]
    links = make_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "node long, parent long"
    )
    expected = [(node, min(nodes)) for node in sorted(nodes)[1:]]
    assert_same_rows(
        find_component_roots(links), expected + [(n, 6000) for n in range(6001, 6201)]
    )


def test_deduplication_keeps_exactly_one_row_per_group(as_if_large):
    rng = random.Random(3)
    text_a, text_b, text_c = (corpus.generate_text(rng, 3000) for _ in range(3))
    retained = [
        document(2, text_a, "de"),
        document(2, text_b),
        document(None, text_c),
        document(7, None),
    ]
    duplicates = [
        retained[1],
        retained[2],
        document(2, text_a),
        document(None, text_a),
        document(3, f"{text_a} more"),
    ]
    docs = corpus.with_clashing_columns(
        documents(as_if_large, [*duplicates, *retained, document(8, " ")])
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert get_physical_plan(result).count("Exchange hashpartitioning(document") <= 2
    assert_same_rows(result, [row + corpus.CLASHING_NAMES for row in retained])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.near_duplicates(
        spark, corpus.write_data_folder(tmp_path, documents=[])
    ).isEmpty()
