import math
import struct
from collections import Counter

import pytest

from codeweft.llm import queries
from codeweft.llm.mixing import mix_sources
from tests.llm import corpus
from tests.llm.corpus import document, documents
from tests.support import assert_same_rows, collect_tuples


def make_skewed_sources():
    rows = [document(n, "x" * 9, source="large") for n in range(8100)]
    rows += [document(10_000 + n, "y" * 29, source="small") for n in range(300)]
    return rows + [document(20_000 + n, "z" * 9, source=None) for n in range(900)]


def compute_source_shares(mixed_df):
    sizes = Counter()
    for source, length in collect_tuples(mixed_df.select("source", "n_chars")):
        sizes[source] += length + 1
    return {
        source: size / sizes.total() for source, size in sizes.items()
    }, sizes.total()


def test_explicit_weights_determine_byte_shares(spark):
    weights = {"small": 3, None: 1, "absent": 5}
    shares, total_size = compute_source_shares(
        mix_sources(documents(spark, make_skewed_sources()), weights, epochs=2)
    )
    assert shares == pytest.approx({"small": 0.75, None: 0.25}, abs=0.02)
    assert total_size == pytest.approx(2 * 99_000, rel=0.04)


def test_default_weights_are_square_roots_of_source_sizes(spark):
    shares, _ = compute_source_shares(
        mix_sources(documents(spark, make_skewed_sources()))
    )
    assert shares == pytest.approx({"large": 0.6, "small": 0.2, None: 0.2}, abs=0.02)


def test_copy_counts_follow_poisson_distribution(spark):
    docs = documents(spark, [document(n, "text") for n in range(20_000)])
    copy_counts = Counter(
        row[0] for row in collect_tuples(mix_sources(docs, epochs=1.5).select("doc_id"))
    )
    histogram = Counter(copy_counts[n] for n in range(20_000))
    for count in range(7):
        expected = 20_000 * math.exp(-1.5) * 1.5**count / math.factorial(count)
        assert abs(histogram[count] - expected) < 4 * math.sqrt(expected)


def test_copy_counts_match_inverse_cdf_sampling(spark):
    rows = make_skewed_sources()
    rates = {"large": 11 / 15, "small": 2.2, None: 2.2}
    expected = Counter()
    for doc_id, text, _, source, _ in rows:
        row_hash = corpus.reference_hash(
            bytes(4), struct.pack("<q", doc_id), corpus.reference_hash(text)
        )
        remaining = corpus.reference_uniform(row_hash)
        pmf = math.exp(-rates[source])
        while (remaining := remaining - pmf) > 0:
            expected[doc_id] += 1
            pmf *= rates[source] / expected[doc_id]
    mixed_df = mix_sources(documents(spark, rows))
    assert_same_rows(mixed_df.groupBy("doc_id").count(), expected.items())


def test_large_rate_does_not_underflow_or_skip_copy_indices(spark):
    docs = documents(spark, [document(n, "text") for n in range(10)])
    rows = collect_tuples(mix_sources(docs, epochs=3000).select("doc_id", "copy"))
    copy_counts = Counter(doc_id for doc_id, _ in rows)
    assert all(abs(copy_counts[n] - 3000) < 5 * math.sqrt(3000) for n in range(10))
    assert len(set(copy_counts.values())) > 5
    assert sorted(rows) == [
        (n, copy) for n in range(10) for copy in range(copy_counts[n])
    ]


def test_global_order_depends_on_seed_but_not_partitioning(spark):
    rows = make_skewed_sources()
    single_partition, multi_partition, reseeded = (
        collect_tuples(mix_sources(documents(spark, rows, partitions), seed=seed))
        for partitions, seed in [(1, 0), (5, 0), (5, 1)]
    )
    assert single_partition == multi_partition != reseeded
    assert [row[-1] for row in single_partition] == sorted(
        row[-1] for row in single_partition
    )
    for chunk in (single_partition[:100], single_partition[-100:]):
        assert {row[3] for row in chunk} == {"large", "small", None}


def test_edge_case_rows_are_copied_unchanged(spark):
    rows = [row[:3] + (None, row[4]) for row in corpus.make_edge_case_documents()]
    mixed_df = mix_sources(
        corpus.with_clashing_columns(documents(spark, rows)), epochs=12
    )
    corpus.assert_clashing_columns_preserved(mixed_df)
    copy_counts = Counter(row[:5] for row in collect_tuples(mixed_df))
    assert copy_counts.keys() == set(rows)
    assert copy_counts[rows[0]] % 2 == 0


def test_empty_input_or_unmatched_weights_return_no_rows(spark):
    assert mix_sources(documents(spark, [])).isEmpty()
    assert mix_sources(documents(spark, [document(1, "text")]), {"absent": 1}).isEmpty()


def test_query_approximately_preserves_provided_corpus_size(spark, provided_tables):
    rows = {
        tuple(row.values())
        for row in corpus.read_input_rows(provided_tables, "documents")
    }
    mixed_rows = [
        row[:5]
        for row in collect_tuples(queries.mixed_corpus(spark, provided_tables.folder))
    ]
    assert set(mixed_rows) <= rows
    assert len(mixed_rows) == pytest.approx(len(rows), rel=0.15)
