import math
from fractions import Fraction

import numpy as np
import pytest

from codeweft.llm import queries
from codeweft.llm.whitening import (
    compute_bit_sliced_moments,
    compute_exact_moments,
    whiten_embeddings,
)
from tests.llm import corpus
from tests.support import assert_same_rows, make_df, collect_tuples


def embeddings(spark, rows, num_partitions=3):
    return make_df(spark, rows, corpus.EMBEDDINGS_SCHEMA).repartition(num_partitions)


def reference_moments(block):
    augmented = np.insert(block.astype(object), 0, 1, axis=1)
    return augmented.T @ augmented


def assert_whitened(result, rows, num_components, offset):
    """Assert that the result matches a reference SVD of the exactly centred vectors."""
    quantized = [
        tuple(math.floor(64 * float(np.float32(c))) + offset for c in row[1])
        for row in rows
    ]
    distinct_vectors = set(quantized)
    n = len(distinct_vectors)
    sums = [sum(column) for column in zip(*distinct_vectors)]

    def subtract_mean(x):
        return np.array(
            [float(value - Fraction(total, n)) for value, total in zip(x, sums)]
        )

    _, singular_values, axes = np.linalg.svd(
        [subtract_mean(x) for x in distinct_vectors], full_matrices=False
    )
    eigenvalues, expected = singular_values**2 / n, []
    for (vec_id, *_), x in zip(rows, quantized):
        deviation = sum((n * value - total) ** 2 for value, total in zip(x, sums))
        whitened = axes @ subtract_mean(x) / np.sqrt(eigenvalues)
        expected += [
            (vec_id, k + 1, n, deviation, whitened[k]) for k in range(num_components)
        ]

    actual, expected = (
        sorted(side, key=lambda row: repr(row[:4])) for side in (result, expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for k in range(num_components):
        actual_coords, expected_coords = (
            [row[4] for row in side if row[1] == k + 1] for side in (actual, expected)
        )
        assert np.allclose(
            actual_coords,
            np.sign(np.dot(actual_coords, expected_coords)) * np.array(expected_coords),
            atol=1e-8,
        )
    assert np.allclose(
        [row[5] for row in actual],
        eigenvalues[[r[1] - 1 for r in actual]] / eigenvalues.sum(),
    )
    (identity_error,) = {row[6] for row in actual}
    assert identity_error < 1e-9


def test_query_matches_reference_svd(spark, provided_tables):
    rows = [
        tuple(row.values())
        for row in corpus.read_input_rows(provided_tables, "embeddings")
    ]
    result = queries.whitened_embeddings(spark, provided_tables.folder)
    assert [dtype for _, dtype in result.dtypes[:4]] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_whitened(collect_tuples(result), rows, 16, 1_000_000)


@pytest.mark.parametrize("rows", [1, 63, 64, 65, 700])
@pytest.mark.parametrize(
    ("low", "high"), [(5, 6), (999_960, 1_000_040), (-(2**63), 2**63)]
)
def test_bit_sliced_moments_match_exact_cross_products(rows, low, high):
    block = np.random.default_rng(rows).integers(low, high, (rows, 5))
    assert (compute_bit_sliced_moments(block) == reference_moments(block)).all()


def test_moments_are_exact_across_partitions_beyond_decimal_precision(spark):
    block = np.random.default_rng(1).integers(-(2**63), 2**63, (300, 3))
    vectors_df = make_df(
        spark, [(row,) for row in block.tolist()], "x array<long>"
    ).repartition(4)
    assert (compute_exact_moments(vectors_df)[3] == reference_moments(block)).all()


def test_handles_invalid_vectors_duplicates_and_large_offset(spark):
    rng = np.random.default_rng(2)
    rows_3d = list(enumerate((rng.normal(size=(40, 3)) * [3, 1, 0.2]).tolist()))
    rows_3d += [(100 + n, rows_3d[0][1]) for n in range(30)] + [
        rows_3d[1],
        (None, [-0.001, 0.0, 9.0]),
    ]
    rows_2d = [
        (200 + n, vector) for n, vector in enumerate(rng.normal(size=(9, 2)).tolist())
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, 1.0, -math.inf],
    ]
    invalid_vectors.append([1e30, 0.0, 0.0])
    df = embeddings(
        spark, rows_3d + rows_2d + [(-1, vector) for vector in invalid_vectors]
    )
    df = corpus.with_clashing_columns(df).withColumn("x", df.vec_id)
    result = collect_tuples(whiten_embeddings(df, offset=2**62))
    assert_whitened([row for row in result if (row[0] or 0) < 200], rows_3d, 3, 2**62)
    assert_whitened([row for row in result if (row[0] or 0) >= 200], rows_2d, 2, 2**62)


def test_zero_variance_components_have_null_coordinates(spark):
    rows = [(1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [5.0]), (4, [5.0])]
    expected_collinear = [
        (1, 1, -1.0, 1.0),
        (2, 1, 1.0, 1.0),
        (1, 2, None, 0.0),
        (2, 2, None, 0.0),
    ]
    result = whiten_embeddings(embeddings(spark, rows)).where("identity_error = 0")
    actual_df = result.select("vec_id", "component", "whitened", "explained")
    assert_same_rows(
        actual_df, [*expected_collinear, (3, 1, None, 0.0), (4, 1, None, 0.0)]
    )


def test_deviation_overflowing_long_is_returned_as_string(spark):
    result = whiten_embeddings(embeddings(spark, [(1, [0.0]), (2, [2.0**40])]))
    expected = [(None, str(2**92), -1.0), (None, str(2**92), 1.0)]
    assert_same_rows(
        result.select("deviation", "exact_deviation", "whitened"), expected
    )


def test_empty_table(spark):
    assert whiten_embeddings(embeddings(spark, [])).isEmpty()
