"""PCA-whiten embeddings using an exact covariance, independent of partitioning and row order.

Entries are quantised to integers. Within a block of rows each dimension is shifted to start at
zero and sliced into bit planes, packed 64 rows to a word. The cross-product of two dimensions is
then a sum of popcounts of ANDed planes, weighted by powers of two. Those integers are summed and
centred without any rounding, so a large common offset causes no loss of precision. Only one matrix
per vector length is collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.functions.strict_json import evaluate_once
from codeweft.storage.scratch import materialize, scratch_scope

_MAX_VALUES_PER_BLOCK = 4 << 20
_WORDS_PER_CHUNK = 1 << 18
# Exact sums are shuffled as digits of this many bits, so two billion tasks cannot overflow a long.
_DIGIT_BITS = 32
_LONG_LIMIT = 2**63
_PROJECTION_SCHEMA = (
    "vec_id long, length int, exact_deviation string, whitened array<double>"
)


@dataclass(frozen=True)
class Whitener:
    """A whitening model fitted on ``count`` distinct vectors of one length, with exact ``sums``.

    ``axes`` has a column for each leading component with non-zero variance, scaled to unit
    variance. ``explained`` holds the explained variance ratio of every leading component.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    @classmethod
    def of(cls, moments: np.ndarray, components: int) -> "Whitener":
        """Fit a model from the exact cross-products of the vectors, each with a 1 prepended."""
        count, sums = moments[0, 0], moments[0, 1:]
        centred = count * moments[1:, 1:] - np.outer(sums, sums)
        eigenvalues, eigenvectors = np.linalg.eigh((centred / count**2).astype(float))
        eigenvalues = eigenvalues[::-1][:components]
        eigenvectors = eigenvectors[:, ::-1][:, :components]
        has_variance = eigenvalues > len(sums) * np.finfo(float).eps * eigenvalues[0]
        axes = eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])
        axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
        total_variance = np.trace(centred) / count**2
        return cls(
            count,
            sums,
            axes,
            np.where(has_variance, eigenvalues / (total_variance or 1), 0.0),
        )

    def offsets(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the floor of the mean, using int64 unless ``deviations`` could overflow it."""
        mean_floor = self.sums // self.count
        bounds = (vectors.min(axis=0), vectors.max(axis=0))
        max_offset = max(
            np.abs(bound.astype(object) - mean_floor).max() for bound in bounds
        )
        dtype = (
            np.int64
            if len(mean_floor) * max_offset * max(max_offset, self.count) < _LONG_LIMIT
            else object
        )
        return vectors.astype(dtype) - mean_floor.astype(dtype)

    def whiten(self, offsets: np.ndarray) -> np.ndarray:
        mean_fraction = (self.sums % self.count / self.count).astype(float)
        return (offsets.astype(float) - mean_fraction) @ self.axes

    def deviations(self, offsets: np.ndarray) -> np.ndarray:
        """Sum ``(count * x - sums) ** 2`` over each row exactly, by expanding the square."""
        remainder = self.sums % self.count
        squared_norms = (offsets * offsets).sum(axis=1).astype(object)
        cross_terms = (offsets @ remainder.astype(offsets.dtype)).astype(object)
        return (
            self.count**2 * squared_norms
            - 2 * self.count * cross_terms
            + remainder @ remainder
        )


def whiten_embeddings(
    embeddings: DataFrame, components: int = 16, scale: float = 64, offset: int = 0
) -> DataFrame:
    """Project each ``vec_id`` and ``embedding`` row onto each leading principal ``component``.

    An entry ``c`` is quantised to ``x = floor(scale * c) + offset``, and the model is fitted on the
    ``n`` distinct vectors. Components are numbered from 1 by descending variance, and ``explained``
    is their explained variance ratio. Over those vectors ``whitened`` has mean 0 and a covariance
    that is measured to be within ``identity_error`` of the identity. ``exact_deviation`` is the
    row's squared distance from the mean times ``n ** 2``, as a decimal string. ``deviation`` is the
    same value as a long, or null on overflow.

    A row is dropped if its vector is null or empty, or has an entry that is null, not finite or
    overflows a long once scaled. All other rows are returned regardless of id, including
    duplicates. Vectors of different lengths are whitened separately. A zero-variance component has
    a null ``whitened`` and an ``explained`` of 0. Extra columns are ignored; empty input returns
    no rows.
    """
    if components < 1 or not 0 < scale < math.inf:
        raise ValueError("components and scale must be positive")
    quantised = embeddings.select(
        F.col("vec_id").cast("long"),
        evaluate_once(_quantise_embedding(scale, offset)).alias("x"),
    ).where("size(x) > 0 AND size(array_compact(x)) = size(x)")
    with scratch_scope(embeddings.sparkSession):
        distinct_vectors = materialize(quantised.select("x").distinct())
        models = {
            n: Whitener.of(moments, components)
            for n, moments in compute_exact_moments(distinct_vectors).items()
        }
        errors = _compute_whitening_errors(distinct_vectors, models)

    def lookup_by_length(value_type: str, values: Mapping[int, object]) -> Column:
        entries = (F.lit(item) for entry in values.items() for item in entry)
        return F.create_map(*entries).cast(f"map<int, {value_type}>")[F.col("length")]

    explained = lookup_by_length(
        "array<double>", {n: m.explained.tolist() for n, m in models.items()}
    )
    return (
        quantised.mapInArrow(partial(_project_batches, models), _PROJECTION_SCHEMA)
        .select("*", F.posexplode(explained).alias("place", "explained"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            lookup_by_length(
                "long", {n: model.count for n, model in models.items()}
            ).alias("n"),
            F.col("exact_deviation").try_cast("long").alias("deviation"),
            F.get("whitened", F.col("place")).alias("whitened"),
            "explained",
            lookup_by_length("double", errors).alias("identity_error"),
            "exact_deviation",
        )
    )


def _quantise_embedding(scale: float, offset: int) -> Column:
    def quantise_value(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(
            F.abs(scaled) < float(_LONG_LIMIT),
            F.try_add(F.floor(scaled), F.lit(offset)),
        )

    return F.transform("embedding", quantise_value)


def compute_exact_moments(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Sum the cross-products of the arrays ``x``, each with a 1 prepended, per vector length."""
    schema = "length int, row int, digit int, sums array<long>"
    cells = (
        vectors.mapInArrow(_compute_partition_moments, schema)
        .select("length", "row", "digit", F.posexplode("sums").alias("column", "sum"))
        .groupBy("length", "row", "column", "digit")
        .sum("sum")
    )
    moments = {}
    for length, row, column, digit, digit_sum in zip(
        *cells.toArrow().to_pydict().values()
    ):
        if length not in moments:
            moments[length] = np.zeros((length + 1, length + 1), object)
        moments[length][row, column] += digit_sum << _DIGIT_BITS * digit
    return {length: lower + np.tril(lower, -1).T for length, lower in moments.items()}


def compute_bit_sliced_moments(block: np.ndarray) -> np.ndarray:
    """Return one block's moment matrix (see ``compute_exact_moments``) as Python integers."""
    minimums = block.min(axis=0)
    # The non-negative difference of two longs always fits in an unsigned 64-bit integer.
    shifted = np.vstack(
        [np.ones(len(block), np.uint64), (block - minimums).view(np.uint64).T]
    )
    shifted = np.ascontiguousarray(np.pad(shifted, ((0, 0), (0, -len(block) % 64))))
    planes = [
        np.packbits(shifted & np.uint64(1 << bit) != 0, axis=1).view(np.uint64)
        for bit in range(int(shifted.max()).bit_length())
    ]
    counts_by_exponent = defaultdict(int)
    for high_bit, high_plane in enumerate(planes):
        for low_bit, low_plane in enumerate(planes[: high_bit + 1]):
            popcounts = _count_shared_bits(high_plane, low_plane)
            counts_by_exponent[high_bit + low_bit] += (
                popcounts if high_bit == low_bit else popcounts + popcounts.T
            )
    moments = sum(
        counts.astype(object) << exponent
        for exponent, counts in counts_by_exponent.items()
    )

    shift = np.append(0, minimums).astype(object)
    cross_terms = np.outer(shift, moments[0])
    return moments + cross_terms + cross_terms.T + len(block) * np.outer(shift, shift)


def _count_shared_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each pair of dimensions, count the rows whose bit is set in both planes."""
    counts = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, _WORDS_PER_CHUNK // right.size)
    nonzero_dims = np.flatnonzero(left.any(axis=1))
    for start in range(0, len(nonzero_dims), chunk_size):
        dims = nonzero_dims[start : start + chunk_size]
        counts[dims] = np.bitwise_count(left[dims, None] & right).sum(
            axis=2, dtype=np.int32
        )
    return counts


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Split batches into size-limited blocks by vector length, yielding (length, rows, matrix)."""
    for batch in batches:
        lengths = pc.list_value_length(batch["x"]).to_numpy()
        for length in np.unique(lengths).tolist():
            rows = batch.filter(lengths == length)
            block_size = max(64, _MAX_VALUES_PER_BLOCK // length)
            for start in range(0, len(rows), block_size):
                block = rows.slice(start, block_size)
                yield length, block, block["x"].flatten().to_numpy().reshape(-1, length)


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for length, _, block in _iter_blocks(batches):
        totals[length] += compute_bit_sliced_moments(block)
    for length, moments in totals.items():
        lower_triangle = moments[np.tril_indices(length + 1)]
        rows = np.arange(length + 1, dtype=np.int32)
        list_offsets = np.append(0, np.cumsum(rows + 1)).astype(np.int32)
        signs = np.sign(lower_triangle).astype(np.int64)
        magnitudes = np.abs(lower_triangle)
        for digit, shift in enumerate(
            range(0, magnitudes.max().bit_length(), _DIGIT_BITS)
        ):
            sums = signs * ((magnitudes >> shift) % (1 << _DIGIT_BITS)).astype(np.int64)
            yield pa.record_batch(
                {
                    "length": np.full_like(rows, length),
                    "row": rows,
                    "digit": np.full_like(rows, digit),
                    "sums": pa.ListArray.from_arrays(list_offsets, sums),
                }
            )


def _compute_whitening_errors(
    distinct_vectors: DataFrame, models: Mapping[int, Whitener]
) -> dict[int, float]:
    """Whiten the training vectors and return their covariance's maximum error from the identity."""

    def compute_whitened_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for length, _, block in _iter_blocks(batches):
            model = models[length]
            augmented = np.insert(model.whiten(model.offsets(block)), 0, 1.0, axis=1)
            means = (augmented.T @ augmented / model.count).ravel()
            yield pa.record_batch({"length": [length], "means": [means]})

    cells = (
        distinct_vectors.mapInArrow(
            compute_whitened_moments, "length long, means array<double>"
        )
        .select("length", F.posexplode("means"))
        .groupBy("length", "pos")
        .sum("col")
    )
    moments = {
        n: np.zeros([model.axes.shape[1] + 1] * 2) for n, model in models.items()
    }
    for length, flat_index, mean in cells.collect():
        moments[length].flat[flat_index] = mean

    def compute_identity_error(matrix: np.ndarray) -> float:
        covariance = matrix[1:, 1:] - np.outer(matrix[0, 1:], matrix[0, 1:])
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    return {
        length: compute_identity_error(matrix) for length, matrix in moments.items()
    }


def _project_batches(
    models: Mapping[int, Whitener], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for length, rows, block in _iter_blocks(batches):
        model = models[length]
        offsets = model.offsets(block)
        whitened = model.whiten(offsets)
        list_offsets = np.arange(len(block) + 1, dtype=np.int32) * whitened.shape[1]
        yield pa.record_batch(
            {
                "vec_id": rows["vec_id"],
                "length": np.full(len(block), length, np.int32),
                "exact_deviation": list(map(str, model.deviations(offsets))),
                "whitened": pa.ListArray.from_arrays(list_offsets, whitened.ravel()),
            }
        )
