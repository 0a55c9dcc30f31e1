"""Build a sparse document-term matrix over a global vocabulary of unbounded size.

Texts are read once and never shuffled. Each batch is first encoded against a local dictionary.
Only these small dictionaries are merged, partitioned by hash range, so a word that occurs in every
document is shuffled once per batch. Each range assigns ids to its words, and the ids are joined
back to the batches. All dictionaries share one sort order, which keeps each row's column indices
sorted.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from codeweft.llm.words import iter_batch_slices, split_words, get_run_offsets
from codeweft.session import estimate_task_count
from codeweft.storage.scratch import materialize, materialize_with_metric

_BATCH_BYTES = 16 << 20
_RANGE_BYTES = 8 << 20
_CELL_BYTES_PER_TASK = 16 << 20
_SHARD_CELLS = 1 << 18
_CELL_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class TermMatrix:
    """Compressed sparse row (CSR) ``shards`` and a ``dictionary`` from ``term_id`` to ``word``.

    Row ``i`` of a shard corresponds to ``rows[i]``. Its term ids are
    ``indices[indptr[i]:indptr[i + 1]]``, in ascending order, and their counts are at the same
    positions in ``data``. Term ids are in ``[0, terms)`` and do not depend on input partitioning.
    """

    shards: DataFrame
    dictionary: DataFrame
    terms: int

    def row_statistics(self) -> DataFrame:
        """Return each ``row`` with its sum (``n_words``) and nonzero count (``n_distinct``)."""
        stats_expr = """transform(rows, (row, i) -> named_struct(
            'row', row,
            'n_words', aggregate(
                slice(data, indptr[i] + 1, indptr[i + 1] - indptr[i]), 0L, (sum, n) -> sum + n),
            'n_distinct', bigint(indptr[i + 1] - indptr[i])))"""
        return self.shards.select(F.expr(stats_expr).alias("all")).select(
            F.inline("all")
        )


def build_term_matrix(
    docs: DataFrame, row_label: Column, batch_bytes: int = _BATCH_BYTES
) -> TermMatrix:
    """Count the words in each ``text``, storing ``row_label`` with each document's matrix row.

    Words are split on ASCII whitespace and compared exactly. Every input row, including
    duplicates, becomes a matrix row, which is empty for a null or blank text. Each text must fit
    in a Python worker's memory. Empty input produces no shards.
    """
    spark = docs.sparkSession
    texts = docs.select(row_label.alias("row"), "text")
    row_type = texts.schema["row"].dataType
    encoded_schema = StructType.fromDDL(
        "batch long, words binary, columns binary, counts binary"
    )
    encoded, byte_sizes = materialize_with_metric(
        texts.mapInArrow(
            partial(_encode_documents, batch_bytes), encoded_schema.add("row", row_type)
        ),
        F.struct(
            *(F.zeroifnull(F.sum(F.length(name))) for name in ("words", "columns"))
        ),
    )
    num_ranges = estimate_task_count(spark, byte_sizes[0], _RANGE_BYTES)
    id_assignments = materialize(
        encoded.where("words IS NOT NULL")
        .select("batch", "words")
        .mapInArrow(
            partial(_split_words_by_range, num_ranges),
            "range int, batch long, words binary",
        )
        .repartitionById(num_ranges, "range")
        .groupBy("range")
        .applyInArrow(
            _assign_term_numbers,
            "range int, batch long, numbers binary, terms long, words binary",
        )
    )
    vocabulary = id_assignments.where("batch IS NULL")
    terms_per_range = np.zeros(num_ranges, np.int64)
    # Safe to collect: there is one row per range, bounded by the maximum task count of a stage.
    for range_id, num_terms in vocabulary.select("range", "terms").collect():
        terms_per_range[range_id] = num_terms
    first_ids = get_run_offsets(terms_per_range)

    num_tasks = estimate_task_count(spark, byte_sizes[1], _CELL_BYTES_PER_TASK)
    cells_by_batch, ids_by_batch = (
        df.repartition(num_tasks, "batch").groupBy("batch")
        for df in (
            encoded.where("words IS NULL").drop("words"),
            id_assignments.where("batch IS NOT NULL").select(
                "batch", "range", "numbers"
            ),
        )
    )
    shard_schema = StructType.fromDDL(
        "indptr array<int>, indices array<long>, data array<int>"
    )
    shard_schema.add("rows", ArrayType(encoded.schema["row"].dataType))
    return TermMatrix(
        shards=cells_by_batch.cogroup(ids_by_batch).applyInArrow(
            partial(_build_csr_shards, first_ids), shard_schema
        ),
        dictionary=vocabulary.select("range", "words").mapInArrow(
            partial(_build_vocabulary_entries, first_ids), "term_id long, word string"
        ),
        terms=int(terms_per_range.sum()),
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, word_bytes), np.int64, len(word_bytes))


def _dictionary_encode(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words sorted by hash and then by value, and each input word's index."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    sort_keys = pa.record_batch(
        {"hash": _hash_words(encoded.dictionary), "word": encoded.dictionary}
    )
    order = pc.sort_indices(
        sort_keys, [("hash", "ascending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.empty(len(order), _CELL_DTYPE)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()]


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join each run of words into one binary value, which Spark transfers far faster than arrays."""
    return pc.binary_join(
        pa.ListArray.from_arrays(np.asarray(offsets, np.int32), words), b" "
    )


def _pack_cells(cells: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (np.asarray(offsets) * _CELL_DTYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(cells.astype(_CELL_DTYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_cells(values: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), _CELL_DTYPE)


def _encode_documents(
    batch_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's batch-local ``columns`` and ``counts``, and each batch's ``words``."""
    batch_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for chunk in iter_batch_slices(batch["text"], batch_bytes):
            words = split_words(batch["text"][chunk])
            distinct_words, local_ids = _dictionary_encode(words.values)
            cells, counts = np.unique(
                words.owners << 32 | local_ids, return_counts=True
            )
            offsets = np.searchsorted(cells, np.arange(words.texts + 1) << 32)
            doc_rows = pa.record_batch(
                {
                    "batch": np.full(words.texts, next(batch_ids)),
                    "words": pa.nulls(words.texts, pa.binary()),
                    "columns": _pack_cells(cells, offsets),
                    "counts": _pack_cells(counts, offsets),
                    "row": batch["row"][chunk],
                }
            )
            yield doc_rows
            if len(distinct_words):
                dictionary_columns = [
                    doc_rows["batch"][:1],
                    _join_words(distinct_words, [0, len(distinct_words)]),
                ]
                null_columns = [
                    pa.nulls(1, field.type) for field in list(doc_rows.schema)[2:]
                ]
                yield pa.record_batch(
                    dictionary_columns + null_columns, doc_rows.schema
                )


def _split_words_by_range(
    ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, batch_id in enumerate(batch["batch"].to_numpy()):
            words = pc.split_pattern(batch["words"].slice(row_index, 1), " ").flatten()
            range_ids, starts = np.unique(
                _hash_words(words) * ranges >> 32, return_index=True
            )
            yield pa.record_batch(
                {
                    "range": range_ids.astype(np.int32),
                    "batch": np.full(len(range_ids), batch_id),
                    "words": _join_words(words, np.append(starts, len(words))),
                }
            )


def _assign_term_numbers(pieces: pa.Table) -> pa.Table:
    """Return each batch's range-local term ids as ``numbers``, plus one vocabulary row for the range."""
    word_lists = pc.split_pattern(pieces["words"].combine_chunks(), " ")
    distinct_words, local_ids = _dictionary_encode(word_lists.flatten())
    packed_ids = _pack_cells(local_ids, word_lists.offsets.to_numpy())
    batch_mappings = pieces.select(["range", "batch"]).append_column(
        "numbers", packed_ids
    )
    vocabulary_columns = {
        "terms": [len(distinct_words)],
        "words": _join_words(distinct_words, [0, len(distinct_words)]),
    }
    vocabulary_row = pa.table({"range": pieces["range"][:1], **vocabulary_columns})
    return pa.concat_tables([batch_mappings, vocabulary_row], promote_options="default")


def _build_csr_shards(
    first_ids: np.ndarray, cells: pa.Table, numbers: pa.Table
) -> pa.Table:
    numbers = numbers.sort_by("range")
    terms_per_range = (
        pc.binary_length(numbers["numbers"]).to_numpy() // _CELL_DTYPE.itemsize
    )
    term_ids = np.repeat(first_ids[numbers["range"].to_numpy()], terms_per_range)
    term_ids += _unpack_cells(numbers["numbers"])

    row_lengths = pc.binary_length(cells["columns"]).to_numpy() // _CELL_DTYPE.itemsize
    indptr = np.append(0, np.cumsum(row_lengths)).astype(np.int32)
    _, shard_starts = np.unique(indptr[:-1] // _SHARD_CELLS, return_index=True)
    shard_offsets = np.append(shard_starts, len(cells)).astype(np.int32)
    indices = term_ids[_unpack_cells(cells["columns"])]
    return pa.table(
        {
            "indptr": [
                indptr[start : end + 1] - indptr[start]
                for start, end in pairwise(shard_offsets)
            ],
            "indices": pa.ListArray.from_arrays(indptr[shard_offsets], indices),
            "data": pa.ListArray.from_arrays(
                indptr[shard_offsets], _unpack_cells(cells["counts"])
            ),
            "rows": pa.ListArray.from_arrays(
                shard_offsets, cells["row"].combine_chunks()
            ),
        }
    )


def _build_vocabulary_entries(
    first_ids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, range_id in enumerate(batch["range"].to_numpy()):
            words = pc.split_pattern(batch["words"].slice(row_index, 1), " ").flatten()
            term_ids = first_ids[range_id] + np.arange(len(words))
            yield pa.record_batch(
                {"term_id": term_ids, "word": words.view(pa.string())}
            )
