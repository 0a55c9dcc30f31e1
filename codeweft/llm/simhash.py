"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.llm.bloom import split_by_bloom_filter
from codeweft.llm.byte_index import find_near_duplicate_links
from codeweft.llm.columns import document_key, min_document_key, unwrap_row, wrap_row
from codeweft.llm.components import find_component_roots
from codeweft.llm.words import (
    get_positions_in_runs,
    iter_batch_slices,
    split_words,
    get_run_offsets,
)
from codeweft.operators.joins import skewed_join
from codeweft.storage.scratch import materialize

HASH_SEED = 42
_HASHES_PER_BATCH = 1 << 17


def simhash_fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return the SimHash of a text as a signed 64-bit integer.

    The text is lowercased (ASCII only) and split on ASCII whitespace. Each shingle of
    ``shingle_words`` words, or all words of a shorter text, is joined with spaces and hashed with
    XXH64. A fingerprint bit is set if it is set in more than half of the hashes. Null texts and
    texts without words return zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for chunk in iter_batch_slices(texts):
            fingerprints[chunk] = _majority_bits(
                *_shingle_hashes(texts[chunk], shingle_words)
            )
        return pa.array(fingerprints)

    return simhash(text.cast("string"))


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.counts
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    first_word = np.repeat(
        get_run_offsets(word_counts), shingle_counts
    ) + get_positions_in_runs(shingle_counts)
    last_word = (
        first_word
        + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
        - 1
    )
    word_sizes = pc.binary_length(words.values).to_numpy().astype(np.int64)
    offsets = get_run_offsets(word_sizes + 1)
    joined = words.joined()

    hashes = np.empty(len(first_word), np.uint64)
    for chunk_start in range(0, len(hashes), _HASHES_PER_BATCH):
        chunk = slice(chunk_start, chunk_start + _HASHES_PER_BATCH)
        starts, ends = (
            offsets[first_word[chunk]],
            offsets[last_word[chunk]] + word_sizes[last_word[chunk]],
        )
        shingles = [
            joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        digests = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
        hashes[chunk] = np.fromiter(digests, np.uint64, len(shingles))
    return hashes, shingle_counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    non_empty = counts > 0
    starts = get_run_offsets(counts)[non_empty]
    fingerprints = np.zeros(len(counts), np.uint64)
    for bit in map(np.uint64, range(64)):
        votes = np.add.reduceat(hashes >> bit & np.uint64(1), starts)
        fingerprints[non_empty] |= (2 * votes > counts[non_empty]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest id in the connected component, and is null only if all of its ids are null.
    Texts without words have a fingerprint of zero and are linked like any other. Each text must
    fit in a Python worker's memory.
    """
    components = _assign_components(docs, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", "root"
    )
    component_ids = components.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return skewed_join(components, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by the text
    hash, then by the JSON representation of the other columns. Most rows without a near duplicate
    are never shuffled.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    group_stats = components.groupBy("root").agg(
        min_document_key().alias("keeper"), F.expr("count(*) AS n")
    )
    duplicate_keys = materialize(
        skewed_join(components, group_stats.where("n > 1"), ["root"])
        .selectExpr("to_json(document) AS name", "document != keeper AS goes")
        .distinct()
    )
    candidates, unique_rows = split_by_bloom_filter(
        wrap_row(docs, name=F.to_json(document_key())), duplicate_keys, "name"
    )
    # Partial aggregation collapses duplicate rows before the shuffle. The join reuses that shuffle
    # when the join key is a string, but not when it is a struct.
    min_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row")
    deduplicated = (
        candidates.groupBy("name")
        .agg(min_row)
        .join(duplicate_keys.where("goes"), "name", "left_anti")
    )
    return unwrap_row(deduplicated.unionByName(unique_rows))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``document``, its ``fingerprint`` and ``root``, its component's minimum fingerprint."""
    fingerprint_col = simhash_fingerprint(F.col("text"), shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize(
        docs.select(document_key().alias("document"), fingerprint_col)
    )
    roots = find_component_roots(
        materialize(find_near_duplicate_links(fingerprints, max_distance))
    )
    with_roots = skewed_join(
        fingerprints, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    return materialize(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))
