"""Find all near-duplicate 64-bit fingerprints using an inverted index on their positional bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. Each
posting list is keyed by a byte position and its value. For each candidate pair in a list, the
matching bytes are counted, pairs below the guaranteed minimum are dropped, and the Hamming
distance of the rest is verified. Two optimisations keep this exact search from being quadratic:

* A single byte gives only 256 lists per position. As the corpus grows, the index key is extended
  with more positions, up to the guaranteed minimum, so that the average list stays short.
* Near duplicates skew the same lists regardless of the key. An oversized list is first searched
  block by block, which connects nearly all of them into its largest component (``core``). Pairs
  within that component can be skipped, so only the few outliers (``strays``) are then compared
  with the whole list, again in blocks.

Each task emits only enough links to connect the matching pairs, rather than every pair.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.llm.components import find_component_roots, contract_to_stars
from codeweft.llm.words import get_positions_in_runs
from codeweft.operators.joins import skewed_join
from codeweft.session import estimate_task_count
from codeweft.storage.scratch import materialize, materialize_with_count

FINGERPRINT_BYTES = 8
_LINKS_SCHEMA = "node long, parent long"
_MAX_BUFFERED_LINKS = 1 << 20
_POSTINGS_PER_TASK = 1 << 24


def find_near_duplicate_links(
    fingerprints_df: DataFrame,
    max_distance: int,
    list_length: float = 64,
    block_size: int = 1024,
) -> DataFrame:
    """Link each ``node`` to a smaller ``parent`` so that near-duplicate fingerprints are connected.

    ``fingerprints_df`` has a ``fingerprint`` column, which is deduplicated before indexing.
    ``list_length`` is the average posting list length at which scanning a list costs about as much
    as shuffling a finer index. Like ``block_size``, it affects performance but not the components.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must lie between 0 and {FINGERPRINT_BYTES - 1}")
    distinct_df, num_distinct = materialize_with_count(
        fingerprints_df.select("fingerprint").distinct()
    )
    key_bytes = 1
    while (
        key_bytes < FINGERPRINT_BYTES - max_distance
        and num_distinct / 256**key_bytes > list_length
    ):
        key_bytes += 1

    masks = [F.lit(mask).cast("long") for mask in _key_masks(key_bytes, max_distance)]
    num_tasks = estimate_task_count(
        fingerprints_df.sparkSession, num_distinct * len(masks), _POSTINGS_PER_TASK
    )
    exploded_df = distinct_df.repartition(num_tasks).withColumn(
        "mask", F.explode(F.array(*masks))
    )
    postings_df = exploded_df.select(
        "fingerprint",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "list"
        ),
    )
    block_counts_df = postings_df.groupBy("list").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    oversized_df, num_oversized = materialize_with_count(
        block_counts_df.where("blocks > 2")
    )
    sized_postings_df = skewed_join(postings_df, oversized_df, ["list"], "left")
    links_df = _build_posting_blocks(sized_postings_df).mapInArrow(
        partial(_link_pairs, _find_pairs_within_blocks, max_distance), _LINKS_SCHEMA
    )
    if not num_oversized:
        return links_df

    roots_df = find_component_roots(materialize(links_df))
    block_pairs_df = build_candidate_block_pairs(
        sized_postings_df.where("blocks IS NOT NULL"), roots_df, block_size
    )
    return roots_df.union(
        block_pairs_df.mapInArrow(
            partial(_link_pairs, _find_pairs_between_blocks, max_distance),
            _LINKS_SCHEMA,
        )
    )


def _key_masks(key_bytes: int, max_distance: int) -> list[int]:
    """Return the bit masks that select the byte positions of each index key.

    Any ``key_bytes + max_distance`` positions contain at least ``key_bytes`` matching bytes.
    """
    position_sets = combinations(range(key_bytes + max_distance), key_bytes)
    masks = [
        sum(0xFF << 8 * position for position in positions)
        for positions in position_sets
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_posting_blocks(postings_df: DataFrame) -> DataFrame:
    """Collect a ``members`` array for each short list and for each block of an oversized list."""
    # Salt the hash with the list, so a fingerprint is grouped with different duplicates in each.
    block_id = F.pmod(F.xxhash64("list", "fingerprint"), F.col("blocks"))
    blocks_df = postings_df.groupBy("list", block_id).agg(
        F.collect_list("fingerprint").alias("members")
    )
    return blocks_df.where(F.size("members") > 1).select("members")


def build_candidate_block_pairs(
    postings_df: DataFrame, roots_df: DataFrame, block_size: int
) -> DataFrame:
    """Pair each outlier block (``strays``) with each block of its list (``members``) exactly once.

    ``roots_df`` holds the components found so far. Fingerprints outside a list's largest component
    (``core``) are its outliers. A block is an array of ``fingerprint`` and ``root`` structs.
    """
    with_roots_df = skewed_join(
        postings_df, roots_df.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    root = F.coalesce("root", "fingerprint").alias("root")
    members_df = materialize(with_roots_df.select("list", "fingerprint", root))
    block_counts_df = materialize(
        members_df.groupBy("list", "root")
        .count()
        .groupBy("list")
        .agg(
            F.max_by("root", F.struct("count", "root")).alias("core"),
            F.ceil(F.max("count") / block_size).alias("core_blocks"),
            F.ceil((F.sum("count") - F.max("count")) / block_size).alias(
                "stray_blocks"
            ),
        )
        .where("stray_blocks > 0")
    )

    # Outlier blocks are numbered first.
    block_expr = """IF(root = core, stray_blocks + pmod(xxhash64(fingerprint), core_blocks),
                  pmod(xxhash64(fingerprint), stray_blocks)) AS block"""
    blocks_df = materialize(
        skewed_join(members_df, block_counts_df, ["list"])
        .groupBy("list", "stray_blocks", "core_blocks", F.expr(block_expr))
        .agg(F.collect_list(F.struct("fingerprint", "root")).alias("members"))
    )
    later_blocks_expr = (
        "explode(sequence(block, stray_blocks + core_blocks - 1)) AS other"
    )
    earlier_blocks_expr = "explode(sequence(0, least(block, stray_blocks - 1))) AS one"
    outlier_blocks_df = blocks_df.where("block < stray_blocks").selectExpr(
        "list", "block AS one", later_blocks_expr, "members AS strays"
    )
    # Force a sort-merge join: Spark cannot estimate the exploded size and must not broadcast it.
    member_blocks_df = blocks_df.selectExpr(
        "list", earlier_blocks_expr, "block AS other", "members"
    ).hint("merge")
    return outlier_blocks_df.join(member_blocks_df, ["list", "one", "other"]).select(
        "strays", "members"
    )


def _link_pairs(
    find_pairs: Callable[[pa.RecordBatch, int], Iterator[np.ndarray]],
    max_distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer = [np.empty((2, 0), np.int64)]
        num_buffered = 0
        for pairs in find_pairs(batch, max_distance):
            buffer.append(pairs)
            num_buffered += pairs.shape[1]
            if num_buffered > _MAX_BUFFERED_LINKS:
                buffer = [np.stack(contract_to_stars(*np.hstack(buffer)))]
                num_buffered = 0
        yield pa.record_batch(
            list(contract_to_stars(*np.hstack(buffer))), names=["node", "parent"]
        )


def _find_pairs_within_blocks(
    blocks: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the matching pairs within each block, comparing members at increasing offsets."""
    members = blocks["members"].flatten().to_numpy()
    lengths = pc.list_value_length(blocks["members"]).to_numpy()
    num_following = np.repeat(lengths, lengths) - get_positions_in_runs(lengths) - 1
    indices = np.arange(len(members))
    for offset in range(1, lengths.max(initial=0)):
        indices = indices[num_following[indices] >= offset]
        matches = indices[
            _verify_candidates(
                members[indices] ^ members[indices + offset], max_distance
            )
        ]
        yield np.stack([members[matches], members[matches + offset]])


def _find_pairs_between_blocks(
    meetings: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the roots of each matching outlier-member pair that is not yet connected."""
    for block_pair in zip(meetings["strays"], meetings["members"]):
        (outliers, outlier_roots), (members, member_roots) = (
            map(np.asarray, block.values.flatten()) for block in block_pair
        )
        matches = _verify_candidates(
            (outliers[:, None] ^ members).ravel(), max_distance
        )
        pairs = np.stack(
            [
                outlier_roots[matches // len(members)],
                member_roots[matches % len(members)],
            ]
        )
        yield pairs[:, pairs[0] != pairs[1]]


def _verify_candidates(pair_xors: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the indices of XORed pairs within ``max_distance``, prefiltering on matching bytes."""
    diff_bits = pair_xors.view(np.uint64)
    matching_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
    candidates = np.flatnonzero(matching_bytes >= FINGERPRINT_BYTES - max_distance)
    return candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
