"""Compute statement-level AST diffs between file revisions.

Node ids are position-based, so inserting one statement changes the ids of all later ones. This
module compares statements by subtree hash instead. Each revision pair is aligned top-down within
a single task, descending only into changed statements. Statements left unmatched in their own
block are then matched across the whole file on those hashes.
"""

import math
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeweft.operators.edits import REVISION_PAIR, of_both_sides, revision_steps
from codeweft.operators.joins import skewed_join
from codeweft.operators.parts import per_part
from codeweft.operators.syntax import BLOCK_FIELDS, is_statement
from codeweft.storage.scratch import materialize

_CHANGE_COLUMNS = ["action", "node_type", "old_path", "new_path"]
_ALIGNMENT_SCHEMA = "pair BIGINT, action STRING, node_type STRING, old_path STRING, new_path STRING, hash BINARY"
_SYNTAX_COLUMNS = (
    "parent_path",
    "field_name",
    "list_index",
    "node_name",
    "subtree_hash",
)
_MASK_CACHE_SIZE = 256


def compute_tree_changes(files_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Return the statement, handler and match case changes for each of the ``revision_steps``.

    Within a block, statements in the longest common subsequence count as unchanged and produce no
    rows. Other identical statements are a ``move``. Statements with the same type (and name, for
    definitions) are an ``update``, and their blocks are compared recursively. Remaining identical
    statements in different blocks are also a ``move``; the rest are an ``insert`` or ``delete`` of
    the whole subtree. Candidates are matched in source order. A missing side has an empty path.
    """
    steps_df, syntax_df = revision_steps(files_df, edits_df, _SYNTAX_COLUMNS)
    pairs_df = materialize(
        steps_df.groupBy(*REVISION_PAIR).agg(F.min("edit_id").alias("pair"))
    )
    statements_df = of_both_sides(pairs_df, syntax_df.where(is_statement())).selectExpr(
        "pair AS part",
        "pair",
        "is_new",
        "parent_path",
        "field_name",
        """struct(list_index, structural_path AS path, node_type AS type, subtree_hash AS hash,
                  concat_ws(' ', node_type, node_name) AS label) AS item""",
    )
    aligned_df = materialize(
        per_part(statements_df, _align_statements, _ALIGNMENT_SCHEMA)
    )
    changes_df = aligned_df.where("action IS NOT NULL").select("pair", *_CHANGE_COLUMNS)
    changes_df = changes_df.unionByName(
        _match_across_blocks(aligned_df.where("action IS NULL"))
    )
    keyed_steps_df = skewed_join(steps_df, pairs_df, REVISION_PAIR)
    return skewed_join(keyed_steps_df, changes_df, ["pair"]).select(
        "edit_id", "file_id", *_CHANGE_COLUMNS
    )


def _match_across_blocks(unmatched_df: DataFrame) -> DataFrame:
    """Pair unmatched old and new statements that share a hash, in source order."""
    segment_sort_key = rf"""struct(array_position(array{BLOCK_FIELDS}, substring_index(step, '[', 1)),
                       try_cast(regexp_extract(step, r'\d+', 0) AS INT))"""
    source_order = F.expr(
        rf"transform(split(concat(old_path, new_path), r'\.'), step -> {segment_sort_key})"
    )
    side_window = Window.partitionBy("pair", "hash", F.col("old_path") == "").orderBy(
        source_order
    )
    return (
        unmatched_df.withColumn("turn", F.row_number().over(side_window))
        .groupBy("pair", "hash", "turn", "node_type")
        .agg(F.max("old_path").alias("old_path"), F.max("new_path").alias("new_path"))
        .withColumn(
            "action",
            F.expr("IF(old_path = '', 'insert', IF(new_path = '', 'delete', 'move'))"),
        )
        .select("pair", *_CHANGE_COLUMNS)
    )


def _align_statements(
    pair: list[int],
    is_new: list[bool],
    parent_path: list[str],
    field_name: list[str],
    item: list,
) -> Iterator[tuple]:
    """Yield moves and updates within each block, plus unmatched statements with a null action."""
    blocks = defaultdict(list)
    rows = zip(is_new, parent_path, field_name, item)
    for *block_key, statement in sorted(rows, key=lambda row: row[-1]["list_index"]):
        blocks[tuple(block_key)].append(statement)

    parent_pairs = [("root", "root")]
    for old_parent, new_parent in parent_pairs:
        for field in BLOCK_FIELDS:
            sides = blocks[False, old_parent, field], blocks[True, new_parent, field]
            old, new = (dict(enumerate(side)) for side in sides)
            for old_idx, new_idx in longest_common_subsequence(
                *([s["hash"] for s in side] for side in sides)
            ):
                del old[old_idx], new[new_idx]
            for action, match_key in (("move", "hash"), ("update", "label")):
                for before, after in _pop_matching_pairs(old, new, match_key):
                    yield pair[0], action, before["type"], before["path"], after[
                        "path"
                    ], None
                    if action == "update":
                        parent_pairs.append((before["path"], after["path"]))
            yield from (
                (pair[0], None, s["type"], s["path"], "", s["hash"])
                for s in old.values()
            )
            yield from (
                (pair[0], None, s["type"], "", s["path"], s["hash"])
                for s in new.values()
            )


def _pop_matching_pairs(
    old: dict[int, dict], new: dict[int, dict], match_key: str
) -> Iterator[tuple]:
    """Remove and yield the (old, new) statement pairs that match on ``match_key``, in order."""
    candidates = defaultdict(deque)
    for idx, statement in new.items():
        candidates[statement[match_key]].append(idx)
    for idx, statement in list(old.items()):
        if new_indices := candidates[statement[match_key]]:
            yield old.pop(idx), new.pop(new_indices.popleft())


def longest_common_subsequence(
    old: Sequence[Hashable], new: Sequence[Hashable]
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of the lexicographically first longest common subsequence (LCS).

    Uses the bit-vector algorithm of Crochemore et al. (2001). Each row of the dynamic programming
    table is one integer, with a zero bit wherever the LCS length increases as ``new`` is scanned
    in reverse.
    """
    positions = defaultdict(list)
    all_ones = (1 << len(new)) - 1
    for idx, value in enumerate(new):
        positions[value].append(idx)
    shared_indices = [idx for idx, value in enumerate(old) if value in positions]

    @lru_cache(_MASK_CACHE_SIZE)
    def get_match_mask(value: Hashable) -> int:
        return sum(1 << len(new) - 1 - idx for idx in positions[value])

    def advance_row(row: int, idx: int) -> int:
        matches = row & get_match_mask(old[idx])
        return (row + matches | row - matches) & all_ones

    def get_lcs_length(row: int, start: int) -> int:
        return (~row & all_ones >> start).bit_count()

    # Rows are computed last to first but consumed first to last. To save memory, store only
    # periodic checkpoints and recompute the rows between them.
    stride, reversed_indices, start = (
        math.isqrt(len(shared_indices)) + 1,
        shared_indices[::-1],
        0,
    )
    checkpoints = list(
        islice(
            accumulate(reversed_indices, advance_row, initial=all_ones), 0, None, stride
        )
    )
    for chunk_idx in reversed(range(len(checkpoints))):
        chunk = reversed_indices[chunk_idx * stride : (chunk_idx + 1) * stride]
        rows = list(accumulate(chunk, advance_row, initial=checkpoints[chunk_idx]))
        for idx, prev_row, row in reversed(list(zip(chunk, rows, rows[1:]))):
            candidates = positions[old[idx]]
            new_idx = (
                candidates[bisect_left(candidates, start)]
                if candidates[-1] >= start
                else None
            )
            if new_idx is not None and get_lcs_length(
                prev_row, new_idx + 1
            ) + 1 == get_lcs_length(row, start):
                yield idx, new_idx
                start = new_idx + 1
