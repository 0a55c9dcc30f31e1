"""Pack pieces into bounded-length sequences using bulk-synchronous best-fit bin packing.

A gap is the free capacity of an open sequence. Each round places many pieces at once:

1. Range-sort the pending pieces and the gaps together by descending length.
2. Compute a distributed prefix sum, +1 per gap and -1 per piece. As in bracket matching, a piece
   matches the last preceding gap at its nesting level, which is the tightest gap not taken by a
   longer piece. Pieces competing for a gap are at different levels, so rank resolves the conflict.
3. Update the gaps.
4. Open new sequences for long unmatched pieces in rank order, until the gaps can hold the rest.

The maximum pending length halves at least every second round, so the number of rounds depends on
the capacity and not on the corpus size. Only per-length counts are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeweft.llm.columns import unwrap_row, wrap_row
from codeweft.operators.joins import skewed_join, union_all
from codeweft.operators.ordering import total, with_row_number, with_running_aggregates
from codeweft.storage.scratch import materialize, materialize_with_metric

# Sort by descending length. Within a length, gaps precede pieces and the fullest sequence's gap
# is the last gap.
_SWEEP_ORDER = ("shortness", "is_piece", "tiebreak", "serial")


@dataclass(frozen=True)
class _NewSequencePlan:
    """New ``sequence`` ids for unmatched pieces by rank, and slot sizing for those still pending."""

    sequence: Column
    next_id: int
    longest_waiting: int
    shortest_waiting: int
    slots_per_gap: int


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. All other columns
    are shuffled in every round, so attach token ids later with ``assemble_sequences``. Duplicate
    rows are packed as separate pieces, and the result is independent of the input partitioning.
    """
    length = F.col("length").cast("long")
    tiebreak = F.xxhash64(F.to_json(F.struct("*")))
    serial = F.monotonically_increasing_id()
    pending, invalid_count = materialize_with_metric(
        wrap_row(pieces, length=length, tiebreak=tiebreak, serial=serial),
        F.count_if(~F.coalesce(length.between(1, capacity), F.lit(False))),
    )
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces have no length between 1 and {capacity}"
        )

    gaps = pieces.sparkSession.range(0).selectExpr("id AS sequence_id", "id AS free")
    events, placements, next_id = pending, [], 0
    while True:
        matches = materialize(_match_pieces_to_slots(events))
        gaps = materialize(_narrowed(gaps, matches))
        plan = _plan_new_sequences(*_counts_by_length(matches, gaps, capacity), next_id)
        assigned = matches.withColumn(
            "sequence_id", F.coalesce("gap_of", plan.sequence)
        )
        placements.append(assigned.where("sequence_id IS NOT NULL"))
        if not plan.longest_waiting:
            break
        new_sequences = placements[-1].where("gap_of IS NULL").groupBy("sequence_id")
        gaps = gaps.union(new_sequences.agg(capacity - F.sum("length")))
        pending = assigned.where("sequence_id IS NULL").select(*pending.columns)
        events = union_all([pending, _split_gaps_into_slots(gaps, plan)])
        next_id = plan.next_id

    window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), "tiebreak", "serial"
    )
    preceding_length = F.sum("length").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = union_all(placements).withColumn(
        "offset", F.zeroifnull(preceding_length)
    )
    return unwrap_row(
        with_offsets, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def pack_shuffled(pieces: DataFrame, capacity: int = 2048, seed: int = 0) -> DataFrame:
    """Pack like ``pack_pieces``, shuffling for a training mix read in ``sequence_id`` order.

    Duplicate rows get a zero-based ``copy`` index, which spreads them among all pieces of the same
    length. Sequence ids are randomly permuted using ``seed``, independently of their contents.
    """
    rows = materialize(wrap_row(pieces, serial=F.monotonically_increasing_id()))
    hashed = rows.withColumn("kind", F.xxhash64(F.to_json("row")))
    numbered = with_row_number(hashed, ["kind"], ["serial"], "copy")
    packed = materialize(
        pack_pieces(unwrap_row(numbered, copy=F.col("copy") - 1), capacity)
    )

    wrapped = wrap_row(packed, sequence=F.col("sequence_id"), copy=F.col("copy"))
    sequences = packed.where("offset = 0").select(
        F.col("sequence_id").alias("sequence"),
        F.xxhash64(F.lit(seed), "sequence_id").alias("draw"),
    )
    permutation = with_row_number(sequences, [], ["draw", "sequence"], "place")
    permuted = wrapped.join(permutation, "sequence").withColumn(
        "row", F.col("row").dropFields("copy")
    )
    return unwrap_row(permuted, sequence_id=F.col("place") - 1, copy=F.col("copy"))


def _match_pieces_to_slots(events: DataFrame) -> DataFrame:
    """Add each piece's matched sequence id as ``gap_of``, and a ``rank`` for unmatched pieces.

    A slot is an event with a null ``row`` and its sequence id in ``serial``. Each unmatched piece
    sets a new minimum level, so their levels are 0, -1, -2 and so on, longest piece first.
    """
    keyed = events.withColumns(
        {"shortness": -F.col("length"), "is_piece": F.isnotnull("row")}
    )
    is_slot = ~F.col("is_piece")
    with_depth = with_running_aggregates(
        keyed, [], _SWEEP_ORDER, depth=total(F.when(is_slot, 1).otherwise(-1))
    )
    with_level = with_depth.withColumn("level", F.col("depth") + is_slot.cast("int"))
    # Each level partition has at most one slot and one piece per length.
    level_window = Window.partitionBy("level").orderBy("shortness", "is_piece")
    matches = with_level.withColumn(
        "gap_of", F.lag(F.when(is_slot, F.col("serial"))).over(level_window)
    )
    return matches.where("is_piece").select(
        *events.columns, "gap_of", (-F.col("level")).alias("rank")
    )


def _narrowed(gaps: DataFrame, matches: DataFrame) -> DataFrame:
    used = matches.where("gap_of IS NOT NULL").select("gap_of", -F.col("length"))
    remaining = gaps.union(used).groupBy("sequence_id").agg(F.sum("free").alias("free"))
    return remaining.where("free > 0")


def _counts_by_length(matches: DataFrame, gaps: DataFrame, capacity: int) -> np.ndarray:
    """Return length histograms, 0 to ``capacity``, of unmatched pieces (row 0) and gaps (row 1)."""
    unmatched = matches.where("gap_of IS NULL").select(F.lit(0).alias("kind"), "length")
    histogram = (
        unmatched.union(gaps.select(F.lit(1), "free")).groupBy("kind", "length").count()
    )
    counts = np.zeros((2, capacity + 1), np.int64)
    for kind, length, count in histogram.collect():
        counts[kind, length] = count
    return counts


def _plan_new_sequences(
    unmatched_counts: np.ndarray, gap_counts: np.ndarray, next_id: int
) -> _NewSequencePlan:
    """Plan new sequences for pieces over half the maximum length, until the gaps can hold the rest.

    Each new sequence takes as many consecutively ranked pieces as its longest piece allows.
    """
    capacity = len(gap_counts) - 1
    gap_sizes = np.arange(len(gap_counts))
    gap_counts = gap_counts.copy()
    count_at_least = np.cumsum(unmatched_counts[::-1])[::-1].tolist()
    lengths = np.flatnonzero(unmatched_counts)[::-1].tolist()
    num_long_pieces = count_at_least[max(lengths, default=0) // 2 + 1]

    rank_ranges, rank = {}, 0
    for length in lengths:
        end = min(
            count_at_least[length],
            num_long_pieces - int(gap_counts @ (gap_sizes // length)),
        )
        if rank < end:
            pieces_per_sequence = capacity // length
            num_sequences = -((rank - end) // pieces_per_sequence)
            first_rank, first_id, _ = rank_ranges.get(
                pieces_per_sequence, (rank, next_id, None)
            )
            rank, next_id = (
                rank + num_sequences * pieces_per_sequence,
                next_id + num_sequences,
            )
            rank_ranges[pieces_per_sequence] = (first_rank, first_id, rank)
            gap_counts[capacity % length] += num_sequences

    sequence = F.when(F.lit(False), F.lit(0).cast("long"))
    for pieces_per_sequence, (first_rank, first_id, end_rank) in rank_ranges.items():
        sequence_id = (
            F.expr(f"(rank - {first_rank}) DIV {pieces_per_sequence}") + first_id
        )
        sequence = sequence.when(F.col("rank") < end_rank, sequence_id)

    pending_lengths = [
        length for length in lengths if count_at_least[length] > rank
    ] or [0]
    max_slots = gap_sizes // max(pending_lengths[0], 1)
    slots_per_gap = 1
    while (
        slots_per_gap < capacity
        and gap_counts @ np.minimum(max_slots, slots_per_gap) < count_at_least[0] - rank
    ):
        slots_per_gap *= 2
    return _NewSequencePlan(
        sequence, next_id, pending_lengths[0], pending_lengths[-1], slots_per_gap
    )


def _split_gaps_into_slots(gaps: DataFrame, plan: _NewSequencePlan) -> DataFrame:
    """Split each gap into slots of the maximum pending length, plus one for the remainder.

    This lets a gap take several pieces per round. Slots per gap are capped at what the pending
    pieces need.
    """
    free = F.col("free")
    max_length = plan.longest_waiting
    num_slots = F.least(F.floor(free / max_length), F.lit(plan.slots_per_gap)).cast(
        "int"
    )
    lengths = F.array_append(
        F.array_repeat(F.lit(max_length).cast("long"), num_slots), free % max_length
    )
    slots = gaps.select(
        F.explode(lengths).alias("length"),
        (-free).alias("tiebreak"),
        F.col("sequence_id").alias("serial"),
    )
    return slots.where(F.col("length") >= plan.shortest_waiting)


def assemble_sequences(placements: DataFrame, pieces: DataFrame) -> DataFrame:
    """Build the token ``ids`` and piece start ``offsets`` for each ``sequence_id``.

    ``pieces`` must be the packed pieces, regenerated with token ids by ``tokenize_into_pieces``.
    """
    join_key = F.struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    token_ids = pieces.select(join_key, "ids").dropDuplicates(["key"])
    joined = skewed_join(
        placements.select(join_key, "sequence_id", "offset"), token_ids, ["key"]
    )
    sorted_parts = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    return (
        joined.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
