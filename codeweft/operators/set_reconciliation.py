"""Find the keys on which two tables differ, shuffling only invertible Bloom lookup tables (IBLTs).

Each row adds its hashes to one cell per lane. The sums are mergeable, so each task sketches its own
rows, and subtracting two sketches cancels the rows common to both tables. A pure cell, one with a
single remaining row, can be decoded, and peeling that row from its other cells exposes more pure
cells (Eppstein et al., "What's the Difference?", 2011).

A sketch is partitioned by key hash into small independent sections, which a task decodes one at a
time. The first round uses a single section. An overloaded section cannot be decoded but still
gives a row count estimate, and only its keys are sketched again, in proportionally more sections.
"""

import hashlib
import math
import statistics
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.operators.joins import union_all
from codeweft.operators.parts import per_part
from codeweft.storage.scratch import materialize_with_metric

_LANES = 4
_CELLS_PER_LANE = 256
# Decoding fails above a load factor of about 0.77 rows per cell.
_ROWS_PER_SECTION = _LANES * _CELLS_PER_LANE // 2
_CHECKSUM_DIGITS = 15
_CHECKSUM_MIDPOINT = 16**_CHECKSUM_DIGITS // 2
# The median of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_MEDIAN = 0.455
_MAX_BROADCAST_HASHES = 4_000_000
_DECODED_SCHEMA = "section BIGINT, key_hash BIGINT, load DOUBLE"
_SUM_COLUMNS = ("copies", "keys", "digests", "checks")


@dataclass(frozen=True)
class ReconciliationResult:
    """The ``key_hash`` of every key whose rows differ, and the number of rounds and cells used."""

    hashes: DataFrame
    rounds: int
    cells: int

    def among(self, df: DataFrame, key_col: str) -> DataFrame:
        """Filter ``df`` to the differing keys. Hash collisions may cause a few false positives."""
        return df.join(
            self.hashes, F.xxhash64(key_col) == self.hashes["key_hash"], "left_semi"
        )


def build_sketch(
    df: DataFrame,
    key_col: str,
    sections: int = 1,
    section_filter: DataFrame | None = None,
) -> DataFrame:
    """Aggregate a table into an IBLT sketch with one row of sums per ``section`` and ``cell``.

    ``section_filter`` restricts the input to keys in the listed ``section`` values. Its
    ``sections`` column holds the section count that those values refer to.
    """
    hashed = df.select(
        F.xxhash64(key_col).alias("keys"),
        F.xxhash64(F.to_json(F.struct("*"))).alias("digests"),
    )
    if section_filter is not None:
        parent_section = F.pmod(
            "keys", section_filter.select(F.max("sections")).scalar()
        )
        hashed = hashed.withColumn("section", parent_section).join(
            section_filter, "section", "left_semi"
        )

    def hash_slice(start: int, digits: int) -> str:
        return f"bigint(conv(substr(seal, {start + 1}, {digits}), 16, 10))"

    cell_exprs = (
        f"{lane * _CELLS_PER_LANE} + {hash_slice(2 * lane, 2)}"
        for lane in range(_LANES)
    )
    # Salt the hash with the section count so that colliding rows get new cells in the next round.
    salted_hash = F.sha2(F.concat_ws(" ", F.lit(sections), "keys", "digests"), 256)
    cell_entries = hashed.withColumn("seal", salted_hash).selectExpr(
        f"pmod(keys, {sections}) AS section",
        f"explode(array({', '.join(cell_exprs)})) AS cell",
        "1 AS copies",
        "keys",
        "digests",
        f"{hash_slice(2 * _LANES, _CHECKSUM_DIGITS)} - {_CHECKSUM_MIDPOINT} AS checks",
    )
    return _merged(cell_entries)


def subtract_sketches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Subtract ``right`` from ``left`` and return the non-zero cells."""
    negated = right.withColumns({name: -F.col(name) for name in _SUM_COLUMNS})
    return _merged(left.union(negated)).where(
        " OR ".join(f"{name} != 0" for name in _SUM_COLUMNS)
    )


def _merged(cells: DataFrame) -> DataFrame:
    sums = (F.sum(F.col(name).cast("decimal(38)")).alias(name) for name in _SUM_COLUMNS)
    return cells.groupBy("section", "cell").agg(*sums)


def find_differing_keys(
    left: DataFrame, right: DataFrame, key_col: str
) -> ReconciliationResult:
    """Find keys whose rows differ in content or count between two tables with the same schema.

    Handles any number of differences, usually in two passes. A key is missed only if two of its
    distinct rows have the same 64-bit digest.
    """
    sections, overloaded, num_pending, num_cells, num_keys, hash_dfs = (
        1,
        None,
        1,
        0,
        0,
        [],
    )
    while num_pending:
        num_cells += num_pending * _LANES * _CELLS_PER_LANE
        sketches = (
            build_sketch(df, key_col, sections, overloaded) for df in (left, right)
        )
        difference = subtract_sketches(*sketches).withColumn("part", F.col("section"))
        decoded, (num_new_keys, num_pending, max_load) = materialize_with_metric(
            per_part(difference, partial(_decode_section, sections), _DECODED_SCHEMA),
            F.struct(F.count("key_hash"), F.count("load"), F.zeroifnull(F.max("load"))),
        )
        hash_dfs.append(decoded.select("key_hash").dropna())
        overloaded = decoded.where("load IS NOT NULL").select(
            "section", F.lit(sections)
        )
        overloaded = _broadcast_if_small(
            overloaded.toDF("section", "sections"), num_pending
        )
        sections, num_keys = (
            sections * max(2, math.ceil(max_load / _ROWS_PER_SECTION)),
            num_keys + num_new_keys,
        )
    return ReconciliationResult(
        _broadcast_if_small(union_all(hash_dfs), num_keys), len(hash_dfs), num_cells
    )


def _broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    return F.broadcast(df) if row_count <= _MAX_BROADCAST_HASHES else df


def _decode_section(
    sections: int, section: list[int], cell: list[int], **sums: list
) -> Iterator[tuple]:
    """Yield the key hashes in one section, or its estimated load if it cannot be fully decoded."""
    table = {
        index: tuple(map(int, cell_sums))
        for index, *cell_sums in zip(cell, *map(sums.get, _SUM_COLUMNS))
    }
    # Checksums are uniform around zero, so their squared sum grows with the number of rows.
    median_square = statistics.median(
        cell_sums[-1] ** 2 for cell_sums in table.values()
    )
    estimated_load = (
        _CELLS_PER_LANE
        * median_square
        / (_CHI_SQUARED_MEDIAN * _CHECKSUM_MIDPOINT**2 / 3)
    )

    worklist, key_hashes = list(table), set()
    for index in worklist:
        count, key_sum, digest_sum, _ = cell_sums = table[index]
        if not count or key_sum % count or digest_sum % count:
            continue
        salted_hash = hashlib.sha256(
            f"{sections} {key_sum // count} {digest_sum // count}".encode()
        ).digest()
        if cell_sums[-1] == count * (
            int(salted_hash[_LANES:].hex()[:_CHECKSUM_DIGITS], 16) - _CHECKSUM_MIDPOINT
        ):
            key_hashes.add(key_sum // count)
            for peel_index in (
                lane * _CELLS_PER_LANE + salted_hash[lane] for lane in range(_LANES)
            ):
                table[peel_index] = tuple(
                    a - b
                    for a, b in zip(
                        table.get(peel_index, (0,) * len(cell_sums)), cell_sums
                    )
                )
                worklist.append(peel_index)
    if any(map(any, table.values())):
        yield section[0], None, estimated_load
    else:
        yield from ((section[0], key_hash, None) for key_hash in key_hashes)
