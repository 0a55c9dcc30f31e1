"""Audit filter interactions: what each filter removes in every order, and what only it removes.

All filters are evaluated once per document. Each corpus partition is then aggregated to one count
per failure bitmask, from which every filter order is derived without rescanning the documents.
"""

import json
import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.llm.columns import text_or_empty
from codeweft.llm.term_matrix import build_term_matrix
from codeweft.operators.joins import skewed_join
from codeweft.storage.scratch import materialize_and_clean_up

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOL_PATTERN = "[#$%&*|]"
MAX_FILTERS = 7


def standard_filters() -> dict[str, Column]:
    """Return each filter's failure condition over the columns of ``compute_document_signals``."""
    word_count = F.col("n_words")
    return {
        "A": word_count < MIN_WORDS,
        "B": 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * word_count,
        "C": 100 * F.col("n_capitals") > MAX_CAPITALS_PERCENT * F.col("n_chars"),
        "D": F.col("has_symbol"),
        "E": F.col("is_copy"),
    }


def compute_document_signals(
    docs_df: DataFrame, partition_col: str = "lang"
) -> DataFrame:
    """Compute the quality signals used by the filters for every row, including duplicate rows.

    ``n_words`` and ``n_distinct`` come from the document-term matrix. The other output columns are
    ``doc_id``, ``part``, ``n_chars``, ``n_capitals``, ``has_symbol`` and ``is_copy``, which is true
    if a smaller id has the same text. A null text or partition value is treated as empty. A null id
    is neither smaller nor larger than any other. Extra input columns are ignored. Each text must
    fit in a Python worker's memory.
    """
    text = text_or_empty()
    row_metadata = F.struct(
        "doc_id",
        F.coalesce(F.col(partition_col).cast("string"), F.lit("")).alias("part"),
        F.length(text).cast("long").alias("n_chars"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        text.rlike(SYMBOL_PATTERN).alias("has_symbol"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    row_stats_df = materialize_and_clean_up(
        docs_df.sparkSession,
        lambda: build_term_matrix(docs_df, row_metadata).row_statistics(),
    )
    signals_df = row_stats_df.select("row.*", "n_words", "n_distinct")
    id_ranges_df = signals_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return (
        skewed_join(signals_df, id_ranges_df.where("first < last"), ["digest"], "left")
        .withColumn("is_copy", F.expr("(first < doc_id) IS TRUE"))
        .drop("digest", "first", "last")
    )


def audit_filters(
    signals_df: DataFrame,
    labels_df: DataFrame,
    filters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute document counts for each ``part`` at each ``step`` of each ``filter_order``.

    ``filters`` maps a letter to its failure condition; a null result passes. Each row counts the
    documents ``kept`` after the step and ``removed`` by it, those that fail its filter but were
    already removed (``redundant``), those that fail only its filter (``unique_fails``), and the
    removed documents labelled good or toxic in ``labels_df``. ``shapley`` is the number of
    documents the filter removes, summed over all orders.

    A document is good or toxic if any of its labels says so; unlabelled documents are neither.
    Every non-empty partition gets all rows, including zero counts, so empty input yields no rows.
    """
    filters = standard_filters() if filters is None else filters
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    filter_bits = {letter: 1 << i for i, letter in enumerate(filters)}
    failure_mask = sum(
        F.when(condition, filter_bits[letter]).otherwise(0)
        for letter, condition in filters.items()
    )
    label_flags_df = labels_df.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 1) AS good"), F.expr("bool_or(toxic = 1) AS toxic")
    )
    failure_masks_df = signals_df.select("doc_id", "part", failure_mask.alias("fails"))
    mask_counts_df = (
        skewed_join(failure_masks_df, label_flags_df, ["doc_id"], "left")
        .groupBy("part", "fails")
        .agg(
            F.count("*").alias("docs"),
            *(F.count_if(flag).alias(flag) for flag in ("good", "toxic")),
        )
        .groupBy("part")
        .agg(
            F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("patterns")
        )
    )

    def sum_if(condition: str, value_expr: str = "p.docs") -> Column:
        return F.expr(
            f"aggregate(patterns, 0L, (sum, p) -> sum + IF({condition}, {value_expr}, 0))"
        )

    fails_current = "p.fails & own != 0"
    fails_earlier = "p.fails & earlier != 0"
    removed_at_step = f"{fails_current} AND NOT {fails_earlier}"
    # Among the filters a document fails, each comes first in the same number of orders.
    shapley_expr = (
        f"p.docs * ({math.factorial(len(filter_bits))} DIV bit_count(p.fails))"
    )
    return mask_counts_df.select(
        "*", F.inline(_build_filter_steps(filter_bits))
    ).select(
        "part",
        "filter_order",
        "step",
        sum_if("p.fails & (own | earlier) = 0").alias("kept"),
        sum_if(removed_at_step).alias("removed"),
        sum_if(f"{fails_current} AND {fails_earlier}").alias("redundant"),
        sum_if("p.fails = own").alias("unique_fails"),
        sum_if(removed_at_step, "p.good").alias("good_lost"),
        sum_if(removed_at_step, "p.toxic").alias("toxic_lost"),
        sum_if(fails_current, shapley_expr).alias("shapley"),
    )


def _build_filter_steps(filter_bits: Mapping[str, int]) -> Column:
    """List every step of every order, with bitmasks of its ``own`` and ``earlier`` filters."""
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "own": filter_bits[letter],
            "earlier": sum(map(filter_bits.get, order[:i])),
        }
        for order in permutations(filter_bits)
        for i, letter in enumerate(order)
    ]
    schema = "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
    return F.from_json(F.lit(json.dumps(steps)), schema)
