"""Remove boilerplate, defined as lines that appear on many distinct sites.

Only the distinct site count matters, not the number of occurrences, so a footer specific to one
site is kept however large that site is. All steps are native Spark expressions.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.functions.strict_json import evaluate_once
from codeweft.llm.bloom import split_by_bloom_filter
from codeweft.llm.columns import (
    document_key,
    min_document_key,
    trim_whitespace,
    unwrap_row,
    wrap_row,
)
from codeweft.operators.joins import skewed_join
from codeweft.storage.scratch import materialize

_MARGIN_STANDARD_ERRORS = 6


def extract_line_occurrences(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return ``document``, ``site``, ``line_no`` and ``line_hash`` for each non-blank line.

    Text is split on line feeds, and each line is identified by a 64-bit hash of its trimmed text.
    """
    keyed = docs.select(
        document_key().alias("document"), F.col(site).alias("site"), "text"
    )
    lines = keyed.select(
        "document", "site", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    content = trim_whitespace(F.col("line"))
    return lines.where(content != "").select(
        "document", "site", "line_no", F.xxhash64(content).alias("line_hash")
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, precision: int = 12
) -> DataFrame:
    """Return the ``line_hash`` of each line that occurs on at least ``min_sites`` sites.

    Each task builds one HyperLogLog sketch of ``2 ** precision`` registers per line and the
    aggregation merges them, so even a hot key costs only one sketch per task. Lines whose estimate
    is within six standard errors of the threshold fall back to an exact distinct count.
    """
    margin = math.ceil(
        _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**precision) * min_sites
    )
    sketch = F.hll_sketch_agg(F.xxhash64("site"), precision)
    estimates = occurrences.groupBy("line_hash").agg(
        F.hll_sketch_estimate(sketch).alias("sites")
    )
    candidates = materialize(estimates.where(F.col("sites") >= min_sites - margin))
    is_above_margin = F.col("sites") > min_sites + margin

    borderline = skewed_join(
        occurrences, candidates.where(~is_above_margin), ["line_hash"], "left_semi"
    )
    exact_counts = (
        borderline.select("line_hash", "site").distinct().groupBy("line_hash").count()
    )
    confirmed = exact_counts.where(F.col("count") >= min_sites).select("line_hash")
    return materialize(
        candidates.where(is_above_margin).select("line_hash").union(confirmed)
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    site: str = "source",
    precision: int = 12,
    keep_one_copy: bool = False,
) -> DataFrame:
    """Remove from ``text`` every occurrence of the lines found on at least ``min_sites`` sites.

    Returns all rows, including duplicates, with an added ``n_removed_lines`` column. Other lines,
    including blank ones, are unchanged. Null text stays null, and text with all its lines removed
    becomes empty. Rows with a null site are treated as a single site. If there is an ``n_chars``
    column, it is recomputed where the text changed.

    An article syndicated on many sites consists entirely of boilerplate lines and would be lost
    from the corpus. With ``keep_one_copy``, each text that would lose all its lines is kept intact
    for its smallest id (nulls last).
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    occurrences = materialize(extract_line_occurrences(docs, site))
    boilerplate = find_boilerplate_lines(occurrences, min_sites, precision)
    removals = materialize(
        skewed_join(occurrences, boilerplate, ["line_hash"], "left_semi")
        .groupBy("document")
        .agg(F.collect_set("line_no").alias("removed"))
    )
    if keep_one_copy:
        preserved_docs = _first_copies_of_emptied_docs(
            removals, occurrences, boilerplate
        )
        removals = materialize(removals.join(preserved_docs, "document", "left_anti"))

    candidates, unaffected = split_by_bloom_filter(
        wrap_row(docs, document=document_key()), removals, "document"
    )
    # The removals are far smaller than the texts, and a shuffle hash join avoids sorting the texts.
    joined = skewed_join(
        candidates, removals.hint("shuffle_hash"), ["document"], "left"
    )
    joined = joined.unionByName(unaffected, allowMissingColumns=True)
    lines, removed = F.col("lines"), F.col("removed")
    with_lines = joined.withColumn(
        "lines", F.when(removed.isNotNull(), F.split("row.text", "\n"))
    )
    kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    remaining_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.get(lines, line_no)), "\n"
    )
    cleaned = evaluate_once(
        F.when(removed.isNull(), F.col("row.text")).otherwise(remaining_text)
    )
    output_columns = {
        "text": F.col("cleaned"),
        "n_removed_lines": F.zeroifnull(F.array_size(removed)).cast("long"),
    }
    if "n_chars" in docs.columns:
        cleaned_length = F.length("cleaned").cast(docs.schema["n_chars"].dataType)
        output_columns["n_chars"] = F.when(
            removed.isNull(), F.col("row.n_chars")
        ).otherwise(cleaned_length)
    return unwrap_row(with_lines.withColumn("cleaned", cleaned), **output_columns)


def _first_copies_of_emptied_docs(
    removals: DataFrame, occurrences: DataFrame, boilerplate: DataFrame
) -> DataFrame:
    remaining_lines = skewed_join(occurrences, boilerplate, ["line_hash"], "left_anti")
    emptied_docs = removals.join(
        remaining_lines.select("document").distinct(), "document", "left_anti"
    )
    first_copies = emptied_docs.groupBy("document.text_hash").agg(
        min_document_key().alias("document")
    )
    return first_copies.select("document")
