"""Mix sources to target weights by Poisson resampling.

A source's sampling rate is its target share of the output divided by its share of the input. Each
document is replicated a Poisson-distributed number of times with that rate as the mean. Random
draws are derived from hashes, so the result is deterministic across task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.llm.columns import (
    document_key,
    null_safe_key,
    let,
    running_sums,
    text_or_empty,
    uniform,
    unwrap_row,
    wrap_row,
)
from codeweft.operators.joins import skewed_join
from codeweft.storage.scratch import materialize_with_metric

MAX_COPIES_PER_CHUNK = 256


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return a shuffled corpus in which each source's expected share of bytes matches its weight.

    ``weights`` are normalised to sum to 1 over the sources present in the input; sources without a
    weight are dropped. By default a source's weight is its size to the power ``1 / temperature``.
    The expected output size is ``epochs`` times the input size.

    Each output row has a zero-based ``copy`` index, its source's ``rate`` and a ``shuffle_key`` by
    which the result is globally sorted. A document's size is its byte length plus one, so null and
    empty texts are sampled too. A null source is treated like any other. Rows with the same id and
    text share a random draw and shuffle keys, so they are sampled together and end up adjacent;
    deduplicate first to avoid that. Returns no rows if the input is empty or has no weighted source.
    """
    values_to_check = [epochs, *(weights or {}).values()]
    if temperature <= 0 or not all(0 <= value < math.inf for value in values_to_check):
        raise ValueError(
            "temperature must be positive, epochs and weights finite and not negative"
        )
    rates = _compute_sampling_rates(docs, weights, temperature, epochs, source)
    cdfs, max_copies = materialize_with_metric(
        _build_poisson_cdfs(rates), F.zeroifnull(F.max("most"))
    )

    keyed = wrap_row(
        docs, source=null_safe_key(source), draw=F.xxhash64(F.lit(seed), document_key())
    )
    scaled_draw = uniform(F.col("draw")) * F.element_at("cumulative", -1)
    extra_copies = let(
        scaled_draw, lambda u: F.size(F.filter("cumulative", lambda mass: mass < u))
    )
    with_counts = skewed_join(keyed, cdfs, ["source"]).select(
        "row", "rate", "draw", (F.col("fewest") + extra_copies).alias("copies")
    )

    copies = _replicate(with_counts, max_copies).withColumn(
        "place", F.xxhash64("draw", "copy")
    )
    return unwrap_row(
        copies.orderBy("place"),
        copy=F.col("copy"),
        rate=F.col("rate"),
        shuffle_key=F.col("place"),
    )


def _compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
    source: str,
) -> DataFrame:
    doc_sizes = docs.select(
        null_safe_key(source).alias("source"),
        (F.octet_length(text_or_empty()) + 1).alias("size"),
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    if weights is None:
        weighted = source_sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [((name,), float(weight)) for name, weight in weights.items()]
        schema = "source struct<name:string>, weight double"
        weighted = source_sizes.join(
            docs.sparkSession.createDataFrame(weight_rows, schema), "source", "left"
        )
    bytes_per_weight_expr = F.zeroifnull(F.try_divide(F.sum("size"), F.sum("weight")))
    weighted, bytes_per_weight = materialize_with_metric(
        weighted, bytes_per_weight_expr
    )
    rate = epochs * bytes_per_weight * F.col("weight") / F.col("size")
    return weighted.select("source", rate.alias("rate")).where("rate > 0")


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Tabulate each rate's unnormalised Poisson CDF for counts from ``fewest`` to ``most``.

    The mass outside that range is far below the resolution of a 52-bit draw. Computing masses
    relative to that of ``fewest`` avoids ``exp(-rate)``, which underflows for rates above 745.
    """
    rate = F.col("rate")
    half_width = 10 * F.sqrt(rate) + 20
    with_bounds = rates.withColumns(
        {
            "fewest": F.greatest(F.floor(rate - half_width), F.lit(0)),
            "most": F.ceil(rate + half_width),
        }
    )
    log_ratios = F.transform(
        F.sequence("fewest", "most"),
        lambda count, pos: F.when(pos > 0, F.ln(rate / count)).otherwise(0.0),
    )
    masses = F.transform(running_sums(log_ratios), lambda log_mass: F.exp(log_mass))
    return with_bounds.withColumn("cumulative", let(masses, running_sums))


def _replicate(df: DataFrame, max_copies: int) -> DataFrame:
    """Explode rows by ``copies``, first repartitioning large counts in chunks to avoid skew."""
    chunks = df.withColumn("first", F.lit(0).cast("long"))
    if max_copies > MAX_COPIES_PER_CHUNK:
        chunk_size = F.lit(MAX_COPIES_PER_CHUNK)
        extra_chunks = df.where(F.col("copies") > chunk_size).withColumn(
            "first", F.explode(F.sequence(chunk_size, F.col("copies") - 1, chunk_size))
        )
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.unionByName(
            extra_chunks.repartition(num_partitions, "draw", "first")
        )
    last = F.least(F.col("first") + MAX_COPIES_PER_CHUNK, F.col("copies")) - 1
    return chunks.withColumn(
        "copy", F.explode(F.when(last >= 0, F.sequence("first", last)))
    )
