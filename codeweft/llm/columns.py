"""Column expressions shared by several corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"


def wrap_row(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_cols``."""
    aliased_cols = (value.alias(name) for name, value in temp_cols.items())
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unwrap_row(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, replacing columns of the same name."""
    row = F.col("row")
    for name, value in result_cols.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def document_key() -> Column:
    """Build a composite key that identifies a document even if its id is null or not unique."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def min_document_key() -> Column:
    """Aggregate the ``document`` column to the key with the smallest id, ordering nulls last."""
    return F.min_by("document", F.struct(F.isnull("document.doc_id"), "document"))


def null_safe_key(col_name: str) -> Column:
    """Wrap a column in a struct to form a join key on which nulls match each other."""
    return F.struct(F.col(col_name).cast("string").alias("name"))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``func`` references it for every element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def running_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes."""
    num_passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(2)))).cast("int")
    strides = F.transform(
        F.sequence(F.lit(0), num_passes - 1), lambda k: F.pow(2, k).cast("int")
    )
    return F.aggregate(
        strides,
        F.transform(values, lambda value: F.try_add(value, F.lit(0))),
        lambda acc, stride: F.transform(
            acc, lambda x, i: x + F.zeroifnull(F.get(acc, i - stride))
        ),
    )
