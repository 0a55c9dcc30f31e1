"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve their input columns, whatever their names. Every stage processes texts in full, so each
text must fit in a worker's memory. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.llm.columns import trim_whitespace
from codeweft.llm.line_dedup import remove_boilerplate
from codeweft.llm.mixing import mix_sources
from codeweft.llm.quality_rules import apply_quality_rules
from codeweft.llm.queries import pack_documents, read_corpus_table
from codeweft.llm.simhash import drop_near_duplicates
from codeweft.storage.scratch import materialize_and_clean_up


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Long texts are evaluated without truncation. Duplicate rows get the same result, and a null id
    or language is allowed. Extra columns pass through, and empty input produces empty output.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    return _restore_corpus_columns(
        apply_quality_rules(_isolate_input_columns(docs, "lang"), labels).where("kept"),
        docs,
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that are left blank as a result.

    If a text consists only of shared lines, such as a syndicated article, one copy is kept.
    ``n_chars``, if present, is recomputed for modified texts. Other rows are unchanged, including
    those with null, empty or very long text. Duplicate rows get the same result, extra columns
    pass through, and empty input produces empty output.
    """
    length_columns = [name for name in docs.columns if name == "n_chars"]
    cleaned_df = remove_boilerplate(
        _isolate_input_columns(docs, "source", *length_columns), keep_one_copy=True
    )
    filtered_df = cleaned_df.where(
        (F.col("n_removed_lines") == 0) | (trim_whitespace(F.col("text")) != "")
    )
    return _restore_corpus_columns(filtered_df, docs, *length_columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each group of near-duplicates.

    Null and empty texts form one group, and long texts are fingerprinted without truncation.
    Duplicate rows collapse to one, extra columns pass through, and empty input produces empty output.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to balance the sources, then shuffle. Copies keep their id.

    A document's weight is its byte length plus one, even if it is empty or very long. Null counts
    as a separate source. Duplicate rows share one random draw, extra columns pass through, and
    empty input produces empty output.
    """
    return _restore_corpus_columns(
        mix_sources(_isolate_input_columns(docs, "source")), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every document into training sequences, numbered in shuffled order.

    Duplicate rows are distinguished by ``copy`` and spread across sequences. A null or empty text
    becomes a single end-of-text token, and long texts are split into chunks. Extra columns are
    ignored, and empty input produces no sequences.
    """
    return pack_documents(docs, shuffled=True)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _isolate_input_columns(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's inputs, and nest the original columns so that it cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        *input_columns,
        F.struct("*").dropFields("text").alias("given")
    )


def _restore_corpus_columns(
    result: DataFrame, docs: DataFrame, *updated_columns: str
) -> DataFrame:
    row_struct = F.col("given")
    for name in ("text", *updated_columns):
        row_struct = row_struct.withField(name, F.col(name))
    return result.select(*(row_struct[name].alias(name) for name in docs.columns))
