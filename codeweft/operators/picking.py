"""Select files from a corpus and partition them for parsing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.operators.syntax import SOURCE_BYTES_PER_TASK
from codeweft.session import estimate_task_count

_FILE_KEY = ["repo_id", "file_path"]
# Broadcast the key hashes of up to this many selected rows to avoid shuffling unselected files.
_MAX_BROADCAST_HASHES = 1_000_000


def join_selected_files(corpus: DataFrame, selection: DataFrame) -> DataFrame:
    """Join files to the distinct rows of a materialized ``selection``, partitioned for parsing.

    When the selection is too large to broadcast, a plain join shuffles all content to measure it,
    again to select the files, and the selected content once more to repartition it. Here the content
    is measured in place, and one shuffle both joins and repartitions it for any selection size.
    """
    if selection.count() <= _MAX_BROADCAST_HASHES:
        key_hash = F.xxhash64(*_FILE_KEY)
        selected_hashes = F.broadcast(selection.select(key_hash.alias("picked")))
        corpus = corpus.join(selected_hashes, key_hash == F.col("picked"), "left_semi")
    content_bytes = corpus.agg(F.zeroifnull(F.sum(F.octet_length("content")))).first()[
        0
    ]
    num_tasks = estimate_task_count(
        corpus.sparkSession, content_bytes, SOURCE_BYTES_PER_TASK
    )
    # If both sides were plain repartitions, Spark would join with its default partition count instead.
    distinct_selection = selection.repartition(num_tasks, *_FILE_KEY).distinct()
    return corpus.repartition(num_tasks, *_FILE_KEY).join(
        distinct_selection.hint("shuffle_hash"), _FILE_KEY
    )
