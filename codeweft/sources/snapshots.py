"""Load saved snapshots into a DataFrame with the ``replay_snapshots`` schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.operators.joins import union_all
from codeweft.storage.location import Location
from codeweft.storage.tables import TableLog


def read_saved_snapshots(
    spark: SparkSession, paths_by_phase: Mapping[str, str]
) -> DataFrame:
    """Read each phase's snapshots as raw text, so that malformed ones still reach validation.

    Each path is either the output of ``capture_snapshots``, where every ``audit_id`` is a
    separate run, or a single JSON file.
    """

    def read_phase(phase: str, path: str) -> DataFrame:
        location = Location(spark, path)
        if location.is_file():
            raw_df = spark.read.text(location.pattern, wholetext=True)
        elif (
            snapshot_folders := TableLog(spark, f"{path}/snapshots").current().full_copy
        ):
            raw_df = spark.read.text(snapshot_folders[0].pattern)
        else:
            raise FileNotFoundError(f"no snapshots for phase {phase} at {path}")
        audit_id = F.get_json_object("value", "$.audit_id").try_cast("bigint")
        return raw_df.select(
            F.zeroifnull(audit_id).alias("run_id"),
            F.lit(phase).alias("phase"),
            F.col("value").alias("snapshot_json"),
        )

    return union_all((read_phase(*entry) for entry in paths_by_phase.items()))
