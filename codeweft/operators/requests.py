"""Resolve publish requests to the files they select."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.functions.paths import normal_path
from codeweft.operators.discovery import discover
from codeweft.operators.joins import skewed_join

_FILE_KEY = ["repo_id", "file_path"]
_COUNTS = ["files", "node_records", "edge_records", "error_records"]


def resolve_paths(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Normalize and validate each requested path; ``verdict`` is ``ok`` for valid paths.

    Explicit paths bypass discovery filters, so tests and generated code can be requested.
    """
    requested_paths = requests.select(
        "request_id", "repo_id", F.posexplode("paths").alias("index", "requested_path")
    ).withColumn("file_path", normal_path(F.col("requested_path")))
    existing_files = files.select(*_FILE_KEY, F.lit(True).alias("is_present"))
    return requested_paths.join(existing_files, _FILE_KEY, "left").selectExpr(
        "request_id",
        "repo_id",
        "index + 1 AS path_pos",
        "requested_path",
        "file_path",
        r"""CASE WHEN file_path IS NULL OR file_path NOT RLIKE r'[^/]\.py\z' THEN 'not_python'
                 WHEN file_path LIKE '/%' OR file_path LIKE '../%' THEN 'outside_root'
                 WHEN is_present IS NULL THEN 'missing'
                 ELSE 'ok' END AS verdict""",
    )


def assign_request_status(
    requests: DataFrame, resolved_paths: DataFrame, files: DataFrame
) -> DataFrame:
    """Assign a ``status`` to each request. A request with any invalid path is refused."""
    known_repos = files.select("repo_id").distinct().withColumn("is_known", F.lit(True))
    path_validity = resolved_paths.groupBy("request_id").agg(
        F.expr("bool_and(verdict = 'ok') AS all_ok")
    )
    return (
        skewed_join(
            requests.select("request_id", "repo_id"), known_repos, ["repo_id"], "left"
        )
        .join(path_validity, "request_id", "left")
        .selectExpr(
            "request_id",
            "repo_id",
            "all_ok IS NULL AS whole_repository",
            """CASE WHEN is_known IS NULL THEN 'unknown_repo'
                    WHEN NOT all_ok THEN 'refused'
                    ELSE 'published' END AS status""",
        )
    )


def _filter_accepted_paths(
    decisions: DataFrame, resolved_paths: DataFrame
) -> DataFrame:
    return resolved_paths.join(
        decisions.where("status = 'published'"), "request_id", "left_semi"
    )


def select_requested_files(
    decisions: DataFrame, resolved_paths: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the distinct files selected by accepted requests.

    ``by_discovery`` marks files selected by a whole-repository request.
    """
    requested_repos = decisions.where("whole_repository").select("repo_id").distinct()
    discovered_files = skewed_join(
        discover(files).select(*_FILE_KEY), requested_repos, ["repo_id"], "left_semi"
    )
    explicit_files = _filter_accepted_paths(decisions, resolved_paths).select(
        *_FILE_KEY
    )
    return (
        discovered_files.withColumn("by_discovery", F.lit(True))
        .unionByName(explicit_files.withColumn("by_discovery", F.lit(False)))
        .groupBy(*_FILE_KEY)
        .agg(F.bool_or("by_discovery").alias("by_discovery"))
    )


def compute_request_totals(
    decisions: DataFrame,
    resolved_paths: DataFrame,
    selected_files: DataFrame,
    published_counts: DataFrame,
) -> DataFrame:
    """Sum the published record counts per request. A file listed twice is counted twice.

    Each repository is aggregated once, regardless of how many whole-repository requests it has.
    """
    file_counts = published_counts.withColumn("files", F.lit(1))
    sum_exprs = [F.sum(name).alias(name) for name in _COUNTS]
    repo_counts = (
        file_counts.join(selected_files.where("by_discovery"), _FILE_KEY, "left_semi")
        .groupBy("repo_id")
        .agg(*sum_exprs)
    )
    whole_repo_totals = skewed_join(
        decisions.where("whole_repository"), repo_counts, ["repo_id"]
    )
    explicit_file_counts = _filter_accepted_paths(decisions, resolved_paths).join(
        file_counts, _FILE_KEY
    )
    totals = (
        explicit_file_counts.groupBy("request_id")
        .agg(*sum_exprs)
        .union(whole_repo_totals.select("request_id", *_COUNTS))
    )
    statuses = decisions.select("request_id", "status")
    return statuses.join(totals, "request_id", "left").fillna(0, _COUNTS)
