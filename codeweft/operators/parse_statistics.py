"""Parser workload statistics, computed from the output of ``decode_complete_metadata``."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft import schemas
from codeweft.operators.ordering import latest_per_key
from codeweft.storage.scratch import materialize_with_metric

SIZE_COLUMNS = ("file_size_bytes", *schemas.FILE_TOTALS)
EDGE_SHARE_COLUMNS = {
    f"{family}_share": schemas.EDGE_TOTALS[family] for family in ("cfg", "dfg", "call")
}
# IDs end in a hex hash digit, so these suffixes hold out about 3/16 of the files.
HOLDOUT_SUFFIXES = ("0", "1", "2")
SLOW_FACTOR = 3
# A tree has one fewer edge than nodes; regularization stabilizes the fit on such collinear features.
_RIDGE_PENALTY = 1e-9
_LARGEST_FINITE_LOG = 700.0


def estimate_duration_quantiles(metadata: DataFrame) -> DataFrame:
    """Estimate each repository's median and tail parse durations from mergeable sketches."""
    valid_records = metadata.where(
        "parse_status = 'success' AND parse_duration_ms >= 0"
    )
    repo_stats = valid_records.groupBy("repo_id").agg(
        F.expr("count(*) AS records"),
        F.percentile_approx("parse_duration_ms", [0.5, 0.9, 0.99], 10_000).alias("at"),
        F.max("parse_duration_ms").alias("max_ms"),
    )
    return repo_stats.selectExpr(
        "repo_id",
        "records",
        "at[0] AS p50_ms",
        "at[1] AS p90_ms",
        "at[2] AS p99_ms",
        "max_ms",
    )


def predict_durations(metadata: DataFrame) -> DataFrame:
    """Fit parse duration to size features, then score the holdout files and flag slow parses.

    The model is a power law: a least-squares regression of log duration on log sizes. The split
    is by file rather than by record, so republished copies cannot leak into the training set.
    """
    valid_records = metadata.where("parse_status = 'success'").where(
        F.least("parse_duration_ms", *SIZE_COLUMNS) >= 0
    )
    is_holdout = F.right("file_id", F.lit(1)).isin(*HOLDOUT_SUFFIXES)
    id_columns = ["partition_no", "record_offset", "file_id"]
    samples = valid_records.selectExpr(
        *id_columns, "parse_duration_ms AS actual_ms", *SIZE_COLUMNS
    )
    samples, training_count = materialize_with_metric(samples, F.count_if(~is_holdout))
    log_duration = (
        _fit_log_duration(samples.where(~is_holdout)) if training_count else F.lit(0.0)
    )
    clamped = F.least(F.greatest(log_duration, F.lit(0.0)), F.lit(_LARGEST_FINITE_LOG))
    return (
        samples.where(is_holdout)
        .withColumn("predicted_ms", F.expm1(clamped))
        .withColumn("is_slow", F.col("actual_ms") > SLOW_FACTOR * F.col("predicted_ms"))
        .drop(*SIZE_COLUMNS)
    )


def _fit_log_duration(training: DataFrame) -> Column:
    features = [F.log1p(name) for name in SIZE_COLUMNS]
    examples = training.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.log1p("actual_ms").alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, F.lit(model.intercept))


def cluster_shapes(
    metadata: DataFrame, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Cluster files by k-means on their control-flow, data-flow and call edges per node."""
    valid_records = metadata.where(
        "parse_status = 'success' AND total_nodes > 0"
    ).where(F.least(*schemas.EDGE_TOTALS.values()) >= 0)
    share_exprs = (
        f"{total_column} / total_nodes AS {name}"
        for name, total_column in EDGE_SHARE_COLUMNS.items()
    )
    edge_shares = valid_records.selectExpr("file_id", "arrival", *share_exprs)
    latest = latest_per_key(edge_shares, ["file_id"], ["arrival"])
    features = F.struct(*EDGE_SHARE_COLUMNS)
    files, features_differ = materialize_with_metric(
        latest.drop("arrival"), F.min(features) < F.max(features)
    )
    if not features_differ:
        return files.withColumn("cluster_id", F.lit(0))
    points = files.withColumn("features", array_to_vector(F.array(*EDGE_SHARE_COLUMNS)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, predictionCol="cluster_id"
    ).fit(points)
    return model.transform(points).drop("features")
