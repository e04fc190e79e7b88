"""Cluster hosts by behavior to distinguish human visitors from crawlers, pollers and downloaders."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, lit, log1p

from linemill.analyses.traffic import host_profiles
from linemill.functions.statistics import has_multiple_values
from linemill.models.evaluation import report_quality
from linemill.storage.scratch import store

# Outliers can trap k-means in a local optimum, so restart while explained variance is below this ratio.
TARGET_CLUSTER_SCORE = 0.6
MAX_STARTS = 4
# A fit has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01


def cluster_hosts(
    requests: DataFrame,
    folder: str,
    num_clusters: int = 4,
    seed: int = 1,
    max_starts: int = MAX_STARTS,
    target_score: float = TARGET_CLUSTER_SCORE,
) -> DataFrame:
    """Return each host's `requests`, `total_bytes`, `paths` and assigned `cluster`.

    Runs k-means on the standardized logarithms of requests, paths and bytes per request. Saves the
    model to `folder/model` and reports the explained variance ratio. If all hosts have identical
    features, skips fitting and assigns them all to cluster 0.
    """
    profiles = host_profiles(requests).select(
        "host", "requests", "total_bytes", "paths"
    )
    hosts = store(profiles, differ=has_multiple_values(_behavior_features()))
    if not hosts.metrics["differ"]:
        return hosts.df.withColumn("cluster", lit(0))

    features_df = _with_behavior_features(hosts.df)
    scaler = StandardScaler(
        inputCol="behavior", outputCol="features", withMean=True
    ).fit(features_df)
    total_sum_of_squares = (hosts.rows - 1) * scaler.std.numNonzeros()
    models_by_score = {}
    for attempt in range(max_starts):
        kmeans = KMeans(
            k=num_clusters, seed=seed + attempt, predictionCol="cluster", tol=TOLERANCE
        )
        kmeans_model = kmeans.fit(scaler.transform(features_df))
        models_by_score[
            1 - kmeans_model.summary.trainingCost / total_sum_of_squares
        ] = kmeans_model
        if max(models_by_score) >= target_score:
            break
    model = PipelineModel([scaler, models_by_score[max(models_by_score)]])
    model.save(f"{folder}/model")
    metrics = {"hosts": hosts.rows, "explained_variance": max(models_by_score)}
    report_quality(requests.sparkSession, folder, metrics)
    return assign_clusters(model, hosts.df)


def assign_clusters(model: PipelineModel, hosts: DataFrame) -> DataFrame:
    """Add `cluster` to host profiles, using a fitted model or one from `PipelineModel.load`."""
    return model.transform(_with_behavior_features(hosts)).select(
        *hosts.columns, "cluster"
    )


def _behavior_features() -> Column:
    bytes_per_request = greatest("total_bytes", lit(0)) / col("requests")
    return array(log1p("requests"), log1p("paths"), log1p(bytes_per_request))


def _with_behavior_features(hosts: DataFrame) -> DataFrame:
    return hosts.withColumn("behavior", array_to_vector(_behavior_features()))
