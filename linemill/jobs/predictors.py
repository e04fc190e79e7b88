"""Batch inference over a warehouse with saved models, keyed by the name of the training query."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from linemill.analyses.stations import daily_observation_means
from linemill.analyses.temperature import HIGH, LOW
from linemill.analyses.traffic import host_profiles
from linemill.models import comment_score, daily_low, host_clusters, topics
from linemill.models.subreddit_classifier import SubredditClassifier
from linemill.sources import warehouse


def score_chances(spark: SparkSession, model: str, folder: str) -> DataFrame:
    comments = warehouse.comments(spark, folder, "strict")
    predictions = comment_score.score_comments(
        PipelineModel.load(f"{model}/model"), comments
    )
    return predictions.select("line_id", "probability")


def suggested_subreddits(spark: SparkSession, model: str, folder: str) -> DataFrame:
    comments = warehouse.comments(spark, folder, "strict")
    return (
        SubredditClassifier.load(spark, model)
        .predict(comments)
        .select("line_id", "predicted")
    )


def topic_mixes(spark: SparkSession, model: str, folder: str) -> DataFrame:
    comments = warehouse.read_comment_texts(spark, folder)
    return topics.compute_topic_shares(PipelineModel.load(f"{model}/model"), comments)


def clustered_hosts(spark: SparkSession, model: str, folder: str) -> DataFrame:
    hosts = host_profiles(warehouse.stored_requests(spark, folder))
    return host_clusters.assign_clusters(PipelineModel.load(f"{model}/model"), hosts)


def estimated_lows(spark: SparkSession, model: str, folder: str) -> DataFrame:
    daily_means = daily_observation_means(
        warehouse.readings(spark, folder), (HIGH, LOW)
    ).dropna(subset="temp_max")
    return daily_low.estimate_lows(
        daily_low.load_station_regressions(spark, model), daily_means
    )


PREDICTORS = {
    "comment_score_model": score_chances,
    "subreddit_classifier": suggested_subreddits,
    "comment_topics": topic_mixes,
    "host_clusters": clustered_hosts,
    "tmin_estimate": estimated_lows,
}
