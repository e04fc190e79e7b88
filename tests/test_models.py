"""Tests for the models on held-out rows, after a save/load round trip, and on degenerate input."""

import math
import random
from statistics import mean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from linemill.analyses.pageviews import filter_content_pages
from linemill.models import host_clusters, topics
from linemill.plans import comments, pageviews, weather, weblogs
from linemill.sources import warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import assert_same_rows, make_df, make_line_rows, write_warehouse

MODEL_QUERIES = [
    comments.comment_score_model,
    comments.subreddit_classifier,
    comments.comment_topics,
    pageviews.page_view_forecast,
    weather.tmin_estimate,
    weblogs.host_clusters,
]


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.01")


def replace_values_where(df, condition, col_name, value):
    return df.withColumn(col_name, when(condition, value).otherwise(col(col_name)))


def test_topics_recover_synthetic_vocabularies(spark, tmp_path):
    rng = random.Random(1)
    # Synthetic comments: each subreddit has a distinct vocabulary, plus one shared stop word.
    comment_rows = [
        (name, "the " + " ".join(f"{name}{rng.randrange(60)}" for _ in range(8)))
        for name in ("ant", "bee", "cat") * 200
    ]
    comment_rows += [("ant", None), ("mute", "...")]
    df = make_df(spark, comment_rows, "subreddit string, body string")
    rows = topics.discover_topics(df, str(tmp_path), topics=3).collect()
    for name in ("ant", "bee", "cat"):
        topic_shares = [row for row in rows if row.subreddit == name]
        top_topic = max(topic_shares, key=lambda row: row.share)
        assert sum(row.share for row in topic_shares) == pytest.approx(1)
        assert top_topic.share > 0.8
        assert len(top_topic.words) == 10 and all(
            word.startswith(name) for word in top_topic.words
        )
    assert {row.subreddit for row in rows} == {"ant", "bee", "cat"}
    assert (
        topics.compute_topic_shares(PipelineModel.load(f"{tmp_path}/model"), df).count()
        == 9
    )


def test_host_clusters(spark, sample, tmp_path):
    clustered_df = host_clusters.cluster_hosts(
        warehouse.stored_requests(spark, sample), str(tmp_path)
    )
    rows = clustered_df.collect()
    features = np.log1p(
        [(row.requests, row.paths, row.total_bytes / row.requests) for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.cluster for row in rows])
    groups = [features[labels == cluster] for cluster in range(4)]
    assert all(len(group) for group in groups)
    assert (
        sum(len(group) * group.var(axis=0).sum() for group in groups)
        < 0.4 * features.size
    )

    model = PipelineModel.load(f"{tmp_path}/model")
    assert_same_rows(
        host_clusters.assign_clusters(model, clustered_df.drop("cluster")), clustered_df
    )


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_warehouse(tmp_path)).collect() == []


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_edge_case_input_returns_finite_results(spark, tmp_path, query):
    rows = query(
        spark, write_warehouse(tmp_path, **generate_edge_case_tables())
    ).collect()
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


def test_models_handle_single_training_row(spark, tmp_path):
    lines = ['{"subreddit":"a","score":1}', '{"subreddit":"b","score":2}']
    warehouse_dir = write_warehouse(
        tmp_path,
        comment_lines=make_line_rows(lines, first_id=4),
        stored_requests=[(1, "only", None, None, None)],
    )
    assert_same_rows(
        comments.comment_score_model(spark, warehouse_dir), [(5, True, 0.0)]
    )
    assert_same_rows(
        comments.subreddit_classifier(spark, warehouse_dir), [(5, None, "a")]
    )
    assert_same_rows(
        weblogs.host_clusters(spark, warehouse_dir), [("only", 1, 0, 0, 0)]
    )


@pytest.mark.parametrize("kinds", [2, 3])
def test_fewer_distinct_feature_vectors_than_clusters(spark, tmp_path, kinds):
    requests = [(key, f"h{key}", None, "/", 10 ** (key % kinds)) for key in range(12)]
    clustered_df = weblogs.host_clusters(
        spark, write_warehouse(tmp_path, stored_requests=requests)
    )
    assert clustered_df.select("cluster").distinct().count() == kinds
    assert clustered_df.select("total_bytes", "cluster").distinct().count() == kinds
