"""Test result completeness and partition balance on synthetic data larger than the samples."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from linemill.analyses import temperature
from linemill.graph import communities
from linemill.models import topics
from linemill.models.page_forecast import forecast_latest_day
from linemill.models.subreddit_classifier import SubredditClassifier
from linemill.operators.ranking import get_max_rows_with_ties
from linemill.plans import comments, links
from linemill.sources import warehouse
from linemill.storage.scratch import store
from tests.support import assert_same_rows, make_df


def readings(spark, count, station="'hot'", high="id", low="id"):
    def make_observations(observation_type, value_expr):
        return spark.range(count).selectExpr(
            f"string({station}) AS station",
            "'20240101' AS date",
            f"'{observation_type}' AS observation",
            f"int({value_expr}) AS value",
            "string(NULL) AS qflag",
        )

    return make_observations("TMAX", high).union(make_observations("TMIN", low))


def count_rows_per_partition(df) -> list[int]:
    return [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_skewed_station_day_pairs_are_balanced_across_partitions(
    spark, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    skewed_df = readings(spark, 8000).union(readings(spark, 300_000, station="id"))
    partition_sizes = count_rows_per_partition(
        temperature.distinct_pairs(
            store(temperature.count_temperature_values(skewed_df))
        )
    )
    assert sum(partition_sizes) == 8000**2 + 300_000
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("outlier, expected", [(0, 0), (10**7, 199_999)])
def test_unusual_ranges_generates_only_outlier_pairs(spark, outlier, expected):
    high = f"id + 1000000 + if(id = 0, {outlier}, 0)"
    low = f"id - if(id = 0, {outlier}, 0)"
    outliers_df = temperature.unusual_ranges(
        readings(spark, 100_000, high=high, low=low)
    )
    assert outliers_df.count() == expected


@pytest.mark.usefixtures("either_join")
def test_million_tied_rows_do_not_cause_partition_skew(spark):
    tied_df = spark.range(10**6, numPartitions=8).selectExpr(
        "'hour' AS key", "5 AS views", "id"
    )
    partition_sizes = count_rows_per_partition(
        get_max_rows_with_ties(tied_df, ["key"], "views")
    )
    assert sum(partition_sizes) == 10**6 and max(partition_sizes) < 500_000


def test_classifier_predicts_subreddit_from_rarest_words(spark):
    common = " ".join(f"w{n}" for n in range(140_000))
    rows = [
        (name, body)
        for name in ("ant", "bee")
        for body in (common, common, f"only{name}")
    ]
    comments_df = make_df(spark, rows, "subreddit string, body string")
    predictions_df = SubredditClassifier.fit(comments_df, len(rows)).predict(
        comments_df.filter("length(body) < 9")
    )
    assert_same_rows(predictions_df.drop("body"), [("ant", "ant"), ("bee", "bee")])


def test_subreddit_with_only_rare_words_has_topics(spark, tmp_path):
    bodies = [" ".join(f"w{i}x{n}" for n in range(1000)) for i in range(25)]
    rows = [("big", body) for body in bodies * 4] + [("tiny", "seldom")]
    comments_df = make_df(spark, rows, "subreddit string, body string")
    topics_df = topics.discover_topics(comments_df, str(tmp_path), topics=2, passes=2)
    assert_same_rows(
        topics_df.groupBy("subreddit").sum("share"), [("big", 1.0), ("tiny", 1.0)]
    )


def test_forecast_handles_gap_in_history(spark, tmp_path):
    days = [date(2024, 1, 1) + timedelta(n) for n in (*range(22), 30)]
    rows = [
        (f"{day:%Y%m%d}-{h:02}0000", "A", 900 * (h > 11))
        for day in days
        for h in range(24)
    ]
    pageviews_df = make_df(spark, rows, "hour_key string, title string, views bigint")
    forecast_df = forecast_latest_day(pageviews_df, str(tmp_path))
    assert_same_rows(
        forecast_df, [("A", h, 900 * (h > 11), 900.0 * (h > 11)) for h in range(24)]
    )


def test_community_detection_stops_when_modularity_converges(
    spark, data_dir, monkeypatch
):
    original_sweep = communities._sweep
    sweep_results = []
    monkeypatch.setattr(
        communities,
        "_sweep",
        lambda *args: sweep_results.append(original_sweep(*args)) or sweep_results[-1],
    )
    profile_df = links.link_community_profile(spark, str(data_dir / "sf0.01"))
    modularities = [result.metrics["modularity"] for result in sweep_results]
    assert modularities[-1] > 0.5 and modularities[-1] - modularities[-3] < 0.004
    assert profile_df.agg(F.sum("modularity")).first()[0] == pytest.approx(
        modularities[-1], abs=0.01
    )


def test_outlier_pairs_are_written_by_multiple_tasks(spark, settings, monkeypatch):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stored_tables = []

    def store_spy(*args, **kwargs):
        stored_tables.append(store(*args, **kwargs))
        return stored_tables[-1]

    monkeypatch.setattr(temperature, "store", store_spy)
    temperature.unusual_ranges(readings(spark, 600, high="id + 100"))
    (pairs_table,) = (table for table in stored_tables if "tenths" in table.df.columns)
    rows_per_file = pairs_table.df.groupBy(input_file_name()).count().collect()
    assert max(count for _, count in rows_per_file) < pairs_table.rows / 2
