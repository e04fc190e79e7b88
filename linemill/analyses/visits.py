"""Web sessionization: group each host's requests into sessions using an inactivity timeout."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from linemill.functions.numbers import integer_divide, sum_or_zero
from linemill.functions.text import strip_query_string
from linemill.functions.times import second_of_day
from linemill.graph.search import MAX_HOPS, hop_distances
from linemill.operators.ordering import with_previous
from linemill.storage.scratch import store

# Maximum inactivity gap within a session.
SESSION_GAP = timedelta(minutes=30)
SESSION_SCHEMA = "host string, started timestamp_ntz, ended timestamp_ntz, requests bigint, total_bytes bigint"


def sessions(requests: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session: `host`, `started`, `ended`, `requests` and `total_bytes`."""
    return merge_sessions(build_partial_sessions(requests, gap), gap)


def build_partial_sessions(
    requests: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate each host's requests into time buckets of width `gap` (at least one second).

    Requests in the same bucket always belong to the same session. Even a high-traffic host yields
    at most one row per bucket, which keeps a window partitioned by host cheap.
    """
    timestamp = col("datetime")
    time_bucket = integer_divide(second_of_day(timestamp), gap // timedelta(seconds=1))
    return (
        requests.dropna(subset=["host", "datetime"])
        .groupBy(
            "host", timestamp.cast("date").alias("day"), time_bucket.alias("stretch")
        )
        .agg(
            F.min("datetime").alias("started"),
            F.max("datetime").alias("ended"),
            count("*").alias("requests"),
            sum_or_zero("bytes").alias("total_bytes"),
        )
        .drop("day", "stretch")
    )


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most `gap` apart."""
    host_window = Window.partitionBy("host").orderBy("started")
    latest_end = F.max("ended").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (col("started") > latest_end + lit(gap)).alias("opens")
    return (
        partial_sessions.select("*", is_new_session)
        .withColumn("visit", count_if("opens").over(host_window))
        .groupBy("host", "visit")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("requests").alias("requests"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .drop("visit")
    )


def page_transitions(requests: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count direct transitions between different pages within a session: `src`, `dst`, `clicks`."""
    views = with_previous(
        _page_views(requests), ["host"], ["datetime", "request_id"], ["page"]
    )
    is_same_session = col("datetime") <= col("previous.datetime") + lit(gap)
    return (
        views.filter(is_same_session & (col("previous.page") != col("page")))
        .groupBy(col("previous.page").alias("src"), col("page").alias("dst"))
        .agg(count("*").alias("clicks"))
    )


def click_depths(
    requests: DataFrame, home: str = "/", max_clicks: int = MAX_HOPS
) -> DataFrame:
    """Return each `page`, its `depth` in observed clicks from `home`, and its predecessor `via`.

    `depth` and `via` are null for pages not reachable within `max_clicks`.
    """
    links = store(page_transitions(requests).drop("clicks")).df
    depths = hop_distances(links, home, max_clicks).select(
        col("node").alias("page"), col("dist").alias("depth"), col("pred").alias("via")
    )
    return _page_views(requests).select("page").distinct().join(depths, "page", "left")


def _page_views(requests: DataFrame) -> DataFrame:
    valid_df = requests.dropna(subset=["host", "datetime", "path"])
    return valid_df.select(
        "host", "datetime", "request_id", strip_query_string("path").alias("page")
    )
