"""Website traffic by host, page and day."""

import hashlib
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    minute,
    sequence,
    trunc,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from linemill.functions.numbers import sum_or_zero, to_wide_integer
from linemill.functions.text import strip_query_string
from linemill.operators.joins import HotKeys
from linemill.operators.ranking import get_top_n_per_group
from linemill.storage import files
from linemill.storage.scratch import store

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HOST_SKETCH_PRECISION = 14
# A KLL sketch of this size has a rank error of about 0.04%.
SIZE_SKETCH_ITEMS = 8_192
SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def with_day(requests: DataFrame) -> DataFrame:
    """Drop requests with a null timestamp and add the date as `day`."""
    valid_requests = requests.filter(F.col("datetime").isNotNull())
    return valid_requests.withColumn("day", F.col("datetime").cast("date"))


def host_volumes(requests: DataFrame, *group_keys: str) -> DataFrame:
    """Return `requests` and `total_bytes` per `host` and `group_keys`. Supports streaming."""
    return (
        requests.filter(F.col("host").isNotNull())
        .groupBy(*group_keys, "host")
        .agg(count("*").alias("requests"), sum_or_zero("bytes").alias("total_bytes"))
    )


def host_profiles(requests: DataFrame) -> DataFrame:
    """Return volumes, distinct `paths`, and first and last seen timestamps per `host`."""
    return (
        requests.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("requests"),
            sum_or_zero("bytes").alias("total_bytes"),
            count_distinct("path").alias("paths"),
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
        )
    )


def traffic_change(stored_requests: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each host's old and new volumes and its status: `new`, `lost` or `returning`.

    Log lines without a size do not count as requests, so stored requests without one are also
    ignored. Redelivered log lines are deduplicated.
    """
    old = stored_requests.select("host", F.col("bytes").alias("old")).dropna()
    new = (
        logs.select("line_id", "host", F.col("bytes").alias("new"))
        .distinct()
        .drop("line_id")
    )
    hosts = (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy("host")
        .agg(
            count("old").alias("old_requests"),
            sum_or_zero("old").alias("old_bytes"),
            count("new").alias("new_requests"),
            sum_or_zero("new").alias("new_bytes"),
        )
    )
    status = (
        when(F.col("old_requests") == 0, "new")
        .when(F.col("new_requests") == 0, "lost")
        .otherwise("returning")
    )
    return hosts.withColumn("status", status)


def page_traffic(requests: DataFrame) -> DataFrame:
    """Return `requests`, distinct `hosts`, `total_bytes` and site-wide `byte_share` per `page`."""
    per_page = (
        requests.filter(F.col("path").isNotNull())
        .groupBy(strip_query_string("path").alias("page"))
        .agg(
            count("*").alias("requests"),
            count_distinct("host").alias("hosts"),
            sum_or_zero("bytes").alias("total_bytes"),
        )
    )
    pages = store(
        per_page, site_bytes=sum_or_zero(to_wide_integer("total_bytes")).cast("double")
    )
    byte_share = try_divide("total_bytes", lit(pages.metrics["site_bytes"]))
    return pages.df.withColumn("byte_share", byte_share)


def busiest_minutes(requests: DataFrame) -> DataFrame:
    """Return `started`, `requests` and `total_bytes` of the busiest 60-second window per `host`.

    A window can start at any request, and ties go to the earliest. Requests from non-skewed hosts
    are shuffled once. Only hot keys that would overload a task are also partitioned by minute.
    """
    valid_requests = requests.dropna(subset=["host", "datetime"]).select(
        "host", "datetime", "bytes"
    )
    non_skewed, skewed = HotKeys(valid_requests, ["host"]).separate(valid_requests)
    return _busiest(_windows_by_host(non_skewed)).unionByName(
        _busiest(_windows_by_minute(skewed))
    )


def _windows_by_host(requests: DataFrame) -> DataFrame:
    """Return each host's peak windows, so that only those need re-sorting to break ties."""
    # Cast sizes to the wider type after the shuffle to keep shuffled rows small.
    measures = {"n": lit(1), "size": to_wide_integer(zeroifnull("bytes"))}
    windows = _with_window_sums(
        requests.repartition("host").withColumns(measures), "host"
    )
    max_requests = F.max("requests").over(Window.partitionBy("host"))
    return windows.withColumn("most", max_requests).filter("requests = most")


def _windows_by_minute(requests: DataFrame) -> DataFrame:
    """Compute window sums per host and timestamp from its minute bucket and the following one."""
    per_timestamp = requests.groupBy("host", "datetime").agg(
        count("*").alias("n"), sum_or_zero(to_wide_integer("bytes")).alias("size")
    )
    replicated = per_timestamp.withColumn("own", explode(lit([True, False])))
    event_ts = F.col("datetime")
    bucket_ts = when(F.col("own"), event_ts).otherwise(
        event_ts - lit(timedelta(minutes=1))
    )
    bucket = {
        "day": bucket_ts.cast("date"),
        "hour": hour(bucket_ts),
        "minute": minute(bucket_ts),
    }
    partitioned = replicated.repartition("host", *bucket.values()).withColumns(bucket)
    return _with_window_sums(partitioned, "host", *bucket).filter("own")


def _with_window_sums(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Add `requests` and `total_bytes`: per-group sums of `n` and `size` over the next 60 seconds.

    Each is the reverse running sum from the row's timestamp minus the one from a minute later.
    Running sums take one pass, whereas Spark would recompute a sliding frame for every row.
    """
    spec = f"PARTITION BY {', '.join(partition_keys)} ORDER BY datetime DESC"

    def sum_from(col: str, bound: str) -> Column:
        return expr(
            f"sum({col}) OVER ({spec} RANGE BETWEEN UNBOUNDED PRECEDING AND {bound})"
        )

    window_sums = {
        name: sum_from(col, "CURRENT ROW")
        - zeroifnull(sum_from(col, "INTERVAL 1 MINUTE PRECEDING"))
        for name, col in (("requests", "n"), ("total_bytes", "size"))
    }
    return df.withColumns(window_sums)


def _busiest(windows: DataFrame) -> DataFrame:
    return get_top_n_per_group(
        windows, ["host"], [desc("requests"), "datetime"], 1
    ).select(
        "host",
        F.col("datetime").alias("started"),
        "requests",
        F.col("total_bytes").cast("bigint"),
    )


def save_host_sketches(
    requests: DataFrame, path: str, load_id: str | None = None
) -> DataFrame:
    """Add exact `requests` and an HLL `sketch` of hosts per `day` to `path`; return all saved rows.

    Sketches are mergeable and take at most 16 KB each, so distinct hosts can be estimated for any
    date range without the raw requests, even if a day spans several loads. A load overwrites an
    earlier one with the same `load_id`, which defaults to a content hash of the input rows.
    """
    # Hash the host first: the sketch would ignore the empty string, which is a valid host.
    sketch = hll_sketch_agg(xxhash64("host"), HOST_SKETCH_PRECISION)
    by_day = with_day(requests.filter(F.col("host").isNotNull())).groupBy("day")
    sketches = by_day.agg(count("*").alias("requests"), sketch.alias("sketch"))
    spark = requests.sparkSession
    load_id = load_id or str(
        requests.agg(F.sum(to_wide_integer(xxhash64(*requests.columns)))).first()[0]
    )
    digest = hashlib.sha256(load_id.encode()).hexdigest()
    with files.replacing(spark, f"{path}/load={digest}") as staging_path:
        sketches.write.parquet(staging_path)
    return spark.read.schema(sketches.schema).parquet(path).select(sketches.columns)


def trailing_distinct_hosts(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct hosts per `day` and over the trailing `days` from the saved sketches."""
    same_day = F.col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            F.sum(when(same_day, F.col("requests"))).alias("requests"),
            hll_sketch_estimate(hll_union_agg(when(same_day, F.col("sketch")))).alias(
                "hosts"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"hosts_{days}d"),
        )
        .filter(F.col("requests").isNotNull())
    )


def distinct_hosts_by_period(sketches: DataFrame, period: str) -> DataFrame:
    """Roll up sketches to requests and estimated distinct hosts per `week`, `month` or `year`."""
    return sketches.groupBy(trunc("day", period).alias("period_start")).agg(
        F.sum("requests").alias("requests"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("hosts"),
    )


def response_size_quantiles(requests: DataFrame) -> DataFrame:
    """Return the count of `requests` with a size and approximate size quantiles per `day`.

    Each quantile is a size observed on that day.
    """
    by_day = with_day(requests.filter(F.col("bytes").isNotNull())).groupBy("day")
    sketches = by_day.agg(
        count("*").alias("requests"),
        kll_sketch_agg_bigint("bytes", SIZE_SKETCH_ITEMS).alias("sketch"),
    )
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(probability))
        for name, probability in SIZE_QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")
