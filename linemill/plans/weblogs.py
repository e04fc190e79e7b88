"""Queries over web server logs and the stored request table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linemill.analyses import correlation, traffic, visits
from linemill.loads.requests import RequestTable
from linemill.loads.retention import RequestArchive
from linemill.models.host_clusters import cluster_hosts
from linemill.plans.parsed_sql import REQUESTS_CTE
from linemill.sources import warehouse
from linemill.sources.external import ExternalStore
from linemill.storage import files
from linemill.storage.scratch import new_scratch_path
from linemill.streaming.weblogs import (
    HostSessionStream,
    HourlyTrafficStream,
    LogCorrelationStream,
)

CUTOFFS = (
    datetime(2024, 5, 10, 12),
    datetime(2024, 5, 20, 12),
    datetime(2024, 5, 20, 12),
)
R = "nullif(corr(requests, total_bytes), 'NaN')"
REPORTED_R = f"round({R}, 6) AS r, round({R} ** 2, 6) AS r2"
TOTAL_BYTES = "CAST(coalesce(sum(bytes), 0) AS BIGINT)"


def log_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate per-host request counts and total bytes from raw server logs."""
    return correlation.request_byte_correlation(
        warehouse.logged_requests(spark, folder)
    )


LOG_CORRELATION_SQL = f"WITH {REQUESTS_CTE} SELECT {REPORTED_R} FROM logged_hosts"


def table_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate per-host request counts and total bytes from a table in an external store."""
    requests = ExternalStore("parquet").read(spark, folder, "stored_requests")
    return correlation.request_byte_correlation(requests)


TABLE_CORRELATION_SQL = f"WITH {REQUESTS_CTE} SELECT {REPORTED_R} FROM stored_hosts"


def daily_table_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily request/byte correlation and its six underlying sums."""
    return correlation.daily_correlation(warehouse.stored_requests(spark, folder))


MOMENT_SUMS = """count(*) AS hosts, CAST(sum(requests) AS BIGINT) AS sum_x,
    CAST(sum(total_bytes) AS BIGINT) AS sum_y, sum(requests ** 2) AS sum_xx,
    sum(total_bytes ** 2) AS sum_yy, sum(CAST(requests AS DOUBLE) * total_bytes) AS sum_xy"""

DAILY_TABLE_CORRELATION_SQL = f"""
WITH daily AS (
    SELECT CAST(datetime AS DATE) AS day, host, count(*) AS requests, {TOTAL_BYTES} AS total_bytes
    FROM stored_requests WHERE host IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
)
SELECT day, {MOMENT_SUMS}, {R} AS r, r * r AS r2 FROM daily GROUP BY day"""


def host_bytes_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of total bytes on request count and predict each host's bytes."""
    return correlation.bytes_regression(warehouse.stored_requests(spark, folder))


HOST_BYTES_REGRESSION_SQL = f"""
WITH {REQUESTS_CTE}
SELECT *, nullif(regr_slope(total_bytes, requests) OVER (), 'NaN') AS slope,
    regr_intercept(total_bytes, requests) OVER () AS intercept,
    intercept + slope * requests AS expected_bytes
FROM stored_hosts"""


def host_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the leave-one-out correlation to measure each host's influence."""
    return correlation.host_influence(warehouse.stored_requests(spark, folder))


HOST_INFLUENCE_SQL = f"""
WITH {REQUESTS_CTE}
SELECT *, nullif(corr(requests, total_bytes) OVER (
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
), 'NaN') AS r_without
FROM stored_hosts"""


def host_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute request count, total bytes, distinct path count and first/last seen times per host."""
    return traffic.host_profiles(warehouse.stored_requests(spark, folder))


HOST_TOTALS_SQL = f"""
SELECT host, count(*) AS requests, {TOTAL_BYTES} AS total_bytes, count(DISTINCT path) AS paths,
    min(datetime) AS first_seen, max(datetime) AS last_seen
FROM stored_requests WHERE host IS NOT NULL GROUP BY host"""


def host_traffic_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare new log traffic with stored history and label each host new, lost or returning."""
    stored_requests = warehouse.stored_requests(spark, folder)
    return traffic.traffic_change(
        stored_requests, warehouse.logged_requests(spark, folder)
    )


HOST_TRAFFIC_CHANGE_SQL = f"""
WITH {REQUESTS_CTE},
earlier AS (
    SELECT host, count(*) AS n, {TOTAL_BYTES} AS total FROM stored_requests
    WHERE host IS NOT NULL AND bytes IS NOT NULL GROUP BY host
),
later AS (SELECT host, count(*) AS n, {TOTAL_BYTES} AS total FROM logged_once GROUP BY host)
SELECT host, coalesce(earlier.n, 0) AS old_requests, coalesce(earlier.total, 0) AS old_bytes,
    coalesce(later.n, 0) AS new_requests, coalesce(later.total, 0) AS new_bytes,
    CASE WHEN earlier.n IS NULL THEN 'new' WHEN later.n IS NULL THEN 'lost'
        ELSE 'returning' END AS status
FROM earlier FULL JOIN later USING (host)"""


def path_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate requests, distinct hosts and bandwidth per path, ignoring query strings."""
    return traffic.page_traffic(warehouse.stored_requests(spark, folder))


PATH_TRAFFIC_SQL = f"""
SELECT split_part(path, '?', 1) AS page, count(*) AS requests, count(DISTINCT host) AS hosts,
    {TOTAL_BYTES} AS total_bytes, total_bytes / nullif(sum(total_bytes) OVER (), 0) AS byte_share
FROM stored_requests WHERE path IS NOT NULL GROUP BY page"""


def approx_distinct_hosts(
    spark: SparkSession, folder: str, keep: str | None = None
) -> DataFrame:
    """Estimate distinct hosts for each day and its trailing week from saved daily sketches."""
    return traffic.trailing_distinct_hosts(_build_host_sketches(spark, folder, keep))


def approx_weekly_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct hosts per calendar week from saved daily sketches."""
    return traffic.distinct_hosts_by_period(_build_host_sketches(spark, folder), "week")


def _build_host_sketches(
    spark: SparkSession, folder: str, keep: str | None = None
) -> DataFrame:
    requests = warehouse.stored_requests(spark, folder)
    source_path = files.qualify_path(spark, warehouse.path(folder, "stored_requests"))
    return traffic.save_host_sketches(
        requests, keep or new_scratch_path(spark, "host-sketches"), source_path
    )


def approx_response_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of response size per day."""
    return traffic.response_size_quantiles(warehouse.stored_requests(spark, folder))


def host_clusters(
    spark: SparkSession, folder: str, keep: str | None = None
) -> DataFrame:
    """Cluster hosts by behavior to separate readers from crawlers, pollers and bulk downloaders."""
    requests = warehouse.stored_requests(spark, folder)
    return cluster_hosts(requests, keep or new_scratch_path(spark, "clusters"))


def host_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each host's requests, splitting on inactivity gaps longer than 30 minutes."""
    return visits.sessions(warehouse.stored_requests(spark, folder))


HOST_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, datetime - lag(datetime) OVER (PARTITION BY host ORDER BY datetime)
        > INTERVAL 30 MINUTE AS opens
    FROM stored_requests WHERE host IS NOT NULL AND datetime IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host ORDER BY datetime) AS visit
    FROM marked
)
SELECT host, min(datetime) AS started, max(datetime) AS ended, count(*) AS requests,
    {TOTAL_BYTES} AS total_bytes
FROM numbered GROUP BY host, visit"""


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the site's navigation graph by counting direct page-to-page transitions."""
    return visits.page_transitions(warehouse.stored_requests(spark, folder))


TRANSITIONS = """
page_views AS (
    SELECT split_part(path, '?', 1) AS page, lag(page) OVER by_time AS src,
        datetime - lag(datetime) OVER by_time AS pause
    FROM stored_requests WHERE host IS NOT NULL AND datetime IS NOT NULL AND path IS NOT NULL
    WINDOW by_time AS (PARTITION BY host ORDER BY datetime, request_id)
),
transitions AS MATERIALIZED (
    SELECT src, page AS dst, count(*) AS clicks FROM page_views
    WHERE pause <= INTERVAL 30 MINUTE AND src <> page GROUP BY ALL
)"""

PAGE_TRANSITIONS_SQL = f"WITH {TRANSITIONS} SELECT * FROM transitions"


def site_click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's click depth from the home page using observed transitions."""
    return visits.click_depths(warehouse.stored_requests(spark, folder))


SITE_CLICK_DEPTH_SQL = f"""
WITH RECURSIVE {TRANSITIONS},
walks AS (
    SELECT '/' AS page, 0 AS depth, CAST(NULL AS VARCHAR) AS via
    UNION
    SELECT dst, depth + 1, src FROM walks JOIN transitions ON src = page WHERE depth < 6
),
nearest AS (
    SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY page ORDER BY depth, via) = 1
)
SELECT page, depth, via
FROM (SELECT DISTINCT page FROM page_views) LEFT JOIN nearest USING (page)"""


def request_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the server logs into a copy of the stored request table and return the result."""
    target = RequestTable(spark, new_scratch_path(spark, "requests"))
    target.start_from(warehouse.stored_requests(spark, folder))
    target.load(warehouse.table(spark, folder, "access_log_lines"))
    return target.requests.read()


REQUEST_TABLE_LOAD_SQL = f"""
WITH {REQUESTS_CTE}
SELECT * FROM stored_requests WHERE request_id NOT IN (SELECT line_id FROM logged)
UNION ALL
SELECT * FROM logged_once"""


def stream_log_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the request/byte correlation incrementally from a stream of log lines."""
    job = LogCorrelationStream(spark, new_scratch_path(spark, "hosts"))
    return job.backfill(warehouse.path(folder, "access_log_lines"))


STREAM_LOG_CORRELATION_SQL = f"""
WITH {REQUESTS_CTE}
SELECT count(*) AS hosts, (SELECT count(*) FROM logged) AS requests, {REPORTED_R}
FROM logged_hosts"""


def stream_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate requests and bytes per hour from a stream with late and redelivered lines."""
    job = HourlyTrafficStream(spark, new_scratch_path(spark, "hours"))
    return job.backfill(warehouse.path(folder, "access_log_lines"))


STREAM_HOURLY_TRAFFIC_SQL = f"""
WITH {REQUESTS_CTE}
SELECT date_trunc('hour', datetime) AS hour_start, count(*) AS requests,
    {TOTAL_BYTES} AS total_bytes
FROM logged_once WHERE datetime IS NOT NULL GROUP BY hour_start"""


def stream_host_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize a request stream, merging sessions when a late request closes the gap."""
    job = HostSessionStream(spark, new_scratch_path(spark, "sessions"))
    return job.backfill(warehouse.path(folder, "stored_requests"))


STREAM_HOST_SESSIONS_SQL = HOST_SESSIONS_SQL


def host_request_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find each host's busiest 60-second window to detect request floods and choose a rate limit."""
    return traffic.busiest_minutes(warehouse.stored_requests(spark, folder))


HOST_REQUEST_BURSTS_SQL = """
WITH windows AS (
    SELECT host, datetime AS started, count(*) OVER w AS requests,
        CAST(coalesce(sum(bytes) OVER w, 0) AS BIGINT) AS total_bytes
    FROM stored_requests WHERE host IS NOT NULL AND datetime IS NOT NULL
    WINDOW w AS (
        PARTITION BY host ORDER BY epoch_us(datetime)
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING)
)
FROM windows QUALIFY row_number() OVER (PARTITION BY host ORDER BY requests DESC, started) = 1"""


def request_table_retention(
    spark: SparkSession, folder: str, cutoffs: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Return a copy of the request table with expired requests rolled up into daily totals."""
    archive = RequestArchive(spark, new_scratch_path(spark, "retention"))
    archive.start_from(warehouse.stored_requests(spark, folder))
    for cutoff in cutoffs:
        archive.expire(cutoff)
    archive.free_superseded()
    return archive.read()


REQUEST_TABLE_RETENTION_SQL = f"""
SELECT request_id, host, CAST(datetime AS DATE) AS day, CAST(1 AS BIGINT) AS requests, bytes
FROM stored_requests WHERE datetime IS NULL OR datetime >= '{CUTOFFS[-1]}'
UNION ALL
SELECT NULL, host, CAST(datetime AS DATE), count(*), {TOTAL_BYTES}
FROM stored_requests WHERE datetime < '{CUTOFFS[-1]}' GROUP BY 2, 3"""
