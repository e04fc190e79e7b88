"""Raw feed ingestion and validation. Each ingest function returns the typed table it writes."""

from pyspark.sql import DataFrame, SparkSession

from linemill.loads import ingest, validation
from linemill.plans.parsed_sql import (
    COMMENTS_CTE,
    LINKS_CTE,
    PAGECOUNTS_CTE,
    READINGS_CTE,
    REQUESTS_CTE,
)
from linemill.sources import warehouse
from linemill.storage.scratch import new_scratch_path


def comments_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest comment JSON into a typed table with validity flags for strict and coerced parsing."""
    lines = warehouse.table(spark, folder, "comment_lines")
    return ingest.ingest(
        lines, ingest.COMMENTS, new_scratch_path(spark, "comments")
    ).rows


COMMENTS_INGEST_SQL = f"""
WITH {COMMENTS_CTE}
SELECT line_id, subreddit, author, score, strict_ok, coerced_ok
FROM comments WHERE strict_ok OR coerced_ok"""


def pagecounts_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest hourly page-count files into a typed table."""
    lines = warehouse.table(spark, folder, "pagecount_lines")
    return ingest.ingest(
        lines, ingest.PAGECOUNTS, new_scratch_path(spark, "pagecounts")
    ).rows


PAGECOUNTS_INGEST_SQL = f"WITH {PAGECOUNTS_CTE} SELECT * FROM pagecounts"


def weather_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest eight-column weather CSV files into a typed table, retaining malformed rows."""
    lines = warehouse.table(spark, folder, "weather_lines")
    return ingest.ingest(lines, ingest.WEATHER, new_scratch_path(spark, "weather")).rows


WEATHER_INGEST_SQL = f"WITH {READINGS_CTE} SELECT * EXCLUDE (file_name) FROM readings"


def access_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest web server access logs into a typed table of requests."""
    lines = warehouse.table(spark, folder, "access_log_lines")
    return ingest.ingest(
        lines, ingest.ACCESS_LOG, new_scratch_path(spark, "access-log")
    ).rows


ACCESS_LOG_INGEST_SQL = f"WITH {REQUESTS_CTE} SELECT * FROM logged"


def links_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the adjacency file into typed adjacency lists and also write an edge table."""
    lines = warehouse.table(spark, folder, "link_lines")
    return ingest.ingest_links(lines, new_scratch_path(spark, "links")).rows


LINKS_INGEST_SQL = f"WITH {LINKS_CTE} SELECT * FROM adjacency"


def input_validation(spark: SparkSession, folder: str, fail: bool = False) -> DataFrame:
    """Count accepted and rejected lines per feed and file, and quarantine the rejected lines."""
    feeds = {name: warehouse.table(spark, folder, name) for name in validation.CHECKS}
    return validation.validate(feeds, new_scratch_path(spark, "quarantine"), fail)


CHECKED = f"""{COMMENTS_CTE}, {PAGECOUNTS_CTE}, {READINGS_CTE}, {REQUESTS_CTE}, {LINKS_CTE},
complete_readings AS (
    SELECT line_id FROM readings
    WHERE station IS NOT NULL AND date IS NOT NULL AND observation IS NOT NULL AND value IS NOT NULL
),
checked AS (
    SELECT 'comment_lines' AS feed, *, line_id IN (SELECT line_id FROM coerced_comments) AS ok
    FROM comment_lines
    UNION ALL
    SELECT 'pagecount_lines', *, line_id IN (SELECT line_id FROM pagecounts) FROM pagecount_lines
    UNION ALL
    SELECT 'weather_lines', *, line_id IN (SELECT line_id FROM complete_readings) FROM weather_lines
    UNION ALL
    SELECT 'access_log_lines', *, line_id IN (SELECT line_id FROM logged) FROM access_log_lines
    UNION ALL
    SELECT 'link_lines', *, line_id IN (SELECT line_id FROM adjacency) FROM link_lines
)"""

INPUT_VALIDATION_SQL = f"""
WITH {CHECKED}
SELECT feed, file_name, count(*) AS lines, count(*) FILTER (ok) AS accepted,
    count(*) FILTER (NOT ok) AS rejected, min(line_id) FILTER (NOT ok) AS first_rejected_id
FROM checked GROUP BY feed, file_name"""
