"""Queries over a wiki's page counts."""

from pyspark.sql import DataFrame, SparkSession

from linemill.analyses import pageviews
from linemill.analyses.pageviews import filter_content_pages
from linemill.models.page_forecast import forecast_latest_day
from linemill.plans.parsed_sql import PAGECOUNTS_CTE
from linemill.sources import warehouse
from linemill.storage.scratch import new_scratch_path
from linemill.streaming.pageviews import PopularPagesStream


def popular_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most viewed English content page per hour."""
    return pageviews.top_page_per_hour(
        filter_content_pages(warehouse.pagecounts(spark, folder))
    )


POPULAR_PAGES_SQL = f"""
WITH {PAGECOUNTS_CTE}
SELECT hour_key, views, title FROM english
QUALIFY row_number() OVER (PARTITION BY hour_key ORDER BY views DESC, title DESC) = 1"""


def stream_popular_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Track the most viewed page per hour with a streaming job that handles late-arriving data."""
    job = PopularPagesStream(spark, new_scratch_path(spark, "leaders"))
    return job.backfill(warehouse.path(folder, "pagecount_lines"))


STREAM_POPULAR_PAGES_SQL = POPULAR_PAGES_SQL


def daily_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 content pages by views per language and day."""
    return pageviews.daily_top(
        filter_content_pages(warehouse.pagecounts(spark, folder), lang=None)
    )


DAILY_TOP_PAGES_SQL = f"""
WITH {PAGECOUNTS_CTE},
daily AS (
    SELECT CAST(hour_start AS DATE) AS day, lang, title, CAST(sum(views) AS BIGINT) AS views
    FROM content WHERE hour_start IS NOT NULL GROUP BY ALL
)
SELECT day, lang,
    CAST(row_number() OVER (PARTITION BY day, lang ORDER BY views DESC, title DESC) AS INTEGER)
        AS rank,
    title, views
FROM daily QUALIFY rank <= 10"""


def language_traffic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate views and distinct pages by language and hour, with subtotals and a grand total."""
    return pageviews.language_totals(warehouse.pagecounts(spark, folder))


LANGUAGE_TRAFFIC_TOTALS_SQL = f"""
WITH {PAGECOUNTS_CTE}
SELECT lang, hour_key, count(*) AS lines, count(DISTINCT (lang, title)) AS pages,
    CAST(sum(views) AS BIGINT) AS views
FROM pagecounts GROUP BY CUBE (lang, hour_key) HAVING count(*) > 0"""


def page_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return each English content page's peak hour and that hour's share of its total views."""
    return pageviews.peak_hours(
        filter_content_pages(warehouse.pagecounts(spark, folder))
    )


HOURLY = f"""{PAGECOUNTS_CTE},
hourly AS (
    SELECT title, hour_key, hour_start, CAST(sum(views) AS BIGINT) AS views
    FROM english GROUP BY ALL
)"""

PAGE_PEAK_HOUR_SQL = f"""
WITH {HOURLY}
SELECT title, count(*) AS hours, CAST(sum(views) AS BIGINT) AS total_views,
    first(hour_key ORDER BY views DESC, hour_key) AS peak_hour_key, max(views) AS peak_views,
    max(views) / nullif(sum(views), 0) AS peak_share
FROM hourly GROUP BY title"""


def trending_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hour's top 10 English content pages by hour-over-hour increase in views."""
    return pageviews.trending(filter_content_pages(warehouse.pagecounts(spark, folder)))


TRENDING_PAGES_SQL = f"""
WITH {HOURLY},
changes AS (
    SELECT h.hour_key, h.title, h.views, coalesce(p.views, 0) AS previous_views,
        h.views - previous_views AS gain
    FROM hourly h
    LEFT JOIN hourly p ON p.title = h.title AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
    WHERE h.hour_start - INTERVAL 1 HOUR IN (SELECT hour_start FROM hourly)
)
SELECT hour_key,
    CAST(row_number() OVER (PARTITION BY hour_key ORDER BY gain DESC, title DESC) AS INTEGER)
        AS rank,
    title, views, previous_views, gain
FROM changes WHERE gain > 0 QUALIFY rank <= 10"""


def page_view_forecast(
    spark: SparkSession, folder: str, keep: str | None = None
) -> DataFrame:
    """Forecast each English content page's hourly views for the latest day from earlier days."""
    pages = filter_content_pages(warehouse.pagecounts(spark, folder))
    return forecast_latest_day(pages, keep or new_scratch_path(spark, "forecast"))
