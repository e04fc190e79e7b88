"""Popular and trending pages in hourly page counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    desc,
    expr,
    lag,
    struct,
    try_divide,
    when,
)

from linemill.functions.times import hour_start
from linemill.operators.ranking import get_max_row_per_group, get_top_n_per_group
from linemill.storage.scratch import store

# Navigation pages to exclude, matched by exact title or title prefix.
EXCLUDED_TITLES = ("Main_Page",)
EXCLUDED_PREFIXES = ("Special:",)


def filter_content_pages(
    pagecounts: DataFrame,
    lang: str | None = "en",
    excluded_titles: Sequence[str] = EXCLUDED_TITLES,
    excluded_prefixes: Sequence[str] = EXCLUDED_PREFIXES,
) -> DataFrame:
    """Drop navigation pages and filter to `lang`, or keep all languages if it is `None`."""
    is_content = ~col("title").isin(*excluded_titles)
    for prefix in excluded_prefixes:
        is_content &= ~col("title").startswith(prefix)
    return pagecounts.filter(
        is_content if lang is None else (col("lang") == lang) & is_content
    )


def top_page_per_hour(pages: DataFrame) -> DataFrame:
    """Return `hour_key`, `views` and `title` of each hour's most viewed row. Supports streaming.

    Views are not summed per title. Ties are broken by title, descending.
    """
    return get_max_row_per_group(pages, ["hour_key"], ["views", "title"])


def hourly_views(pages: DataFrame) -> DataFrame:
    """Sum `views` per `title` and `hour_key`, and add `hour_start` (null for an invalid key)."""
    totals = pages.groupBy("title", "hour_key").agg(F.sum("views").alias("views"))
    return totals.withColumn("hour_start", hour_start(col("hour_key")))


def daily_top(pages: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most viewed titles per `day` and `lang`, with `rank` and total `views`."""
    day = hour_start(col("hour_key")).cast("date").alias("day")
    daily = pages.groupBy(day, "lang", "title").agg(F.sum("views").alias("views"))
    order_by = [desc("views"), desc("title")]
    ranked = get_top_n_per_group(
        daily.filter(col("day").isNotNull()), ["day", "lang"], order_by, n
    )
    return ranked.select("day", "lang", "rank", "title", "views")


def language_totals(pagecounts: DataFrame) -> DataFrame:
    """Return `lines`, distinct `pages` and `views` per `lang` and `hour_key`; null marks a rollup.

    The first aggregation produces one row per page and hour and one per page overall, so the
    second can count distinct pages with a plain row count.
    """
    keys = ["lang", "title"]
    per_page = pagecounts.groupingSets(
        [[*keys, "hour_key"], keys], *keys, "hour_key"
    ).agg(count("*").alias("lines"), F.sum("views").alias("views"))
    return per_page.groupingSets(
        [["lang", "hour_key"], ["hour_key"]], "lang", "hour_key"
    ).agg(
        F.sum("lines").alias("lines"),
        count("*").alias("pages"),
        F.sum("views").alias("views"),
    )


def peak_hours(pages: DataFrame) -> DataFrame:
    """Return each title's peak hour (the earliest on a tie) and that hour's share of its views."""
    # The bitwise complement reverses the order of any 64-bit integer; negation can overflow.
    peak = F.min(struct(bitwise_not("views"), "hour_key", "views"))
    by_title = hourly_views(pages).groupBy("title")
    return by_title.agg(
        count("*").alias("hours"),
        F.sum("views").alias("total_views"),
        peak["hour_key"].alias("peak_hour_key"),
        peak["views"].alias("peak_views"),
    ).withColumn("peak_share", try_divide("peak_views", "total_views"))


def trending(pages: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` titles per hour by hour-over-hour gain in views.

    An hour that follows a gap in the data is excluded, since every page would appear to gain.
    """
    hourly = hourly_views(pages).filter(col("hour_start").isNotNull())
    previous_hour = col("hour_start") - expr("INTERVAL 1 HOUR")
    title_window = Window.partitionBy("title").orderBy("hour_start")
    is_consecutive = lag("hour_start").over(title_window) == previous_hour
    deltas = hourly.withColumn(
        "previous_views",
        when(is_consecutive, lag("views").over(title_window)).otherwise(0),
    ).withColumn("gain", col("views") - col("previous_views"))

    # Filter on gain only after ranking, so this small table also identifies the hours with data.
    ranked = store(
        get_top_n_per_group(deltas, ["hour_key"], [desc("gain"), desc("title")], n)
    ).df
    hours_with_data = ranked.filter("rank = 1").select(col("hour_start").alias("seen"))
    return (
        ranked.filter("gain > 0")
        .join(hours_with_data, previous_hour == col("seen"), "left_semi")
        .select("hour_key", "rank", "title", "views", "previous_views", "gain")
    )
