"""Forecast each page's hourly views for one day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    datediff,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from linemill.analyses.pageviews import hourly_views
from linemill.models.evaluation import report_quality
from linemill.storage.scratch import store

HOURS = 24
NEIGHBORING_HOURS = [-1, 0, 1]


def forecast_day(
    hourly: DataFrame, forecast_date: date, history_days: int
) -> DataFrame:
    """Return `title`, `hour`, `actual_views` and `forecast_views` for `forecast_date`.

    Covers all titles seen before that date. The forecast is the median of the title's views in the
    same hour and the two adjacent hours over the full history, with missing hours filled with 0.
    This captures each title's daily seasonality and is robust to spikes. `history_days` is the
    number of earlier days that have any rows, so a feed outage does not count as zero traffic.
    Group size is bounded by the length of the history.
    """
    age_days = datediff(lit(forecast_date), col("hour_start").cast("date"))
    hour_offsets = when(age_days > 0, lit(NEIGHBORING_HOURS)).when(
        age_days == 0, lit([0])
    )
    hour = pmod(F.hour("hour_start") + col("shift"), lit(HOURS)).alias("hour")
    per_hour = hourly.withColumn("shift", explode(hour_offsets)).groupBy("title", hour)
    samples = per_hour.agg(
        collect_list(when(age_days > 0, col("views"))).alias("seen"),
        F.sum(when(age_days == 0, col("views"))).alias("actual"),
    )
    num_samples = len(NEIGHBORING_HOURS) * max(history_days, 1)
    zero_padding = array_repeat(lit(0), num_samples - size("seen"))
    lower_median = get("ordered", (num_samples - 1) // 2)
    upper_median = get("ordered", num_samples // 2)
    stats = struct("actual", (lower_median / 2 + upper_median / 2).alias("median"))
    sorted_samples = samples.withColumn(
        "ordered", sort_array(concat("seen", zero_padding))
    )
    title_stats = sorted_samples.groupBy("title").agg(
        map_from_entries(collect_list(struct("hour", stats))).alias("hours"),
        bool_or(size("seen") > 0).alias("has_history"),
    )
    hour_stats = col("hours")[col("hour")]
    all_hours = explode(sequence(lit(0), lit(HOURS - 1)))
    title_hours = title_stats.filter("has_history").withColumn("hour", all_hours)
    return title_hours.select(
        "title",
        "hour",
        zeroifnull(hour_stats["actual"]).alias("actual_views"),
        greatest(hour_stats["median"], lit(0.0)).alias("forecast_views"),
    )


def forecast_latest_day(pages: DataFrame, folder: str) -> DataFrame:
    """Forecast the latest day in the data from the days before it, and report the error."""
    day = col("hour_start").cast("date")
    dated_views = hourly_views(pages).filter(day.isNotNull()).drop("hour_key")
    hourly = store(dated_views, latest=F.max(day), days=size(collect_set(day)))
    history_days = hourly.metrics["days"] - 1
    absolute_error = F.abs(col("forecast_views") - col("actual_views"))
    forecasts = store(
        forecast_day(hourly.df, hourly.metrics["latest"], history_days),
        total_absolute_error=F.sum(absolute_error),
        mean_absolute_error=avg(absolute_error),
    )
    report_quality(
        pages.sparkSession, folder, {"hours": forecasts.rows, **forecasts.metrics}
    )
    return forecasts.df
