"""Climate summaries and data quality metrics for weather stations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    lag,
    pmod,
    row_number,
    struct,
    substring,
    unix_date,
    when,
    zeroifnull,
)

from linemill.analyses.temperature import (
    HIGH,
    LOW,
    STATION_DAY,
    TENTHS,
    filter_valid_readings,
)
from linemill.functions.numbers import fraction_sort_keys, integer_divide
from linemill.functions.times import compact_date

# Output column for the daily value of each observation type.
OBSERVATION_COLUMNS = {HIGH: "temp_max", LOW: "temp_min", "PRCP": "precipitation"}


def daily_observation_means(
    readings: DataFrame, obs_types: Sequence[str] = tuple(OBSERVATION_COLUMNS)
) -> DataFrame:
    """Average the valid readings of each type per station-day, in degrees or millimetres."""
    aggs = (
        (avg(_observation_value(obs)) / TENTHS).alias(OBSERVATION_COLUMNS[obs])
        for obs in obs_types
    )
    return filter_valid_readings(readings, obs_types).groupBy(*STATION_DAY).agg(*aggs)


def heat_waves(
    readings: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Return `station`, `started`, `ended`, `days`, `peak` and `threshold` per streak of hot days.

    A day is hot if its mean high is above the `percentile` of the station's daily highs, compared
    exactly. The windows run over one row per station and calendar day.
    """
    by_day = filter_valid_readings(readings, [HIGH]).groupBy(
        "station", compact_date(col("date")).alias("day")
    )
    daily = by_day.agg(F.sum("value").alias("total"), count("*").alias("n")).dropna(
        subset="day"
    )
    total, n = col("total"), col("n")
    remainder = pmod(total, n)
    sort_keys = integer_divide(total - remainder, n), *fraction_sort_keys(remainder, n)
    highs = daily.withColumn(
        "high", struct(*sort_keys, (total / n / TENTHS).alias("degrees"))
    )

    window = Window.partitionBy("station")
    target_rank = integer_divide(percentile * count("*").over(window) + 99, 100)
    marked = highs.withColumn(
        "marks", row_number().over(window.orderBy("high")) == target_rank
    )
    threshold = F.max(when(col("marks"), col("high"))).over(window)
    hot_days = marked.withColumn("limit", threshold).filter(col("high") > col("limit"))
    streak_id = unix_date("day") - row_number().over(window.orderBy("day"))
    by_streak = hot_days.withColumn("run", streak_id).groupBy("station", "run")
    streaks = by_streak.agg(
        F.min("day").alias("started"),
        F.max("day").alias("ended"),
        count("*").cast("int").alias("days"),
        F.max("high.degrees").alias("peak"),
        F.max("limit.degrees").alias("threshold"),
    )
    return streaks.filter(col("days") >= min_days).drop("run")


def monthly_summary(readings: DataFrame) -> DataFrame:
    """Return reporting days, mean high and low, precipitation and frost days per station-month."""
    daily = daily_observation_means(readings).filter(
        compact_date(col("date")).isNotNull()
    )
    return daily.groupBy("station", substring("date", 1, 6).alias("month")).agg(
        count("*").alias("days"),
        avg("temp_max").alias("avg_temp_max"),
        avg("temp_min").alias("avg_temp_min"),
        F.sum("precipitation").alias("precipitation"),
        count_if(col("temp_min") < 0).alias("frost_days"),
    )


def data_quality(readings: DataFrame) -> DataFrame:
    """Return metrics per `station` on data that the range analyses silently drop or fan out.

    * `readings`, of which `flagged` failed quality control and `missing_values` have a null value;
    * `surplus`: duplicate readings beyond the first for the same date and observation;
    * `unpaired_days`: days with a valid high or low but not both;
    * `inverted_days`: days on which some high is below some low;
    * `longest_gap`: the maximum number of consecutive days without any reading.
    """
    is_valid = col("qflag").isNull() & col("date").isNotNull()
    per_observation = (
        readings.filter(col("station").isNotNull())
        .groupBy(*STATION_DAY, "observation")
        .agg(
            count("*").alias("readings"),
            count("qflag").alias("flagged"),
            count_if(col("value").isNull()).alias("missing_values"),
            (count("*") - 1).alias("surplus"),
            F.min(when(is_valid, _observation_value(HIGH))).alias("high"),
            F.max(when(is_valid, _observation_value(LOW))).alias("low"),
        )
    )
    count_cols = "readings", "flagged", "missing_values", "surplus"
    count_aggs = [F.sum(name).alias(name) for name in count_cols]
    per_date = per_observation.groupBy(*STATION_DAY).agg(
        *count_aggs, F.min("high").alias("high"), F.max("low").alias("low")
    )
    # Invalid dates group into one null row, so the calendar bounds the window partition size below.
    high, low = col("high"), col("low")
    per_day = per_date.groupBy("station", compact_date(col("date")).alias("day")).agg(
        *count_aggs,
        count_if(high.isNull() != low.isNull()).alias("unpaired_days"),
        count_if(high < low).alias("inverted_days"),
    )
    previous_day = lag("day").over(Window.partitionBy("station").orderBy("day"))
    return (
        per_day.withColumn("gap", datediff("day", previous_day) - 1)
        .groupBy("station")
        .agg(
            *count_aggs,
            F.sum("unpaired_days").alias("unpaired_days"),
            F.sum("inverted_days").alias("inverted_days"),
            zeroifnull(F.max("gap")).alias("longest_gap"),
        )
    )


def _observation_value(obs_type: str) -> Column:
    return when(col("observation") == obs_type, col("value"))
