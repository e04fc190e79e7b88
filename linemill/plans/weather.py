"""Queries over weather readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linemill.analyses import stations, temperature
from linemill.loads.weather import CurrentReadings, WidestRanges
from linemill.models.daily_low import estimate_missing_lows
from linemill.plans.parsed_sql import READINGS_CTE
from linemill.sources import warehouse
from linemill.sources.weather import SHORT_SCHEMA
from linemill.storage.scratch import new_scratch_path
from linemill.streaming.weather import TemperatureRangeStream


def temp_range_df(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stations with each day's maximum temperature range, including ties."""
    return temperature.widest_ranges(warehouse.readings(spark, folder, SHORT_SCHEMA))


TEMP_RANGE_DF_SQL = f"""
WITH {READINGS_CTE}
SELECT date, station, "range" FROM pairs QUALIFY tenths = max(tenths) OVER (PARTITION BY date)"""


def temp_range_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each day's maximum temperature range using SQL on the `weather` view."""
    warehouse.register_views(spark, folder, "weather")
    return temperature.widest_ranges_in_sql(spark, "weather")


TEMP_RANGE_SQL_SQL = TEMP_RANGE_DF_SQL


def stream_temp_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each day's maximum range from a stream where TMAX and TMIN arrive separately."""
    job = TemperatureRangeStream(spark, new_scratch_path(spark, "ranges"))
    return job.backfill(warehouse.path(folder, "weather_lines"))


STREAM_TEMP_RANGE_SQL = TEMP_RANGE_DF_SQL


def temp_range_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored maximum ranges after incrementally refreshing the latest file's dates."""
    readings = warehouse.readings(spark, folder, SHORT_SCHEMA)
    latest_file = _get_latest_file_name(spark, folder)
    file_name = col("file_name")
    report = WidestRanges(spark, new_scratch_path(spark, "ranges"))
    report.update(readings.filter(file_name < latest_file), file_name)
    report.update(readings.filter(file_name == latest_file), file_name)
    is_refreshed = (col("delivery") == latest_file).alias("refreshed")
    return report.widest.read().select("date", "station", "range", is_refreshed)


TEMP_RANGE_REFRESH_SQL = f"""
WITH {READINGS_CTE},
touched AS (
    SELECT date FROM readings
    WHERE date IS NOT NULL AND file_name = (SELECT max(file_name) FROM weather_lines)
)
SELECT date, station, "range", date IN (SELECT date FROM touched) AS refreshed
FROM pairs QUALIFY tenths = max(tenths) OVER (PARTITION BY date)"""


def weather_corrections_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest file into the earlier readings and return the current readings."""
    lines = warehouse.table(spark, folder, "weather_lines")
    latest_file = _get_latest_file_name(spark, folder)
    target = CurrentReadings(spark, new_scratch_path(spark, "readings"))
    target.merge(lines.filter(col("file_name") < latest_file))
    target.merge(lines.filter(col("file_name") == latest_file))
    return target.readings.read().drop("file_name")


WEATHER_CORRECTIONS_MERGE_SQL = f"""
WITH {READINGS_CTE}
SELECT station, date, observation, value, qflag, line_id FROM readings
WHERE station IS NOT NULL AND date IS NOT NULL AND observation IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station, date, observation ORDER BY file_name DESC, line_id DESC) = 1"""


def station_daily_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's daily high, low and temperature range."""
    return temperature.daily_ranges(warehouse.readings(spark, folder))


STATION_DAILY_RANGE_SQL = f"""
WITH {READINGS_CTE}
SELECT station, date, high / 10 AS temp_max, low / 10 AS temp_min, "range" FROM pairs"""


def station_unusual_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find days whose temperature range is at least 1.5 times the station's mean range."""
    return temperature.unusual_ranges(warehouse.readings(spark, folder))


STATION_UNUSUAL_RANGES_SQL = f"""
WITH {READINGS_CTE},
totals AS (SELECT station, count(*) AS n, sum(tenths) AS total FROM pairs GROUP BY station)
SELECT station, date, "range", total / n / 10 AS station_mean,
    tenths / (total / n) AS relative_range
FROM pairs JOIN totals USING (station) WHERE total > 0 AND 2 * tenths * n >= 3 * total"""


def station_temperature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the TMAX/TMIN correlation per station to detect inconsistent instruments."""
    return temperature.high_low_correlation(warehouse.readings(spark, folder))


STATION_TEMPERATURE_CORRELATION_SQL = f"""
WITH {READINGS_CTE}
SELECT station, count(*) AS pairs, nullif(corr(high, low), 'NaN') AS r, r * r AS r2
FROM pairs GROUP BY station"""


def station_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean high, mean low, total precipitation and frost days per station and month."""
    return stations.monthly_summary(warehouse.readings(spark, folder))


REAL_DAY = "CASE WHEN len(date) = 8 THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END"

STATION_MONTHLY_SUMMARY_SQL = f"""
WITH {READINGS_CTE},
figures AS (
    SELECT station, date, observation, avg(value) / 10 AS figure FROM usable
    WHERE observation IN ('TMAX', 'TMIN', 'PRCP') AND {REAL_DAY} IS NOT NULL GROUP BY ALL
)
SELECT station, date[:6] AS month, count(DISTINCT date) AS days,
    avg(figure) FILTER (observation = 'TMAX') AS avg_temp_max,
    avg(figure) FILTER (observation = 'TMIN') AS avg_temp_min,
    sum(figure) FILTER (observation = 'PRCP') AS precipitation,
    count(*) FILTER (observation = 'TMIN' AND figure < 0) AS frost_days
FROM figures GROUP BY station, month"""


def station_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute data quality metrics per station.

    Covers readings that are dropped or fan out in the range analyses, and the longest reporting gap.
    """
    return stations.data_quality(warehouse.readings(spark, folder))


STATION_DATA_QUALITY_SQL = f"""
WITH {READINGS_CTE},
unpaired AS (
    SELECT station, date FROM usable WHERE observation IN ('TMAX', 'TMIN')
    GROUP BY ALL HAVING count(DISTINCT observation) = 1
),
gaps AS (
    SELECT station, day - lag(day) OVER (PARTITION BY station ORDER BY day) - 1 AS gap
    FROM (SELECT DISTINCT station, {REAL_DAY} AS day FROM readings)
)
SELECT station, count(*) AS readings, count(qflag) AS flagged,
    count(*) - count(value) AS missing_values,
    count(*) - count(DISTINCT (date, observation)) AS surplus,
    (SELECT count(*) FROM unpaired WHERE station = r.station) AS unpaired_days,
    (SELECT count(DISTINCT date) FROM pairs WHERE station = r.station AND high < low)
        AS inverted_days,
    (SELECT CAST(coalesce(max(gap), 0) AS INTEGER) FROM gaps WHERE station = r.station)
        AS longest_gap
FROM readings r WHERE station IS NOT NULL GROUP BY station"""


def tmin_estimate(
    spark: SparkSession, folder: str, keep: str | None = None
) -> DataFrame:
    """Predict TMIN for days that have only TMAX, and for a holdout set used for evaluation."""
    readings = warehouse.readings(spark, folder)
    return estimate_missing_lows(readings, keep or new_scratch_path(spark, "lows"))


def _get_latest_file_name(spark: SparkSession, folder: str) -> Column:
    return lit(
        warehouse.table(spark, folder, "weather_lines")
        .agg(F.max("file_name"))
        .first()[0]
    )


def station_heat_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of three or more days with highs above the station's 90th percentile."""
    return stations.heat_waves(warehouse.readings(spark, folder))


STATION_HEAT_WAVES_SQL = f"""
WITH {READINGS_CTE},
days AS (
    SELECT station, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day,
        sum(value) / count(*) / 10 AS high
    FROM usable
    WHERE observation = 'TMAX' AND regexp_full_match(date, '[0-9]{{8}}') AND day IS NOT NULL
    GROUP BY ALL
),
limits AS (
    SELECT station, list(high ORDER BY high)[(9 * count(*) + 9) // 10] AS threshold
    FROM days GROUP BY station
),
hot AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY station ORDER BY day) AS INTEGER) AS run
    FROM days JOIN limits USING (station) WHERE high > threshold
)
SELECT station, min(day) AS started, max(day) AS ended, CAST(count(*) AS INTEGER) AS days,
    max(high) AS peak, threshold
FROM hot GROUP BY station, run, threshold HAVING count(*) >= 3"""
