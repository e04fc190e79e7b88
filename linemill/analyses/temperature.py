"""Daily temperature ranges.

A *pair* is a high (TMAX) and a low (TMIN) for the same station and date, both with a non-null value
and no quality flag. Duplicate readings fan out: two highs and three lows produce six pairs. The
pairs of a station-day can therefore far outnumber its readings, so they are counted and summed
arithmetically, and only expanded into rows when the output requires it.

Ranges are computed in integer tenths of a degree, which makes ties exact.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    when,
)

from linemill.functions.numbers import integer_divide, to_wide_integer
from linemill.functions.statistics import pearson_from_sums
from linemill.operators.joins import skew_aware_join, many_to_many_join
from linemill.operators.ordering import with_running_totals
from linemill.operators.ranking import leaders
from linemill.operators.rows import (
    COPIES_PER_CHUNK,
    repeat_rows,
    get_shuffle_partitions,
)
from linemill.storage.scratch import Sized, store

HIGH, LOW = "TMAX", "TMIN"
TENTHS = 10
STATION_DAY = ("station", "date")
# Nearly all pairs have at most this many copies, and are expanded without an extra shuffle.
FEW_COPIES = 16
LOWS_PER_BLOCK = 64

WIDEST_RANGES_STATEMENT = """
WITH counted AS (
    SELECT station, date, CAST(value AS BIGINT) AS value,
           count_if(observation = 'TMAX') AS highs,
           count_if(observation = 'TMIN') AS lows
    FROM IDENTIFIER({relation})
    WHERE observation IN ('TMAX', 'TMIN') AND qflag IS NULL
      AND station IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL
    GROUP BY station, date, value
),
widest_of_station AS (
    SELECT station, date,
           max(if(highs > 0, value, NULL)) - min(if(lows > 0, value, NULL)) AS tenths,
           max_by(highs, if(highs > 0, value, NULL))
               * min_by(lows, if(lows > 0, value, NULL)) AS copies
    FROM counted
    GROUP BY station, date
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY date ORDER BY tenths DESC) AS place
    FROM widest_of_station
    WHERE tenths IS NOT NULL
),
pieces AS (
    SELECT /*+ REPARTITION({tasks}, date, station, start) */ date, station, tenths, copies, start
    FROM ranked LATERAL VIEW explode(sequence(0L, copies - 1, {piece})) AS start
    WHERE place = 1
)
SELECT date, station, tenths / 10 AS range
FROM pieces LATERAL VIEW explode(sequence(1L, least(copies - start, {piece}))) AS copy
"""


def filter_unflagged(readings: DataFrame) -> DataFrame:
    """Keep readings that passed quality control. Any non-null flag fails, even a space."""
    return readings.filter(col("qflag").isNull())


def filter_observations(
    readings: DataFrame, obs_types: Sequence[str] = (HIGH, LOW)
) -> DataFrame:
    """Keep readings of the given observation types."""
    return readings.filter(col("observation").isin(*obs_types))


def filter_valid_readings(
    readings: DataFrame, obs_types: Sequence[str] = (HIGH, LOW)
) -> DataFrame:
    """Keep unflagged readings of the given types with a non-null station, date and value."""
    return filter_unflagged(filter_observations(readings, obs_types)).dropna(
        subset=[*STATION_DAY, "value"]
    )


def count_temperature_values(readings: DataFrame) -> DataFrame:
    """Count how often each `value` occurs per station-day as TMAX (`highs`) and TMIN (`lows`)."""
    observation = col("observation")
    return (
        filter_valid_readings(readings)
        .groupBy(*STATION_DAY, col("value").cast("bigint").alias("value"))
        .agg(
            count_if(observation == HIGH).alias("highs"),
            count_if(observation == LOW).alias("lows"),
        )
    )


def widest_ranges(readings: DataFrame) -> DataFrame:
    """Return `date`, `station` and `range` for every pair with its date's maximum range."""
    max_ranges = leaders(
        max_range_per_station_day(count_temperature_values(readings)),
        ["date"],
        "tenths",
    )
    return repeat_rows(max_ranges, "copies").select(
        "date", "station", _range_in_degrees()
    )


def max_range_per_station_day(value_counts: DataFrame) -> DataFrame:
    """Return each station-day's maximum range (`tenths`) and that range's pair count (`copies`).

    Only the maximum high and the minimum low can form such a pair, so no join is needed.
    """
    high = when(col("highs") > 0, col("value"))
    low = when(col("lows") > 0, col("value"))
    max_ranges = value_counts.groupBy(*STATION_DAY).agg(
        (F.max(high) - F.min(low)).alias("tenths"),
        (max_by("highs", high) * min_by("lows", low)).alias("copies"),
    )
    return max_ranges.filter(col("tenths").isNotNull())


def top_station_days(readings: DataFrame) -> DataFrame:
    """Return `station` and `date` for the station-days with their date's maximum range.

    Pair counts are not needed, so each task shuffles only one high and one low per station-day.
    """
    observation = col("observation")
    value = col("value")
    high = F.max(when(observation == HIGH, value)).cast("bigint")
    low = F.min(when(observation == LOW, value)).cast("bigint")
    daily = (
        filter_valid_readings(readings)
        .groupBy(*STATION_DAY)
        .agg((high - low).alias("tenths"))
    )
    return leaders(daily, ["date"], "tenths").select(*STATION_DAY)


def widest_ranges_in_sql(spark: SparkSession, relation: str) -> DataFrame:
    """Compute `widest_ranges` as one SQL statement over a named table or view of readings."""
    params = {
        "piece": COPIES_PER_CHUNK,
        "tasks": get_shuffle_partitions(spark.table(relation)),
    }
    return spark.sql(WIDEST_RANGES_STATEMENT, relation=relation, **params)


def report_order() -> list[Column]:
    """Return the report's sort keys: range descending, then date and station."""
    return [desc("range"), asc("date"), asc("station")]


def daily_ranges(readings: DataFrame) -> DataFrame:
    """Return `station`, `date`, `temp_max`, `temp_min` and `range` for every pair, in degrees."""
    pairs = distinct_pairs(store(count_temperature_values(readings)))
    return repeat_rows(pairs, "copies", in_place=FEW_COPIES).select(
        *STATION_DAY,
        (col("high") / TENTHS).alias("temp_max"),
        (col("low") / TENTHS).alias("temp_min"),
        _range_in_degrees(),
    )


def distinct_pairs(value_counts: Sized) -> DataFrame:
    """Return distinct (`high`, `low`) pairs per station-day, with range (`tenths`) and `copies`."""
    highs = (
        value_counts.df.filter("highs > 0")
        .drop("lows")
        .withColumnRenamed("value", "high")
    )
    lows = (
        value_counts.df.filter("lows > 0")
        .drop("highs")
        .withColumnRenamed("value", "low")
    )
    return _select_pair_metrics(many_to_many_join(highs, lows, STATION_DAY))


def pairs_reaching_threshold(value_counts: DataFrame) -> DataFrame:
    """Return the `distinct_pairs` with a range >= the `least` column, without building all pairs.

    A high matches a prefix of the day's sorted lows, so it joins only the blocks in that prefix.
    """
    lows = value_counts.filter("lows > 0").withColumn("reach", col("value"))
    highs = value_counts.filter("highs > 0").withColumn(
        "reach", col("value") - col("least")
    )
    combined = lows.withColumn("is_low", lit(1)).unionByName(
        highs.withColumn("is_low", lit(0))
    )
    order_by = ["reach", desc("is_low")]
    ranked = store(
        with_running_totals(combined, STATION_DAY, order_by, below=col("is_low"))
    ).df
    block_id = integer_divide(col("below") - 1, LOWS_PER_BLOCK)
    block_ids = explode(sequence(lit(0), block_id))
    highs = ranked.filter("is_low = 0 AND below > 0").select(
        *STATION_DAY,
        col("value").alias("high"),
        "highs",
        "reach",
        block_ids.alias("block"),
    )
    lows = ranked.filter("is_low = 1").select(
        *STATION_DAY, col("value").alias("low"), "lows", block_id.alias("block")
    )
    return _select_pair_metrics(
        many_to_many_join(highs, lows, [*STATION_DAY, "block"]).filter("low <= reach")
    )


def _select_pair_metrics(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        *STATION_DAY,
        "high",
        "low",
        (col("high") - col("low")).alias("tenths"),
        (col("highs") * col("lows")).alias("copies"),
    )


def unusual_ranges(readings: DataFrame, factor: Fraction = Fraction(3, 2)) -> DataFrame:
    """Return pairs whose range is at least `factor` times their station's positive mean range."""
    value_counts = store(count_temperature_values(readings))
    total = (col("sum_high") - col("sum_low")).alias("total")
    stations = store(
        _pair_sums(value_counts.df)
        .select("station", "pairs", total)
        .filter("total > 0")
    )
    # Use integer ceiling division so a pair exactly on the threshold is kept.
    min_range = (
        integer_divide(
            col("total") * factor.numerator - 1, col("pairs") * factor.denominator
        )
        + 1
    )
    thresholds = stations.part(stations.df.select("station", min_range.alias("least")))
    pairs = store(
        pairs_reaching_threshold(
            skew_aware_join(value_counts.df, thresholds, ["station"])
        ),
        may_grow=True,
    )
    outliers = skew_aware_join(pairs.df, stations, ["station"])
    mean_tenths = col("total").cast("double") / col("pairs").cast("double")
    outlier_metrics = outliers.select(
        *STATION_DAY,
        _range_in_degrees(),
        (mean_tenths / TENTHS).alias("station_mean"),
        (col("tenths") / mean_tenths).alias("relative_range"),
        "copies",
    )
    return repeat_rows(outlier_metrics, "copies", in_place=FEW_COPIES)


def high_low_correlation(readings: DataFrame) -> DataFrame:
    """Return the number of `pairs` and Pearson's `r` and `r2` of highs and lows per `station`."""
    sum_cols = (
        "pairs",
        "sum_high",
        "sum_low",
        "sum_high_squared",
        "sum_low_squared",
        "sum_product",
    )
    r = pearson_from_sums(*map(col, sum_cols))
    stations = _pair_sums(count_temperature_values(readings))
    return stations.select(
        "station", col("pairs").cast("bigint"), r.alias("r")
    ).withColumn("r2", F.pow("r", 2))


def _pair_sums(value_counts: DataFrame) -> DataFrame:
    """Compute exact sums over each station's pairs, weighting each high by its day's low count."""
    value = col("value")
    highs = to_wide_integer("highs")
    lows = to_wide_integer("lows")
    aggs = {
        "pairs": F.sum(highs) * F.sum(lows),
        "sum_high": F.sum(highs * value) * F.sum(lows),
        "sum_low": F.sum(lows * value) * F.sum(highs),
        "sum_high_squared": F.sum(highs * value * value) * F.sum(lows),
        "sum_low_squared": F.sum(lows * value * value) * F.sum(highs),
        "sum_product": F.sum(highs * value) * F.sum(lows * value),
    }
    daily = value_counts.groupBy(*STATION_DAY).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    by_station = daily.filter("pairs > 0").groupBy("station")
    return by_station.agg(*(F.sum(name).alias(name) for name in aggs))


def _range_in_degrees() -> Column:
    return (col("tenths") / TENTHS).alias("range")
