"""Estimate the daily low temperature from the daily high for days where only the high was recorded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    regr_sxx,
    regr_sxy,
    zeroifnull,
)

from linemill.analyses.stations import daily_observation_means
from linemill.analyses.temperature import HIGH, LOW
from linemill.models.evaluation import report_quality
from linemill.operators.joins import skew_aware_join
from linemill.operators.rows import create_single_row_df
from linemill.storage.scratch import store

MODEL_SCHEMA = "station string, intercept double, slope double"
# Temperatures above this absolute value are errors that quality control missed.
MAX_PLAUSIBLE_DEGREES = 100
# Prior weights for shrinking each station toward the global estimates: a pseudo-count of days for
# the mean range, and a sum of squared deviations of the highs for the slope.
PRIOR_DAYS = 1
PRIOR_SPREAD = 200


def fit_station_regressions(
    daily_df: DataFrame, max_abs_degrees: float = MAX_PLAUSIBLE_DEGREES
) -> DataFrame:
    """Regress the daily range on the daily high, returning `intercept` and `slope` per `station`.

    Stations with few observations are shrunk toward the global estimates. The row with a null
    station holds the global mean range, which is the fallback for unseen stations.
    """
    high, low = col("temp_max"), col("temp_min")
    is_plausible = (F.abs(high) <= max_abs_degrees) & (F.abs(low) <= max_abs_degrees)
    moments = (
        daily_df.filter(is_plausible)
        .groupBy("station")
        .agg(
            count("*").alias("days"),
            avg(high).alias("mean_high"),
            F.sum(high - low).alias("total_range"),
            regr_sxx(high - low, high).alias("xx"),
            regr_sxy(high - low, high).alias("xy"),
        )
    )
    station_stats = store(
        moments,
        range=zeroifnull(F.sum("total_range") / F.sum("days")),
        slope=zeroifnull(F.sum("xy") / (F.sum("xx") + PRIOR_SPREAD)),
    )
    global_stats = station_stats.metrics
    slope = (col("xy") + PRIOR_SPREAD * global_stats["slope"]) / (
        col("xx") + PRIOR_SPREAD
    )
    mean_range = (col("total_range") + PRIOR_DAYS * global_stats["range"]) / (
        col("days") + PRIOR_DAYS
    )
    coefficients = station_stats.df.select(
        "station", mean_range - slope * col("mean_high"), slope
    )
    fallback = create_single_row_df(
        daily_df.sparkSession, station=None, intercept=global_stats["range"], slope=0.0
    )
    return fallback.union(coefficients)


def load_station_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the model saved by `estimate_missing_lows`."""
    return spark.read.schema(MODEL_SCHEMA).parquet(f"{folder}/model")


def estimate_lows(coefficients: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Add `estimated_min` to rows with a `station` and a `temp_max`."""
    fallback_range = (
        coefficients.filter(col("station").isNull()).select("intercept").scalar()
    )
    station_range = col("intercept") + col("slope") * col("temp_max")
    estimate = col("temp_max") - coalesce(station_range, fallback_range)
    joined = skew_aware_join(daily_df, coefficients, ["station"], "left")
    return joined.select(*daily_df.columns, estimate.alias("estimated_min"))


def estimate_missing_lows(readings: DataFrame, folder: str) -> DataFrame:
    """Return station-days that have a high and a missing or held-out low, with `estimated_min` added.

    Lows for dates ending in 5 are held out. Saves the model to `folder/model` and reports its mean
    absolute error on those days.
    """
    spark = readings.sparkSession
    daily_df = store(
        daily_observation_means(readings, (HIGH, LOW)).filter(
            col("temp_max").isNotNull()
        )
    ).df
    is_held_out = col("date").endswith("5")
    fit_station_regressions(daily_df.filter(~is_held_out)).write.parquet(
        f"{folder}/model"
    )
    estimates = store(
        estimate_lows(
            load_station_regressions(spark, folder),
            daily_df.filter(is_held_out | col("temp_min").isNull()),
        ),
        held_out_days=count("temp_min"),
        mean_absolute_error=avg(F.abs(col("estimated_min") - col("temp_min"))),
    )
    report_quality(spark, folder, estimates.metrics)
    return estimates.df
