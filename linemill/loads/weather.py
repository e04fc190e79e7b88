"""Tables that are updated incrementally from weather deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from linemill.analyses.temperature import (
    STATION_DAY,
    top_station_days,
    filter_valid_readings,
    widest_ranges,
)
from linemill.functions.times import compact_date
from linemill.loads.deliveries import filter_new_deliveries
from linemill.operators.joins import skew_aware_join
from linemill.operators.ranking import get_max_row_per_group
from linemill.sources.lines import (
    REJECT_SCHEMA,
    get_accepted_rows,
    get_rejected_rows,
    drop_accepted_raw_text,
)
from linemill.sources.weather import SHORT_SCHEMA, parse_weather, require_fields
from linemill.storage.keyed import KeyedTable
from linemill.storage.scratch import scope, store
from linemill.storage.table import Table, partition_by_period

DAYS_PER_PARTITION = 7
READING_KEY = ("station", "date", "observation")
LINE_KEY = ("file_name", "line_id")
READING_SCHEMA = (
    "station string, date string, observation string, value int, qflag string"
)
CURRENT_SCHEMA = f"{READING_SCHEMA}, line_id bigint, file_name string"
TEMPERATURE_SCHEMA = f"{READING_SCHEMA}, delivery string"
WIDEST_RANGE_SCHEMA = "date string, station string, range double, delivery string"


def _date_partition() -> Column:
    return partition_by_period(compact_date(col("date")), DAYS_PER_PARTITION)


class CurrentReadings:
    """The latest reading per station, date and observation, so that corrections replace errors.

    The latest reading has the greatest file name, then the greatest line id. Both are stored with
    the reading, so merges are idempotent and independent of delivery order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.readings = Table(
            spark, f"{folder}/readings", CURRENT_SCHEMA, _date_partition()
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", REJECT_SCHEMA, LINE_KEY
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert a delivery, keeping the latest reading even if it is flagged or has no value."""
        validated_df = require_fields(parse_weather(lines, SHORT_SCHEMA), *READING_KEY)
        parsed = store(
            drop_accepted_raw_text(validated_df), periods=collect_set(_date_partition())
        )
        partitions = parsed.metrics["periods"]
        candidates = self.readings.read(partitions).unionByName(
            get_accepted_rows(parsed.df).drop("mflag")
        )
        latest_readings = get_max_row_per_group(
            candidates, READING_KEY, ["file_name", "line_id", "value", "qflag"]
        )
        self.readings.replace(latest_readings, partitions)
        self.quarantine.upsert(get_rejected_rows(parsed.df))
        parsed.discard()


class WidestRanges:
    """Each date's widest temperature ranges, recomputed only for the dates a delivery affects.

    A late-arriving low can pair with a high loaded much earlier, so the valid highs and lows of all
    deliveries are kept in the append-only `folder/temperatures`. The result is in `folder/widest`,
    where `delivery` identifies the delivery that last updated a row's date.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.temperatures = Table(
            spark, f"{folder}/temperatures", TEMPERATURE_SCHEMA, _date_partition()
        )
        self.widest = Table(
            spark, f"{folder}/widest", WIDEST_RANGE_SCHEMA, _date_partition()
        )

    def update(self, readings: DataFrame, delivery: Column) -> None:
        """Load the readings of complete deliveries. Previously loaded deliveries add no rows.

        Raises `ValueError` if a loaded delivery arrives with different readings for the same weeks.
        """
        dated_readings = readings.filter(col("date").isNotNull())
        columns = *READING_KEY, "value", "qflag", delivery.alias("delivery")
        with scope(readings.sparkSession):
            incoming_df = store(dated_readings.select(*columns)).df
            delivery_dates = incoming_df.select("date", "delivery").distinct()
            affected_dates = store(
                delivery_dates.groupBy("date").agg(F.max("delivery").alias("delivery")),
                periods=collect_set(_date_partition()),
            )
            partitions = affected_dates.metrics["periods"]
            new_readings = filter_new_deliveries(
                filter_valid_readings(incoming_df),
                self.temperatures.read(partitions),
                "delivery",
            )
            self.temperatures.append(new_readings)

            stored_readings = self.temperatures.read(partitions)
            affected_readings = skew_aware_join(
                stored_readings, affected_dates, ["date"], "left_semi"
            )
            # Counting pairs shuffles each reading twice, so restrict it to the top station-days.
            top_readings = skew_aware_join(
                stored_readings,
                top_station_days(affected_readings),
                STATION_DAY,
                "left_semi",
            )
            recomputed_ranges = skew_aware_join(
                widest_ranges(top_readings), affected_dates, ["date"]
            )
            unchanged_ranges = skew_aware_join(
                self.widest.read(partitions), affected_dates, ["date"], "left_anti"
            )
            self.widest.replace(
                unchanged_ranges.unionByName(recomputed_ranges), partitions
            )
