"""Streaming job that tracks the widest temperature range per date from weather readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linemill.analyses.temperature import filter_valid_readings
from linemill.loads.weather import WidestRanges
from linemill.sources.lines import get_accepted_rows
from linemill.sources.weather import parse_weather
from linemill.streaming.job import StreamJob


class TemperatureRangeStream(StreamJob):
    """Maintains `folder/widest`, replacing a date's rows when a wider range arrives.

    Matching TMAX and TMIN readings can arrive arbitrarily far apart. A stream-stream join would
    need unbounded executor state, so readings are stored in a table partitioned by date instead.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.ranges = WidestRanges(spark, base_dir)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        readings_df = filter_valid_readings(get_accepted_rows(parse_weather(stream_df)))
        return readings_df.select("station", "date", "observation", "value", "qflag")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ranges.update(batch_df, lit(f"batch-{batch_id}"))

    def result(self) -> DataFrame:
        return self.ranges.widest.read().drop("delivery")
