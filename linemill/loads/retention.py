"""Roll up expired web requests into daily totals."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from linemill.functions.numbers import sum_or_zero
from linemill.sources.external import REQUEST_SCHEMA
from linemill.storage import files
from linemill.storage.table import Table, partition_by_period

TOTALS_SCHEMA = "host string, day date, requests bigint, bytes bigint"
# Sentinel partition for requests with a null timestamp. It sorts after every cutoff.
NEVER_EXPIRES = 2**31


class RequestArchive:
    """Recent requests in `folder/requests`; expired ones summed by host and day in `folder/totals`.

    Both are partitioned by day, so an expiry drops whole partitions and rewrites only the cutoff
    day. It records its cutoff first and commits both tables under the same version number. An
    interrupted expiry is therefore invisible to readers, and the next expiry completes it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        timestamp = col("datetime")
        day_partition = when(timestamp.isNull(), NEVER_EXPIRES).otherwise(
            partition_by_period(timestamp, days=1)
        )
        self.requests = Table(
            spark, f"{folder}/requests", REQUEST_SCHEMA, day_partition
        )
        self.totals = Table(
            spark, f"{folder}/totals", TOTALS_SCHEMA, partition_by_period(col("day"), 1)
        )

    def start_from(self, history: DataFrame) -> None:
        """Seed the archive with historical requests unless it is already initialized."""
        self.requests.append(history, version=0)

    def expire(self, cutoff: datetime) -> None:
        """Roll up requests before `cutoff` (server local time) into the totals and remove them."""
        if files.exists(self.spark, self._next_cutoff()):
            self._apply(
                datetime.fromisoformat(files.read_text(self.spark, self._next_cutoff()))
            )
        files.create_text(self.spark, self._next_cutoff(), cutoff.isoformat())
        self._apply(cutoff)

    def read(self) -> DataFrame:
        """Union both tables: `request_id` (null for totals), `host`, `day`, `requests`, `bytes`."""
        recent_requests = self.requests.read().select(
            "request_id",
            "host",
            _request_day(),
            lit(1).cast("bigint").alias("requests"),
            "bytes",
        )
        totals = self.totals.read(before=self._next_version())
        return recent_requests.unionByName(totals, allowMissingColumns=True)

    def superseded(self) -> list[str]:
        """List the folders that the current versions of both tables no longer reference."""
        return self.requests.unused_folders() + self.totals.unused_folders()

    def free_superseded(self) -> list[str]:
        """Delete and return the superseded folders this instance wrote. No-op during an expiry."""
        if files.exists(self.spark, self._next_cutoff()):
            return []
        return self.requests.free_superseded() + self.totals.free_superseded()

    def _apply(self, cutoff: datetime) -> None:
        version = self._next_version()
        cutoff_day = (cutoff.date() - date(1970, 1, 1)).days
        affected_days = [day for day in self.requests.listing() if day <= cutoff_day]
        is_expired = col("datetime") < lit(cutoff.isoformat()).cast("timestamp_ntz")
        expired_groups = (
            self.requests.read(affected_days)
            .filter(is_expired)
            .groupBy("host", _request_day())
        )
        daily_totals = expired_groups.agg(
            count("*").alias("requests"), sum_or_zero("bytes").alias("bytes")
        )
        self.totals.add_up(daily_totals, ["host", "day"], version)
        self.requests.replace(
            self.requests.read([cutoff_day]).filter(~is_expired),
            affected_days,
            version,
            True,
        )

    def _next_version(self) -> int:
        return (self.requests.version() or 0) + 1

    def _next_cutoff(self) -> str:
        return f"{self.folder}/cutoffs/{self._next_version():010d}.txt"


def _request_day() -> Column:
    return col("datetime").cast("date").alias("day")
