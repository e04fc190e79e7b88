"""Streaming jobs for traffic metrics and sessionization of web requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, col, collect_set, count, lit

from linemill.analyses.correlation import REPORTED_DECIMALS
from linemill.analyses.traffic import host_volumes
from linemill.analyses.visits import (
    SESSION_GAP,
    SESSION_SCHEMA,
    merge_sessions,
    build_partial_sessions,
)
from linemill.functions.times import log_time, truncate_to_hour
from linemill.operators.moments import Moments
from linemill.operators.rows import compute_once, create_single_row_df
from linemill.sources.access_log import parse_access_log
from linemill.sources.external import REQUEST_SCHEMA
from linemill.sources.lines import get_accepted_rows
from linemill.storage.keyed import KeyedTable
from linemill.storage.scratch import store
from linemill.storage.table import Table, partition_by_id_range, partition_by_period
from linemill.streaming.job import StreamJob

HOST_SCHEMA = "host string, requests bigint, total_bytes double"
CORRELATION_SCHEMA = (
    "hosts bigint, requests bigint, r double, r2 double, moments string"
)
HOUR_SCHEMA = "hour_start timestamp_ntz, requests bigint, total_bytes bigint"


class LogCorrelationStream(StreamJob):
    """Maintains per-host totals in `folder/hosts` and writes Pearson's r to `folder/correlation`.

    The correlation table has one version per batch, so earlier values stay readable. As in the
    batch job, bytes are summed as doubles to avoid overflow. The exact moments are stored alongside
    r, and each batch updates them incrementally from only the hosts that changed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.hosts = KeyedTable(spark, f"{base_dir}/hosts", HOST_SCHEMA, ["host"])
        self.correlation = Table(spark, f"{base_dir}/correlation", CORRELATION_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        requests_df = get_accepted_rows(parse_access_log(stream_df))
        return host_volumes(requests_df.select("host", col("bytes").cast("double")))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_hosts = store(batch_df)
        retractions_df = self.hosts.lookup(updated_hosts, before=batch_id).withColumn(
            "sign", lit(-1)
        )
        deltas_df = updated_hosts.df.withColumn("sign", lit(1)).unionByName(
            retractions_df
        )
        moments = self._moments(batch_id).plus(_host_moments(deltas_df, col("sign")))
        self.hosts.upsert(updated_hosts.df, batch_id)
        self.correlation.overwrite(self._summary(moments), batch_id)

    def result(self) -> DataFrame:
        if self.correlation.listing():
            return self.correlation.read().drop("moments")
        return self._summary(self._moments()).drop("moments")

    def _moments(self, before: int | None = None) -> Moments:
        """Return the stored moments, or compute them from the hosts table if there are none."""
        summary_row = self.correlation.read(before=before).first()
        if summary_row and summary_row.moments:
            return Moments(*map(int, summary_row.moments.split()))
        return _host_moments(self.hosts.read(before), lit(1))

    def _summary(self, moments: Moments) -> DataFrame:
        counts = {"hosts": moments.n, "requests": moments.x}
        summary_df = create_single_row_df(self.spark, **counts, r=moments.pearson())
        r = col("r").cast("double")
        return summary_df.select(
            *(col(name).cast("bigint") for name in counts),
            F.round(r, REPORTED_DECIMALS).alias("r"),
            F.round(r * r, REPORTED_DECIMALS).alias("r2"),
            lit(" ".join(map(str, moments))).alias("moments"),
        )


class HourlyTrafficStream(StreamJob):
    """Maintains requests and bytes per event-time hour in `folder/hours`, deduplicating lines.

    A line may be redelivered at any time, so ids can never expire. They are stored in
    `folder/seen` rather than in executor state, and each batch reads only its own id range.
    """

    needs_ids = True

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        month_partition = partition_by_period(col("hour_start"), days=30)
        self.hours = Table(spark, f"{base_dir}/hours", HOUR_SCHEMA, month_partition)
        self.seen = Table(
            spark,
            f"{base_dir}/seen",
            "line_id bigint",
            partition_by_id_range("line_id"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        requests_df = get_accepted_rows(parse_access_log(stream_df))
        timestamped_df = compute_once(requests_df, "time", log_time(col("datetime")))
        hour = truncate_to_hour(col("time")).alias("hour_start")
        return timestamped_df.filter(col("time").isNotNull()).select(
            "line_id", hour, "bytes"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        id_bounds = array(F.min("line_id"), F.max("line_id"))
        staged_batch = store(
            batch_df.distinct(),
            id_ranges=collect_set(self.seen.partition),
            span=id_bounds,
        )
        seen_df = self.seen.read(staged_batch.metrics["id_ranges"], before=batch_id)
        # Predicate pushdown uses Parquet statistics to skip files from earlier batches.
        seen_in_range_df = seen_df.filter(
            col("line_id").between(*staged_batch.metrics["span"])
        )
        new_df = staged_batch.df.join(seen_in_range_df, "line_id", "left_anti")
        hourly_df = new_df.groupBy("hour_start").agg(
            count("*").alias("requests"), F.sum("bytes").alias("total_bytes")
        )
        self.hours.add_up(hourly_df, ["hour_start"], batch_id)
        self.seen.append(staged_batch.df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class HostSessionStream(StreamJob):
    """Maintains all sessions in `folder/sessions`, merging two when a late request connects them.

    Sessions are partitioned by end date. A batch rewrites only the partitions containing a session
    that was active on one of the batch's days, so an isolated late request is cheap to process.
    """

    input_schema = REQUEST_SCHEMA
    needs_ids = True

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.sessions = Table(
            spark, f"{base_dir}/sessions", SESSION_SCHEMA, _day_partition(col("ended"))
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("host", "datetime", "bytes")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        gap = lit(SESSION_GAP)
        start_days = collect_set(_day_partition(col("started") - gap))
        end_days = collect_set(_day_partition(col("ended") + gap))
        partial_sessions = store(
            build_partial_sessions(batch_df), days=array_union(start_days, end_days)
        )
        if partial_sessions.rows:
            affected_partitions = self._partitions_with_visits_on(
                partial_sessions.metrics["days"]
            )
            merged_df = merge_sessions(
                self.sessions.read(affected_partitions).unionByName(partial_sessions.df)
            )
            self.sessions.replace(merged_df, affected_partitions, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _partitions_with_visits_on(self, days: list[int]) -> list[int]:
        candidates_df = self.sessions.read(
            [day for day in self.sessions.listing() if day >= min(days)]
        )
        day_ranges = (
            candidates_df.groupBy(_day_partition(col("ended")))
            .agg(F.min(_day_partition(col("started"))))
            .collect()
        )
        return [
            end_day
            for end_day, start_day in day_ranges
            if any(start_day <= day <= end_day for day in days)
        ]


def _host_moments(hosts_df: DataFrame, sign: Column) -> Moments:
    return Moments.of(hosts_df, "requests", "total_bytes", sign)


def _day_partition(timestamp: Column) -> Column:
    return partition_by_period(timestamp, days=1)
