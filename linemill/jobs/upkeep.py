"""Jobs that load a warehouse, refresh its derived tables and query it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linemill.jobs.predictors import PREDICTORS
from linemill.loads import ingest, validation
from linemill.loads.archive import archive_files
from linemill.loads.deliveries import read_deliveries
from linemill.loads.requests import RequestTable
from linemill.loads.retention import RequestArchive
from linemill.loads.weather import CurrentReadings, WidestRanges
from linemill.plans import catalog
from linemill.sources import warehouse
from linemill.sources.lines import get_accepted_rows, read_line_table, read_text_lines
from linemill.sources.weather import parse_weather
from linemill.storage import files
from linemill.storage.table import Table
from linemill.streaming.comments import RelativeScoreStream, SubredditAverageStream
from linemill.streaming.links import HopDistanceStream
from linemill.streaming.pageviews import PopularPagesStream
from linemill.streaming.weather import TemperatureRangeStream
from linemill.streaming.weblogs import (
    HostSessionStream,
    HourlyTrafficStream,
    LogCorrelationStream,
)
from linemill.streaming.words import WordCountStream

FEEDS = {
    "comments": ingest.COMMENTS,
    "pagecounts": ingest.PAGECOUNTS,
    "weather": ingest.WEATHER,
    "access_log": ingest.ACCESS_LOG,
    "links": ingest.LINKS,
}
STREAMS = {
    "word_count": WordCountStream,
    "subreddit_average": SubredditAverageStream,
    "relative_score": RelativeScoreStream,
    "popular_pages": PopularPagesStream,
    "temp_range": TemperatureRangeStream,
    "log_correlation": LogCorrelationStream,
    "hourly_traffic": HourlyTrafficStream,
    "host_sessions": HostSessionStream,
    "hop_distances": HopDistanceStream,
}


def archive(spark: SparkSession, path: str, output: str) -> None:
    """Append text files to a line table, skipping those already archived."""
    archive_files(spark, path, output)


def ingest_feed(
    spark: SparkSession, feed: str, path: str, output: str, line_table: bool = False
) -> None:
    """Parse a feed into a typed table and a quarantine table in a new directory."""
    lines = read_line_table(spark, path) if line_table else read_text_lines(spark, path)
    if FEEDS[feed] is ingest.LINKS:
        ingest.ingest_links(lines, output)
    else:
        ingest.ingest(lines, FEEDS[feed], output)


def validate(spark: SparkSession, path: str, output: str, fail: bool = False) -> None:
    """Validate all warehouse feeds, writing `output/quarantine` and `output/report`."""
    feeds = {name: warehouse.table(spark, path, name) for name in validation.CHECKS}
    validation.validate(feeds, f"{output}/quarantine", fail).write.parquet(
        f"{output}/report"
    )


def load_requests(
    spark: SparkSession, path: str, output: str, history: str | None = None
) -> None:
    """Upsert a line table of server logs into the request table."""
    table = RequestTable(spark, output)
    if history:
        table.start_from(spark.read.parquet(history))
    table.load(read_line_table(spark, path))


def merge_weather(
    spark: SparkSession, path: str, output: str, line_table: bool = False
) -> None:
    """Merge a weather delivery into the table of current readings."""
    CurrentReadings(spark, output).merge(_read_input_lines(spark, path, line_table))


def refresh_ranges(
    spark: SparkSession, path: str, output: str, line_table: bool = False
) -> None:
    """Update the stored widest temperature ranges for the dates affected by a delivery."""
    readings = get_accepted_rows(
        parse_weather(_read_input_lines(spark, path, line_table))
    )
    WidestRanges(spark, output).update(readings, col("file_name"))


def expire_requests(
    spark: SparkSession, path: str, output: str, cutoff: str, free: bool = False
) -> None:
    """Roll up requests older than `cutoff` into daily totals, in a copy of the request table."""
    request_archive = RequestArchive(spark, output)
    request_archive.start_from(spark.read.parquet(path))
    request_archive.expire(datetime.fromisoformat(cutoff))
    if free:
        request_archive.free_superseded()


def unused(spark: SparkSession, path: str) -> None:
    """List unreferenced table directories and backups of overwritten outputs under `path`."""
    for name in files.list_names(spark, path):
        if name.startswith("_") and ".previous-" in name:
            print(f"{path}/{name}")
        elif files.exists(spark, f"{path}/{name}/versions"):
            for folder in Table(spark, f"{path}/{name}", "any string").unused_folders():
                print(folder)


def stream(
    spark: SparkSession,
    name: str,
    path: str,
    output: str,
    every: str | None = None,
    text: bool = False,
    batch_size: str | None = None,
    **parameters: object,
) -> None:
    """Run a streaming job that updates its tables as files arrive in a directory."""
    job = STREAMS[name](spark, output, **parameters)
    options = {"maxBytesPerTrigger": batch_size} if batch_size else {}
    job.watch(path, every, text, **options).awaitTermination()


def query(
    spark: SparkSession,
    name: str,
    path: str,
    output: str | None = None,
    **parameters: object,
) -> None:
    """Run a predefined query against a warehouse."""
    if output:
        files.require_absent(spark, output)
    _write_or_show(catalog.get_queries()[name](spark, path, **parameters), output)


def predict(
    spark: SparkSession, name: str, model: str, path: str, output: str | None = None
) -> None:
    """Run batch inference over a warehouse using a model saved by a query."""
    _write_or_show(PREDICTORS[name](spark, model, path), output)


def sql(
    spark: SparkSession, statement: str, path: str, output: str | None = None
) -> None:
    """Run Spark SQL over the parsed feeds of a warehouse."""
    warehouse.register_views(spark, path)
    _write_or_show(spark.sql(statement), output)


def _read_input_lines(spark: SparkSession, path: str, line_table: bool) -> DataFrame:
    return read_line_table(spark, path) if line_table else read_deliveries(spark, path)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
