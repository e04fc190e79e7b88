"""Load a raw feed into a typed table and quarantine its rejected lines."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from linemill.sources import pagecounts, weather
from linemill.sources.access_log import parse_access_log
from linemill.sources.adjacency import explode_links, parse_adjacency
from linemill.sources.comments import parse_comments
from linemill.sources.lines import REJECT_SCHEMA
from linemill.storage.table import Table, partition_by_id_range


@dataclass(frozen=True)
class Feed:
    """A raw input format: its parser and the columns that follow `line_id` in its typed table."""

    parse: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]


COMMENTS = Feed(
    parse_comments, ("subreddit", "author", "score", "strict_ok", "coerced_ok")
)
PAGECOUNTS = Feed(pagecounts.parse_pagecounts, pagecounts.FIELD_NAMES)
WEATHER = Feed(weather.parse_weather, weather.FIELD_NAMES)
ACCESS_LOG = Feed(parse_access_log, ("host", "datetime", "path", "bytes"))
LINKS = Feed(parse_adjacency, ("node", "neighbors"))


@dataclass(frozen=True)
class IngestResult:
    """The accepted and quarantined rows of a load. Each input line is in exactly one of the two."""

    rows: DataFrame
    quarantine: DataFrame


def quarantine_table(spark: SparkSession, folder: str) -> Table:
    """Return the table at `folder/quarantine` that holds a recurring job's rejected lines."""
    return Table(
        spark, f"{folder}/quarantine", REJECT_SCHEMA, partition_by_id_range("line_id")
    )


def ingest(lines: DataFrame, feed: Feed, folder: str) -> IngestResult:
    """Write `folder/status=accepted` and `folder/status=quarantined`. Fails if `folder` exists.

    Both partitions come from one Parquet write, so the feed is parsed once, nothing is shuffled,
    and they are committed together. `line` and `reason` are populated only for quarantined rows.
    """
    is_accepted = col("reason").isNull()
    classified_df = feed.parse(lines).select(
        "line_id",
        "file_name",
        *(when(is_accepted, col(name)).alias(name) for name in feed.columns),
        when(~is_accepted, col("line")).alias("line"),
        "reason",
        when(is_accepted, "accepted").otherwise("quarantined").alias("status"),
    )
    classified_df.write.partitionBy("status").parquet(folder)
    written_df = lines.sparkSession.read.schema(classified_df.schema).parquet(folder)
    return IngestResult(
        written_df.filter("status = 'accepted'").select("line_id", *feed.columns),
        written_df.filter("status = 'quarantined'").select(
            "line_id", "file_name", "line", "reason"
        ),
    )


def ingest_links(lines: DataFrame, folder: str) -> IngestResult:
    """Load adjacency lists into `folder/lists` and their distinct links into `folder/links`."""
    result = ingest(lines, LINKS, f"{folder}/lists")
    explode_links(result.rows).distinct().write.parquet(f"{folder}/links")
    return result
