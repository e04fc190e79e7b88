"""Validate all raw feeds before the analyses run."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from linemill.sources.access_log import parse_access_log
from linemill.sources.adjacency import parse_adjacency
from linemill.sources.comments import parse_comments
from linemill.sources.lines import get_rejected_rows
from linemill.sources.pagecounts import parse_pagecounts
from linemill.sources.weather import parse_weather, require_fields


class MalformedInputError(ValueError):
    """Raised when validation rejects an input line and the caller has set `fail`."""


def _check_comments(lines: DataFrame) -> DataFrame:
    return parse_comments(lines, "coerced")


def _check_weather(lines: DataFrame) -> DataFrame:
    return require_fields(
        parse_weather(lines), "station", "date", "observation", "value"
    )


CHECKS = {
    "comment_lines": _check_comments,
    "pagecount_lines": parse_pagecounts,
    "weather_lines": _check_weather,
    "access_log_lines": parse_access_log,
    "link_lines": parse_adjacency,
}


def find_malformed_lines(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return `feed`, `line_id`, `file_name`, `line` and `reason` for every invalid line."""
    return _union_feeds(
        {name: get_rejected_rows(CHECKS[name](lines)) for name, lines in feeds.items()}
    )


def validate(
    feeds: Mapping[str, DataFrame], quarantine_path: str, fail: bool = False
) -> DataFrame:
    """Write the malformed lines to the new folder `quarantine`, and report counts per file.

    With `fail`, raise `MalformedInput` if there are any, after they have been written. The feeds
    are parsed once; the report needs only their file names and the quarantine.
    """
    malformed_df = find_malformed_lines(feeds)
    malformed_df.write.parquet(quarantine_path)
    quarantined_df = malformed_df.sparkSession.read.schema(malformed_df.schema).parquet(
        quarantine_path
    )
    if fail and not quarantined_df.isEmpty():
        raise MalformedInputError(
            f"{quarantined_df.count()} malformed lines were written to {quarantine_path}"
        )

    all_lines = _union_feeds(
        {name: lines.select("file_name") for name, lines in feeds.items()}
    )
    rejected_lines = quarantined_df.select("feed", "file_name", "line_id", "reason")
    line_count = count_if(col("reason").isNull())
    return (
        all_lines.unionByName(rejected_lines, allowMissingColumns=True)
        .groupBy("feed", "file_name")
        .agg(
            line_count.alias("lines"),
            (line_count - count("reason")).alias("accepted"),
            count("reason").alias("rejected"),
            F.min("line_id").alias("first_rejected_id"),
        )
    )


def _union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (df.select(lit(name).alias("feed"), "*") for name, df in feeds.items())
    return reduce(DataFrame.unionByName, tagged_dfs)
