"""Read from a warehouse directory, which has one `<table>.parquet` file or directory per table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linemill.sources.access_log import parse_access_log
from linemill.sources.adjacency import explode_links, parse_adjacency
from linemill.sources.comments import ParseMode, parse_comments
from linemill.sources.external import REQUEST_SCHEMA
from linemill.sources.lines import LINE_SCHEMA, get_accepted_rows
from linemill.sources.pagecounts import parse_pagecounts
from linemill.sources.weather import FULL_SCHEMA, parse_weather
from linemill.storage.scratch import store

SCHEMAS = {
    "text_lines": LINE_SCHEMA,
    "comment_lines": LINE_SCHEMA,
    "pagecount_lines": LINE_SCHEMA,
    "weather_lines": LINE_SCHEMA,
    "access_log_lines": LINE_SCHEMA,
    "link_lines": LINE_SCHEMA,
    "stored_requests": REQUEST_SCHEMA,
    "path_searches": "search_id bigint, source_node bigint, dest_node bigint",
    "documents": "doc_id bigint, text string, lang string",
}


def path(folder: str, table_name: str) -> str:
    """Return the path of a warehouse table."""
    return f"{folder}/{table_name}.parquet"


def table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path(folder, table_name))


def text(spark: SparkSession, folder: str) -> DataFrame:
    """Read the plain text lines."""
    return table(spark, folder, "text_lines")


def comments(spark: SparkSession, folder: str, reading: ParseMode) -> DataFrame:
    """Read the comments that are valid in the given parse mode."""
    return get_accepted_rows(
        parse_comments(table(spark, folder, "comment_lines"), reading)
    )


def read_comment_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read `subreddit` and `body` where both are non-null, even if other fields are invalid."""
    parsed_df = parse_comments(table(spark, folder, "comment_lines"), "either")
    return parsed_df.select("subreddit", "body").dropna()


def pagecounts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid page counts."""
    return get_accepted_rows(parse_pagecounts(table(spark, folder, "pagecount_lines")))


def readings(
    spark: SparkSession, folder: str, schema: StructType = FULL_SCHEMA
) -> DataFrame:
    """Read the weather readings, including flagged and incomplete records."""
    return get_accepted_rows(
        parse_weather(table(spark, folder, "weather_lines"), schema)
    )


def logged_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid requests from the raw access logs."""
    return get_accepted_rows(parse_access_log(table(spark, folder, "access_log_lines")))


def stored_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the requests already loaded into the request table."""
    return table(spark, folder, "stored_requests")


def adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid adjacency lists."""
    return get_accepted_rows(parse_adjacency(table(spark, folder, "link_lines")))


def materialize_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize `node` and `neighbors` to avoid reparsing in iterative algorithms."""
    return store(adjacency(spark, folder).select("node", "neighbors")).df


def materialize_links(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the (`src`, `dst`) edge list to avoid reparsing in iterative algorithms."""
    return store(explode_links(adjacency(spark, folder))).df


def register_views(spark: SparkSession, folder: str, *view_names: str) -> None:
    """Register the named datasets (all by default) as temporary views for `spark.sql`."""
    readers = {
        "text": text,
        "comments": partial(comments, reading="either"),
        "pagecounts": pagecounts,
        "weather": readings,
        "logged_requests": logged_requests,
        "requests": stored_requests,
        "adjacency": adjacency,
    }
    for name in view_names or readers:
        readers[name](spark, folder).createOrReplaceTempView(name)
