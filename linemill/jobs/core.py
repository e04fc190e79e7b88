"""The nine core end-to-end jobs, each reading raw files or an external table."""

from pyspark.sql import DataFrame, Row, SparkSession

from linemill.analyses import correlation, pageviews, scores, temperature, words
from linemill.graph.paths import PathSearch
from linemill.graph.search import MAX_HOPS
from linemill.jobs.checks import SKIP_MALFORMED, OnMalformed
from linemill.sources.access_log import parse_access_log
from linemill.sources.adjacency import ADJACENCY_FILE, parse_adjacency
from linemill.sources.comments import parse_comments
from linemill.sources.external import ExternalStore
from linemill.sources.lines import read_text_lines
from linemill.sources.pagecounts import parse_pagecounts
from linemill.sources.weather import FULL_SCHEMA, SHORT_SCHEMA, read_weather_csv
from linemill.storage import files, sinks
from linemill.storage.scratch import store


def word_count(spark: SparkSession, path: str, output: str) -> None:
    """Write `word<TAB>count` to a new directory, sorted by word in byte order."""
    sinks.write_tsv(words.word_counts(read_text_lines(spark, path)), output, ["word"])


def subreddit_average(
    spark: SparkSession, path: str, output: str, malformed: OnMalformed = SKIP_MALFORMED
) -> None:
    """Write `subreddit<TAB>mean score` to a new directory, sorted by subreddit in byte order."""
    files.require_absent(spark, output)
    with malformed.screening(
        parse_comments(read_text_lines(spark, path), "strict")
    ) as comments:
        sinks.write_tsv(scores.subreddit_averages(comments), output, ["subreddit"])


def relative_score(
    spark: SparkSession, path: str, output: str, malformed: OnMalformed = SKIP_MALFORMED
) -> None:
    """Write `relative score<TAB>author` for each comment to a new directory, highest first."""
    files.require_absent(spark, output)
    with malformed.screening(
        parse_comments(read_text_lines(spark, path), "coerced")
    ) as comments:
        sinks.write_tsv(scores.rank_comments(comments), output)


def popular_pages(
    spark: SparkSession,
    path: str,
    output: str,
    malformed: OnMalformed = SKIP_MALFORMED,
    lang: str = "en",
) -> None:
    """Write `hour<TAB>views<TAB>title` of each hour's top content page to a new directory."""
    files.require_absent(spark, output)
    with malformed.screening(
        parse_pagecounts(read_text_lines(spark, path))
    ) as pagecounts:
        sinks.write_tsv(
            pageviews.top_page_per_hour(
                pageviews.filter_content_pages(pagecounts, lang)
            ),
            output,
        )


def temp_range_df(spark: SparkSession, path: str, output: str) -> None:
    """Overwrite `output` with `date,station,range` of each day's widest ranges, widest first."""
    widest_ranges = temperature.widest_ranges(
        read_weather_csv(spark, path, SHORT_SCHEMA)
    )
    sinks.replace_csv(widest_ranges, output, temperature.report_order())


def temp_range_sql(spark: SparkSession, path: str, output: str) -> None:
    """Write the same output as `temp_range_df`, using SQL over the `weather` view."""
    read_weather_csv(spark, path, FULL_SCHEMA).createOrReplaceTempView("weather")
    widest_ranges = temperature.widest_ranges_in_sql(spark, "weather")
    sinks.replace_csv(widest_ranges, output, temperature.report_order())


def log_correlation(
    spark: SparkSession, path: str, malformed: OnMalformed = SKIP_MALFORMED
) -> Row:
    """Print the correlation of requests and bytes per host in web server logs."""
    with malformed.screening(
        parse_access_log(read_text_lines(spark, path))
    ) as requests:
        return _print_correlation(requests)


def table_correlation(
    spark: SparkSession, keyspace: str, table: str, source: ExternalStore
) -> Row:
    """Print the correlation of requests and bytes per host in an external table."""
    return _print_correlation(source.read(spark, keyspace, table))


def shortest_path(
    spark: SparkSession,
    path: str,
    output: str,
    source: int,
    dest: int,
    malformed: OnMalformed = SKIP_MALFORMED,
    max_hops: int = MAX_HOPS,
    resume: bool = False,
) -> None:
    """Write a shortest path to `output/path` and per-hop state snapshots under `output`."""
    if not resume and files.list_names(spark, output):
        raise FileExistsError(f"output already exists: {output}")
    lines = read_text_lines(spark, f"{path}/{ADJACENCY_FILE}")
    with malformed.screening(parse_adjacency(lines)) as valid_rows:
        adjacency = store(valid_rows.select("node", "neighbors"))
    PathSearch(spark, output, source, dest, max_hops).run(adjacency.df)


def _print_correlation(requests: DataFrame) -> Row:
    result = correlation.request_byte_correlation(requests).first()
    print(f"r = {result.r}\nr^2 = {result.r2}")
    return result
