"""Intermediate DataFrames of the core jobs, in execution order.

When a job's result looks wrong, use these to find the first step that produces unexpected data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, get, lit, lower, replace, size

from linemill.analyses import correlation, pageviews, scores, temperature, traffic
from linemill.analyses.words import word_counts
from linemill.functions import numbers, statistics, text
from linemill.graph import paths, search, state
from linemill.loads import validation
from linemill.operators import joins, ranking
from linemill.plans.comments import RELATIVE_SCORE_SQL, STREAM_SUBREDDIT_AVERAGE_SQL
from linemill.plans.feeds import (
    ACCESS_LOG_INGEST_SQL,
    CHECKED,
    LINKS_INGEST_SQL,
    PAGECOUNTS_INGEST_SQL,
)
from linemill.plans.links import (
    DEST,
    DISTANCES,
    SHORTEST_PATH_RESUME_SQL,
    SHORTEST_PATH_SQL,
    SOURCE,
)
from linemill.plans.pageviews import POPULAR_PAGES_SQL
from linemill.plans.parsed_sql import (
    COMMENTS_CTE,
    INTEGER,
    LINE_WORDS_CTE,
    LINKS_CTE,
    PAGECOUNTS_CTE,
    READINGS_CTE,
    REQUESTS_CTE,
)
from linemill.plans.text import WORD_COUNT_SQL
from linemill.plans.weather import TEMP_RANGE_DF_SQL
from linemill.plans.weblogs import DAILY_TABLE_CORRELATION_SQL, MOMENT_SUMS, R
from linemill.sources import warehouse
from linemill.sources.access_log import parse_access_log
from linemill.sources.adjacency import explode_links
from linemill.sources.external import ExternalStore
from linemill.storage import sinks
from linemill.storage.scratch import new_scratch_path, store

# Word count


def lowered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each line of text to lowercase."""
    return warehouse.text(spark, folder).select("line_id", lower("line").alias("line"))


LOWERED_LINES_SQL = "SELECT line_id, lower(line) AS line FROM text_lines"


def line_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each line of text into an array of words."""
    return warehouse.text(spark, folder).select(
        "line_id", text.words("line").alias("words")
    )


LINE_WORDS_SQL = f"WITH {LINE_WORDS_CTE} SELECT line_id, words FROM line_words"


def word_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per word occurrence. Repeated separators and blank lines add no empty tokens."""
    return line_words(spark, folder).select("line_id", explode("words").alias("word"))


WORD_OCCURRENCES_SQL = f"WITH {LINE_WORDS_CTE} SELECT line_id, word FROM words"


def sorted_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return word counts sorted by word in byte order."""
    return word_counts(warehouse.text(spark, folder)).orderBy("word")


SORTED_WORD_COUNTS_SQL = f"{WORD_COUNT_SQL} ORDER BY word"


def written_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the word counts to TSV and read them back."""
    counts = word_counts(warehouse.text(spark, folder))
    output_path = new_scratch_path(spark, "word-counts")
    sinks.write_tsv(counts, output_path, ["word"])
    return sinks.read_tsv(spark, output_path, counts.schema)


WRITTEN_WORD_COUNTS_SQL = WORD_COUNT_SQL


# Subreddit average and relative score


def strict_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return comments whose subreddit and score exactly match the expected JSON types."""
    return warehouse.comments(spark, folder, "strict").select(
        "line_id", "subreddit", "score"
    )


STRICT_COMMENTS_SQL = (
    f"WITH {COMMENTS_CTE} SELECT line_id, subreddit, score FROM strict_comments"
)


def coerced_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return comments whose score can be coerced to an integer."""
    comments = warehouse.comments(spark, folder, "coerced")
    return comments.select("line_id", "subreddit", "author", "score")


COERCED_COMMENTS_SQL = f"""
WITH {COMMENTS_CTE} SELECT line_id, subreddit, author, score FROM coerced_comments"""


def comment_details(spark: SparkSession, folder: str) -> DataFrame:
    """Select the optional JSON fields of each comment."""
    comments = warehouse.comments(spark, folder, "either")
    return comments.select("line_id", "comment_id", "parent_id", "created_utc", "body")


COMMENT_DETAILS_SQL = f"""
WITH {COMMENTS_CTE}
SELECT line_id, comment_id, parent_id, created_utc, body
FROM comments WHERE strict_ok OR coerced_ok"""


def subreddit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comment count and score sum used to compute each subreddit's average."""
    return scores.subreddit_totals(warehouse.comments(spark, folder, "strict"))


SUBREDDIT_TOTALS_SQL = STREAM_SUBREDDIT_AVERAGE_SQL


def positive_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return subreddits with a positive average score; only their comments get a relative score."""
    return scores.positive_subreddit_averages(
        warehouse.comments(spark, folder, "coerced")
    )


POSITIVE_MEANS_SQL = (
    f"WITH {COMMENTS_CTE} SELECT DISTINCT subreddit, avg_score FROM scored"
)


def comments_with_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment with its subreddit's average score and its relative score."""
    return scores.relative_scores(
        warehouse.comments(spark, folder, "coerced"), "line_id", "author"
    )


COMMENTS_WITH_MEANS_SQL = f"""
WITH {COMMENTS_CTE} SELECT subreddit, score, line_id, author, avg_score, relative_score FROM scored"""


def ranked_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the scored comments by relative score descending, then by author and line ID."""
    return comments_with_means(spark, folder).orderBy(
        desc("relative_score"), "author", "line_id"
    )


RANKED_COMMENTS_SQL = (
    f"{COMMENTS_WITH_MEANS_SQL} ORDER BY relative_score DESC, author, line_id"
)


def written_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ranking to TSV and read it back. Nulls and empty strings are indistinguishable."""
    ranked = scores.rank_comments(warehouse.comments(spark, folder, "coerced"))
    output_path = new_scratch_path(spark, "ranking")
    sinks.write_tsv(ranked, output_path)
    return sinks.read_tsv(spark, output_path, ranked.schema)


WRITTEN_RANKING_SQL = f"""
SELECT relative_score, nullif(author, '') AS author FROM ({RELATIVE_SCORE_SQL})"""


# Popular pages


def pagecount_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Split each page-count line on whitespace."""
    lines = warehouse.table(spark, folder, "pagecount_lines")
    return lines.select("line_id", text.fields("line").alias("fields"))


PAGECOUNT_FIELDS_SQL = (
    f"WITH {PAGECOUNTS_CTE} SELECT line_id, f AS fields FROM pagecount_fields"
)


def view_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's raw views field and its integer value, or null if parsing fails."""
    raw_views = pagecount_fields(spark, folder).select(
        "line_id", get("fields", 3).alias("written")
    )
    return raw_views.withColumn("views", numbers.integer(col("written")))


VIEW_NUMBERS_SQL = f"""
WITH {PAGECOUNTS_CTE}
SELECT line_id, f[4] AS written,
    CASE WHEN regexp_full_match(f[4], {INTEGER}) THEN TRY_CAST(f[4] AS BIGINT) END AS views
FROM pagecount_fields"""


def parsed_pagecounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid page-count records."""
    return warehouse.pagecounts(spark, folder).drop("file_name")


PARSED_PAGECOUNTS_SQL = PAGECOUNTS_INGEST_SQL


def content_pagecounts(spark: SparkSession, folder: str) -> DataFrame:
    """Filter page counts to English content pages."""
    return pageviews.filter_content_pages(parsed_pagecounts(spark, folder))


CONTENT_PAGECOUNTS_SQL = (
    f"WITH {PAGECOUNTS_CTE} SELECT * EXCLUDE (hour_start) FROM english"
)


def leader_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Select the columns needed to rank pages within each hour: hour key, views and page."""
    counts = content_pagecounts(spark, folder)
    return counts.select("hour_key", "views", col("title").alias("page"))


LEADER_CANDIDATES_SQL = (
    f"WITH {PAGECOUNTS_CTE} SELECT hour_key, views, title AS page FROM english"
)


def tied_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows with the most views in each hour, including ties."""
    return ranking.get_max_rows_with_ties(
        leader_candidates(spark, folder), ["hour_key"], "views"
    )


TIED_LEADERS_SQL = f"""
{LEADER_CANDIDATES_SQL} QUALIFY views = max(views) OVER (PARTITION BY hour_key)"""


def leaders_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most viewed content page per language and hour."""
    pages = pageviews.filter_content_pages(
        warehouse.pagecounts(spark, folder), lang=None
    )
    return ranking.get_max_row_per_group(
        pages, ["lang", "hour_key"], ["views", "title"]
    )


LEADERS_BY_LANGUAGE_SQL = f"""
WITH {PAGECOUNTS_CTE}
SELECT lang, hour_key, views, title FROM content
QUALIFY row_number() OVER (PARTITION BY lang, hour_key ORDER BY views DESC, title DESC) = 1"""


def leader_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Format each hour's most viewed page as a TSV output line."""
    top_pages = pageviews.top_page_per_hour(content_pagecounts(spark, folder))
    return top_pages.select(text.to_tsv_line(*top_pages.columns).alias("line"))


LEADER_LINES_SQL = f"""
SELECT concat_ws(chr(9), hour_key, views, title) AS line FROM ({POPULAR_PAGES_SQL})"""


# Temperature range


def readings_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and unflagged readings per observation type using SQL on the `weather` view."""
    warehouse.register_views(spark, folder, "weather")
    return spark.sql(
        """SELECT observation, count(*) AS readings, count_if(qflag IS NULL) AS unflagged
        FROM weather GROUP BY observation"""
    )


READINGS_BY_KIND_SQL = f"""
WITH {READINGS_CTE}
SELECT observation, count(*) AS readings, count(*) - count(qflag) AS unflagged
FROM readings GROUP BY observation"""


def unflagged_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings that passed quality control."""
    return temperature.filter_unflagged(warehouse.readings(spark, folder))


UNFLAGGED_READINGS_SQL = (
    f"WITH {READINGS_CTE} SELECT * FROM readings WHERE qflag IS NULL"
)


def highs_and_lows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the TMAX and TMIN readings."""
    return temperature.filter_observations(warehouse.readings(spark, folder))


HIGHS_AND_LOWS_SQL = (
    f"WITH {READINGS_CTE} SELECT * FROM readings WHERE observation IN ('TMAX', 'TMIN')"
)


def reading_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return every TMAX/TMIN pair per station and date, in degrees. Duplicate readings fan out."""
    return temperature.daily_ranges(warehouse.readings(spark, folder)).drop("range")


READING_PAIRS_SQL = f"""
WITH {READINGS_CTE} SELECT station, date, high / 10 AS temp_max, low / 10 AS temp_min FROM pairs"""


def widest_range_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum temperature range per date across all stations."""
    value_counts = temperature.count_temperature_values(
        warehouse.readings(spark, folder)
    )
    max_range = (F.max("tenths") / temperature.TENTHS).alias("range")
    return (
        temperature.max_range_per_station_day(value_counts)
        .groupBy("date")
        .agg(max_range)
    )


WIDEST_RANGE_PER_DATE_SQL = f"""
WITH {READINGS_CTE} SELECT date, max("range") AS "range" FROM pairs GROUP BY date"""


def sorted_widest_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the daily maximum ranges by range descending, then by date and station."""
    max_ranges = temperature.widest_ranges(warehouse.readings(spark, folder))
    return max_ranges.orderBy(*temperature.report_order())


SORTED_WIDEST_RANGES_SQL = f'{TEMP_RANGE_DF_SQL} ORDER BY "range" DESC, date, station'


def written_widest_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily maximum ranges to CSV and read them back."""
    max_ranges = temperature.widest_ranges(warehouse.readings(spark, folder))
    output_path = new_scratch_path(spark, "widest-ranges")
    sinks.replace_csv(max_ranges, output_path, temperature.report_order())
    return spark.read.options(**sinks.CSV_OPTIONS).csv(output_path, max_ranges.schema)


WRITTEN_WIDEST_RANGES_SQL = TEMP_RANGE_DF_SQL


# Correlation


def parsed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid requests parsed from the access logs."""
    return warehouse.logged_requests(spark, folder).drop("file_name")


PARSED_REQUESTS_SQL = ACCESS_LOG_INGEST_SQL


def matched_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the string fields of every log line, with nulls if it does not match the format."""
    parsed = parse_access_log(warehouse.table(spark, folder, "access_log_lines"))
    return parsed.select("line_id", "host", "datetime", "path")


MATCHED_LOG_LINES_SQL = f"""
WITH {REQUESTS_CTE}
SELECT line_id, nullif(f.host, '') AS host, nullif(f.datetime, '') AS datetime,
    nullif(f.path, '') AS path
FROM log_fields"""


def external_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `host` and `bytes` columns from the external request table."""
    return (
        ExternalStore("parquet")
        .read(spark, folder, "stored_requests")
        .select("host", "bytes")
    )


EXTERNAL_REQUESTS_SQL = "SELECT host, bytes FROM stored_requests"


def requests_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per host in the external table (the correlation's x variable)."""
    return traffic.host_volumes(external_requests(spark, folder)).select(
        "host", "requests"
    )


REQUESTS_PER_HOST_SQL = f"WITH {REQUESTS_CTE} SELECT host, requests FROM stored_hosts"


def bytes_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """Sum bytes per host in the external table (the correlation's y variable)."""
    return traffic.host_volumes(external_requests(spark, folder)).select(
        "host", "total_bytes"
    )


BYTES_PER_HOST_SQL = f"WITH {REQUESTS_CTE} SELECT host, total_bytes FROM stored_hosts"


def logged_host_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute request count (x) and total bytes (y) per host from the logs in one aggregation."""
    return traffic.host_volumes(warehouse.logged_requests(spark, folder))


LOGGED_HOST_VOLUMES_SQL = f"WITH {REQUESTS_CTE} SELECT * FROM logged_hosts"


def host_moment_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Add the squared and cross-product terms for each host."""
    return logged_host_volumes(spark, folder).withColumns(correlation.moment_terms())


HOST_MOMENT_TERMS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT *, requests ** 2 AS xx, total_bytes ** 2 AS yy, CAST(requests AS DOUBLE) * total_bytes AS xy
FROM logged_hosts"""


def log_moment_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six sums needed for Pearson's r over all hosts in the logs."""
    return logged_host_volumes(spark, folder).agg(*correlation.moment_sums())


LOG_MOMENT_SUMS_SQL = f"WITH {REQUESTS_CTE} SELECT {MOMENT_SUMS} FROM logged_hosts"


def unrounded_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson's r and r2 from the logs without rounding."""
    r = statistics.pearson(col("requests"), col("total_bytes"))
    return logged_host_volumes(spark, folder).agg(r.alias("r"), (r * r).alias("r2"))


UNROUNDED_CORRELATION_SQL = (
    f"WITH {REQUESTS_CTE} SELECT {R} AS r, r * r AS r2 FROM logged_hosts"
)


def correlation_from_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson's r from the six sums using the textbook formula, as a cross-check."""
    sums = log_moment_sums(spark, folder)
    double_cols = (col(name).cast("double") for name in sums.columns)
    return sums.select(statistics.pearson_from_sums(*double_cols).alias("r"))


CORRELATION_FROM_SUMS_SQL = f"SELECT r FROM ({UNROUNDED_CORRELATION_SQL})"


def reported_daily_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily r and r2, rounded to six decimal places for reporting."""
    requests = traffic.with_day(warehouse.stored_requests(spark, folder))
    grouped_by_day = traffic.host_volumes(requests, "day").groupBy("day")
    return grouped_by_day.agg(*correlation.correlation_aggregates())


REPORTED_DAILY_CORRELATION_SQL = f"""
SELECT day, round(r, 6) AS r, round(r2, 6) AS r2 FROM ({DAILY_TABLE_CORRELATION_SQL})"""


# Shortest path


def node_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the first token of each non-blank adjacency line, with colons removed."""
    lines = warehouse.table(spark, folder, "link_lines")
    token = replace(get(text.fields("line"), 0), lit(":"))
    return lines.select("line_id", token.alias("token")).dropna()


NODE_TOKENS_SQL = (
    f"WITH {LINKS_CTE} SELECT line_id, tokens[1] AS token FROM link_tokens"
)


def parsed_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid adjacency lists."""
    return warehouse.adjacency(spark, folder).drop("file_name")


PARSED_ADJACENCY_SQL = LINKS_INGEST_SQL


def first_links(spark: SparkSession, folder: str) -> DataFrame:
    """Split each adjacency list into its first neighbor (null if empty) and the remaining ones."""
    return warehouse.adjacency(spark, folder).select(
        "line_id",
        "node",
        get("neighbors", 0).alias("first_link"),
        F.slice("neighbors", 2, size("neighbors")).alias("other_links"),
    )


FIRST_LINKS_SQL = f"""
WITH {LINKS_CTE}
SELECT line_id, node, neighbors[1] AS first_link, neighbors[2:] AS other_links FROM adjacency"""


def listed_links(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the adjacency lists into one row per edge, keeping duplicates."""
    return explode_links(warehouse.adjacency(spark, folder))


LISTED_LINKS_SQL = (
    f"WITH {LINKS_CTE} SELECT node AS src, unnest(neighbors) AS dst FROM adjacency"
)


def initial_search_state(
    spark: SparkSession, folder: str, source: int = SOURCE
) -> DataFrame:
    """Return the search state before the first hop, with only the source visited."""
    return state.initial_state(warehouse.adjacency(spark, folder), source)


INITIAL_SEARCH_STATE_SQL = f"""
WITH {LINKS_CTE}
SELECT node, CAST(NULL AS BIGINT) AS pred, CASE WHEN node = {SOURCE} THEN 0 END AS dist
FROM (SELECT node FROM adjacency UNION SELECT {SOURCE})"""


def reached_nodes(spark: SparkSession, folder: str, source: int = SOURCE) -> DataFrame:
    """Return the nodes within six hops of the source, with their distance and predecessor."""
    return search.hop_distances(warehouse.materialize_links(spark, folder), source)


REACHED_NODES_SQL = f"WITH RECURSIVE {DISTANCES} SELECT * FROM distances"


def last_hop_offers(
    spark: SparkSession, folder: str, source: int = SOURCE
) -> DataFrame:
    """Expand the frontier into six-hop candidate routes, including routes to visited nodes."""
    return _compute_last_hop_routes(spark, folder, source)[1]


OFFERS = f"""{DISTANCES},
offers AS (
    SELECT dst AS node, 6 AS dist, min(src) AS pred
    FROM distances d JOIN links ON src = d.node WHERE d.dist = 5 GROUP BY dst
)"""

LAST_HOP_OFFERS_SQL = f"WITH RECURSIVE {OFFERS} SELECT * FROM offers"


def last_hop_candidates(
    spark: SparkSession, folder: str, source: int = SOURCE
) -> DataFrame:
    """Union the known routes with the candidate routes from the sixth hop."""
    return state.union_candidate_routes(
        *_compute_last_hop_routes(spark, folder, source)
    )


LAST_HOP_CANDIDATES_SQL = f"""
WITH RECURSIVE {OFFERS}
SELECT node, pred, dist, false AS offered FROM distances WHERE dist < 6
UNION ALL
SELECT node, pred, dist, true FROM offers"""


def last_hop_choices(
    spark: SparkSession, folder: str, source: int = SOURCE
) -> DataFrame:
    """Return each node's shortest route after the sixth hop and whether that hop improved it."""
    return state.keep_shortest_routes(*_compute_last_hop_routes(spark, folder, source))


LAST_HOP_CHOICES_SQL = (
    f"WITH RECURSIVE {DISTANCES} SELECT *, dist = 6 AS improved FROM distances"
)


def _compute_last_hop_routes(
    spark: SparkSession, folder: str, source: int
) -> tuple[DataFrame, DataFrame]:
    links = warehouse.materialize_links(spark, folder)
    hops = search.MAX_HOPS - 1
    known_routes = search.hop_distances(links, source, hops)
    with joins.RepeatedJoin(links, ["src"]) as link_index:
        candidate_routes = store(
            search.expand(link_index, store(known_routes.filter(col("dist") == hops)))
        )
    return known_routes, candidate_routes.df


def search_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state snapshots saved by an uninterrupted search."""
    return _run_path_search(spark, folder).history()


SEARCH_SNAPSHOTS_SQL = SHORTEST_PATH_RESUME_SQL


def final_search_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final state, after the search reaches the destination or the hop limit."""
    path_search = _run_path_search(spark, folder)
    return path_search.snapshot(path_search.saved() - 1)


FINAL_SEARCH_STATE_SQL = f"""
SELECT node, pred, dist FROM ({SHORTEST_PATH_RESUME_SQL}) QUALIFY round = max(round) OVER ()"""


def _run_path_search(spark: SparkSession, folder: str) -> paths.PathSearch:
    path_search = paths.PathSearch(
        spark, new_scratch_path(spark, "search"), SOURCE, DEST
    )
    path_search.run(warehouse.materialize_adjacency(spark, folder))
    return path_search


def traced_path(
    spark: SparkSession, folder: str, source: int = SOURCE, dest: int = DEST
) -> DataFrame:
    """Reconstruct the shortest path to `dest` from the single-source distance table."""
    distances = search.hop_distances(warehouse.materialize_links(spark, folder), source)
    dest_row = distances.filter(col("node") == dest).first()
    return state.trace_path(distances, dest, dest_row.dist if dest_row else 0)


TRACED_PATH_SQL = SHORTEST_PATH_SQL


# All jobs


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines skipped as malformed across all feeds."""
    feeds = {name: warehouse.table(spark, folder, name) for name in validation.CHECKS}
    return validation.find_malformed_lines(feeds).drop("reason")


MALFORMED_LINES_SQL = f"WITH {CHECKED} SELECT * EXCLUDE (ok) FROM checked WHERE NOT ok"
