"""Queries over forum comments."""

from pyspark.sql import DataFrame, SparkSession

from linemill.analyses import forums, scores
from linemill.models.comment_score import predict_held_out
from linemill.models.recommendations import recommend_and_evaluate
from linemill.models.subreddit_classifier import classify_held_out
from linemill.models.topics import discover_topics
from linemill.plans.parsed_sql import COMMENTS_CTE, WORD_PATTERN
from linemill.sources import warehouse
from linemill.storage.scratch import new_scratch_path
from linemill.streaming.comments import RelativeScoreStream, SubredditAverageStream


def subreddit_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean comment score per subreddit, using strict parsing."""
    return scores.subreddit_averages(warehouse.comments(spark, folder, "strict"))


SUBREDDIT_AVERAGE_SQL = f"""
WITH {COMMENTS_CTE}
SELECT subreddit, avg(score) AS avg_score FROM strict_comments GROUP BY subreddit"""


def relative_score(spark: SparkSession, folder: str) -> DataFrame:
    """Rank comments by score relative to their subreddit's mean, in descending order."""
    return scores.rank_comments(warehouse.comments(spark, folder, "coerced"))


RELATIVE_SCORE_SQL = f"WITH {COMMENTS_CTE} SELECT relative_score, author FROM scored"


def subreddit_best_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subreddit's top-scoring comments with their scores relative to its mean."""
    return scores.best_comments(warehouse.comments(spark, folder, "coerced"))


SUBREDDIT_BEST_COMMENTS_SQL = f"""
WITH {COMMENTS_CTE}
SELECT line_id, subreddit, author, score, relative_score FROM scored
QUALIFY score = max(score) OVER (PARTITION BY subreddit)"""


def author_relative_score(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate relative comment scores by author across subreddits."""
    return scores.author_scores(warehouse.comments(spark, folder, "coerced"))


AUTHOR_RELATIVE_SCORE_SQL = f"""
WITH {COMMENTS_CTE}
SELECT author, count(*) AS comments, count(DISTINCT [subreddit]) AS subreddits,
    avg(relative_score) AS avg_relative_score, max(relative_score) AS best_relative_score
FROM scored WHERE author IS NOT NULL GROUP BY author"""


def approx_relative_score_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the global percentile rank of each comment's relative score."""
    return scores.relative_score_percentiles(
        warehouse.comments(spark, folder, "coerced")
    )


def subreddit_daily_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily and 7-day rolling mean score per subreddit."""
    return scores.daily_averages(warehouse.comments(spark, folder, "strict"))


SUBREDDIT_DAILY_AVERAGE_SQL = f"""
WITH {COMMENTS_CTE},
dated AS (
    SELECT subreddit, score, DATE '1970-01-01' + CAST(created_utc // 86400 AS INTEGER) AS day
    FROM strict_comments WHERE created_utc BETWEEN 0 AND 4102444799
)
SELECT subreddit, day, count(*) AS comments, avg(score) AS avg_score,
    (SELECT avg(score) FROM dated week
     WHERE week.subreddit = d.subreddit AND week.day BETWEEN d.day - 6 AND d.day) AS avg_score_7d
FROM dated d GROUP BY subreddit, day"""


def subreddit_score_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each subreddit's score spread and its exact, outlier-robust median and p90."""
    return scores.score_distribution(warehouse.comments(spark, folder, "strict"))


SUBREDDIT_SCORE_SPREAD_SQL = f"""
WITH {COMMENTS_CTE},
sorted AS (
    SELECT subreddit, count(*) AS n, list(CAST(score AS INTEGER) ORDER BY score) AS s,
        stddev_pop(score) AS stddev_score
    FROM strict_comments GROUP BY subreddit
)
SELECT subreddit, n AS comments, s[1] AS min_score, s[(n + 1) // 2] AS median_score,
    s[(9 * n + 9) // 10] AS p90_score, s[n] AS max_score, stddev_score
FROM sorted"""


def subreddit_distinctive_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subreddit's top 10 words by lift over their frequency in all comments."""
    return forums.distinctive_words(warehouse.comments(spark, folder, "strict"))


SUBREDDIT_DISTINCTIVE_WORDS_SQL = f"""
WITH {COMMENTS_CTE},
used AS (
    SELECT subreddit, unnest(regexp_extract_all(lower(body), {WORD_PATTERN})) AS word FROM strict_comments
),
counted AS (
    SELECT subreddit, word, count(*) AS count,
        count(*) / sum(count(*)) OVER (PARTITION BY word) AS of_word,
        sum(count(*)) OVER (PARTITION BY subreddit) / sum(count(*)) OVER () AS of_text
    FROM used GROUP BY subreddit, word
)
SELECT subreddit,
    CAST(row_number() OVER (PARTITION BY subreddit ORDER BY of_word DESC, count DESC, word)
        AS INTEGER) AS rank,
    word, count, of_word / of_text AS lift
FROM counted WHERE count >= 5 QUALIFY rank <= 10"""


def word_relative_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean relative score of the comments containing each word."""
    return forums.word_scores(warehouse.comments(spark, folder, "coerced"))


WORD_RELATIVE_SCORE_SQL = f"""
WITH {COMMENTS_CTE},
used AS (
    SELECT DISTINCT line_id, relative_score,
        unnest(regexp_extract_all(lower(body), {WORD_PATTERN})) AS word
    FROM scored
)
SELECT word, count(*) AS comments, avg(relative_score) AS avg_relative_score
FROM used GROUP BY word"""


def subreddit_author_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shared author counts and Jaccard similarity for pairs of subreddits."""
    return forums.author_overlap(warehouse.comments(spark, folder, "strict"))


SUBREDDIT_AUTHOR_OVERLAP_SQL = f"""
WITH {COMMENTS_CTE},
members AS (
    SELECT subreddit, author, count(*) OVER (PARTITION BY subreddit) AS authors
    FROM strict_comments WHERE author_type = 'VARCHAR' AND author <> '[deleted]'
    GROUP BY subreddit, author
)
SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, count(*) AS shared_authors,
    count(*) / (a.authors + b.authors - count(*)) AS jaccard
FROM members a JOIN members b ON a.author = b.author AND a.subreddit < b.subreddit
GROUP BY a.subreddit, b.subreddit, a.authors, b.authors"""


def comment_thread_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's thread root and depth."""
    return forums.thread_positions(warehouse.comments(spark, folder, "strict"))


COMMENT_THREAD_DEPTH_SQL = f"""
WITH RECURSIVE {COMMENTS_CTE},
latest AS MATERIALIZED (
    SELECT comment_id, parent_id FROM strict_comments WHERE comment_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY comment_id)
),
threads AS (
    SELECT comment_id, comment_id AS root_id, 0 AS depth FROM latest
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT comment_id FROM latest)
    UNION ALL
    SELECT reply.comment_id, root_id, depth + 1
    FROM threads JOIN latest reply ON reply.parent_id = threads.comment_id
)
SELECT comment_id, root_id, depth FROM latest LEFT JOIN threads USING (comment_id)"""


def comment_score_model(
    spark: SparkSession, folder: str, keep: str | None = None
) -> DataFrame:
    """Predict the probability that each held-out comment scores above its subreddit's mean."""
    comments = warehouse.comments(spark, folder, "strict")
    return predict_held_out(comments, keep or new_scratch_path(spark, "score-model"))


def subreddit_classifier(
    spark: SparkSession, folder: str, keep: str | None = None
) -> DataFrame:
    """Classify held-out comments by their text into one of the large subreddits, or none."""
    comments = warehouse.comments(spark, folder, "strict")
    return classify_held_out(comments, keep or new_scratch_path(spark, "classifier"))


def comment_topics(
    spark: SparkSession, folder: str, keep: str | None = None
) -> DataFrame:
    """Fit a topic model and return each topic's top terms and each subreddit's topic mixture."""
    comments = warehouse.read_comment_texts(spark, folder)
    return discover_topics(comments, keep or new_scratch_path(spark, "topics"))


def stream_subreddit_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each subreddit's comment count, total score and mean score with a streaming job."""
    job = SubredditAverageStream(spark, new_scratch_path(spark, "averages"))
    return job.backfill(warehouse.path(folder, "comment_lines"))


STREAM_SUBREDDIT_AVERAGE_SQL = f"""
WITH {COMMENTS_CTE}
SELECT subreddit, count(*) AS comments, CAST(sum(score) AS BIGINT) AS total_score,
    avg(score) AS avg_score
FROM strict_comments GROUP BY subreddit"""


def stream_relative_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score each incoming comment relative to its subreddit's running mean."""
    job = RelativeScoreStream(spark, new_scratch_path(spark, "scores"))
    return job.backfill(warehouse.path(folder, "comment_lines"))


STREAM_RELATIVE_SCORE_SQL = f"""
WITH {COMMENTS_CTE},
running AS (
    SELECT *, avg(score) OVER (PARTITION BY subreddit ORDER BY file_name) AS mean
    FROM coerced_comments
)
SELECT line_id, subreddit, author, score / mean AS relative_score FROM running WHERE mean > 0"""


def subreddit_recommendations(
    spark: SparkSession, folder: str, keep: str | None = None
) -> DataFrame:
    """Recommend five subreddits per author, excluding those they have already commented in."""
    comments = warehouse.comments(spark, folder, "strict")
    return recommend_and_evaluate(
        comments, keep or new_scratch_path(spark, "recommendations")
    )
