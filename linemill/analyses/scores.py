"""Comment scores per subreddit, and each comment's score relative to its subreddit's mean.

A relative score is only meaningful against a positive mean, so subreddits with a zero or negative
mean are excluded from all relative-score analyses. Null subreddits form their own group.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, desc, get, lit, sqrt, when

from linemill.functions.numbers import integer_divide, to_wide_integer
from linemill.functions.times import SECONDS_PER_DAY
from linemill.operators.joins import skew_aware_join, fits_broadcast
from linemill.operators.ordering import with_running_totals
from linemill.storage.scratch import Sized, store

# Unix time of the last second before the year 2100. Anything later is in the wrong unit.
MAX_VALID_EPOCH_SECONDS = 4_102_444_799
# Percentiles are quantized into 2^8 buckets, whose boundaries have this relative rank error.
PERCENTILE_BITS = 8
PERCENTILE_ERROR = 0.0005


def subreddit_totals(comments: DataFrame) -> DataFrame:
    """Return `comments`, `total_score` and `avg_score` per `subreddit`. Supports streaming."""
    totals = comments.groupBy("subreddit").agg(
        F.count("*").alias("comments"), F.sum("score").alias("total_score")
    )
    return totals.withColumn("avg_score", col("total_score") / col("comments"))


def subreddit_averages(comments: DataFrame) -> DataFrame:
    """Return `avg_score` per `subreddit`, including zero and negative means."""
    return subreddit_totals(comments).select("subreddit", "avg_score")


def positive_subreddit_averages(comments: DataFrame, *aggs: Column) -> DataFrame:
    """Return `avg_score` and any additional `aggs` for each `subreddit` with a positive mean."""
    mean = F.sum(to_wide_integer("score")).cast("double") / F.count("*")
    return (
        comments.groupBy("subreddit")
        .agg(mean.alias("avg_score"), *aggs)
        .filter("avg_score > 0")
    )


def relative_scores(comments: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `subreddit`, `score`, `extra_cols`, `avg_score` and `relative_score` per comment.

    Comments are scanned twice: to compute the means and to normalize the scores. Parsing is by far
    the most expensive step, so the few required columns are materialized first.
    """
    parsed = store(comments.select("subreddit", "score", *extra_cols))
    means = positive_subreddit_averages(parsed.df)
    # There are no more means than comments, so skip sizing them if the comments fit a broadcast.
    return _with_relative_score(
        parsed.df, parsed.part(means) if fits_broadcast(parsed) else means
    )


def rank_comments(comments: DataFrame) -> DataFrame:
    """Return each comment's `relative_score` and `author`, highest score first, then by author."""
    scored = relative_scores(comments, "author", "line_id")
    # Adding the id to the sort key lets a large group of ties be split across tasks.
    ordered = scored.orderBy(desc("relative_score"), "author", "line_id")
    return ordered.select("relative_score", "author")


def best_comments(comments: DataFrame) -> DataFrame:
    """Return each subreddit's top-scoring comments, including ties, with `relative_score`."""
    parsed = store(comments.select("line_id", "subreddit", "author", "score")).df
    means = positive_subreddit_averages(parsed, F.max("score").alias("best_score"))
    top_comments = _with_relative_score(parsed, means).filter(
        col("score") == col("best_score")
    )
    return top_comments.select(*parsed.columns, "relative_score")


def author_scores(comments: DataFrame) -> DataFrame:
    """Return `comments`, `subreddits`, and the mean and maximum relative score per `author`.

    Comments are pre-aggregated by author and subreddit before the join with the means.
    """
    activity = store(
        comments.groupBy("subreddit", "author").agg(
            F.count("*").alias("comments"),
            F.sum(to_wide_integer("score")).alias("total"),
            F.max("score").alias("best"),
        )
    ).df
    mean = F.sum("total").cast("double") / F.sum("comments")
    means = (
        activity.groupBy("subreddit")
        .agg(mean.alias("avg_score"))
        .filter("avg_score > 0")
    )
    relative_total = F.sum(col("total").cast("double") / col("avg_score"))
    known_author_activity = activity.filter(col("author").isNotNull())
    return (
        skew_aware_join(known_author_activity, means, ["subreddit"], null_safe=True)
        .groupBy("author")
        .agg(
            F.sum("comments").alias("comments"),
            F.count("*").alias("subreddits"),
            (relative_total / F.sum("comments")).alias("avg_relative_score"),
            F.max(col("best") / col("avg_score")).alias("best_relative_score"),
        )
    )


def relative_score_percentiles(comments: DataFrame) -> DataFrame:
    """Return `line_id`, `relative_score` and its `percentile` to within 0.003, without a sort.

    A quantile sketch provides equal-frequency bucket boundaries, and each comment is assigned to a
    bucket by binary search. A higher score never gets a lower percentile.
    """
    scored = relative_scores(comments, "line_id")
    num_buckets = 2**PERCENTILE_BITS
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets)]
    bounds = scored.approxQuantile("relative_score", probabilities, PERCENTILE_ERROR)
    bounds = lit(np.array(bounds, dtype=float))
    scored = scored.withColumn("band", lit(0))
    for bit in reversed(range(PERCENTILE_BITS)):
        candidate = col("band") + 2**bit
        meets_bound = get(bounds, candidate - 1) <= col("relative_score")
        scored = scored.withColumn(
            "band", when(meets_bound, candidate).otherwise(col("band"))
        )
    percentile = (col("band") + 0.5) / num_buckets
    return scored.select("line_id", "relative_score", percentile.alias("percentile"))


def daily_averages(comments: DataFrame, days: int = 7) -> DataFrame:
    """Return `comments`, `avg_score` and a rolling mean over `days` per `subreddit` and UTC `day`.

    Comments with a null or out-of-range `created_utc` are skipped. The window runs over daily
    aggregates.
    """
    valid_comments = comments.filter(
        col("created_utc").between(0, MAX_VALID_EPOCH_SECONDS)
    )
    day_number = (
        integer_divide(col("created_utc"), SECONDS_PER_DAY)
        .cast("int")
        .alias("day_number")
    )
    daily = valid_comments.groupBy("subreddit", day_number).agg(
        F.count("*").alias("comments"), F.sum("score").alias("total")
    )
    window = (
        Window.partitionBy("subreddit").orderBy("day_number").rangeBetween(1 - days, 0)
    )
    return daily.select(
        "subreddit",
        date_from_unix_date("day_number").alias("day"),
        "comments",
        (col("total") / col("comments")).alias("avg_score"),
        (F.sum("total").over(window) / F.sum("comments").over(window)).alias(
            f"avg_score_{days}d"
        ),
    )


def score_distribution(comments: DataFrame) -> DataFrame:
    """Return the exact min, median, p90, max and standard deviation of each subreddit's scores.

    Percentiles come from a cumulative histogram of the scores, so comments are never sorted.
    """
    scores = comments.select("subreddit", col("score").cast("int"))
    histogram = store(scores.groupBy("subreddit", "score").count()).df
    score, count = col("score"), col("count")
    totals = histogram.groupBy("subreddit").agg(
        F.sum(count).alias("comments"),
        (F.sum(to_wide_integer(score) * count).cast("double") / F.sum(count)).alias(
            "mean"
        ),
    )
    cumulative = with_running_totals(
        histogram, ["subreddit"], ["score"], position=count
    )

    def get_decile_score(decile: int) -> Column:
        return F.min(when(col("position") * 10 >= col("comments") * decile, score))

    variance = F.sum(count * F.pow(score - col("mean"), 2)) / col("comments")
    return (
        skew_aware_join(cumulative, totals, ["subreddit"], null_safe=True)
        .groupBy("subreddit", "comments")
        .agg(
            F.min(score).alias("min_score"),
            get_decile_score(5).alias("median_score"),
            get_decile_score(9).alias("p90_score"),
            F.max(score).alias("max_score"),
            sqrt(variance).alias("stddev_score"),
        )
    )


def _with_relative_score(comments: DataFrame, means: DataFrame | Sized) -> DataFrame:
    joined = skew_aware_join(comments, means, ["subreddit"], null_safe=True)
    return joined.withColumn("relative_score", col("score") / col("avg_score"))
