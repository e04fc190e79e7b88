"""Fit a topic model to comments and compute each subreddit's topic distribution."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from linemill.functions.text import words
from linemill.models.allocation import fit_topics, hash_words
from linemill.operators.ranking import get_top_n_per_group
from linemill.operators.rows import create_empty_df, ensure_min_parallelism
from linemill.storage.scratch import Sized, store

TOPIC_SCHEMA = "subreddit string, topic int, share double, words array<string>"
# All words are hashed into buckets: two per informative word plus some headroom, up to a limit.
SPARE_SLOTS = 1 << 13
MOST_SLOTS = 1 << 20
# Document frequency bounds for informative words: a minimum count and a maximum fraction of comments.
# Even for a small vocabulary, at most 10% of the words are removed as too frequent.
MIN_COMMENTS = 3
MAX_SHARE = 0.08


def discover_topics(
    comments: DataFrame,
    folder: str,
    topics: int = 10,
    num_top_words: int = 10,
    passes: int = 12,
    num_starts: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Return the `share` and top `words` of each `topic` in each `subreddit`.

    Fits latent Dirichlet allocation (Hoffman, Blei and Bach, 2010) in `passes` passes over all
    comments. A fit can reach a local optimum that merges two topics, so the most likely model of
    `num_starts` initializations is kept. A subreddit's shares are the mean topic distribution of its
    comments and sum to 1. A comment has no distribution only if it is empty after stop word removal.
    Saves the model to `folder/model`.
    """
    corpus = store(comments.select("subreddit", "body").filter(col("body").isNotNull()))
    comment_words = corpus.df.select(
        explode(array_distinct(words("body"))).alias("word")
    )
    counts = store(
        comment_words.groupBy("word").count().filter(col("count") >= MIN_COMMENTS)
    )
    if not counts.rows:
        return create_empty_df(comments.sparkSession, StructType.fromDDL(TOPIC_SCHEMA))

    remover = StopWordsRemover(
        inputCol="tokens", outputCol="telling", caseSensitive=True
    )
    remover.setStopWords(_find_corpus_stop_words(counts, corpus.rows))
    num_buckets = min(2 * counts.rows + SPARE_SLOTS, MOST_SLOTS)
    filtered_tokens = remover.transform(_with_tokens(ensure_min_parallelism(corpus.df)))
    vectors = store(
        filtered_tokens.select(hash_words("telling", num_buckets).alias("slots"))
    )
    lda_model = fit_topics(
        ensure_min_parallelism(vectors.df),
        num_buckets,
        topics,
        passes,
        num_starts,
        seed,
    )
    vectors.discard()
    model = PipelineModel([remover, lda_model])
    model.save(f"{folder}/model")
    top_words = get_top_topic_words(model, counts.df, num_top_words)
    topic_shares = compute_topic_shares(model, ensure_min_parallelism(corpus.df)).join(
        broadcast(top_words), "topic"
    )
    return topic_shares.select("subreddit", "topic", "share", "words")


def get_top_topic_words(
    model: PipelineModel, counts: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` `words` per `topic`, ranked by frequency weighted by topic share."""
    word_distributions = model.transform(counts.withColumn("tokens", array("word")))
    shares = posexplode("mix").alias("topic", "share")
    order_by = [(col("count") * col("share")).desc(), "word"]
    word_shares = word_distributions.select("word", "count", shares).filter("share > 0")
    top_words = get_top_n_per_group(word_shares, ["topic"], order_by, count)
    ranked = sort_array(collect_list(struct("rank", "word")))
    return top_words.groupBy("topic").agg(ranked["word"].alias("words"))


def compute_topic_shares(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Return `subreddit`, `topic` and `share`, using a fitted model or one from `PipelineModel.load`."""
    distributions = model.transform(_with_tokens(comments))
    totals = [F.sum(col("mix")[topic]) for topic in range(model.stages[-1].topics)]
    return (
        distributions.groupBy("subreddit")
        .agg(array(*totals).alias("totals"), sum(totals).alias("all"))
        .filter("all > 0")
        .select("subreddit", "all", posexplode("totals").alias("topic", "total"))
        .select("subreddit", "topic", (col("total") / col("all")).alias("share"))
    )


def _with_tokens(comments: DataFrame) -> DataFrame:
    return comments.withColumn("tokens", words(coalesce("body", lit(""))))


def _find_corpus_stop_words(counts: Sized, comments: int) -> list[str]:
    """Return words that occur in over `MAX_SHARE` of comments, capped at 10% of the vocabulary.

    The number of collected rows is bounded by the mean words per comment divided by `MAX_SHARE`.
    """
    frequent_words = counts.df.filter(col("count") > MAX_SHARE * comments).orderBy(
        desc("count"), "word"
    )
    return [row.word for row in frequent_words.collect()[: counts.rows // 10]]
