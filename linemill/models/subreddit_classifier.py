"""Predict which large subreddit, if any, a comment belongs to from its text alone."""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    lit,
    log,
    when,
    xxhash64,
    zip_with,
)

from linemill.functions.text import words
from linemill.models.evaluation import is_held_out, report_quality
from linemill.operators.joins import skew_aware_join
from linemill.storage import files
from linemill.storage.scratch import Sized, store

# A subreddit needs at least 1 / MAX_CLASSES of all comments to get its own class, which caps the class count.
MAX_CLASSES = 100
SMOOTHING = 0.1


@dataclass(frozen=True)
class SubredditClassifier:
    """Naive Bayes classifier over comment words. The `None` class covers all small subreddits.

    The model is a table of every training `word` with its log `weights`, one per class, so the
    vocabulary does not have to fit in memory. An empty token, added to every comment, holds the priors.
    """

    model: Sized
    classes: list[str | None]

    @classmethod
    def fit(cls, comments: DataFrame, num_comments: int) -> "SubredditClassifier":
        """Train on `comments`. `num_comments` is its row count and must be at least 1."""
        subreddit_counts = comments.groupBy("subreddit").count()
        large_subreddits = dict(
            subreddit_counts.filter(
                col("count") * MAX_CLASSES >= num_comments
            ).collect()
        )
        classes = sorted(large_subreddits) + (
            [None] if sum(large_subreddits.values()) < num_comments else []
        )
        position = array_position(lit(classes).cast("array<string>"), col("subreddit"))
        label = when(position > 0, position - 1).otherwise(len(large_subreddits))
        labeled_words = comments.select(label.alias("label"), _explode_distinct_words())
        labels = range(len(classes))
        counts = array(
            *(count_if(col("label") == class_index) for class_index in labels)
        ).alias("counts")
        totals = array(*(F.sum(col("counts")[class_index]) for class_index in labels))
        word_counts = store(labeled_words.groupBy("word").agg(counts), totals=totals)
        subreddit_counts = [
            math.log(total + SMOOTHING * word_counts.rows)
            for total in word_counts.metrics["totals"]
        ]

        def compute_log_weight(count: Column, log_total: Column) -> Column:
            return log(count + SMOOTHING) - when(
                col("word") != "", log_total
            ).otherwise(0)

        weights = zip_with("counts", lit(subreddit_counts), compute_log_weight).alias(
            "weights"
        )
        return cls(word_counts.part(word_counts.df.select("word", weights)), classes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SubredditClassifier":
        metadata = json.loads(files.read_text(spark, f"{folder}/classes.json"))
        model = Sized(
            spark.read.parquet(f"{folder}/model"), metadata["words"], metadata["size"]
        )
        return cls(model, metadata["classes"])

    def save(self, spark: SparkSession, folder: str) -> None:
        self.model.df.write.parquet(f"{folder}/model")
        metadata = {
            "classes": self.classes,
            "words": self.model.rows,
            "size": self.model.size,
        }
        files.create_text(spark, f"{folder}/classes.json", json.dumps(metadata))

    def predict(self, comments: DataFrame) -> DataFrame:
        """Add the `predicted` subreddit. Each distinct body is scored once."""
        hashed_comments = comments.withColumn(
            "_body", xxhash64(coalesce("body", lit("")))
        )
        distinct_bodies = hashed_comments.select("_body", "body").dropDuplicates(
            ["_body"]
        )
        word_weights = skew_aware_join(
            distinct_bodies.select("_body", _explode_distinct_words()),
            self.model,
            ["word"],
        )
        scores = array(
            *(
                F.sum(col("weights")[class_index])
                for class_index in range(len(self.classes))
            )
        )
        best_position = array_position("scores", array_max("scores")).cast("int")
        predicted = element_at(
            lit(self.classes).cast("array<string>"), best_position
        ).alias("predicted")
        predictions = (
            word_weights.groupBy("_body")
            .agg(scores.alias("scores"))
            .select("_body", predicted)
        )
        return skew_aware_join(hashed_comments, predictions, ["_body"]).select(
            *comments.columns, "predicted"
        )


def classify_held_out(comments: DataFrame, folder: str) -> DataFrame:
    """Return the `line_id` and the `actual` and `predicted` class of each held-out comment.

    Saves the classifier in `folder` and reports its accuracy.
    """
    spark = comments.sparkSession
    parsed = store(
        comments.select("line_id", "subreddit", "body"),
        training=count_if(~is_held_out()),
    )
    train_df = parsed.df.filter(~is_held_out())
    test_df = parsed.df.filter(is_held_out())
    if not parsed.metrics["training"]:
        null_class = lit(None).cast("string")
        return test_df.select(
            "line_id", null_class.alias("actual"), null_class.alias("predicted")
        )

    classifier = SubredditClassifier.fit(train_df, parsed.metrics["training"])
    classifier.save(spark, folder)
    actual = when(col("subreddit").isin(classifier.classes), col("subreddit"))
    predictions = store(
        classifier.predict(test_df).select(
            "line_id", actual.alias("actual"), "predicted"
        ),
        accuracy=avg(col("actual").eqNullSafe(col("predicted")).cast("int")),
    )
    report_quality(spark, folder, {"comments": predictions.rows, **predictions.metrics})
    return predictions.df


def _explode_distinct_words() -> Column:
    """Explode `body` into one row per distinct word, plus one for the empty token."""
    distinct_words = array_distinct(words(coalesce("body", lit(""))))
    return explode(array_append(distinct_words, "")).alias("word")
