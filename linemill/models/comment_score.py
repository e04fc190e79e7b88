"""Predict from its text and context whether a comment will score above its subreddit's mean."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    substring,
    when,
)

from linemill.functions.numbers import to_wide_integer
from linemill.functions.text import words
from linemill.models.evaluation import is_held_out, report_quality
from linemill.operators.joins import skew_aware_join
from linemill.storage.scratch import ScratchTable, store

NUM_HASHED_FEATURES = 2**16
# L2 penalty strength as a pseudo-count of comments, so its effect shrinks as the data grows.
REGULARIZATION_PSEUDO_COUNT = 20
ITERATIONS = 12


def predict_held_out(
    comments: DataFrame,
    folder: str,
    num_features: int = NUM_HASHED_FEATURES,
    max_iterations: int = ITERATIONS,
) -> DataFrame:
    """Return `line_id`, `above_mean` and its predicted `probability` for the held-out comments.

    Fits a logistic regression on hashed words, author, subreddit and parent type. Feature hashing
    keeps the model size independent of the vocabulary. Saves the model to `folder/model` and
    reports the area under the ROC curve.
    """
    columns = "line_id", "subreddit", "author", "parent_id", "body", "score"
    training_score = when(~is_held_out(), col("score"))
    parsed = store(
        comments.select(*columns),
        comments=count(training_score),
        total=F.sum(training_score),
    )
    training_count = parsed.metrics["comments"]
    labelled_df = _with_labels(parsed)
    if not training_count:
        return labelled_df.limit(0).select(
            "line_id", "above_mean", lit(0.0).alias("probability")
        )

    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    classifier = LogisticRegression(
        regParam=REGULARIZATION_PSEUDO_COUNT / training_count,
        standardization=False,
        maxIter=max_iterations,
    )
    training_df = hashing_tf.transform(_with_tokens(labelled_df.filter(~is_held_out())))
    label = col("above_mean").cast("double").alias("label")
    fitted_classifier = classifier.fit(training_df.select("features", label))
    PipelineModel([hashing_tf, fitted_classifier]).save(f"{folder}/model")

    # Reload the model to drop the training summary, which cannot be sent to executors.
    model = PipelineModel.load(f"{folder}/model")
    scored_df = score_comments(model, labelled_df.filter(is_held_out()))
    predictions = store(scored_df.select("line_id", "above_mean", "probability"))
    metrics = {
        "comments": predictions.rows,
        "area_under_roc": _area_under_roc(predictions),
    }
    report_quality(comments.sparkSession, folder, metrics)
    return predictions.df


def score_comments(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Add `probability` to comments, using a fitted model or one from `PipelineModel.load`."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(_with_tokens(comments)).select(
        *comments.columns, probability
    )


def _with_labels(parsed: ScratchTable) -> DataFrame:
    """Label whether each score exceeds its subreddit's training mean, using exact arithmetic.

    Subreddits with no training rows fall back to the global training mean.
    """
    subreddit_totals = (
        parsed.df.filter(~is_held_out())
        .groupBy("subreddit")
        .agg(count("*").alias("comments"), F.sum("score").alias("total"))
    )
    comment_count = coalesce("comments", lit(parsed.metrics["comments"]))
    total_score = coalesce("total", lit(parsed.metrics["total"]))
    joined_df = skew_aware_join(parsed.df, subreddit_totals, ["subreddit"], "left")
    return joined_df.withColumn(
        "above_mean", to_wide_integer("score") * comment_count > total_score
    ).drop("score")


def _with_tokens(comments: DataFrame) -> DataFrame:
    """Add a `tokens` column of context tokens and body words.

    Words never contain `=`, so the two cannot collide. The prefix of `parent_id` gives its type.
    """
    context_tokens = array(
        concat_ws("", lit("subreddit="), "subreddit"),
        concat_ws("", lit("author="), "author"),
        concat_ws("", lit("parent="), substring("parent_id", 1, 2)),
    )
    return comments.withColumn(
        "tokens", concat(context_tokens, words(coalesce("body", lit(""))))
    )


def _area_under_roc(predictions: ScratchTable) -> float | None:
    if not predictions.rows:
        return None
    labelled_df = predictions.df.withColumn("label", col("above_mean").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled_df
    )
