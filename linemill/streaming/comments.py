"""Streaming jobs that compute subreddit average scores and relative comment scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lag, lit, raise_error, when

from linemill.analyses.scores import subreddit_totals
from linemill.functions.numbers import WIDE_INTEGER_TYPE, to_wide_integer
from linemill.operators.joins import skew_aware_join
from linemill.sources.comments import parse_comments
from linemill.sources.lines import (
    REJECT_SCHEMA,
    get_accepted_rows,
    read_line_table,
    get_rejected_rows,
    drop_accepted_raw_text,
)
from linemill.storage.keyed import KeyedTable
from linemill.storage.scratch import store
from linemill.storage.table import Table
from linemill.streaming.job import (
    DEFAULT_NUM_BATCHES,
    StreamJob,
    assign_batches_by_file,
    is_stored_in_file_order,
)

AVERAGE_SCHEMA = (
    "subreddit string, comments bigint, total_score bigint, avg_score double"
)
TOTALS_SCHEMA = (
    f"subreddit string, comments bigint, total {WIDE_INTEGER_TYPE}, file_name string"
)
SCORED_SCHEMA = "line_id bigint, subreddit string, author string, relative_score double"


class SubredditAverageStream(StreamJob):
    """Maintain per-subreddit averages in `folder/averages` and rejects in `folder/quarantine`.

    The averages table holds the streaming state, so each batch is parsed once for both outputs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.averages = KeyedTable(
            spark, f"{folder}/averages", AVERAGE_SCHEMA, ["subreddit"]
        )
        self.quarantine = Table(spark, f"{folder}/quarantine", REJECT_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = drop_accepted_raw_text(parse_comments(stream_df, "strict"))
        return parsed_df.select(*stream_df.columns, "reason", "subreddit", "score")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = store(batch_df)
        self.quarantine.append(get_rejected_rows(parsed.df), batch_id)
        batch_totals = store(subreddit_totals(get_accepted_rows(parsed.df)))
        previous_df = self.averages.lookup(batch_totals, before=batch_id)
        self.averages.upsert(_merge_averages(previous_df, batch_totals.df), batch_id)

    def result(self) -> DataFrame:
        return self.averages.read()


class RelativeScoreStream(StreamJob):
    """Score each comment against its subreddit's running mean and append it to `folder/scored`.

    The running mean covers all files up to and including the comment's own, so results are
    independent of batch boundaries. Files must arrive complete and in file name order. A file
    that is out of order for a subreddit fails the stream instead of producing incorrect scores.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = KeyedTable(
            spark, f"{folder}/totals", TOTALS_SCHEMA, ["subreddit"]
        )
        self.scored = Table(spark, f"{folder}/scored", SCORED_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        comments_df = get_accepted_rows(parse_comments(stream_df, "coerced"))
        return comments_df.select(
            "line_id", "file_name", "subreddit", "author", "score"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        comments = store(batch_df)
        file_totals_df = comments.df.groupBy("subreddit", "file_name").agg(
            count("*").alias("comments"), F.sum(to_wide_integer("score")).alias("total")
        )
        batch_totals = store(file_totals_df)
        previous_df = store(self.totals.lookup(batch_totals, before=batch_id)).df
        means = store(_running_means(previous_df, batch_totals.df))
        joined_df = skew_aware_join(
            comments.df, means, ["subreddit", "file_name"], null_safe=True
        )
        relative_score = col("score") / col("mean")
        self.scored.append(
            joined_df.withColumn("relative_score", relative_score), batch_id
        )
        self.totals.upsert(_merge_totals(previous_df, batch_totals.df), batch_id)

    def result(self) -> DataFrame:
        return self.scored.read()

    def backfill(self, table_path: str) -> DataFrame:
        """Backfill from a line table, rebatching by source file when necessary.

        The table is streamed in place if it has enough part files and stores source files whole
        and in order.
        """
        lines = read_line_table(self.spark, table_path)
        if len(lines.inputFiles()) >= DEFAULT_NUM_BATCHES and is_stored_in_file_order(
            lines
        ):
            return super().backfill(table_path)
        return self.replay(lines, assign_batches_by_file(lines))


def _merge_averages(previous_df: DataFrame, batch_totals_df: DataFrame) -> DataFrame:
    comment_count = F.sum("comments")
    total_score = F.sum("total_score")
    return (
        previous_df.unionByName(batch_totals_df)
        .groupBy("subreddit")
        .agg(
            comment_count.alias("comments"),
            total_score.alias("total_score"),
            (total_score / comment_count).alias("avg_score"),
        )
    )


def _merge_totals(previous_df: DataFrame, batch_totals_df: DataFrame) -> DataFrame:
    return (
        previous_df.unionByName(batch_totals_df)
        .groupBy("subreddit")
        .agg(
            F.sum("comments").alias("comments"),
            F.sum("total").alias("total"),
            F.max("file_name").alias("file_name"),
        )
    )


def _running_means(previous_df: DataFrame, file_totals_df: DataFrame) -> DataFrame:
    """Return each subreddit's running `mean` after each new file, keeping only positive means.

    The input is pre-aggregated, so each window partition has one row per file.
    """
    is_new = col("is_new")
    totals_df = previous_df.withColumn("is_new", lit(False)).unionByName(
        file_totals_df.withColumn("is_new", lit(True))
    )
    window = Window.partitionBy("subreddit").orderBy(is_new, "file_name")
    mean = F.sum("total").over(window).cast("double") / F.sum("comments").over(window)
    is_out_of_order = col("file_name") <= lag("file_name").over(window)
    order_error = raise_error(concat(lit("file arrived out of order: "), "file_name"))
    means_df = totals_df.withColumn(
        "mean", when(is_out_of_order, order_error).otherwise(mean)
    )
    return means_df.filter(is_new & (col("mean") > 0)).select(
        "subreddit", "file_name", "mean"
    )
