"""Streaming word count."""

from pyspark.sql import DataFrame, SparkSession

from linemill.analyses.words import word_counts
from linemill.storage.keyed import KeyedTable
from linemill.streaming.job import StreamJob


class WordCountStream(StreamJob):
    """Maintains one row per word in `folder/counts`, with running counts in Spark's state store."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.counts = KeyedTable(
            spark, f"{base_dir}/counts", "word string, count bigint", ["word"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return word_counts(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
