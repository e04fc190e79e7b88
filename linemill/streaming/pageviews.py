"""Streaming job that tracks the most viewed page per hour from page counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linemill.analyses.pageviews import filter_content_pages, top_page_per_hour
from linemill.functions.times import hour_start
from linemill.sources.lines import get_accepted_rows
from linemill.sources.pagecounts import parse_pagecounts
from linemill.storage.table import Table, partition_by_period
from linemill.streaming.job import StreamJob

LEADER_SCHEMA = "hour_key string, views bigint, title string"


class PopularPagesStream(StreamJob):
    """Maintains each hour's top page in `folder/leaders`, using one row of state per hour."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        month_partition = partition_by_period(hour_start(col("hour_key")), days=30)
        self.leaders = Table(
            spark, f"{base_dir}/leaders", LEADER_SCHEMA, month_partition
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return top_page_per_hour(
            filter_content_pages(get_accepted_rows(parse_pagecounts(stream_df)))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.leaders.upsert(batch_df, ["hour_key"])

    def result(self) -> DataFrame:
        return self.leaders.read()
