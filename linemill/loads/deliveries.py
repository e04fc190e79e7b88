"""Identify delivered files so that reloading one neither drops nor duplicates lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    monotonically_increasing_id,
    regexp_replace,
    when,
    xxhash64,
)

from linemill.functions.numbers import to_wide_integer
from linemill.operators.joins import skew_aware_join
from linemill.storage.scratch import store


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, assigning line ids and file names independent of the other files read.

    `line_id` is zero-based within each file. `file_name` is `<name> in <folder>`, so files still
    sort by name, while files with the same name in different folders stay distinct.
    """
    name = col("_metadata.file_name")
    folder = regexp_replace("_metadata.file_path", "/[^/]*$", "")
    lines = spark.read.text(path).select(
        monotonically_increasing_id().alias("order"),
        concat_ws(" in ", name, folder).alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )
    lines = store(lines).df
    block_stats = lines.groupBy("file_name", "block").agg(
        F.min("order").alias("first"), count("*").alias("count")
    )
    running_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = block_stats.withColumn(
        "shift", running_count - col("count") - col("first")
    )
    return skew_aware_join(lines, block_offsets, ["file_name", "block"]).select(
        (col("order") + col("shift")).alias("line_id"), "file_name", "line"
    )


def filter_new_deliveries(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming rows whose delivery, identified by column `key`, is not yet loaded.

    Raises `ValueError` if a loaded delivery's checksum over the columns of `existing_df` differs.
    """

    def compute_checksums(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.sum(to_wide_integer(xxhash64(*existing_df.columns))).alias(output_col)
        )

    checksums = compute_checksums(incoming_df, "new").join(
        compute_checksums(existing_df, "old"), key
    )
    already_loaded = store(
        checksums, changed=F.min(when(col("new") != col("old"), col(key)))
    )
    if (changed_delivery := already_loaded.metrics["changed"]) is not None:
        raise ValueError(
            f"{changed_delivery} has been loaded before with other content"
        )
    return skew_aware_join(incoming_df, already_loaded, [key], "left_anti")
