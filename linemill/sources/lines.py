"""Read and filter lines in the input schema of all parsers: `line_id`, `file_name` and `line`.

Lines come from plain text files or from a line table, which stores the same columns in Parquet.
Only line tables have IDs that are stable across runs, so jobs that key on `line_id` require one.
Use `linemill.loads.archive` to build a line table from text files.

Parsers keep every input line, add typed columns, and set `reason` on rejected lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    format_string,
    monotonically_increasing_id,
    when,
)

LINE_SCHEMA = "line_id bigint, file_name string, line string"
REJECT_SCHEMA = f"{LINE_SCHEMA}, reason string"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob. Line IDs are unique and increase within each file."""
    return to_line_schema(spark.read.text(path), monotonically_increasing_id())


def to_line_schema(text_df: DataFrame, line_id: Column) -> DataFrame:
    """Map the batch or streaming output of Spark's text reader to the line schema."""
    return text_df.select(
        line_id.alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line"),
    )


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table from a Parquet file or directory."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return successfully parsed rows without the `line` and `reason` columns."""
    return parsed_df.filter(col("reason").isNull()).drop("line", "reason")


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed parsing, with their rejection reasons."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "line_id", "file_name", "line", "reason"
    )


def drop_accepted_raw_text(parsed_df: DataFrame) -> DataFrame:
    """Set `line` to null for accepted rows to reduce storage size."""
    return parsed_df.withColumn("line", when(col("reason").isNotNull(), col("line")))


def fail_on_rejects(parsed_df: DataFrame) -> DataFrame:
    """Add a lazy assertion that fails the job on the first rejected line and reports that line."""
    message = format_string(
        "malformed line in %s (%s): %s", "file_name", "reason", "line"
    )
    return parsed_df.filter(assert_true(col("reason").isNull(), message).isNull())
