"""Archive raw text files in a line table that gives every line a stable id."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from linemill.loads.deliveries import filter_new_deliveries, read_deliveries
from linemill.operators.joins import skew_aware_join
from linemill.operators.ordering import with_running_totals
from linemill.sources.lines import read_line_table
from linemill.storage import files


def archive_files(spark: SparkSession, source_path: str, table_path: str) -> None:
    """Append the lines of the text files at `source_path` to the line table at `table_path`.

    Files are identified by name and folder. Already archived files are skipped, so a growing folder
    can be archived incrementally. The job fails if an archived file's content has changed. New ids
    continue from the current maximum.
    """
    lines = read_deliveries(spark, source_path)
    next_id = 0
    if files.exists(spark, table_path):
        archived_df = read_line_table(spark, table_path)
        lines = filter_new_deliveries(lines, archived_df.drop("line_id"), "file_name")
        next_id = archived_df.agg(zeroifnull(F.max("line_id") + 1)).first()[0]
    line_counts = lines.groupBy("file_name").count()
    file_offsets = with_running_totals(line_counts, [], ["file_name"], end=col("count"))
    line_id = next_id + col("end") - col("count") + col("line_id")
    joined_df = skew_aware_join(lines, file_offsets, ["file_name"])
    joined_df.select(line_id.alias("line_id"), "file_name", "line").write.mode(
        "append"
    ).parquet(table_path)
