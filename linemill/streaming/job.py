"""Base class for streaming jobs, with support for replaying a stored table as a stream."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from linemill.sources.lines import LINE_SCHEMA, to_line_schema
from linemill.storage import files
from linemill.storage.scratch import new_scratch_path, scope

DEFAULT_NUM_BATCHES = 3
# By default Spark would ignore a file that is moved in more than a week after it was written.
INBOX_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class StreamJob(ABC):
    """Maintains tables under `folder` from a stream, checkpointing to `folder/progress`.

    On restart, Spark passes the last uncommitted micro-batch to `apply` again. Every job therefore
    either uses idempotent writes or passes the batch id as the table version.
    No job uses a watermark, so late rows are never dropped.
    """

    input_schema = LINE_SCHEMA
    needs_ids = False
    output_mode = "append"

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Define the streaming transformations, including stateful aggregations."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the tables."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, or process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
            .start()
        )

    def watch(
        self,
        input_dir: str,
        every: str | None = None,
        text: bool = False,
        **options: str,
    ) -> StreamingQuery:
        """Stream Parquet files, or raw `text` files, from `input_dir` and its subdirectories.

        Reader options such as `maxBytesPerTrigger` limit the micro-batch size.
        """
        if text and self.needs_ids:
            raise ValueError(
                f"{type(self).__name__} needs ids, which raw text does not have"
            )
        reader = self.spark.readStream.options(**INBOX_OPTIONS | options)
        if text:
            return self.start(
                to_line_schema(reader.text(input_dir), lit(None).cast("bigint")), every
            )
        return self.start(reader.schema(self.input_schema).parquet(input_dir), every)

    def backfill(self, table_path: str) -> DataFrame:
        """Stream a stored table through a new job in several batches, and return the result.

        A table with enough files is streamed in place. Otherwise it is first split into batches by
        ranges of its first column, the arrival id.
        """
        df = self.spark.read.schema(self.input_schema).parquet(table_path)
        files_per_batch = len(df.inputFiles()) // DEFAULT_NUM_BATCHES
        if not files_per_batch:
            return self.replay(df, assign_batches_by_id(df, df.columns[0]))
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        self.start(
            reader.schema(self.input_schema).parquet(table_path)
        ).awaitTermination()
        return self.result()

    def replay(self, df: DataFrame, batch_col: Column) -> DataFrame:
        """Replay rows through a new job in the given batch order, and return the result.

        Batches run in ascending order of `batch_col`, a small integer. The job stops after each
        batch and restarts from its checkpoint, as a scheduled job would.
        """
        staging_dir = new_scratch_path(self.spark, "replay")
        df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
            staging_dir
        )
        partition_dirs = [
            name for name in files.list_names(self.spark, staging_dir) if "=" in name
        ]
        for batch_index in sorted(
            int(name.removeprefix("delivery=")) for name in partition_dirs
        ):
            files.rename(
                self.spark,
                f"{staging_dir}/delivery={batch_index}",
                f"{staging_dir}/inbox/{batch_index}",
            )
            self.watch(f"{staging_dir}/inbox").awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scope(self.spark):
            self.apply(batch_df, batch_id)


def assign_batches_by_id(
    df: DataFrame, id_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Return a batch index column that splits a table into id ranges of similar row counts."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    return _range_bucket_index(id_col, df.approxQuantile(id_col, probabilities, 0.01))


def assign_batches_by_file(
    lines_df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Return a batch index column that follows file name order and never splits a file."""
    file_names_df = (
        lines_df.select("file_name")
        .distinct()
        .repartitionByRange(num_batches, "file_name")
    )
    lower_bounds_df = file_names_df.groupBy(spark_partition_id()).agg(
        F.min("file_name").alias("first")
    )
    return _range_bucket_index(
        "file_name", [row.first for row in lower_bounds_df.collect()]
    )


def is_stored_in_file_order(lines_df: DataFrame) -> bool:
    """Return whether streaming a line table yields its source files unsplit and in name order.

    A file stream reads Parquet part files by modification time and breaks ties arbitrarily. The
    unpartitioned window holds one row per part file, the same size as the stream's file listing.
    """
    modified_at = col("_metadata.file_modification_time").alias("written")
    part_files_df = lines_df.groupBy("_metadata.file_path", modified_at).agg(
        F.min("file_name").alias("first"), F.max("file_name").alias("last")
    )
    window = Window.orderBy("written")
    same_mtime = col("written") == lag("written").over(window)
    overlaps_previous = col("first") <= lag("last").over(window)
    return (
        part_files_df.select((same_mtime | overlaps_previous).alias("astray"))
        .filter("astray")
        .isEmpty()
    )


def _range_bucket_index(col_name: str, bounds: list) -> Column:
    return sum(((col(col_name) >= bound).cast("int") for bound in bounds), lit(0))
