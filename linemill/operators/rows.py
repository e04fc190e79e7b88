"""Helpers for creating, repartitioning and replicating rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, least, lit, sequence
from pyspark.sql.types import StructType

COPIES_PER_CHUNK = 100_000
INPUT_BYTES_PER_FILE = 8 << 20
AQE_COALESCE_CONFIG_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, total_work: int, max_work_per_task: int) -> int:
    """Return a task count that uses all cores and keeps each task within `max_work_per_task`."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        total_work // max_work_per_task + 1,
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total bytes that `df` reads. A source of unknown size counts as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame as a local relation, so reading it launches no tasks."""
    placeholders = ", ".join("?" for _ in values)
    return spark.sql(f"VALUES ({placeholders})", list(values.values())).toDF(*values)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    empty_df = create_single_row_df(spark, row=None).limit(0)
    return empty_df.select(col("row").cast(schema)).select("row.*")


def compute_once(df: DataFrame, col_name: str, expression: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    With a plain `withColumn`, the optimizer pushes later filters below the projection and inlines
    the expression into each of them. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(col_name, explode(array(expression)))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer splits than the cluster has cores, before expensive per-row work.

    A large input already has enough splits and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def limit_output_files(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Prevent a query over a small input from writing one small file per shuffle partition.

    AQE handles this when partition coalescing is enabled. Otherwise the final result is
    repartitioned, which leaves upstream partitioning unchanged. Pass `source` to estimate the
    input size from it when the plan of `df` does not include all of its inputs.
    """
    if all(
        df.sparkSession.conf.get(config_key) == "true"
        for config_key in AQE_COALESCE_CONFIG_KEYS
    ):
        return df
    file_count = (
        estimate_input_bytes(df if source is None else source) // INPUT_BYTES_PER_FILE
        + 1
    )
    return (
        df.repartition(file_count)
        if 4 * file_count < get_shuffle_partitions(df)
        else df
    )


def repeat_rows(
    df: DataFrame, count_col: str, in_place: int = 0, piece: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Counts must be at least 1.

    Rows with up to `in_place` copies are expanded without a shuffle. The rest are first split into
    chunks of at most `piece` copies and distributed across the cluster.
    """
    count = col(count_col)
    if in_place:
        shuffled_copies = repeat_rows(
            df.filter(count > in_place), count_col, piece=piece
        )
        return (
            _explode_copies(df.filter(count <= in_place), count)
            .drop(count_col)
            .unionByName(shuffled_copies)
        )

    chunk_offsets = sequence(lit(0).cast("long"), count - 1, lit(piece))
    chunks = df.withColumn("_start", explode(chunk_offsets))
    # Chunks are tiny until exploded, so set the partition count explicitly to prevent AQE coalescing.
    repartitioned = chunks.repartition(get_shuffle_partitions(df), *chunks.columns)
    return _explode_copies(
        repartitioned, least(count - col("_start"), lit(piece))
    ).drop(count_col, "_start")


def _explode_copies(df: DataFrame, num_copies: Column) -> DataFrame:
    return df.withColumn(
        "_copy", explode(sequence(lit(1), num_copies.cast("int")))
    ).drop("_copy")
