"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

Writing a DataFrame there cuts its lineage, survives the loss of any executor and yields its true
size, which decides whether a join may broadcast it.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from linemill.operators.rows import limit_output_files
from linemill.storage import files

SLOT_BYTES = 8

_scope_folders: ContextVar[list[str]] = ContextVar("scope_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="linemill-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, registered for cleanup by the enclosing `scope`, if any."""
    path = f"{get_shared_folder(spark)}/linemill/{label}-{uuid.uuid4().hex}"
    _scope_folders.get([]).append(path)
    return path


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    DataFrames backed by these directories become invalid, so write out results before exiting.
    """
    scratch_paths: list[str] = []
    token = _scope_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for path in scratch_paths:
            files.remove_owned_folder(spark, path)


@dataclass(frozen=True)
class Sized:
    """A DataFrame with known upper bounds on its row count and in-memory size in bytes."""

    df: DataFrame
    rows: int
    size: int

    def part(self, df: DataFrame) -> "Sized":
        """Reuse these bounds for `df`, which must not exceed this table's row count or width."""
        return Sized(df, self.rows, self.size)

    def renamed(self, **column_mapping: str) -> "Sized":
        """Rename columns, preserving the size bounds."""
        return self.part(self.df.withColumnsRenamed(column_mapping))

    @staticmethod
    def of_numbers(df: DataFrame, row_count: int) -> "Sized":
        """Derive size bounds from `row_count` for a DataFrame with only fixed-width columns."""
        return Sized(df, row_count, row_count * SLOT_BYTES * (1 + len(df.columns)))


@dataclass(frozen=True)
class ScratchTable(Sized):
    """A scratch table with its exact row count and the metrics collected during the write.

    Call `discard()` to free the storage early once the table will no longer be read.
    """

    metrics: dict[str, Any]
    discard: Callable[[], None]


def store(df: DataFrame, *, may_grow: bool = False, **metrics: Column) -> ScratchTable:
    """Materialize `df` as a scratch table, computing the `metrics` aggregates in the same pass.

    Set `may_grow` if the output can be much larger than the input. This skips the output file
    limit, so rows are written by the tasks that produce them.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    observation = Observation()
    observed_df = (df if may_grow else limit_output_files(df)).observe(
        observation,
        count("*").alias("_rows"),
        F.sum(_row_size(df)).alias("_size"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    observed_df.write.parquet(path)
    stats = observation.get
    row_count = stats.pop("_rows")
    size_bytes = stats.pop("_size") or 0
    stored_df = spark.read.schema(df.schema).parquet(path)
    return ScratchTable(
        stored_df,
        row_count,
        size_bytes,
        stats,
        discard=lambda: files.remove_owned_folder(spark, path),
    )


def union_tables(tables: Sequence[Sized]) -> Sized:
    """Union one or more tables with the same columns and sum their size bounds."""
    df = reduce(DataFrame.unionByName, (table.df for table in tables))
    return Sized(
        df, sum(table.rows for table in tables), sum(table.size for table in tables)
    )


def _row_size(df: DataFrame) -> Column:
    """Estimate in-memory bytes per row: a header, one slot per column and variable-length data."""
    size = lit(SLOT_BYTES * (1 + len(df.schema)))
    for field in df.schema:
        dtype = field.dataType
        if isinstance(dtype, (StringType, BinaryType)):
            size += zeroifnull(octet_length(field.name))
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, NumericType
        ):
            size += SLOT_BYTES * (2 + zeroifnull(array_size(field.name)).cast("long"))
        elif not isinstance(dtype, AtomicType):
            # The string length of a nested value is an upper bound on the slots it uses.
            text = col(field.name).cast("string")
            size += SLOT_BYTES * zeroifnull(octet_length(text)).cast("long")
    return size
