"""Helpers for running NumPy and Arrow code on bounded-size chunks inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from linemill.llm.arrays import slices_by_weight
from linemill.operators.tasks import Batches, map_batches, ship_library

# Text is processed in chunks of this size to bound task memory.
CHUNK_BYTES = 2 << 20


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Group by the integer column `key` and apply `func` to batches of complete groups.

    The caller is responsible for bounding group size.
    """

    def process_partition(batches: Batches) -> Batches:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield from func(pa.concat_batches([*pending, batch[:last_group_start]]))
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield from func(pa.concat_batches(pending))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to a text column one chunk at a time."""
    ship_library(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_text_chunks(texts):
                yield func(texts[chunk])
        # Workers are reused across tasks and would otherwise hold their largest buffers while idle.
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)


def iter_text_chunks(*columns: pa.Array) -> Iterator[slice]:
    """Yield row slices with about `CHUNK_BYTES` of text. An oversized row gets its own chunk."""
    return slices_by_weight(sum(map(byte_lengths, columns)), CHUNK_BYTES)


def rebatch_by_text_size(batches: Batches, *text_columns: str) -> Batches:
    """Split record batches so that each holds a bounded amount of text."""
    for batch in batches:
        for chunk in iter_text_chunks(*(batch[name] for name in text_columns)):
            yield batch[chunk]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
