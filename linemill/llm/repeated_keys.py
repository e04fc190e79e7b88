"""Vectorized removal of small rows whose key occurs only once in a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linemill.llm.arrays import binary_array, flatten_bytes, run_offsets
from linemill.llm.tasks import Batches, map_batches, map_groups
from linemill.llm.words import mix_hash
from linemill.operators.rows import (
    estimate_input_bytes,
    get_shuffle_partitions,
    estimate_task_count,
)

BUCKETS_PER_TASK = 16
INPUT_BYTES_PER_BUCKET = 256 << 10
ROWS_PER_BATCH = 1 << 17
# Maximum number of rows per key that a batch sends to the key's bucket.
ROWS_PER_KEY = 16


def map_duplicate_key_rows(
    df: DataFrame, map_func, schema: str, key: str, owner: str | None = None
) -> DataFrame:
    """Like `map_batches` for numeric rows, but drop output rows whose 64-bit `key` is unique.

    Rows are shuffled as packed binary values, one per hash bucket, so dropped rows are never
    materialized as Spark rows. To avoid skew, a key duplicated within a batch sends only one row to
    its own bucket and salts the rest. The bucket count is capped by the input size; otherwise, many
    small tasks would each send a nearly empty payload to every bucket.

    If `owner` is given, up to `ROWS_PER_KEY` rows with the same key and owner count as one.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dtype = np.dtype(
        [(f.name, f.type.to_pandas_dtype()) for f in arrow_schema] + [("_kept", "?")]
    )
    estimated_buckets = estimate_task_count(
        df, estimate_input_bytes(df), INPUT_BYTES_PER_BUCKET
    )
    num_buckets = np.uint64(
        min(estimated_buckets, BUCKETS_PER_TASK * get_shuffle_partitions(df))
    )

    def pack_by_bucket(batches: Batches) -> Batches:
        for batch in _coalesce_batches(map_func(batches)):
            rows = np.zeros(len(batch), row_dtype)
            for name in arrow_schema.names:
                rows[name] = batch[name].to_numpy(zero_copy_only=False)
            rows["_kept"], is_first = _flag_duplicate_keys(rows, key, owner)
            salt = np.where(rows["_kept"] & ~is_first, np.arange(len(rows)), 0)
            bucket = (
                mix_hash((rows[key] + salt).view(np.uint64)) % num_buckets
            ).astype(np.int32)
            order = np.argsort(
                bucket.astype(np.min_scalar_type(num_buckets)), kind="stable"
            )
            offsets = run_offsets(bucket[order])
            payloads = binary_array(
                rows.take(order).tobytes(), offsets * row_dtype.itemsize
            )
            columns = {
                "bucket": bucket[order[offsets[:-1]]],
                "rows": payloads.cast(pa.binary()),
            }
            yield pa.record_batch(columns)

    def drop_unique_keys(packed_batch: pa.RecordBatch) -> Batches:
        offsets = run_offsets(packed_batch["bucket"].to_numpy())
        for start, stop in zip(offsets, offsets[1:]):
            rows = np.frombuffer(
                flatten_bytes(packed_batch["rows"][start:stop])[0], row_dtype
            )
            rows = rows.take(np.flatnonzero(_flag_duplicate_keys(rows, key, owner)[0]))
            yield pa.record_batch(
                {name: rows[name].copy() for name in arrow_schema.names}
            )

    return map_groups(
        map_batches(df, pack_by_bucket, "bucket int, rows binary"),
        "bucket",
        drop_unique_keys,
        schema,
    )


def _flag_duplicate_keys(
    rows: np.ndarray, key: str, owner: str | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return row masks for duplicate (or previously flagged) keys and for first occurrences."""
    codes = pa.array(rows[key].copy()).dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    is_repeat = rows[owner] != rows[owner][is_first][codes] if owner else ~is_first
    is_duplicate_key = np.bincount(codes) > ROWS_PER_KEY
    is_duplicate_key[codes[is_repeat | rows["_kept"]]] = True
    return is_duplicate_key[codes], is_first


def _coalesce_batches(batches: Batches) -> Batches:
    """Combine small batches into batches of roughly `ROWS_PER_BATCH` rows."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += len(batch)
        if num_rows >= ROWS_PER_BATCH:
            yield pa.concat_batches(pending)
            pending, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(pending)
