"""Equi-joins that handle skewed join keys.

The smaller side is measured first. If it fits within `spark.sql.autoBroadcastJoinThreshold`, it is
broadcast and the large side is not shuffled. Otherwise both sides are shuffled and every hot key is
salted: its rows are split across several tasks and the matching rows are replicated to each of them.

A row's salt is a hash of its content and its source partition ID. This splits even large numbers of
duplicate rows, and a retried task assigns each row to the same partition.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from linemill.operators.rows import get_shuffle_partitions
from linemill.storage.scratch import Sized, store

SALT_COLUMN = "_salt"
SLICES_PER_TASK = 8
# `xxhash64` returns its seed when all inputs are null.
NULL_KEY_HASH = 42
SIZE_UNITS = "bkmgtp"
# Maximum number of keys to push down into a scan filter.
MAX_PUSHDOWN_KEYS = 256
# For longer IN lists, Parquet's page index filtering uses only the minimum and maximum values.
KEYS_PER_IN_FILTER = 10


def fits_broadcast(table: Sized) -> bool:
    """Return whether a table fits within the session's broadcast threshold."""
    threshold = table.df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return table.size <= int(number) * 1024 ** SIZE_UNITS.index(unit or "b")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join on columns that both sides share. With `null_safe`, null matches null."""
    if not null_safe:
        return left.join(right, list(keys), how)
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def push_down_key_filter(rows: DataFrame, lookup: Sized, key: str) -> DataFrame:
    """Filter `rows` to the `key` values in `lookup` ahead of a join, if `lookup` is small.

    When files are sorted by the key, predicate pushdown lets Parquet skip pages with no matches.
    """
    if lookup.rows > MAX_PUSHDOWN_KEYS or not fits_broadcast(lookup):
        return rows
    values = {value for (value,) in lookup.df.select(key).collect()}
    sorted_values = sorted(values - {None})
    predicate = col(key).isNull() if None in values else lit(False)
    for start in range(0, len(sorted_values), KEYS_PER_IN_FILTER):
        predicate |= col(key).isin(sorted_values[start : start + KEYS_PER_IN_FILTER])
    return rows.filter(predicate)


def skew_aware_join(
    rows: DataFrame,
    right: DataFrame | Sized,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join `rows`, which may have hot keys, with `right`, which has few rows per key.

    `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    if not isinstance(right, Sized):
        right = store(right)
    if fits_broadcast(right):
        return join_on(rows, broadcast(right.df), keys, how, null_safe)
    hot_keys = HotKeys(rows, keys)
    return hot_keys.join(hot_keys.split(rows), right.df, how, null_safe)


def join_with_group_totals(
    rows: DataFrame, totals: Sized, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Join `rows` with their per-group `totals`, using `count_col` to find the keys that need salting."""
    if fits_broadcast(totals):
        return rows.join(broadcast(totals.df), list(keys))
    hot_keys = HotKeys(totals.df, keys, work=F.sum(count_col))
    return hot_keys.join(hot_keys.split(rows), totals.df)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join two materialized tables that may both have many rows per key, distributing output evenly.

    Small inputs can produce a large output, so this prevents broadcasting and partition coalescing.
    """
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    pair_count = count_if("_left").cast("double") * count_if(~col("_left"))
    hot_keys = HotKeys(tagged_keys, keys, work=pair_count)
    repartitioned = (
        side.repartition(get_shuffle_partitions(left), *keys, SALT_COLUMN).hint("merge")
        for side in (hot_keys.split(left), hot_keys.copies(right))
    )
    return join_on(*repartitioned, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def lookup_each_key(rows: DataFrame, lookup: Sized, keys: Sequence[str]) -> DataFrame:
    """Look up each column in `keys` in a key-value table, adding the result as `<key>_<value>`.

    Unmatched rows are dropped. Unlike a chain of `skew_aware_join` calls, this detects all hot keys
    directly from `rows`, so no join is executed just to measure skew for the next one.
    """
    joined = rows
    for key in keys:
        lookup_df = lookup.df.toDF(key, f"{key}_{lookup.df.columns[1]}")
        if fits_broadcast(lookup):
            joined = joined.join(broadcast(lookup_df), key)
        else:
            hot_keys = HotKeys(rows, [key])
            joined = hot_keys.join(hot_keys.split(joined), lookup_df)
    return joined


class HotKeys:
    """Detect the keys of `rows` that would overload a task, and how many salt buckets each needs.

    The total work is divided into `SLICES_PER_TASK` slices per shuffle partition, and a key is hot
    if it fills more than one. There are therefore always fewer hot keys than slices, and each is
    stored as a single hash, so the list can be inlined in an expression. `work` is an aggregate
    expression that measures a key's load and defaults to its row count.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], work: Column | None = None
    ):
        self.keys = list(keys)
        work = count("*") if work is None else work
        per_key = rows.groupBy(xxhash64(*keys).alias("_key_hash"))
        key_loads = per_key.agg(work.alias("work"))
        load_fraction = try_divide("work", key_loads.agg(F.sum("work")).scalar())
        num_slices = ceil(
            load_fraction * get_shuffle_partitions(rows) * SLICES_PER_TASK
        ).cast("int")
        hot_keys_df = key_loads.select("_key_hash", num_slices.alias("_slices")).filter(
            "_slices > 1"
        )
        self._hot: dict[int, list[str]] = {}
        # Always salt the null key so the join plan is the same whether or not any key is hot.
        for key_hash, required_slices in sorted(
            ({NULL_KEY_HASH: 2} | dict(hot_keys_df.collect())).items()
        ):
            # Round up to a power of two so each row needs few set lookups, however many keys are hot.
            self._hot.setdefault(1 << (required_slices - 1).bit_length(), []).append(
                f"{key_hash}L"
            )

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with non-skewed keys and the rows with skewed keys, in that order."""
        annotated = self._with_slices(rows)
        is_hot = col("_slices") > 1
        return annotated.filter(~is_hot).select(rows.columns), annotated.filter(
            is_hot
        ).select(rows.columns)

    def split(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values."""
        row_hash = xxhash64(spark_partition_id(), *rows.columns)
        salt = pmod(row_hash, col("_slices")).cast("int")
        return self._with_slices(rows).select(*rows.columns, salt.alias(SALT_COLUMN))

    def join(
        self,
        salted: DataFrame,
        right: DataFrame,
        how: str = "inner",
        null_safe: bool = False,
    ) -> DataFrame:
        """Join the output of `split` with `right`, replicated for each salt value."""
        replicated = self.copies(right).hint("merge")
        return join_on(
            salted, replicated, [*self.keys, SALT_COLUMN], how, null_safe
        ).drop(SALT_COLUMN)

    def copies(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = explode(sequence(lit(0), col("_slices") - 1))
        return self._with_slices(df).select(*df.columns, salts.alias(SALT_COLUMN))

    def _with_slices(self, df: DataFrame) -> DataFrame:
        cases = (
            when(expr(f"_key_hash IN ({', '.join(hashes)})"), num_slices)
            for num_slices, hashes in self._hot.items()
        )
        hashed = df.withColumn("_key_hash", xxhash64(*self.keys))
        return hashed.withColumn("_slices", coalesce(*cases, lit(1)))


class RepeatedJoin:
    """Join one large table with a different right side on each iteration of a loop.

    While the right side can be broadcast, the large table is only scanned. The first time it
    cannot, the large table is salted, partitioned, sorted and cached, so it is shuffled at most
    once. If its files are sorted by the first key, `is_sorted` lets a join with a small right side
    skip most of the scan. Use this as a context manager to release the cache on exit.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], is_sorted: bool = False):
        self.rows = rows
        self.keys = list(keys)
        self.is_sorted = is_sorted
        self._hot_keys: HotKeys | None = None
        self._partitioned: DataFrame | None = None

    def join(self, right: Sized) -> DataFrame:
        """Return the inner join with `right`."""
        if fits_broadcast(right):
            rows = (
                push_down_key_filter(self.rows, right, self.keys[0])
                if self.is_sorted
                else self.rows
            )
            return rows.join(broadcast(right.df), self.keys)
        if self._partitioned is None:
            self._partition()
        return self._hot_keys.join(self._partitioned, right.df)

    def _partition(self) -> None:
        num_partitions = get_shuffle_partitions(self.rows)
        self._hot_keys = HotKeys(self.rows, self.keys)
        repartitioned = self._hot_keys.split(self.rows).repartition(
            num_partitions, *self.keys, SALT_COLUMN
        )
        self._partitioned = repartitioned.sortWithinPartitions(
            *self.keys, SALT_COLUMN
        ).persist()
        # Later plans reuse a cached table's partitioning and sort order only once it is materialized.
        self._partitioned.count()

    def __enter__(self) -> "RepeatedJoin":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._partitioned is not None:
            self._partitioned.unpersist()
