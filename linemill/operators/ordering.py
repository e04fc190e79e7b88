"""Running totals and previous-row lookups over groups of any size.

A window function sends a whole group to one task. To avoid this, rows are first range-partitioned
into roughly equal blocks by group key and sort order. The window runs within each block, and a group
that crosses a block boundary carries over a summary of its earlier blocks. Only one group can cross
each boundary, so there are fewer such summaries than blocks and they can always be broadcast.

The sort key must be unique within each group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from linemill.operators.joins import HotKeys, join_on
from linemill.storage.scratch import store

BLOCK = "_block"
CARRIED = "_carried"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block_count: int | None = None,
    **terms: Column,
) -> DataFrame:
    """Add each term's cumulative sum within the group, up to and including the current row.

    Terms must not be null. The term `lit(1)` gives row numbers; without keys the table is one group.
    Each block is sorted by a single task. The session decides the number of blocks unless
    `block_count` is given.
    """
    blocks, partitioned_blocks = _partition_into_blocks(df, keys, order_by, block_count)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_sums = blocks.groupBy(BLOCK, *keys).agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    preceding_sums = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in terms)
    )
    summaries = block_sums.withColumn(
        CARRIED, when(F.count("*").over(preceding_window) > 0, preceding_sums)
    )

    block_window = Window.partitionBy(BLOCK, *keys).orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        name: F.sum(term).over(running_window) for name, term in terms.items()
    }
    partial_df = partitioned_blocks.withColumns(running_sums)
    totals = {name: col(name) + zeroifnull(col(CARRIED)[name]) for name in terms}
    return (
        _join_block_carryover(partial_df, summaries, keys)
        .withColumns(totals)
        .select(*df.columns, *terms)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`: a struct of `order_by` and `columns` from the group's preceding row, or null.

    Only skewed groups are partitioned into blocks. All other rows use a plain window and one shuffle.
    """
    row_struct = struct(*order_by, *columns)
    unskewed_df, skewed_df = HotKeys(df, keys).separate(df)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    unskewed_result = unskewed_df.withColumn(
        "previous", lag(row_struct).over(group_window)
    )

    blocks, partitioned_blocks = _partition_into_blocks(skewed_df, keys, order_by)
    last_rows = blocks.groupBy(BLOCK, *keys).agg(F.max(row_struct).alias("last_row"))
    cross_block_window = Window.partitionBy(*keys).orderBy(BLOCK)
    summaries = last_rows.withColumn(CARRIED, lag("last_row").over(cross_block_window))
    block_window = Window.partitionBy(BLOCK, *keys).orderBy(*order_by)
    partial_df = partitioned_blocks.withColumn(
        "previous", lag(row_struct).over(block_window)
    )
    previous = coalesce("previous", CARRIED).alias("previous")
    return unskewed_result.unionByName(
        _join_block_carryover(partial_df, summaries, keys).select(*df.columns, previous)
    )


def _partition_into_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Assign block IDs and return the rows both as materialized and with one partition per block.

    Range boundaries come from a sample, so the rows must be materialized to keep the blocks stable.
    """
    range_cols = *keys, *order_by
    range_partitioned = (
        df.repartitionByRange(count, *range_cols)
        if count
        else df.repartitionByRange(*range_cols)
    )
    with_block_ids = range_partitioned.withColumn(BLOCK, spark_partition_id())
    blocks = store(with_block_ids, count=zeroifnull(F.max(BLOCK)) + 1)
    return blocks.df, blocks.df.repartitionById(blocks.metrics["count"], BLOCK)


def _join_block_carryover(
    rows: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    carryover = summaries.filter(col(CARRIED).isNotNull()).select(BLOCK, *keys, CARRIED)
    return join_on(rows, broadcast(carryover), [BLOCK, *keys], "left", null_safe=True)
