"""Select the top-ranked rows of each group.

Spark applies these limits in every task before the shuffle, so only each task's top rows are
shuffled, regardless of group size. For `leaders` that includes all rows tied for the maximum; if
the number of ties is unbounded, use `get_max_rows_with_ties`, which keeps them distributed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank, row_number, struct

from linemill.operators.joins import join_with_group_totals
from linemill.storage.scratch import store


def get_max_row_per_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's maximum row by the first of `columns`, using the rest as tiebreakers."""
    max_row = F.max(struct(*columns)).alias("best")
    return df.groupBy(*keys).agg(max_row).select(*keys, "best.*")


def leaders(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return all rows tied for their group's maximum `value_col`, ignoring null values."""
    window = Window.partitionBy(*keys).orderBy(desc(value_col))
    non_null_df = df.filter(col(value_col).isNotNull())
    return (
        non_null_df.withColumn("_rank", rank().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def get_max_rows_with_ties(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the same rows as `leaders` by joining with each group's maximum. Keys must not be null."""
    rows = store(df).df
    group_stats = store(
        rows.groupBy(*keys).agg(F.max(value_col).alias("_best"), count("*").alias("_n"))
    )
    joined = join_with_group_totals(rows, group_stats, keys, "_n")
    return joined.filter(col(value_col) >= col("_best")).select(df.columns)


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group sorted by `order_by`, with a 1-based `rank` column."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= n)
