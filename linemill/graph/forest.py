"""Root and depth computation for a table in which each node has at most one parent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when, zeroifnull

from linemill.operators.joins import skew_aware_join
from linemill.storage.scratch import union_tables, store


def roots_and_depths(parents: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node`, both null if it has no root.

    `parents` must have one row per `node`. A node is a root if its `parent` is null or not in the
    table. Uses pointer jumping: each node tracks its highest known ancestor (`top`) and that
    ancestor's parent (`above`), and copies the pointers of `above` in every iteration. The distance
    covered doubles each time, so depth n takes about log2 n iterations. If an iteration resolves
    no nodes, all remaining nodes lead into a cycle.
    """
    is_unresolved = col("above").isNotNull()
    initial = parents.select(
        "node",
        col("node").alias("top"),
        col("parent").alias("above"),
        lit(0).alias("depth"),
    )
    resolved = []
    current = store(initial, open=count_if(is_unresolved))
    while current.metrics["open"]:
        all_nodes = union_tables([*resolved, current])
        ancestors = all_nodes.part(
            all_nodes.df.toDF("above", "next_top", "next_above", "next_depth")
        )
        advanced = skew_aware_join(
            current.df.filter(is_unresolved), ancestors, ["above"], "left"
        ).select(
            "node",
            coalesce("next_top", "top").alias("top"),
            col("next_above").alias("above"),
            (col("depth") + zeroifnull(col("next_depth") + 1)).alias("depth"),
        )
        resolved.append(current.part(current.df.filter(~is_unresolved)))
        current = store(advanced, open=count_if(is_unresolved))
        if current.metrics["open"] == current.rows:
            break
    return union_tables([*resolved, current]).df.select(
        "node",
        when(~is_unresolved, col("top")).alias("root"),
        when(~is_unresolved, col("depth")).alias("depth"),
    )
