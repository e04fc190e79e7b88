"""PageRank: the share of time a random surfer spends on each node."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from linemill.operators.joins import RepeatedJoin
from linemill.storage.scratch import store


def pagerank(
    nodes: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """`node`, `score` after a fixed number of iterations from equal scores. Scores add up to 1.

    The links must be distinct. Nodes without outgoing links give their score to all nodes alike.
    Only what a node `received` over links is stored; the part that is the same for all nodes is
    one number, which follows from a total measured during the write and needs no job of its own.
    """
    out_degrees = links.groupBy(col("src").alias("node")).agg(
        count("*").alias("out_degree")
    )
    state = store(
        nodes.join(out_degrees, "node", "left").withColumn("received", lit(0.0)),
        received=F.sum("received"),
    )
    if not state.rows:
        return nodes.withColumn("score", lit(0.0))

    def score() -> Column:
        common = (1 - damping * state.metrics["received"]) / state.rows
        return common + damping * col("received")

    with RepeatedJoin(links, ["src"]) as index:
        for _ in range(iterations):
            shares = state.df.filter(col("out_degree").isNotNull()).select(
                col("node").alias("src"),
                (score() / col("out_degree")).alias("received"),
            )
            sent = index.join(state.part(shares)).select(
                col("dst").alias("node"), "received"
            )
            summed = (
                state.df.withColumn("received", lit(0.0))
                .unionByName(sent, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.max("out_degree").alias("out_degree"),
                    F.sum("received").alias("received"),
                )
            )
            previous, state = state, store(summed, received=F.sum("received"))
            previous.discard()
    return state.df.select("node", score().alias("score"))
