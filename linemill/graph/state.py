"""Search state as one table of `node`, `pred` and `dist`. The last two are null if unreached."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    struct,
    when,
)

from linemill.graph.search import MAX_HOPS, expand
from linemill.operators.joins import RepeatedJoin
from linemill.operators.rows import create_single_row_df
from linemill.storage.scratch import Sized, ScratchTable, store

STATE_SCHEMA = "node bigint, pred bigint, dist int"


def initial_state(adjacency: DataFrame, source: int) -> DataFrame:
    """Return a state with `source` at distance 0 and all other nodes in `adjacency` unreached."""
    source_df = create_single_row_df(adjacency.sparkSession, node=source)
    nodes = adjacency.select("node").unionByName(source_df).distinct()
    return nodes.withColumns(
        {"pred": lit(None).cast("bigint"), "dist": when(col("node") == source, 0)}
    )


def advance_one_hop(
    state: DataFrame, adjacency: RepeatedJoin, frontier: Sized
) -> DataFrame:
    """Return the state after expanding `frontier`, the furthest nodes reached so far, by one hop.

    All new routes have the same length and none can improve on an existing one. So, unlike in
    `keep_shortest_routes`, a single aggregation of per-column minimums is enough. `adjacency` has
    `src` and `neighbors` columns, and only the frontier's adjacency lists are exploded.
    """
    candidates = adjacency.join(frontier.renamed(node="src")).select(
        explode("neighbors").alias("node"), "src", (col("dist") + 1).alias("dist")
    )
    pred = when(F.min("dist") > 0, coalesce(F.min("pred"), F.min("src")))
    combined = state.unionByName(candidates, allowMissingColumns=True)
    return combined.groupBy("node").agg(pred.alias("pred"), F.min("dist").alias("dist"))


def union_candidate_routes(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union `state` with the candidate routes, flagging the candidates as `offered`."""
    return state.withColumn("offered", lit(False)).unionByName(
        candidates.withColumn("offered", lit(True))
    )


def keep_shortest_routes(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep the shortest route per node, setting `improved` if a candidate reduced its distance."""
    dist = col("dist")
    shortest = F.min(when(dist.isNotNull(), struct("dist", "pred")))
    previous_dist = F.min(when(~col("offered"), dist))
    return (
        union_candidate_routes(state, candidates)
        .groupBy("node")
        .agg(
            shortest["pred"].alias("pred"),
            shortest["dist"].alias("dist"),
            (~shortest["dist"].eqNullSafe(previous_dist)).alias("improved"),
        )
    )


def update_routes_for_new_links(
    lookup_state: Callable[[Sized], DataFrame],
    new_links: Sized,
    all_links: DataFrame,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return updated routes for nodes affected by `new_links`, which `all_links` must include.

    Only the new links are relaxed initially. Existing links are relaxed again only from nodes
    whose distance decreased, so a batch that shortens no route never reads them. `lookup_state`
    fetches the state of the given nodes, so writes scale with the change rather than the graph.
    """
    below_hop_limit = col("dist") < max_hops
    should_expand = col("improved") & below_hop_limit

    def relax(
        affected: DataFrame, links: RepeatedJoin, frontier: Sized
    ) -> ScratchTable:
        candidates = store(expand(links, frontier))
        merged = keep_shortest_routes(
            affected.drop("improved").unionByName(lookup_state(candidates)),
            candidates.df,
        )
        return store(merged, open=count_if(should_expand))

    sources = new_links.part(new_links.df.select(col("src").alias("node")).distinct())
    source_state = store(lookup_state(sources))
    with RepeatedJoin(new_links.df, ["src"]) as links:
        current = relax(
            source_state.df,
            links,
            source_state.part(source_state.df.filter(below_hop_limit)),
        )
    with RepeatedJoin(all_links, ["src"], is_sorted=True) as links:
        while current.metrics["open"]:
            frontier = Sized.of_numbers(
                current.df.filter(should_expand), current.metrics["open"]
            )
            previous, current = current, relax(current.df, links, frontier)
            previous.discard()
    return current.df.drop("improved")


def trace_path(state: DataFrame, dest: int, length: int) -> DataFrame:
    """Reconstruct the `length`-hop path to `dest` from its predecessors, as `step` and `node`.

    The state has one row per node, so the partial path is a single row and can always be broadcast.
    """
    predecessor = col("pred").alias("node")
    dest_state = state.filter((col("node") == dest) & (col("dist") == length))
    partial_path = dest_state.select(
        predecessor, array_compact(array("pred", "node")).alias("path")
    )
    for dist in range(length - 1, 0, -1):
        joined = state.filter(col("dist") == dist).join(broadcast(partial_path), "node")
        partial_path = joined.select(
            predecessor, array_prepend("path", col("pred")).alias("path")
        )
    return partial_path.select(posexplode("path").alias("step", "node"))
