"""Single-source breadth-first search.

The search proceeds in *levels*: sets of nodes at the same hop distance from the source. Only the
latest level (the frontier) is joined with the links, and each level is materialized, so query
plans do not grow with the depth. Ties go to the smallest predecessor, making results deterministic.

The links are scanned once per level, so pass them as a materialized table rather than as raw text.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, log2, struct

from linemill.graph.structure import reverse_links, count_two_hop_walks
from linemill.operators.joins import RepeatedJoin, skew_aware_join
from linemill.operators.rows import create_single_row_df
from linemill.storage.scratch import Sized, union_tables, store

MAX_HOPS = 6
STEPS_PER_PHASE = 8
# Double the jump length only if the number of jumps grows by at most this factor.
DOUBLING_GROWTH = 4


def start_level(links: DataFrame, source: int | str) -> Sized:
    """Return the initial level: one row with `source` as `node`, a null `pred` and `dist` 0."""
    node_type = links.schema["src"].dataType
    source_df = create_single_row_df(links.sparkSession, node=source, pred=None, dist=0)
    typed_df = source_df.select(
        col("node").cast(node_type), col("pred").cast(node_type), "dist"
    )
    return Sized.of_numbers(typed_df, 1)


def expand(links: RepeatedJoin, frontier: Sized, *carried: Column) -> DataFrame:
    """Expand `frontier` by one hop. Return `node`, `dist`, `pred` and the `carried` aggregates."""
    return (
        links.join(frontier.renamed(node="src"))
        .groupBy(col("dst").alias("node"), (col("dist") + 1).alias("dist"))
        .agg(F.min("src").alias("pred"), *carried)
    )


def expand_levels(
    levels: Sequence[Sized],
    expand_fn: Callable[[Sized], DataFrame],
    max_steps: int,
    keys: Sequence[str] = ("node",),
) -> list[Sized]:
    """Return `levels` plus up to `max_steps` levels of unvisited nodes found by `expand_fn`.

    Stops early once a level is empty.
    """
    levels = list(levels)
    for _ in range(max_steps):
        if not levels[-1].rows:
            break
        visited = union_tables(levels).df.select(*keys)
        levels.append(
            store(expand_fn(levels[-1]).join(visited, list(keys), "left_anti"))
        )
    return levels


def hop_distances(
    links: DataFrame, source: int | str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return `node`, `pred` and `dist` for every node within `max_hops` hops of `source`."""
    with RepeatedJoin(links, ["src"]) as link_index:
        levels = expand_levels(
            [start_level(links, source)], partial(expand, link_index), max_hops
        )
    return union_tables(levels).df


def route_counts(
    links: DataFrame, source: int, dest: int, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Count the shortest paths from `source` to each node within `max_hops`.

    Returns `node`, `dist`, `paths` and `on_route`, which is true if the node lies on a shortest
    path from `source` to `dest`. `links` must be deduplicated.
    """
    start = start_level(links, source).df.withColumn("paths", lit(1).cast("bigint"))
    path_count = F.sum("paths").alias("paths")
    with RepeatedJoin(links, ["src"]) as link_index:
        initial_level = Sized.of_numbers(start, 1)
        levels = expand_levels(
            [initial_level],
            lambda level: expand(link_index, level, path_count),
            max_hops,
        )
    reached = union_tables(levels).df.drop("pred")

    route_levels = [
        store(
            reached.filter(col("node") == dest).select("node", "dist"),
            dist=F.max("dist"),
        )
    ]
    with RepeatedJoin(reverse_links(links), ["src"]) as link_index:
        for level in reversed(levels[: route_levels[0].metrics["dist"] or 0]):
            predecessors = level.df.join(
                expand(link_index, route_levels[-1]), "node", "left_semi"
            )
            route_levels.append(store(predecessors.select("node", "dist")))
    route_flags = union_tables(route_levels).df.select(
        "node", lit(True).alias("on_route")
    )
    return reached.join(route_flags, "node", "left").fillna({"on_route": False})


def all_distances(links: DataFrame, source: int) -> DataFrame:
    """Return `node`, `pred` and `dist` for every node reachable from `source`, with no hop limit.

    Link graphs have a dense core a few levels deep and sparse tails that can span thousands of
    levels. Links into finished nodes are pruned every few levels, so searching the tails scans a
    table proportional to their size. Once that table is chain-like, path doubling repeatedly
    composes its links into jumps of twice the length, so a tail of n links takes O(log n) steps.
    Unvisited dense regions are excluded from doubling. If the search reaches one, it falls back to
    single-hop expansion from there.
    """
    finished, level = [], start_level(links, source)
    while True:
        resolved, level = _search_until_dense(links, level)
        finished.append(resolved)
        if not level.rows:
            return union_tables(finished).df
        links = _drop_incoming_links(links, resolved).df


def _search_until_dense(links: DataFrame, start: Sized) -> tuple[Sized, Sized]:
    """Search until the frontier is empty or reaches a dense node excluded from doubling.

    Returns the nodes closer than any excluded node, and the level of the closest excluded node
    (empty if none is reached). No shortest path to these nodes passes through an excluded node, so
    their routes are exact.
    """
    jumps = links.select("src", "dst", col("src").alias("pred"), lit(1).alias("length"))
    finished = []
    levels = [start]
    expand_fn = expand
    excluded = []
    while True:
        with RepeatedJoin(jumps, ["src"]) as jump_index:
            levels = expand_levels(
                levels, partial(expand_fn, jump_index), STEPS_PER_PHASE
            )
        recent_nodes = union_tables(levels).df
        visited = union_tables(finished + levels)
        if excluded:
            cutoff_dist = (
                recent_nodes.join(union_tables(excluded).df, "node")
                .agg(F.min("dist"))
                .first()[0]
            )
            if cutoff_dist is not None:
                dist = col("dist")
                return store(visited.df.filter(dist < cutoff_dist)), store(
                    visited.df.filter(dist == cutoff_dist)
                )
        if not levels[-1].rows:
            return visited, levels[-1]
        finished.append(store(union_tables(levels[:-2]).df))
        levels = levels[-2:]
        remaining = _drop_incoming_links(jumps, finished[-1])
        jumps = remaining.df
        dense_nodes = _dense_nodes(jumps, recent_nodes)
        if dense_nodes is not None:
            if dense_nodes.rows:
                excluded.append(dense_nodes)
                sparse_jumps = skew_aware_join(
                    jumps, dense_nodes.renamed(node="src"), ["src"], "left_anti"
                )
                remaining = remaining.part(sparse_jumps)
            # Doubling the jump length requires a frontier that spans twice as many levels.
            jumps = store(_double_jumps(remaining)).df
            levels = [union_tables(levels)]
            expand_fn = _expand_by_jumps


def _drop_incoming_links(links: DataFrame, nodes: Sized) -> Sized:
    targets = nodes.part(nodes.df.select(col("node").alias("dst")))
    return store(skew_aware_join(links, targets, ["dst"], "left_anti"))


def _dense_nodes(jumps: DataFrame, recent_nodes: DataFrame) -> Sized | None:
    """Return the high-degree nodes to exclude so that doubling stays within `DOUBLING_GROWTH`.

    Returns None if any of them is in `recent_nodes`.
    """
    nodes = count_two_hop_walks(jumps).withColumn("grade", ceil(log2(col("walks") + 1)))
    buckets = nodes.join(recent_nodes.select("node", "dist"), "node", "left").groupBy(
        "grade"
    )
    excess = F.sum(col("walks") - DOUBLING_GROWTH * col("out"))
    bucket_stats = sorted(buckets.agg(excess, count("*"), count("dist")).collect())
    excluded_count = 0
    while sum(stats[1] for stats in bucket_stats) > 0:
        _, _, node_count, reached_count = bucket_stats.pop()
        if reached_count:
            return None
        excluded_count += node_count
    dense_nodes = nodes.filter(
        col("grade") > (bucket_stats[-1].grade if bucket_stats else -1)
    ).select("node")
    return store(dense_nodes) if excluded_count else Sized.of_numbers(dense_nodes, 0)


def routes_to(links: DataFrame, target: int) -> DataFrame:
    """Return each `node` that can reach `target`, with its `next_node` and remaining `dist`."""
    return all_distances(reverse_links(links), target).withColumnRenamed(
        "pred", "next_node"
    )


def _expand_by_jumps(jumps: RepeatedJoin, band: Sized) -> DataFrame:
    """Expand the multi-level frontier `band` by one jump, keeping the shortest route per node.

    A jump's `pred` is the last node before its destination.
    """
    candidate = struct((col("dist") + col("length")).alias("dist"), "pred")
    return (
        jumps.join(band.part(band.df.select(col("node").alias("src"), "dist")))
        .groupBy(col("dst").alias("node"))
        .agg(F.min(candidate).alias("best"))
        .select("node", "best.pred", "best.dist")
    )


def _double_jumps(jumps: Sized) -> DataFrame:
    first_jumps = jumps.df.select("src", col("dst").alias("middle"))
    return (
        skew_aware_join(first_jumps, jumps.renamed(src="middle"), ["middle"])
        .filter(col("src") != col("dst"))
        .groupBy("src", "dst", (col("length") * 2).alias("length"))
        .agg(F.min("pred").alias("pred"))
    )
