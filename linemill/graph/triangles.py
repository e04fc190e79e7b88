"""Triangle counts and clustering coefficients, ignoring direction, duplicates and self-loops."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    try_divide,
    when,
)

from linemill.functions.numbers import sum_or_zero
from linemill.graph.structure import ENDPOINT_COLUMNS, undirected_links
from linemill.operators.joins import lookup_each_key
from linemill.storage.scratch import store


def triangle_counts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute `degree`, `triangles` and `clustering` (null if degree < 2) for each `node`.

    Each edge is oriented toward its higher-degree endpoint (Schank and Wagner, 2005). With m edges,
    this bounds out-degree by sqrt(2m), even for hubs. Each triangle is found once by intersecting
    the adjacency lists of an edge's endpoints, so no open wedges are generated.
    """
    edges = store(undirected_links(links)).df
    endpoints = edges.select(explode(array(*ENDPOINT_COLUMNS)).alias("node"))
    degrees = store(endpoints.groupBy("node").agg(count("*").alias("degree")))
    keep_direction = col("src_degree") <= col("dst_degree")
    oriented_edges = lookup_each_key(edges, degrees, ENDPOINT_COLUMNS).select(
        when(keep_direction, col("src")).otherwise(col("dst")).alias("src"),
        when(keep_direction, col("dst")).otherwise(col("src")).alias("dst"),
    )
    oriented_edges = store(oriented_edges).df
    adjacency = store(
        oriented_edges.groupBy("src").agg(collect_list("dst").alias("above"))
    )
    common_neighbor = explode(array_intersect("src_above", "dst_above")).alias("third")
    triangles = lookup_each_key(oriented_edges, adjacency, ENDPOINT_COLUMNS).select(
        *ENDPOINT_COLUMNS, common_neighbor
    )
    triangle_nodes = triangles.select(
        explode(array(*ENDPOINT_COLUMNS, "third")).alias("node"), "third"
    )

    combined = nodes.unionByName(degrees.df, True).unionByName(triangle_nodes, True)
    node_stats = combined.groupBy("node").agg(
        sum_or_zero("degree").alias("degree"), count("third").alias("triangles")
    )
    max_triangles = col("degree") / 2 * (col("degree") - 1)
    return node_stats.withColumn("clustering", try_divide("triangles", max_triangles))
