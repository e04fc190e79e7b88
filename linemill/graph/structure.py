"""Nodes, degrees and backlink lists of a graph given as adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    sort_array,
    stack,
    when,
)

from linemill.functions.numbers import integer_divide
from linemill.operators.joins import skew_aware_join
from linemill.operators.ordering import with_running_totals
from linemill.sources.adjacency import ADJACENCY_FILE, format_adjacency_line
from linemill.storage.scratch import store
from linemill.storage.sinks import write_lines

ENDPOINT_COLUMNS = ("src", "dst")
SOURCES_PER_CHUNK = 1_000


def extract_nodes(adjacency: DataFrame) -> DataFrame:
    """Return each distinct `node` that has an adjacency list or appears as a neighbor."""
    return adjacency.select(
        explode(array_append("neighbors", col("node"))).alias("node")
    ).distinct()


def reverse_links(links: DataFrame) -> DataFrame:
    """Swap the `src` and `dst` of each link."""
    return links.select(col("dst").alias("src"), col("src").alias("dst"))


def undirected_links(links: DataFrame) -> DataFrame:
    """Return deduplicated undirected links with `src` < `dst`, dropping self-loops."""
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return links.filter(col("src") != col("dst")).select(*endpoints).distinct()


def bidirectional_links(links: DataFrame) -> DataFrame:
    """Emit each link in both directions: original (`forward` true) and reversed (false)."""
    forward = col("forward")
    return links.withColumn("forward", explode(lit([True, False]))).select(
        when(forward, col("src")).otherwise(col("dst")).alias("src"),
        when(forward, col("dst")).otherwise(col("src")).alias("dst"),
        forward,
    )


def count_two_hop_walks(links: DataFrame) -> DataFrame:
    """Count the two-hop `walks` through each `node`: in-degree times out-degree (`out`)."""
    out_degree = count_if("forward")
    walks = out_degree.cast("double") * count_if(~col("forward"))
    per_node = bidirectional_links(links).groupBy(col("src").alias("node"))
    return per_node.agg(walks.alias("walks"), out_degree.alias("out"))


def degrees(adjacency: DataFrame) -> DataFrame:
    """Compute out-degree, in-degree and `mutual` neighbor count per `node`, over distinct links.

    `listed` marks nodes that have their own adjacency list. Both directions of a node pair are
    aggregated into one row, so finding mutual links needs no join.
    """
    src, dst = col("node"), col("dst")
    # An empty adjacency list becomes a self-pair with no link in either direction.
    pairs = (
        adjacency.select("node", explode_outer("neighbors").alias("dst"))
        .groupBy(least(src, dst).alias("low"), greatest(src, dst).alias("high"))
        .agg(bool_or(src <= dst).alias("up"), bool_or(src >= dst).alias("down"))
    )
    is_self_pair = col("low") == col("high")
    endpoints = pairs.select(
        is_self_pair.alias("alone"),
        stack(
            lit(2), "low", "up", "down", when(~is_self_pair, col("high")), "down", "up"
        ).alias("node", "outward", "inward"),
    )
    is_outbound = col("outward")
    is_inbound = col("inward")
    return (
        endpoints.filter(col("node").isNotNull())
        .groupBy("node")
        .agg(
            count_if(is_outbound).alias("out_degree"),
            count_if(is_inbound).alias("in_degree"),
            count_if(is_outbound & is_inbound & ~col("alone")).alias("mutual"),
            bool_or(is_outbound | col("alone")).alias("listed"),
        )
    )


def backlink_lists(links: DataFrame, piece_size: int = SOURCES_PER_CHUNK) -> DataFrame:
    """Return the sorted, distinct `sources` linking to each `node`, in chunks indexed by `piece`.

    Most nodes fit in one chunk, and their links are shuffled once. Only links to hubs get row
    numbers, computed across as many tasks as needed. Pass `links` as a materialized table.
    """
    inbound = links.select(col("dst").alias("node"), "src")
    hubs = store(
        inbound.groupBy("node").count().filter(col("count") > piece_size).select("node")
    )
    non_hub_links = skew_aware_join(inbound, hubs, ["node"], "left_anti").withColumn(
        "piece", lit(0)
    )
    hub_links = skew_aware_join(inbound, hubs, ["node"], "left_semi").distinct()
    numbered_links = with_running_totals(hub_links, ["node"], ["src"], position=lit(1))
    chunk_index = (
        integer_divide(col("position") - 1, piece_size).cast("int").alias("piece")
    )
    return (
        non_hub_links.unionByName(numbered_links.select("node", "src", chunk_index))
        .groupBy("node", "piece")
        .agg(sort_array(collect_set("src")).alias("sources"))
    )


def write_adjacency(adjacency: DataFrame, neighbors_col: str, output_dir: str) -> None:
    """Write `node` and its neighbor array to `output_dir` in the path search input format."""
    write_lines(
        adjacency,
        format_adjacency_line("node", neighbors_col),
        f"{output_dir}/{ADJACENCY_FILE}",
    )
