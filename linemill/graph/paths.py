"""Unweighted shortest paths between given nodes.

Ties are broken by node ID: each node's predecessor is its smallest in-neighbor that is one hop
closer to the source.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    col,
    concat,
    count_if,
    lit,
    posexplode,
    regexp_extract_all,
    reverse,
    size,
    struct,
    when,
)

from linemill.graph.search import MAX_HOPS, expand_levels, start_level
from linemill.graph.state import (
    STATE_SCHEMA,
    advance_one_hop,
    initial_state,
    trace_path,
)
from linemill.graph.structure import bidirectional_links
from linemill.operators.joins import RepeatedJoin, skew_aware_join
from linemill.storage import files
from linemill.storage.scratch import Sized, union_tables, store


class PathSearch:
    """A resumable search from `source` to `dest` that writes a state snapshot after every hop.

    `folder/iter-i` holds the tab-separated node, predecessor and distance of every listed or
    reached node after hop i + 1. `folder/path` holds the nodes of the path, source first. Each hop
    reads only the previous snapshot, so a resumed search runs exactly like an uninterrupted one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: int,
        dest: int,
        max_hops: int = MAX_HOPS,
    ):
        self.spark = spark
        self.folder = folder
        self.source = source
        self.dest = dest
        self.max_hops = max_hops

    def saved(self) -> int:
        """Return the number of consecutive, fully written snapshots."""
        count = 0
        while files.is_complete(self.spark, self._snapshot_folder(count)):
            count += 1
        return count

    def run(self, adjacency: DataFrame, pause_after: int | None = None) -> None:
        """Resume from the last complete snapshot and write the path (empty if none is found).

        If `pause_after` is set, return early once that many snapshots exist. The adjacency lists
        are scanned once per hop, so pass them as a materialized table.
        """
        hops = self.saved()
        progress = self._inspect(hops) if hops else {"distance": None}
        adjacency_lists = adjacency.select(col("node").alias("src"), "neighbors")
        with RepeatedJoin(adjacency_lists, ["src"]) as links:
            while progress["distance"] is None and hops < self.max_hops:
                if hops == pause_after:
                    return
                if hops:
                    state = self.snapshot(hops - 1)
                    frontier_df = state.filter(col("dist") == hops)
                    frontier = Sized.of_numbers(frontier_df, progress["newest"])
                else:
                    state = initial_state(adjacency, self.source)
                    frontier = start_level(links.rows, self.source)
                hops += 1
                progress = self._save(advance_one_hop(state, links, frontier), hops)
        self._write_path(self.snapshot(hops - 1), progress["distance"] or 0)

    def snapshot(self, index: int) -> DataFrame:
        """Read the state saved in `iter-<index>`."""
        return self.spark.read.csv(self._snapshot_folder(index), STATE_SCHEMA, sep="\t")

    def history(self) -> DataFrame:
        """Return the union of all snapshots, with the snapshot index in `round`."""
        snapshots = (
            self.snapshot(index).select(lit(index).alias("round"), "*")
            for index in range(self.saved())
        )
        return reduce(DataFrame.unionByName, snapshots)

    def path(self) -> DataFrame:
        """Read the saved path as `step` and `node`. The file has at most `max_hops` + 1 lines."""
        text = self.spark.read.text(f"{self.folder}/path", wholetext=True)
        nodes = regexp_extract_all("value", lit(r"\S+"), 0).cast("array<bigint>")
        return text.select(posexplode(nodes).alias("step", "node"))

    def _progress(self, hops: int) -> list[Column]:
        node, dist = col("node"), col("dist")
        return [
            count_if(dist == hops).alias("newest"),
            F.min(when(node == self.dest, dist)).alias("distance"),
            F.min(when(dist == 0, node)).alias("source"),
        ]

    def _save(self, state: DataFrame, hops: int) -> dict:
        folder = self._snapshot_folder(hops - 1)
        observation = Observation()
        files.move_to_backup(self.spark, folder)
        observed = state.observe(observation, *self._progress(hops))
        observed.write.options(**files.MARK_COMPLETION).csv(folder, sep="\t")
        return observation.get

    def _inspect(self, hops: int) -> dict:
        progress = self.snapshot(hops - 1).agg(*self._progress(hops)).first().asDict()
        if progress["source"] != self.source:
            raise ValueError(
                f"{self.folder} holds another search, from node {progress['source']}"
            )
        return progress

    def _write_path(self, state: DataFrame, length: int) -> None:
        # The steps come from one array in one task, so they are written in order to one file.
        nodes = trace_path(state, self.dest, length).select(col("node").cast("string"))
        with files.replacing(self.spark, f"{self.folder}/path") as staging_path:
            nodes.write.text(staging_path)

    def _snapshot_folder(self, index: int) -> str:
        return f"{self.folder}/iter-{index}"


def shortest_paths(
    links: DataFrame, searches: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Find a shortest path for each `source_node` and `dest_node` pair within `max_hops`.

    Returns `search_id`, `step` and `node`. Pairs without a path are omitted.

    Six hops from one node cover most of a link graph, and so would the state of each one-way
    search. Instead, run a single bidirectional search: expand forward from all distinct sources
    and backward from all distinct destinations for half the hops each, then join the halves on
    their common nodes.

    Each reached node stores its partial path in `trail`, ordered from destination to source. The
    smallest-predecessor tiebreak is then equivalent to taking the lexicographically smallest
    `trail`, both in each half and for the full path.
    """
    pairs = store(searches.select("source_node", "dest_node").distinct())
    forward_hops = max_hops - max_hops // 2
    backward_hops = max_hops // 2
    partial_paths = _bidirectional_search(links, pairs.df, forward_hops, backward_hops)
    is_forward = col("forward")
    from_source = partial_paths.df.filter(is_forward).select(
        col("origin").alias("source_node"), "node", col("trail").alias("source_half")
    )
    to_dest = partial_paths.df.filter(~is_forward).select(
        col("origin").alias("dest_node"), "node", col("trail").alias("dest_half")
    )

    candidates = skew_aware_join(to_dest, pairs, ["dest_node"])
    intersections = skew_aware_join(
        candidates, partial_paths.part(from_source), ["source_node", "node"]
    )
    reversed_path = concat("dest_half", array("node"), "source_half")
    shortest = F.min(struct(size(reversed_path), reversed_path.alias("trail")))["trail"]
    paths = intersections.groupBy("source_node", "dest_node").agg(
        reverse(shortest).alias("path")
    )
    results = skew_aware_join(searches, paths, ["source_node", "dest_node"])
    return results.select("search_id", posexplode("path").alias("step", "node"))


def _bidirectional_search(
    links: DataFrame, pairs: DataFrame, forward_hops: int, backward_hops: int
) -> Sized:
    """Search forward from each source and backward from each destination, up to the hop limits.

    Returns `forward`, `origin`, `node` and `trail` for every node reached.
    """
    endpoints = bidirectional_links(pairs.toDF("src", "dst")).select(
        "forward", col("src").alias("origin")
    )
    initial_level = endpoints.distinct().withColumns(
        {"node": col("origin"), "trail": array().cast("array<bigint>")}
    )
    is_forward, src = col("forward"), col("src")
    hop_limit = when(is_forward, forward_hops).otherwise(backward_hops)
    extended_path = when(is_forward, array_prepend("trail", src)).otherwise(
        array_append("trail", src)
    )

    with RepeatedJoin(bidirectional_links(links), ["forward", "src"]) as link_index:

        def expand_frontier(level: Sized) -> DataFrame:
            frontier = level.part(level.df.filter(size("trail") < hop_limit))
            return (
                link_index.join(frontier.renamed(node="src"))
                .groupBy("forward", "origin", col("dst").alias("node"))
                .agg(F.min(extended_path).alias("trail"))
            )

        return union_tables(
            expand_levels(
                [store(initial_level)],
                expand_frontier,
                forward_hops,
                ["forward", "origin", "node"],
            )
        )
