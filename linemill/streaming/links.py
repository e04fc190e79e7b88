"""Incremental hop distances from a source page over a stream of links."""

from pyspark.sql import DataFrame, SparkSession

from linemill.graph.search import MAX_HOPS, start_level
from linemill.graph.state import STATE_SCHEMA, update_routes_for_new_links
from linemill.sources.adjacency import explode_links, parse_adjacency
from linemill.sources.lines import get_accepted_rows
from linemill.storage.keyed import KeyedTable
from linemill.storage.scratch import Sized, store
from linemill.storage.table import Table
from linemill.streaming.job import StreamJob


class HopDistanceStream(StreamJob):
    """Maintains all links in `folder/links` and hop distances in `folder/distances`.

    Links are append-only, so distances can only decrease. Each batch propagates improvements from
    the stored distances instead of rerunning the full search.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, source: int, max_hops: int = MAX_HOPS
    ):
        super().__init__(spark, base_dir)
        self.source = source
        self.max_hops = max_hops
        self.links = Table(spark, f"{base_dir}/links", "src bigint, dst bigint")
        self.distances = KeyedTable(
            spark, f"{base_dir}/distances", STATE_SCHEMA, ["node"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return explode_links(get_accepted_rows(parse_adjacency(stream_df)))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_links = store(batch_df)
        self.links.append(new_links.df.sortWithinPartitions("src"), batch_id)
        updates_df = update_routes_for_new_links(
            self._known, new_links, self.links.read(), self.max_hops
        )
        self.distances.upsert(updates_df, batch_id)

    def result(self) -> DataFrame:
        if self.distances.runs.listing():
            return self.distances.read()
        return start_level(self.links.read(), self.source).df

    def _known(self, nodes: Sized) -> DataFrame:
        if self.distances.runs.listing():
            return self.distances.lookup(nodes)
        return self.result().join(
            nodes.df.filter(nodes.df.node == self.source), "node", "left_semi"
        )
