"""Approximate reachability counts, computed for all nodes at once."""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from linemill.graph.blocks import MESSAGE_SCHEMA, Block, Blocks
from linemill.graph.search import MAX_HOPS
from linemill.graph.sketches import Sketches
from linemill.graph.structure import reverse_links
from linemill.operators.joins import fits_broadcast
from linemill.operators.rows import estimate_task_count
from linemill.storage.scratch import Sized, ScratchTable, store

# 2^9 registers, about half a kilobyte per node, give a standard error of 4.6%.
REACH_PRECISION = 9
# Bytes used by a stored sketch and its node ID, excluding the registers.
SKETCH_OVERHEAD = 64
LINKS_PER_BLOCK = 1 << 20


def reach_counts(
    nodes: DataFrame,
    links: DataFrame,
    max_hops: int = MAX_HOPS,
    precision: int = REACH_PRECISION,
) -> DataFrame:
    """Return `node` and `reach`, the estimated number of nodes within `max_hops` hops.

    The count includes the node itself. `max_hops` must be at least 1.

    Uses HyperANF (Boldi, Rosa and Vigna, 2011): each node keeps a HyperLogLog sketch of its
    reachable set and merges its out-neighbors' sketches once per hop. The state stays linear in
    the number of nodes, whereas the exact sets are quadratic. If the sketches are too large to
    broadcast, they are exchanged between node blocks in compressed batches.
    """
    # Self-loops carry each node's own sketch into the next hop.
    self_loops = nodes.select(col("node").alias("src"), col("node").alias("dst"))
    is_self_loop = col("src") == col("dst")
    stored_links = store(
        links.unionByName(self_loops).distinct(), nodes=count_if(is_self_loop)
    )
    node_ids = stored_links.df.filter(is_self_loop).selectExpr("src AS node")
    node_count = stored_links.metrics["nodes"]
    if fits_broadcast(
        Sized(node_ids, node_count, node_count * (2**precision + SKETCH_OVERHEAD))
    ):
        return _reach_by_broadcast(stored_links.df, max_hops, precision)
    reversed_links = reverse_links(stored_links.df.filter(~is_self_loop))
    block_count = estimate_task_count(links, stored_links.rows, LINKS_PER_BLOCK)
    with Blocks(node_ids, reversed_links, block_count, merging=True) as blocks:
        estimates = _reach_by_blocks(blocks, max_hops, precision)
    stored_links.discard()
    return estimates.df.withColumn(
        "node", col("node").cast(node_ids.schema["node"].dataType)
    )


def _reach_by_broadcast(links: DataFrame, max_hops: int, precision: int) -> DataFrame:
    node = col("src").alias("node")
    sketches = store(
        links.groupBy(node).agg(hll_sketch_agg("dst", precision).alias("sketch"))
    )
    for _ in range(max_hops - 1):
        neighbor_sketches = links.join(
            broadcast(sketches.renamed(node="dst").df), "dst"
        )
        merged = neighbor_sketches.groupBy(node).agg(
            hll_union_agg("sketch").alias("sketch")
        )
        previous, sketches = sketches, store(merged)
        previous.discard()
    return sketches.df.select("node", hll_sketch_estimate("sketch").alias("reach"))


def _reach_by_blocks(blocks: Blocks, max_hops: int, precision: int) -> ScratchTable:
    """Estimate reach by passing sketches between blocks.

    A node's reachable set is the node itself plus its out-neighbors' sets from the previous hop,
    so no per-node sketch is stored between hops.
    """

    def send_sketches(block: Block, sketches: Sketches) -> pa.Table:
        def build_payload(node_indices: np.ndarray, slots: np.ndarray):
            part = slots, node_indices, sketches
            return Sketches.unions(slots[-1] + 1, precision, [part]).to_arrays()

        return block.send(build_payload)

    def merge_sketches(block: Block, messages: pa.Table) -> Sketches:
        all_indices = np.arange(len(block.nodes))
        local_part = all_indices, all_indices, Sketches.of_each(block.nodes, precision)
        received_parts = (
            (node_indices, slots, Sketches.from_arrays(payload, precision))
            for node_indices, slots, payload in block.received(messages)
        )
        return Sketches.unions(
            len(all_indices), precision, chain([local_part], received_parts)
        )

    def send_initial_sketches(block: Block) -> pa.Table:
        return send_sketches(block, Sketches.of_each(block.nodes, precision))

    def finalize_sketches(block: Block, messages: pa.Table) -> pa.Table:
        merged = merge_sketches(block, messages)
        return pa.table(
            {"node": block.nodes, "size": merged.sizes, "sketch": merged.serialized()}
        )

    sent = blocks.each(send_initial_sketches, MESSAGE_SCHEMA)
    for _ in range(max_hops - 1):
        sent = blocks.apply(
            sent,
            lambda block, messages: send_sketches(
                block, merge_sketches(block, messages)
            ),
            MESSAGE_SCHEMA,
        )
    sketches = blocks.apply(
        sent, finalize_sketches, "node long, size int, sketch binary"
    )
    reach = coalesce(hll_sketch_estimate("sketch"), "size")
    return store(sketches.select("node", reach.alias("reach")))
