"""Community detection: find densely connected groups of nodes, ignoring edge direction."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    col,
    count_if,
    explode,
    floor,
    inline,
    lit,
    max_by,
    pmod,
    shiftright,
    shiftrightunsigned,
    when,
)

from linemill.functions.hashes import xxhash64
from linemill.graph.blocks import MESSAGE_SCHEMA, Arrays, Block, Blocks
from linemill.graph.components import assign_group_ids
from linemill.graph.structure import (
    ENDPOINT_COLUMNS,
    bidirectional_links,
    undirected_links,
)
from linemill.operators.joins import skew_aware_join, lookup_each_key
from linemill.operators.rows import estimate_task_count
from linemill.storage.scratch import Sized, ScratchTable, store

# One in this many nodes skips its update in each sweep, to prevent labels from oscillating.
RESTING_ONE_IN = 4
# Votes for nodes above this degree (hubs) are aggregated across tasks; other nodes use one task.
HUB_DEGREE = 1 << 16
BALLOTS_PER_TASK = 1 << 21
# One row per block, with arrays ordered by local node index.
LABEL_COLUMNS = "block int, label array<long>, degree array<long>, inner long"
HUB_COLUMNS = "block int, node long, degree long, votes int"


def detect_communities(
    nodes: DataFrame, links: DataFrame, least_gain: float = 0.002
) -> DataFrame:
    """Return each `node` and its `community`, identified by the community's smallest node ID.

    Uses modularity-constrained label propagation (Barber and Clark, 2009): each node adopts the
    most frequent label among its neighbors, after subtracting the count expected by chance. This
    prevents hubs from spreading one label across the whole graph. Sweeps continue until modularity
    converges, meaning the last two improved it by less than `least_gain` on average.

    Edges stay partitioned by node block, so a sweep only shuffles compressed labels.
    """
    edges = bidirectional_links(store(undirected_links(links)).df).drop("forward")
    degrees = edges.groupBy(col("src").alias("node")).agg(F.count("*").alias("degree"))
    is_hub = col("degree") > HUB_DEGREE
    degrees = store(degrees, link_ends=F.sum("degree"), hubs=count_if(is_hub))
    link_ends = degrees.metrics["link_ends"] or 1
    to_hubs = None
    if degrees.metrics["hubs"]:
        hubs = degrees.df.filter(is_hub).withColumnRenamed("node", "dst")
        hubs = Sized.of_numbers(hubs, degrees.metrics["hubs"])
        with_hub_degree = skew_aware_join(edges, hubs, ["dst"], "left")
        edges = with_hub_degree.filter("degree IS NULL").drop("degree")
        # Add a zero-vote self-loop so that each hub receives its own current label.
        to_hubs = with_hub_degree.filter(is_hub).unionByName(
            hubs.df.withColumn("src", col("dst"))
        )

    with Blocks(
        degrees.df, edges, estimate_task_count(edges, link_ends, BALLOTS_PER_TASK)
    ) as blocks:
        to_hubs = to_hubs and _partition_hub_links_by_source(blocks, to_hubs)
        block_degrees = degrees.df.select(blocks.block_of("node"), "node", "degree")
        labels = store(blocks.apply(block_degrees, _initial_labels, LABEL_COLUMNS))
        modularities = []
        for sweep in count():
            previous_labels, labels = labels, _sweep(
                blocks, to_hubs, labels, link_ends, sweep
            )
            previous_labels.discard()
            modularities.append(labels.metrics["modularity"] or 0.0)
            if sweep >= 2 and modularities[-1] - modularities[-3] < 2 * least_gain:
                break
        node_labels = blocks.apply(
            labels.df.select("block", "label"), _node_labels, "node long, label long"
        )
        node = col("node").cast(degrees.df.schema["node"].dataType)
        members = store(node_labels.select(node, "label"))
    labels.discard()
    degrees.discard()
    assignments = assign_group_ids(nodes, [members])
    return assignments.select("node", col("component").alias("community"))


def community_profile(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return `nodes`, `inner_links`, `link_ends` and the `modularity` term per `community`.

    The terms sum to the overall modularity: 0 for a random assignment, approaching 1 for
    well-separated communities.
    """
    stored_members = store(members)
    edges = store(undirected_links(links))
    endpoints = lookup_each_key(edges.df, stored_members, ENDPOINT_COLUMNS).select(
        explode(array("src_community", "dst_community")).alias("community"),
        (col("src_community") == col("dst_community")).alias("inner"),
    )
    internal_degree = count_if("inner")
    volume = F.count("inner")
    total_degree = 2 * max(edges.rows, 1)
    return (
        stored_members.df.unionByName(endpoints, allowMissingColumns=True)
        .groupBy("community")
        .agg(
            F.count("node").alias("nodes"),
            shiftright(internal_degree, 1).alias("inner_links"),
            volume.alias("link_ends"),
            (internal_degree / total_degree - F.pow(volume / total_degree, 2)).alias(
                "modularity"
            ),
        )
    )


def _sweep(
    blocks: Blocks,
    to_hubs: DataFrame | None,
    labels: ScratchTable,
    link_ends: int,
    sweep: int,
) -> ScratchTable:
    """Run one label propagation iteration and record the `modularity` of the input labels."""
    members = labels.df.select(inline(arrays_zip("label", "degree")))
    volume_share = (F.sum("degree") / link_ends).alias("share")
    volumes = store(
        members.groupBy("label").agg(volume_share), chance=F.sum(col("share") ** 2)
    )
    # Collect only the few large communities. In smaller ones, the expected neighbor count
    # rounds down to zero for every non-hub node.
    large = volumes.df.filter(col("share") * (HUB_DEGREE + 1) >= 1).toArrow()

    voters = labels.df.select("block", "label")
    messages_df = blocks.apply(voters, _build_label_messages, MESSAGE_SCHEMA)
    if to_hubs:
        hub_votes = blocks.paired(
            to_hubs, voters, _hub_label_votes, f"{HUB_COLUMNS}, label long"
        )
        hubs = _choose_hub_labels(hub_votes, volumes.df, link_ends, sweep)
        messages_df = messages_df.unionByName(
            hubs.select(blocks.block_of("node"), "*"), allowMissingColumns=True
        )
    has_hubs = to_hubs is not None

    def update_labels(block: Block, messages: pa.Table) -> pa.Table:
        updates = _choose_labels(block, messages, large, link_ends, sweep)
        if has_hubs:
            hub_updates = messages.select(["node", *updates]).drop_null()
            local_indices = block.nodes.searchsorted(hub_updates["node"].to_numpy())
            for name, values in updates.items():
                values[local_indices] = hub_updates[name].to_numpy()
        return _label_row(
            block, updates["label"], updates["degree"], updates["inner"].sum()
        )

    modularity = F.sum("inner") / link_ends - (volumes.metrics["chance"] or 0.0)
    next_labels = store(
        blocks.apply(messages_df, update_labels, LABEL_COLUMNS), modularity=modularity
    )
    volumes.discard()
    return next_labels


def _label_row(
    block: Block, labels: np.ndarray, degrees: np.ndarray, inner: int
) -> pa.Table:
    block_id = pa.array([block.number], pa.int32())
    return pa.table(
        {"block": block_id, "label": [labels], "degree": [degrees], "inner": [inner]}
    )


def _initial_labels(block: Block, degrees: pa.Table) -> pa.Table:
    return _label_row(
        block, block.nodes, degrees.sort_by("node")["degree"].to_numpy(), 0
    )


def _node_labels(block: Block, voters: pa.Table) -> pa.Table:
    return pa.table({"node": block.nodes, "label": pc.list_flatten(voters["label"])})


def _build_label_messages(block: Block, voters: pa.Table) -> pa.Table:
    """Build messages holding a delta-encoded label dictionary and each slot's dictionary code."""
    labels = pc.list_flatten(voters["label"]).to_numpy()

    def encode_labels(local_indices: np.ndarray, _: np.ndarray) -> Arrays:
        dictionary, codes = np.unique(labels[local_indices], return_inverse=True)
        return np.diff(dictionary, prepend=0), codes.astype(
            np.min_scalar_type(len(dictionary))
        )

    return block.send(encode_labels, own=[labels])


def _choose_labels(
    block: Block, messages: pa.Table, large: pa.Table, link_ends: int, sweep: int
) -> dict[str, np.ndarray]:
    """Return each node's next `label`, `degree`, and current intra-community degree (`inner`)."""
    (current_labels,) = block.own(messages)
    recipients = [np.arange(len(current_labels))]
    candidate_labels = [current_labels]
    for local_indices, slots, (deltas, codes) in block.received(messages):
        recipients.append(local_indices)
        candidate_labels.append(np.cumsum(deltas)[codes[slots]])
    encoded_labels = pa.array(np.concatenate(candidate_labels)).dictionary_encode()
    dictionary = encoded_labels.dictionary.to_numpy()
    vote_keys = np.concatenate(recipients) << 32 | encoded_labels.indices.to_numpy()
    unique_keys, votes = np.unique(vote_keys, return_counts=True)
    node_idx = unique_keys >> 32
    label_idx = unique_keys.astype(np.int32)
    is_current = dictionary[label_idx] == current_labels[node_idx]
    votes -= is_current
    node_offsets = np.flatnonzero(np.diff(node_idx, prepend=-1))
    degree = np.add.reduceat(votes, node_offsets)

    volume_share = (
        large["share"].take(pc.index_in(dictionary, large["label"])).to_numpy()
    )
    share_excluding_self = (
        volume_share[label_idx] - is_current * (degree / link_ends)[node_idx]
    )
    expected_votes = np.nan_to_num(
        np.floor(degree[node_idx] * share_excluding_self + 1e-9)
    )
    salt = np.array([sweep], np.int32)
    score = (
        votes
        - expected_votes
        + ((xxhash64(salt, dictionary) >> 1) / 2.0**64)[label_idx]
    )
    is_best = score == np.maximum.reduceat(score, node_offsets)[node_idx]
    best_labels = np.minimum.reduceat(
        np.where(is_best, dictionary[label_idx], dictionary.max()), node_offsets
    )
    skip_update = xxhash64(block.nodes, salt).view(np.int64) % RESTING_ONE_IN == 0
    return {
        "label": np.where(skip_update, current_labels, best_labels),
        "degree": degree,
        "inner": votes[is_current],
    }


def _partition_hub_links_by_source(blocks: Blocks, to_hubs: DataFrame) -> DataFrame:
    """Cache edges to hubs by source block, with the source node's local index as `place`."""

    def index_sources(block: Block, links: pa.Table) -> pa.Table:
        local_indices = block.nodes.searchsorted(links["src"].to_numpy())
        return links.drop_columns("src").append_column("place", pa.array(local_indices))

    hub = col("dst").cast("long").alias("node")
    votes = (col("src") != col("dst")).cast("int").alias("votes")
    block_edges = to_hubs.select(blocks.block_of("src"), hub, "degree", votes, "src")
    return blocks.keep(
        blocks.apply(block_edges, index_sources, f"{HUB_COLUMNS}, place long")
    )


def _hub_label_votes(links: pa.Table, voters: pa.Table) -> pa.Table:
    labels = pc.list_flatten(voters["label"]).take(links["place"])
    return links.drop_columns("place").append_column("label", labels)


def _choose_hub_labels(
    hub_votes: DataFrame, volumes: DataFrame, link_ends: int, sweep: int
) -> DataFrame:
    """Apply the `_choose_labels` rule to each hub `node`, which has too many votes for one task."""
    vote_counts = hub_votes.groupBy("node", "degree", "label").agg(
        F.sum("votes").alias("votes"), bool_or(col("votes") == 0).alias("own")
    )
    is_current = col("own")
    degree = col("degree")
    votes = col("votes")
    share_excluding_self = col("share") - when(
        is_current, degree / link_ends
    ).otherwise(0)
    expected_votes = floor(degree * share_excluding_self + 1e-9)
    tie_breaker = shiftrightunsigned(F.xxhash64(lit(sweep), "label"), 1) / 2.0**64
    skip_update = pmod(F.xxhash64("node", lit(sweep)), lit(RESTING_ONE_IN)) == 0
    score = when(is_current | ~skip_update, votes - expected_votes + tie_breaker)
    # Each label has at most one row per hub, so the join key is not skewed.
    with_volumes = vote_counts.join(volumes, "label")
    return with_volumes.groupBy("node", "degree").agg(
        max_by("label", score).alias("label"),
        F.sum(when(is_current, votes)).alias("inner"),
    )
