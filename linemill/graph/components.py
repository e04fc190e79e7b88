"""Weakly and strongly connected components.

Both algorithms return `node`, `component` (the smallest node ID in the component) and `size`.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    when,
    xxhash64,
)

from linemill.graph.structure import (
    ENDPOINT_COLUMNS,
    bidirectional_links,
    undirected_links,
    count_two_hop_walks,
)
from linemill.operators.joins import RepeatedJoin, skew_aware_join, lookup_each_key
from linemill.storage.scratch import Sized, ScratchTable, union_tables, store

LEAST_LONG = -(2**63)
RELATIVES = ("ancestor", "descendant")
# Propagate only the hub's label until at most 1 in this many nodes remains unresolved.
LEFT_ONE_IN = 8


def weak_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute weakly connected components, which ignore link direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): merge each node into the member
    of its neighborhood with the smallest hash, then repeat on the contracted graph. Each iteration
    roughly halves the graph, so even long chains converge quickly.
    """
    edges = store(undirected_links(links))
    label_maps: list[ScratchTable] = []
    while edges.rows:
        neighborhoods = bidirectional_links(edges.df).select(
            col("src").alias("node"), explode(array("src", "dst")).alias("member")
        )
        representative = min_by("member", xxhash64("member")).alias("label")
        label_maps.append(store(neighborhoods.groupBy("node").agg(representative)))
        contracted = lookup_each_key(edges.df, label_maps[-1], ENDPOINT_COLUMNS).select(
            "src_label", "dst_label"
        )
        previous = edges
        edges = store(undirected_links(contracted.toDF("src", "dst")))
        previous.discard()
    return assign_group_ids(
        nodes,
        [store(reduce(_compose_labels, reversed(label_maps)).df)] if label_maps else [],
    )


def strong_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute strongly connected components: groups of mutually reachable nodes.

    Label each node with its minimum ancestor and descendant under a random node ordering. If both
    are the same node, it belongs to that node's component. All members of a component share both
    labels, so links between nodes with different labels are dropped. The process then repeats on
    all of the small remaining subgraphs in parallel.
    """
    edges = links.filter(col("src") != col("dst"))
    labels: list[Sized] = []
    while (inner := _inner_nodes(edges)).rows:
        # Traversing the dense core of a link graph takes a logarithmic number of steps.
        min_labels = _min_ancestors_and_descendants(
            edges, inner, hub_steps=0 if labels else inner.rows.bit_length()
        )
        is_resolved = col("ancestor") == col("descendant")
        resolved = min_labels.df.filter(is_resolved).select(
            "node", col("ancestor").alias("label")
        )
        labels.append(min_labels.part(resolved))
        pending = _find_cycle_candidates(min_labels.df.filter(~is_resolved), inner.df)
        if not pending.rows:
            break
        subgraph_edges = lookup_each_key(edges, pending, ENDPOINT_COLUMNS).filter(
            "src_piece = dst_piece"
        )
        edges = store(subgraph_edges.select(*ENDPOINT_COLUMNS).distinct()).df
    return assign_group_ids(nodes, labels)


def assign_group_ids(nodes: DataFrame, labels: list[Sized]) -> DataFrame:
    """Use the smallest node per `label` as the component ID. Unlabeled nodes become singletons."""
    singletons = nodes.withColumns(
        {"component": col("node"), "size": lit(1).cast("long")}
    )
    if not labels:
        return singletons
    members = union_tables(labels).df
    groups = members.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    grouped = skew_aware_join(members, groups, ["label"]).drop("label")
    return grouped.unionByName(singletons.join(members, "node", "left_anti"))


def _compose_labels(later: Sized, earlier: Sized) -> Sized:
    """Return each node's label after two successive contractions."""
    label_map = later.part(later.df.toDF("label", "final"))
    joined = skew_aware_join(earlier.df, label_map, ["label"], "left")
    return earlier.part(
        joined.select("node", coalesce("final", "label").alias("label"))
    )


def _inner_nodes(edges: DataFrame) -> ScratchTable:
    """Return nodes with both incoming and outgoing links, as only these can be on a cycle.

    The `hub` metric is the node with the most two-hop walks.
    """
    return store(
        count_two_hop_walks(edges).filter("walks > 0"), hub=max_by("node", "walks")
    )


def _find_cycle_candidates(unsettled: DataFrame, inner: DataFrame) -> ScratchTable:
    """Return `node` and `piece` (subgraph key) for subgraphs that may still contain a cycle.

    An unresolved cycle has a link entering or leaving it, so it contains a branching node. A
    subgraph without one is a simple chain and needs no further processing, whatever its length.
    """
    subgraphs = unsettled.select("node", struct(*RELATIVES).alias("piece"))
    branching = (
        subgraphs.join(inner.filter("walks > 1"), "node").select("piece").distinct()
    )
    return store(
        skew_aware_join(subgraphs, branching, ["piece"], "left_semi").select(
            "node", "piece"
        )
    )


def _min_ancestors_and_descendants(
    edges: DataFrame, inner: ScratchTable, hub_steps: int
) -> ScratchTable:
    """Find the minimum `ancestor` and `descendant` of each inner `node` under a random ordering.

    The hub sorts first, and only its label is propagated for up to `hub_steps` iterations. This
    resolves a giant component with about one message per link and direction. The remaining nodes
    then propagate their labels, using only the links that lead to them, and also receive labels
    directly from their current ancestor and descendant (pointer jumping).
    """
    hub = lit(inner.metrics["hub"]).cast("long")
    from_hub, to_hub = (col(name) == hub for name in RELATIVES)
    in_hub_component = from_hub & to_hub
    resolved: list[Sized] = []

    def run_superstep(state: Sized, news: DataFrame) -> tuple[Sized, Sized]:
        """Apply the messages in `news` and return the unresolved nodes and the changed nodes."""
        updated = store(
            _after_news(state.df, news, hub),
            changed=count_if("changed"),
            unsettled=count_if(~in_hub_component),
        )
        resolved.append(
            updated.part(updated.df.filter(in_hub_component).drop("changed"))
        )
        unsettled = updated.df.filter(~in_hub_component).drop("changed")
        changed = updated.df.filter("changed").drop("changed")
        return (
            Sized.of_numbers(unsettled, updated.metrics["unsettled"]),
            Sized.of_numbers(changed, updated.metrics["changed"]),
        )

    initial_labels = inner.df.select(
        "node", *(col("node").alias(name) for name in RELATIVES)
    )
    state = frontier = Sized.of_numbers(initial_labels, inner.rows)
    message_edges = bidirectional_links(edges)
    if hub_steps:
        frontier = Sized.of_numbers(initial_labels.filter(in_hub_component), 1)
        with RepeatedJoin(message_edges, ["src"]) as links:
            for _ in range(hub_steps):
                messages = _propagation_messages(
                    links.join(frontier.renamed(node="src"))
                )
                state, frontier = run_superstep(
                    state, messages.filter(from_hub | to_hub)
                )
                if not frontier.rows or state.rows * LEFT_ONE_IN <= inner.rows:
                    break
            outgoing = links.join(state.renamed(node="src"))
            incoming = outgoing.selectExpr(
                "dst AS src", "src AS dst", "NOT forward AS forward"
            )
            message_edges = store(incoming).df
        frontier = union_tables(
            [state, frontier.part(frontier.df.filter(in_hub_component))]
        )
    with RepeatedJoin(message_edges, ["src"]) as links:
        while frontier.rows and state.rows:
            messages = _propagation_messages(links.join(frontier.renamed(node="src")))
            shortcuts = _shortcut_edges(state.df).filter(col("src") != hub)
            current_labels = union_tables(
                [state, frontier.part(frontier.df.filter(in_hub_component))]
            )
            shortcut_labels = skew_aware_join(
                shortcuts, current_labels.renamed(node="src"), ["src"]
            )
            state, frontier = run_superstep(
                state, messages.unionByName(_propagation_messages(shortcut_labels))
            )
    return store(union_tables([*resolved, state]).df)


def _shortcut_edges(state: DataFrame) -> DataFrame:
    """Build shortcut edges to each node from its current ancestor and descendant.

    Along chains, the shortcuts span more hops with every iteration.
    """
    sources = stack(lit(2), "ancestor", lit(True), "descendant", lit(False))
    return state.select(col("node").alias("dst"), sources.alias("src", "forward"))


def _propagation_messages(joined: DataFrame) -> DataFrame:
    """Build messages that propagate ancestor labels forward and descendant labels backward."""
    return joined.select(
        col("dst").alias("node"),
        when(col("forward"), col("ancestor")).alias("ancestor"),
        when(~col("forward"), col("descendant")).alias("descendant"),
        lit(False).alias("own"),
    )


def _after_news(state: DataFrame, news: DataFrame, hub: Column) -> DataFrame:
    """Merge messages into `state`, keeping the minimum labels and flagging `changed` nodes."""
    min_labels, changed = [], lit(False)
    for name in RELATIVES:
        # Hashing a single 64-bit value is a bijection, so ranks never tie. XOR ranks the hub first.
        rank = xxhash64(name).bitwiseXOR(xxhash64(hub).bitwiseXOR(LEAST_LONG))
        min_label = min_by(name, when(col(name).isNotNull(), rank))
        min_labels.append(min_label.alias(name))
        changed |= min_label != F.max(when(col("own"), col(name)))
    grouped = state.withColumn("own", lit(True)).unionByName(news).groupBy("node")
    merged = grouped.agg(
        *min_labels, changed.alias("changed"), bool_or("own").alias("own")
    )
    return merged.filter("own").drop("own")
