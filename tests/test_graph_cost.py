"""Shuffle and message volume of the iterative graph algorithms, measured on synthetic graphs."""

import pytest

from linemill.graph import communities, components
from linemill.graph.reach import reach_counts
from tests.support import collect_rows, shuffle_writes


def generate_random_graph(spark, num_nodes, degree):
    """Return node and link DataFrames for a ring graph with additional random links."""
    dst_expr = f"IF(id < {num_nodes}, id + 1, abs(hash(id))) % {num_nodes} AS dst"
    links_df = spark.range(num_nodes * degree).selectExpr(
        f"id % {num_nodes} AS src", dst_expr
    )
    return spark.range(num_nodes).toDF("node"), links_df


def test_sweep_shuffles_each_label_vote_at_most_once(spark, as_if_large):
    with shuffle_writes(spark) as shuffle_metrics:
        communities.detect_communities(
            *generate_random_graph(spark, 1000, 20), least_gain=1
        ).collect()
    # Allow for three sweeps over 40,000 link endpoints, plus the preprocessing shuffles.
    assert shuffle_metrics["rows"] < 5 * 40_000


def test_hub_threshold_does_not_change_communities(spark, monkeypatch):
    graph = generate_random_graph(spark, 60, 5)
    expected = sorted(
        collect_rows(communities.detect_communities(*graph, least_gain=1))
    )
    monkeypatch.setattr(communities, "HUB_DEGREE", 9)
    assert (
        sorted(collect_rows(communities.detect_communities(*graph, least_gain=1)))
        == expected
    )


def test_giant_component_needs_about_one_message_per_link_endpoint(spark, monkeypatch):
    apply_messages = components._after_news
    message_counts = []

    def spy_apply_messages(state, messages, hub):
        message_counts.append(messages.count())
        return apply_messages(state, messages, hub)

    monkeypatch.setattr(components, "_after_news", spy_apply_messages)
    components_df = components.strong_components(*generate_random_graph(spark, 1000, 6))
    assert components_df.filter("size = 1000").count() == 1000
    assert sum(message_counts) < 1.5 * 12_000


def test_reach_counts_shuffle_less_than_one_sketch_per_link_per_hop(
    spark, as_if_large, settings
):
    settings("spark.sql.shuffle.partitions", "16")
    with shuffle_writes(spark) as shuffle_metrics:
        actual = collect_rows(reach_counts(*generate_random_graph(spark, 4000, 8)))
    assert [reach for _, reach in actual] == pytest.approx([4000] * 4000, rel=0.2)
    # The baseline is six hops over 32,000 links, with 512 registers per sketch.
    assert shuffle_metrics["bytes"] < 6 * 32_000 * 512 / 4
