"""Compare the graph algorithms with in-memory reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from linemill.graph import search
from linemill.graph.communities import detect_communities, community_profile
from linemill.graph.components import strong_components, weak_components
from linemill.graph.forest import roots_and_depths
from linemill.graph.pagerank import pagerank
from linemill.graph.paths import PathSearch, shortest_paths
from linemill.graph.structure import backlink_lists, write_adjacency
from linemill.plans import links as link_queries
from linemill.sources import warehouse
from linemill.sources.adjacency import ADJACENCY_FILE, explode_links, parse_adjacency
from linemill.sources.lines import get_accepted_rows, read_text_lines
from tests.support import assert_same_rows, make_df, collect_rows, write_warehouse


def make_chain_links(*nodes):
    return list(zip(nodes, nodes[1:]))


def generate_random_links(seed, nodes=60, links=90):
    """Generate the links of a sparse graph with a hub, allowing duplicates and self-loops."""
    rng = random.Random(seed)
    endpoints = [0] * (nodes // 4) + list(range(nodes))
    return [(rng.choice(endpoints), rng.choice(endpoints)) for _ in range(links)]


# Cycles of different lengths connected by one-way chains, including the min and max bigint IDs.
CYCLES = [
    *make_chain_links(*range(100, 130), 100),
    *make_chain_links(129, 140, 141, 142, 150),
    *make_chain_links(150, 151, 150),
    *make_chain_links(151, -(2**63), 2**63 - 1, -5, -(2**63)),
]
ISOLATED_NODE = 999


def make_links_df(spark, links):
    return make_df(spark, links, "src bigint, dst bigint")


def make_graph(spark, links):
    nodes = sorted({ISOLATED_NODE, *(node for link in links for node in link)})
    nodes_df = make_df(spark, [(node,) for node in nodes], "node bigint")
    return nodes, (nodes_df, make_links_df(spark, links))


def breadth_first_search(links, source, max_hops=None):
    """Return the (predecessor, distance) of each node reached from `source`."""
    neighbors = defaultdict(list)
    for src, dst in links:
        neighbors[src].append(dst)
    visited = {source: (None, 0)}
    frontier = [source]
    hops = 0
    while frontier and hops != max_hops:
        hops = hops + 1
        previous_frontier = sorted(frontier)
        frontier = []
        for src in previous_frontier:
            for dst in neighbors[src]:
                if dst not in visited:
                    visited[dst] = (src, hops)
                    frontier.append(dst)
    return visited


def reconstruct_path(visited, node):
    return (
        []
        if node not in visited
        else [*reconstruct_path(visited, visited[node][0]), node]
    )


def reference_strong_components(nodes, links):
    reachable = {node: breadth_first_search(links, node) for node in nodes}
    components = {
        n: [other for other in reachable[n] if n in reachable[other]] for n in nodes
    }
    return [(node, min(members), len(members)) for node, members in components.items()]


def modularity(labels, links):
    edges = {frozenset(link) for link in links if link[0] != link[1]}
    degree_sums = Counter(labels[node] for edge in edges for node in edge)
    num_internal = sum(len({labels[node] for node in edge}) == 1 for edge in edges)
    return num_internal / len(edges) - sum(
        (d / 2 / len(edges)) ** 2 for d in degree_sums.values()
    )


@pytest.mark.parametrize("max_hops", [3, 6])
def test_bidirectional_search_matches_forward_bfs(spark, max_hops):
    links = generate_random_links(1, nodes=40, links=100)
    node_pairs = [(source, dest) for source in range(41) for dest in range(41)]
    searches = [
        (search_id, *pair)
        for search_id, pair in enumerate(node_pairs + node_pairs[:50])
    ]
    expected = [
        (search_id, step, node)
        for search_id, source, dest in searches
        for step, node in enumerate(
            reconstruct_path(breadth_first_search(links, source, max_hops), dest)
        )
    ]
    searches_df = make_df(spark, searches, warehouse.SCHEMAS["path_searches"])
    assert_same_rows(
        shortest_paths(make_links_df(spark, links), searches_df, max_hops), expected
    )


CLIQUE = [(src, dst) for src in range(5_000, 5_030) for dst in range(5_000, 5_030)]


@pytest.mark.parametrize(
    "dense", [[], CLIQUE, [*CLIQUE, (1_299, 5_003), (5_007, 6_000)]]
)
def test_long_chain_needs_far_fewer_iterations_than_links(spark, monkeypatch, dense):
    chain = make_chain_links(0, *range(1_000, 1_300))
    detours = [
        link
        for n in range(1_000, 1_290, 17)
        for link in make_chain_links(n, -n, n + 2, n - 3)
    ]
    links = (
        generate_random_links(2)
        + chain
        + detours
        + [(1_100, 1_105), (1_200, 1_200)]
        + dense
    )
    writes = []
    store = search.store
    monkeypatch.setattr(
        search, "store", lambda df, **kw: writes.append(df) or store(df, **kw)
    )

    expected = [
        (node, *path_info) for node, path_info in breadth_first_search(links, 0).items()
    ]
    assert_same_rows(search.all_distances(make_links_df(spark, links), 0), expected)
    assert len(writes) < 70


def test_weak_components(spark):
    links = (
        generate_random_links(3, links=45)
        + CYCLES
        + make_chain_links(*range(2_000, 2_200))
    )
    nodes, graph_dfs = make_graph(spark, links)
    expected = reference_strong_components(
        nodes, links + [(dst, src) for src, dst in links]
    )
    assert_same_rows(weak_components(*graph_dfs), expected)


def test_strong_components(spark, either_join):
    links = generate_random_links(4) + CYCLES
    nodes, graph_dfs = make_graph(spark, links)
    assert_same_rows(
        strong_components(*graph_dfs), reference_strong_components(nodes, links)
    )


def test_strong_components_of_many_small_random_graphs(spark):
    links = [
        (seed * 100 + src, seed * 100 + dst)
        for seed in range(10, 210)
        for src, dst in generate_random_links(seed, nodes=10, links=14)
    ]
    nodes, graph_dfs = make_graph(spark, links)
    assert_same_rows(
        strong_components(*graph_dfs), reference_strong_components(nodes, links)
    )


def test_pagerank(spark, either_join):
    links = sorted(set(generate_random_links(5)))
    nodes, graph_dfs = make_graph(spark, links)
    out_degree = Counter(src for src, _ in links)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(ranks[node] for node in nodes if not out_degree[node])
        contribs = Counter()
        for src, dst in links:
            contribs[dst] += ranks[src] / out_degree[src]
        ranks = {
            n: (0.15 + 0.85 * dangling_mass) / len(nodes) + 0.85 * contribs[n]
            for n in nodes
        }
    assert_same_rows(pagerank(*graph_dfs), list(ranks.items()))


def test_reach_estimates_are_within_tolerance(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    links = collect_rows(explode_links(warehouse.adjacency(spark, folder)))
    estimates = dict(link_queries.approx_reach_counts(spark, folder).collect())
    assert estimates.keys() >= {node for link in links for node in link}
    for node, estimate in estimates.items():
        assert estimate == pytest.approx(
            len(breadth_first_search(links, node, 6)), rel=0.2, abs=1
        )


def test_hub_does_not_merge_communities(spark, as_if_large):
    cliques = [range(start, start + 8) for start in (10, 20, 30)]
    links = [(a, b) for clique in cliques for a in clique for b in clique]
    links += [(1, node) for clique in cliques for node in clique] + [(50, 51)]
    _, graph_dfs = make_graph(spark, links)
    labels = dict(detect_communities(*graph_dfs).collect())
    assert [len({labels[node] for node in clique}) for clique in cliques] == [1, 1, 1]
    assert len({labels[node] for node in (10, 20, 30, 50, ISOLATED_NODE)}) == 5


def test_communities_have_high_modularity(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    links_df = explode_links(warehouse.adjacency(spark, folder))
    members_df = link_queries.link_communities(spark, folder)
    labels = dict(members_df.collect())
    assert all(
        label <= node and labels[label] == label for node, label in labels.items()
    )
    expected = modularity(labels, collect_rows(links_df))
    assert expected > 0.5

    profile = community_profile(members_df, links_df).collect()
    assert sum(row.modularity for row in profile) == pytest.approx(expected)
    assert {row.community: row.nodes for row in profile} == Counter(labels.values())


def test_roots_and_depths_in_deep_forest_with_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 600)]
    cyclic = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -4)]
    parents_df = make_df(spark, [*chain, *cyclic, (700, None)], "node int, parent int")
    expected = [(node, 1, node - 1) for node, _ in chain] + [
        (n, None, None) for n, _ in cyclic
    ]
    assert_same_rows(roots_and_depths(parents_df), [*expected, (700, 700, 0)])


def test_backlinks_are_chunked_and_round_trip_as_reversed_graph(
    spark, as_if_large, tmp_path
):
    links = [(src, 1) for src in range(-3, 20)] * 2 + [(5, 2)] * 30 + [(1, 3), (0, 3)]
    backlinks_df = backlink_lists(make_links_df(spark, links), piece_size=10)
    hub_rows = [(1, 0, [*range(-3, 7)]), (1, 1, [*range(7, 17)]), (1, 2, [17, 18, 19])]
    assert_same_rows(backlinks_df, [*hub_rows, (2, 0, [5]), (3, 0, [0, 1])])

    write_adjacency(backlinks_df, "sources", str(tmp_path))
    parsed_df = get_accepted_rows(
        parse_adjacency(read_text_lines(spark, f"{tmp_path}/{ADJACENCY_FILE}"))
    )
    assert_same_rows(explode_links(parsed_df), list({(dst, src) for src, dst in links}))


class TestPathSearch:
    @pytest.fixture
    def line(self, spark):
        """Return adjacency lists for a directed path from 1 to 8. Node 8 has no row of its own."""
        rows = [(node, [node + 1]) for node in range(1, 8)]
        return make_df(spark, rows, "node bigint, neighbors array<bigint>")

    @pytest.mark.parametrize(
        ("source", "dest", "path", "snapshots"),
        [
            (2, 8, [2, 3, 4, 5, 6, 7, 8], 6),
            (1, 8, [], 6),
            (7, 1, [], 6),
            (99, 99, [99], 1),
        ],
    )
    def test_termination(self, spark, tmp_path, line, source, dest, path, snapshots):
        path_search = PathSearch(spark, str(tmp_path), source, dest)
        path_search.run(line)
        assert collect_rows(path_search.path()) == list(enumerate(path))
        assert path_search.saved() == snapshots

    def test_resume_recomputes_only_incomplete_snapshot(self, spark, tmp_path, line):
        PathSearch(spark, str(tmp_path), 1, 4).run(line, pause_after=1)
        assert not (tmp_path / "path").exists()
        first_snapshot_files = sorted((tmp_path / "iter-0").iterdir())
        # Simulate an interrupted write whose partial output marks the destination as reached.
        (tmp_path / "iter-1").mkdir()
        (tmp_path / "iter-1/part-00000.csv").write_text("4\t1\t1\n")

        resumed_search = PathSearch(spark, str(tmp_path), 1, 4)
        resumed_search.run(line)
        assert collect_rows(resumed_search.path()) == list(enumerate([1, 2, 3, 4]))
        assert sorted((tmp_path / "iter-0").iterdir()) == first_snapshot_files

    def test_resume_allows_new_destination_but_rejects_new_source(
        self, spark, tmp_path, line
    ):
        PathSearch(spark, str(tmp_path), 1, 2).run(line)
        extended_search = PathSearch(spark, str(tmp_path), 1, 3)
        extended_search.run(line)
        assert collect_rows(extended_search.path()) == list(enumerate([1, 2, 3]))
        with pytest.raises(ValueError, match="another search"):
            PathSearch(spark, str(tmp_path), 2, 3).run(line)


@pytest.mark.parametrize(
    "query",
    [
        link_queries.link_strong_components,
        link_queries.link_pagerank,
        link_queries.approx_reach_counts,
        link_queries.link_community_profile,
    ],
)
def test_empty_graph_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_warehouse(tmp_path)).collect() == []
