"""Queries over a wiki's link graph."""

from pyspark.sql import DataFrame, SparkSession

from linemill.graph import communities, components, paths, search, structure
from linemill.graph.pagerank import pagerank
from linemill.graph.reach import reach_counts
from linemill.graph.triangles import triangle_counts
from linemill.plans.parsed_sql import LINKS_CTE
from linemill.sources import warehouse
from linemill.sources.adjacency import explode_links
from linemill.storage.scratch import new_scratch_path, store
from linemill.streaming.links import HopDistanceStream

SOURCE, DEST = 100, 200

DISTANCES = f"""{LINKS_CTE},
walks AS (
    SELECT origin, origin AS node, CAST(NULL AS BIGINT) AS pred, 0 AS dist
    FROM (SELECT source_node AS origin FROM path_searches UNION SELECT {SOURCE})
    UNION
    SELECT origin, dst, src, dist + 1 FROM walks JOIN links ON src = node WHERE dist < 6
),
nearest AS MATERIALIZED (
    SELECT * FROM walks
    QUALIFY row_number() OVER (PARTITION BY origin, node ORDER BY dist, pred) = 1
),
distances AS (SELECT node, pred, dist FROM nearest WHERE origin = {SOURCE})"""


def shortest_path(
    spark: SparkSession, folder: str, source: int = SOURCE, dest: int = DEST
) -> DataFrame:
    """Find a shortest path of at most six hops from `source` to `dest`."""
    path_search = paths.PathSearch(
        spark, new_scratch_path(spark, "search"), source, dest
    )
    path_search.run(warehouse.materialize_adjacency(spark, folder))
    return path_search.path()


SHORTEST_PATH_SQL = f"""
WITH RECURSIVE {DISTANCES},
trail AS (
    SELECT * FROM distances WHERE node = {DEST}
    UNION ALL
    SELECT d.* FROM trail JOIN distances d ON d.node = trail.pred
)
SELECT dist AS step, node FROM trail"""


def shortest_path_resume(
    spark: SparkSession, folder: str, source: int = SOURCE, dest: int = DEST
) -> DataFrame:
    """Pause a path search after its first hop, resume it and return all checkpointed states."""
    output_path = new_scratch_path(spark, "search")
    adjacency = warehouse.materialize_adjacency(spark, folder)
    paths.PathSearch(spark, output_path, source, dest).run(adjacency, pause_after=1)
    resumed_search = paths.PathSearch(spark, output_path, source, dest)
    resumed_search.run(adjacency)
    return resumed_search.history()


SHORTEST_PATH_RESUME_SQL = f"""
WITH RECURSIVE {DISTANCES},
everyone AS (
    SELECT node, pred, dist, node IN (SELECT node FROM adjacency) AS listed,
        CAST(unnest(range(6)) AS INTEGER) AS round
    FROM (SELECT DISTINCT node FROM adjacency) FULL JOIN distances USING (node)
)
SELECT round, node, CASE WHEN dist <= round + 1 THEN pred END AS pred,
    CASE WHEN dist <= round + 1 THEN dist END AS dist
FROM everyone
WHERE (listed OR everyone.dist <= round + 1)
    AND round < coalesce((SELECT dist FROM distances WHERE node = {DEST}), 6)"""


def hop_distances(spark: SparkSession, folder: str, source: int = SOURCE) -> DataFrame:
    """Return the distance and predecessor of every page within six hops of `source`."""
    return search.hop_distances(warehouse.materialize_links(spark, folder), source)


HOP_DISTANCES_SQL = f"WITH RECURSIVE {DISTANCES} SELECT * FROM distances"


def stream_hop_distances(
    spark: SparkSession, folder: str, source: int = SOURCE
) -> DataFrame:
    """Incrementally update hop distances from `source` as new links arrive."""
    job = HopDistanceStream(spark, new_scratch_path(spark, "distances"), source)
    return job.backfill(warehouse.path(folder, "link_lines"))


STREAM_HOP_DISTANCES_SQL = HOP_DISTANCES_SQL


def batch_shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find a shortest path for each row of the `path_searches` table."""
    searches = warehouse.table(spark, folder, "path_searches")
    return paths.shortest_paths(warehouse.materialize_links(spark, folder), searches)


BATCH_SHORTEST_PATHS_SQL = f"""
WITH RECURSIVE {DISTANCES},
trail AS (
    SELECT search_id, n.*
    FROM path_searches JOIN nearest n ON origin = source_node AND node = dest_node
    UNION ALL
    SELECT search_id, n.*
    FROM trail JOIN nearest n ON n.origin = trail.origin AND n.node = trail.pred
)
SELECT search_id, dist AS step, node FROM trail"""


def shortest_path_counts(
    spark: SparkSession, folder: str, source: int = SOURCE, dest: int = DEST
) -> DataFrame:
    """Count the shortest paths to each page and flag pages on a shortest path to `dest`."""
    links = store(explode_links(warehouse.adjacency(spark, folder)).distinct()).df
    return search.route_counts(links, source, dest)


SHORTEST_PATH_COUNTS_SQL = f"""
WITH RECURSIVE {DISTANCES},
routes AS (
    SELECT node, dist, [node] AS route FROM distances WHERE dist = 0
    UNION ALL
    SELECT d.node, d.dist, list_append(route, d.node)
    FROM routes r JOIN links ON src = r.node
    JOIN distances d ON d.node = dst AND d.dist = r.dist + 1
)
SELECT node, dist, count(*) AS paths,
    node IN (SELECT unnest(route) FROM routes WHERE node = {DEST}) AS on_route
FROM routes GROUP BY node, dist"""


def distances_to_target(
    spark: SparkSession, folder: str, target: int = DEST
) -> DataFrame:
    """Return the distance and next hop for each page that can reach `target`, with no hop limit."""
    return search.routes_to(warehouse.materialize_links(spark, folder), target)


DISTANCES_TO_TARGET_SQL = f"""
WITH RECURSIVE {LINKS_CTE},
reached(node, next_node, dist) USING KEY (node) AS (
    SELECT CAST({DEST} AS BIGINT), CAST(NULL AS BIGINT), 0
    UNION ALL
    SELECT src, min(dst), min(dist) + 1 FROM reached JOIN links ON dst = node
    WHERE src NOT IN (SELECT node FROM recurring.reached) GROUP BY src
)
SELECT * FROM reached"""


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's in- and out-degree to find hubs, orphans, dead ends and missing pages."""
    return structure.degrees(warehouse.adjacency(spark, folder))


NODE_DEGREES_SQL = f"""
WITH {LINKS_CTE}
SELECT node,
    (SELECT count(*) FROM links WHERE src = node) AS out_degree,
    (SELECT count(*) FROM links WHERE dst = node) AS in_degree,
    (SELECT count(*) FROM links a JOIN links b ON a.src = b.dst AND a.dst = b.src
     WHERE a.src = node AND a.src <> a.dst) AS mutual,
    node IN (SELECT node FROM adjacency) AS listed
FROM nodes"""


def backlinks(spark: SparkSession, folder: str, keep: str | None = None) -> DataFrame:
    """Return each page's backlinks and write them as adjacency lists for use in path searches."""
    backlinks_df = store(
        structure.backlink_lists(warehouse.materialize_links(spark, folder))
    ).df
    structure.write_adjacency(
        backlinks_df, "sources", keep or new_scratch_path(spark, "backlinks")
    )
    return backlinks_df


BACKLINKS_SQL = f"""
WITH {LINKS_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY dst ORDER BY src) - 1 AS n FROM links)
SELECT dst AS node, CAST(n // 1000 AS INTEGER) AS piece, list(src ORDER BY src) AS sources
FROM numbered GROUP BY node, piece"""


def link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    return components.weak_components(*_load_nodes_and_links(spark, folder))


LINK_COMPONENTS_SQL = f"""
WITH RECURSIVE {LINKS_CTE},
edges AS MATERIALIZED (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
smallest(node, component) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT dst, min(s.component)
    FROM smallest s JOIN edges ON src = s.node JOIN recurring.smallest known ON known.node = dst
    WHERE s.component < known.component GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component) AS size FROM smallest"""


def link_strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the strongly connected components of the link graph."""
    return components.strong_components(*_load_nodes_and_links(spark, folder))


def link_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the PageRank score of each page."""
    nodes, links = _load_nodes_and_links(spark, folder)
    return pagerank(nodes, store(links.distinct()).df)


LINK_PAGERANK_SQL = f"""
WITH RECURSIVE {LINKS_CTE},
weighted AS MATERIALIZED (SELECT *, 1 / count(*) OVER (PARTITION BY src) AS weight FROM links),
scores AS (
    SELECT node, 1 / count(*) OVER () AS score, count(*) OVER () AS n, 0 AS iteration FROM nodes
    UNION ALL
    SELECT node, 0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(dangling, 0) / n),
        n, iteration + 1
    FROM (
        SELECT *, sum(score) FILTER (node NOT IN (SELECT src FROM links)) OVER () AS dangling
        FROM scores
    ) LEFT JOIN (
        SELECT dst AS node, sum(score * weight) AS received
        FROM scores JOIN weighted ON src = scores.node GROUP BY dst
    ) USING (node)
    WHERE iteration < 20
)
SELECT node, score FROM scores WHERE iteration = 20"""


def approx_reach_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of pages reachable within six hops of each page."""
    return reach_counts(*_load_nodes_and_links(spark, folder))


def link_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of densely linked pages."""
    return communities.detect_communities(*_load_nodes_and_links(spark, folder))


def link_community_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each community's size, internal link count and modularity to assess its quality."""
    nodes, links = _load_nodes_and_links(spark, folder)
    return communities.community_profile(
        communities.detect_communities(nodes, links), links
    )


def _load_nodes_and_links(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    adjacency = warehouse.materialize_adjacency(spark, folder)
    return structure.extract_nodes(adjacency), explode_links(adjacency)


def link_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-page triangle counts and clustering coefficients to tell link farms from hubs."""
    adjacency = warehouse.materialize_adjacency(spark, folder)
    return triangle_counts(structure.extract_nodes(adjacency), explode_links(adjacency))


LINK_TRIANGLES_SQL = f"""
WITH {LINKS_CTE},
near AS (FROM (SELECT src, dst FROM links UNION SELECT dst, src FROM links) WHERE src <> dst),
closed AS (
    SELECT a.src FROM near a JOIN near b ON a.src = b.src AND a.dst < b.dst
    JOIN near c ON c.src = a.dst AND c.dst = b.dst
),
counted AS (
    SELECT node, (SELECT count(*) FROM near WHERE src = node) AS degree,
        (SELECT count(*) FROM closed WHERE src = node) AS triangles
    FROM nodes
)
SELECT *, 2 * triangles / nullif(degree * (degree - 1), 0) AS clustering FROM counted"""
