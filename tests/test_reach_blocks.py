"""Compare block-merged HLL sketches to sketches of exact reachable sets on a synthetic graph."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union

from linemill.graph.reach import reach_counts
from linemill.graph.sketches import DENSE, Sketches
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize(("hops", "precision"), [(6, 9), (1, 5)])
def test_estimates_match_spark_hll_functions(spark, as_if_large, hops, precision):
    rng = random.Random(0)
    boundary_ids = [-(2**63), 2**63 - 1]
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(600)] * 2
    edges += [(0, node) for node in range(200)] + [
        (node, 1) for node in range(300, 400)
    ]
    edges += [tuple(boundary_ids), (boundary_ids[1], 0)]
    reachable = {node: {node} for node in [*range(401), *boundary_ids]}
    for _ in range(hops):
        prev_reachable = {node: set(members) for node, members in reachable.items()}
        for src, dst in edges:
            reachable[src] |= prev_reachable[dst]
    pairs = [
        (node, member) for node, members in reachable.items() for member in members
    ]
    sketch = hll_sketch_agg("member", precision)
    # Unlike the original sketch's estimate, a union's estimate is independent of insertion order.
    estimate = hll_sketch_estimate(hll_union(sketch, sketch))
    expected_df = (
        make_df(spark, pairs, "node long, member long").groupBy("node").agg(estimate)
    )
    graph = make_df(spark, zip(reachable), "node long"), make_df(
        spark, edges, "src long, dst long"
    )
    assert_same_rows(reach_counts(*graph, hops, precision), expected_df)


@pytest.mark.parametrize("nodes", [[], [5]])
def test_graph_without_edges(spark, as_if_large, nodes):
    graph = make_df(spark, zip(nodes), "node int"), make_df(
        spark, [], "src int, dst int"
    )
    result_df = reach_counts(*graph, max_hops=2)
    assert result_df.dtypes == [("node", "int"), ("reach", "bigint")]
    assert_same_rows(result_df, [(node, 1) for node in nodes])


def test_serialization_round_trip_preserves_register_values():
    registers = np.random.default_rng(0).integers(3, 64, (5, 512), np.uint8)
    sketches = Sketches(np.full(5, DENSE), np.empty(0, np.uint32), registers)
    assert np.array_equal(
        Sketches.from_arrays(sketches.to_arrays(), 9).registers, registers
    )
