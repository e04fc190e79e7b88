"""Shuffle bytes per label propagation sweep, measured on a synthetic graph."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from linemill.functions.hashes import xxhash64
from linemill.graph import communities
from tests.support import make_df, collect_rows, shuffle_writes


def test_sweep_shuffles_few_bytes_per_link_endpoint(spark, as_if_large, monkeypatch):
    original_sweep = communities._sweep
    bytes_per_sweep = []

    def spy_sweep(*args):
        with shuffle_writes(spark) as shuffle_metrics:
            labels = original_sweep(*args)
        bytes_per_sweep.append(shuffle_metrics["bytes"])
        return labels

    monkeypatch.setattr(communities, "_sweep", spy_sweep)
    links = spark.range(100_000).selectExpr(
        "id % 5000 AS src", "pmod(hash(id), 5000L) AS dst"
    )
    assert (
        communities.detect_communities(spark.range(5000).toDF("node"), links, 1).count()
        == 5000
    )
    assert max(bytes_per_sweep[1:]) < 3 * 200_000


def test_numpy_tie_break_hash_matches_spark_xxhash64(spark):
    ids = np.array([0, 1, -1, 10**11, -(2**63), 2**63 - 1])
    sweep = np.array([3], np.int32)
    ids_df = make_df(spark, zip(ids.tolist()), "id long")
    expected = collect_rows(
        ids_df.select(F.xxhash64("id", lit(3)), F.xxhash64(lit(3), "id"))
    )
    actual = xxhash64(ids, sweep).view(np.int64), xxhash64(sweep, ids).view(np.int64)
    assert list(zip(*actual)) == expected
