"""Check that incremental updates scan only a small part of a large table, using synthetic data."""

import pytest
from pyspark.sql.functions import col

from linemill.operators.joins import RepeatedJoin
from linemill.operators.moments import Moments
from linemill.storage.keyed import KeyedTable
from linemill.storage.scratch import store
from linemill.streaming.weblogs import HOST_SCHEMA, LogCorrelationStream
from tests.support import assert_same_rows, make_df

SCHEMA = "key bigint, value bigint"
LARGE_ROW_COUNT = 1_000_000


def count_scanned_rows(df) -> int:
    """Return the total rows output by an executed plan's scans. AQE must be disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (
        leaves.apply(i).metrics().apply("numOutputRows") for i in range(leaves.size())
    )
    return sum(metric.value() for metric in metrics)


@pytest.mark.usefixtures("either_join")
def test_lookup_returns_latest_row_per_requested_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(make_df(spark, [(key, 0) for key in (None, *range(20))], SCHEMA), 0)
    table.upsert(make_df(spark, [(None, 1), (3, None)], SCHEMA), 1)
    lookup_keys = store(
        make_df(spark, [(None,), (3,), (3,), (4,), (99,)], "key bigint")
    )
    assert len(table.runs.listing()) == 2
    assert_same_rows(table.lookup(lookup_keys), [(None, 1), (3, None), (4, 0)])
    assert_same_rows(table.lookup(lookup_keys, before=1), [(None, 0), (3, 0), (4, 0)])
    assert table.lookup(store(make_df(spark, [], "key bigint"))).isEmpty()


def test_selective_lookup_avoids_full_table_scan(spark, tmp_path, settings):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(
        spark.range(LARGE_ROW_COUNT, numPartitions=2).selectExpr(
            "id AS key", "0 AS value"
        )
    )
    keys = [7, *range(LARGE_ROW_COUNT - 20, LARGE_ROW_COUNT)]
    lookup_keys = store(make_df(spark, [(key,) for key in keys], "key bigint"))
    settings("spark.sql.adaptive.enabled", "false")
    joined_df = RepeatedJoin(table.read(), ["key"], is_sorted=True).join(lookup_keys)
    for result_df in (table.lookup(lookup_keys), joined_df):
        assert_same_rows(result_df, [(key, 0) for key in keys])
        assert count_scanned_rows(result_df) < LARGE_ROW_COUNT / 10


def test_moments_are_exact_beyond_decimal_range(spark):
    points = [(10**37 + 3, 2**64 + 1, 1), (7, 10**20, 1), (12_345_678_901, 0, -1)]
    terms = [(s, s * x, s * y, s * x * x, s * y * y, s * x * y) for x, y, s in points]
    points_df = make_df(spark, points, "x decimal(38), y decimal(38), sign int")
    assert Moments.of(points_df, "x", "y", col("sign")) == tuple(map(sum, zip(*terms)))


def test_correlation_updates_from_changed_hosts_only(spark, tmp_path, monkeypatch):
    job = LogCorrelationStream(spark, str(tmp_path))
    assert_same_rows(job.result(), [(0, 0, None, None)])
    job.apply(
        make_df(spark, [("a", 1, 1e30), ("b", 2, 5.0), ("c", 3, 5.0)], HOST_SCHEMA), 0
    )
    assert_same_rows(job.result(), [(3, 6, -0.866025, 0.75)])

    monkeypatch.setattr(
        job.hosts, "read", lambda before=None: pytest.fail("all hosts were read")
    )
    job.apply(make_df(spark, [("a", 4, 5.0)], HOST_SCHEMA), 1)
    assert_same_rows(job.result(), [(3, 9, None, None)])
    for _ in range(2):
        job.apply(make_df(spark, [("a", 4, 7.0), ("c", 3, 6.0)], HOST_SCHEMA), 2)
        assert_same_rows(job.result(), [(3, 9, 1.0, 1.0)])
