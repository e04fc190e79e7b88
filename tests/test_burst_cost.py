"""Shuffle volume and edge cases for finding each host's busiest minute, on synthetic requests."""

from datetime import datetime, timedelta

import pytest

from linemill.analyses.traffic import busiest_minutes
from linemill.plans import weblogs
from tests.support import (
    assert_same_rows,
    collect_rows,
    shuffle_writes,
    write_warehouse,
)

NUM_REQUESTS = 20_000


def requests(spark, host_expr: str, seconds_expr: str):
    time_expr = f"TIMESTAMP_NTZ '2024-05-01' + INTERVAL 1 SECOND * ({seconds_expr})"
    df = spark.range(NUM_REQUESTS, numPartitions=2)
    return df.selectExpr(
        f"string({host_expr}) AS host", f"{time_expr} AS datetime", "id AS bytes"
    )


def test_unskewed_requests_are_shuffled_once(spark, as_if_large):
    with shuffle_writes(spark) as shuffle_metrics:
        actual = collect_rows(
            busiest_minutes(requests(spark, "id % 200", "id DIV 200"))
        )
    assert [row[2] for row in actual] == [60] * 200
    assert shuffle_metrics["rows"] < 1.1 * NUM_REQUESTS


def test_hot_host_is_aggregated_before_shuffle(spark, as_if_large):
    with shuffle_writes(spark) as shuffle_metrics:
        actual = collect_rows(busiest_minutes(requests(spark, "'flood'", "id % 10")))
    assert actual == [
        ("flood", datetime(2024, 5, 1), NUM_REQUESTS, sum(range(NUM_REQUESTS)))
    ]
    assert shuffle_metrics["rows"] < 100


@pytest.mark.parametrize(
    "other_requests", [0, 1_000], ids=["hot hosts", "ordinary hosts"]
)
def test_request_burst_edge_cases(spark, as_if_large, tmp_path, other_requests):
    starts = {
        "": datetime(1969, 12, 31, 23, 59, 30),
        "spring": datetime(2024, 3, 10, 1, 59, 30),
        "autumn": datetime(2024, 11, 3, 1, 59, 30),
    }
    events = [
        (-200, 2**63 - 1),
        (-199, 2**63 - 1),
        (0, 1),
        (0, 1),
        (30, None),
        (59.999999, -5),
    ]
    events += [(60, 8), (200, 1), (210, 1), (220, 1), (230, 1)]
    rows = [
        (host, start + timedelta(seconds=offset), size)
        for host, start in starts.items()
        for offset, size in events
    ]
    noon = datetime(2024, 5, 1, 12)
    rows += [(None, noon, 1), ("untimed", None, 1), *[("sizeless", noon, None)] * 3]
    rows += [(f"other-{n}", noon, n) for n in range(other_requests)]
    stored_rows = [
        (n, host, time, "/", size) for n, (host, time, size) in enumerate(rows)
    ]
    df = weblogs.host_request_bursts(
        spark, write_warehouse(tmp_path, stored_requests=stored_rows)
    )
    expected = [(host, start, 4, -3) for host, start in starts.items()] + [
        ("sizeless", noon, 3, 0)
    ]
    assert_same_rows(
        df, expected + [(f"other-{n}", noon, 1, n) for n in range(other_requests)]
    )
