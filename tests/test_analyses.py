"""Cases where a naive implementation of an analysis would be incorrect or far too slow."""

import json
from statistics import correlation as plain_correlation

import pytest
from pyspark.sql.functions import col, lit, when

from linemill.analyses import correlation, scores, temperature
from linemill.sources.comments import parse_comments
from linemill.sources.lines import get_accepted_rows
from tests.support import assert_same_rows, make_df, make_lines_df

READING_SCHEMA = (
    "station string, date string, observation string, value int, qflag string"
)


def readings(spark, daily_temps):
    """Build one station's readings, with a TMAX and a TMIN row for each (high, low) pair."""
    rows = [
        ("S", str(day), observation, value, None)
        for day, pair in enumerate(daily_temps)
        for observation, value in zip(("TMAX", "TMIN"), pair)
    ]
    return make_df(spark, rows, READING_SCHEMA)


def requests(spark, volumes):
    """Build request rows that aggregate to the given (request count, total bytes) per host."""
    rows = [
        (f"h{host}", 0 if request_index else total_bytes)
        for host, (request_count, total_bytes) in enumerate(volumes)
        for request_index in range(request_count)
    ]
    return make_df(spark, rows, "host string, bytes bigint")


def test_handles_skewed_station_day_with_ten_billion_pairs(spark):
    value = col("id") % 100_000
    observation = when(col("id") < 100_000, "TMAX").otherwise("TMIN")
    skewed_df = spark.range(200_000).select(
        lit("S"), lit("D"), observation, value, lit(None)
    )
    skewed_df = skewed_df.toDF("station", "date", "observation", "value", "qflag")
    skewed_df.createOrReplaceTempView("crowded")
    assert_same_rows(temperature.widest_ranges(skewed_df), [("D", "S", 9_999.9)])
    assert_same_rows(
        temperature.widest_ranges_in_sql(spark, "crowded"), [("D", "S", 9_999.9)]
    )
    assert_same_rows(
        temperature.high_low_correlation(skewed_df), [("S", 10**10, 0.0, 0.0)]
    )


def test_correlation_is_numerically_stable_for_large_readings(spark):
    days = [
        (2**31 - 9 + high, 2**31 - 9 + low) for high, low in [(1, 1), (2, 3), (3, 2)]
    ]
    assert_same_rows(
        temperature.high_low_correlation(readings(spark, days)), [("S", 3, 0.5, 0.25)]
    )


def test_unusual_range_threshold_is_inclusive(spark):
    unusual_df = temperature.unusual_ranges(readings(spark, [(3, 0), (1, 0), (2, 0)]))
    assert_same_rows(unusual_df, [("S", "0", 0.3, 0.2, 1.5)])


def test_sign_of_mean_is_exact_for_large_scores(spark):
    scores_by_subreddit = {
        "up": [2**62, 1, -(2**62)],
        "flat": [2**62 + 1, -1, -(2**62)],
    }
    lines = [
        json.dumps({"subreddit": subreddit, "author": None, "score": score})
        for subreddit in scores_by_subreddit
        for score in scores_by_subreddit[subreddit]
    ]
    comments_df = get_accepted_rows(parse_comments(make_lines_df(spark, lines)))
    assert_same_rows(scores.positive_subreddit_averages(comments_df), [("up", 1 / 3)])


def test_host_byte_totals_can_exceed_bigint_range(spark):
    size = 4 * 10**18
    rows = [
        ("a", size),
        ("b", size),
        ("b", 2 * size),
        ("c", size),
        ("c", size),
        ("c", 0),
    ]
    result = correlation.request_byte_correlation(
        make_df(spark, rows, "host string, bytes bigint")
    )
    assert_same_rows(result, [(0.5, 0.25)])


@pytest.mark.parametrize(
    "volumes",
    [
        [(1, 10), (2, 30), (3, 20), (4, 45), (2, 9 * 10**18), (900, 7)],
        [(2, 5), (2, 6), (2, 9), (7, 1)],
        [(1, 5), (2, 5), (3, 5)],
        [(1, 1), (2, 2)],
        [(1, 1)],
    ],
    ids=["dominant hosts", "constant without one", "constant", "two hosts", "one host"],
)
def test_host_influence_matches_leave_one_out_correlation(spark, volumes):
    def compute_r_excluding(host):
        others = volumes[:host] + volumes[host + 1 :]
        x = [pair[0] for pair in others]
        y = [pair[1] for pair in others]
        return plain_correlation(x, y) if len(set(x)) > 1 and len(set(y)) > 1 else None

    expected = [
        (f"h{host}", *pair, compute_r_excluding(host))
        for host, pair in enumerate(volumes)
    ]
    assert_same_rows(correlation.host_influence(requests(spark, volumes)), expected)


def test_regression_returns_nulls_for_constant_request_counts(spark):
    fitted_df = correlation.bytes_regression(requests(spark, [(2, 5), (2, 9)]))
    assert_same_rows(
        fitted_df, [("h0", 2, 5, None, None, None), ("h1", 2, 9, None, None, None)]
    )
