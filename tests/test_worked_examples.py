"""Test queries on small synthetic inputs against hand-calculated results."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.types import StructType

from linemill.analyses.word_index import build_index, find_phrase
from linemill.plans import comments, links, pageviews, steps, weather, weblogs
from linemill.storage import sinks
from tests.support import (
    assert_same_rows,
    make_df,
    make_lines_df,
    make_line_rows,
    write_warehouse,
)

# 30 seconds before daylight saving time starts in the test session's time zone.
START = datetime(2024, 3, 10, 1, 59, 30)


def comment_lines(*rows):
    return make_line_rows(
        json.dumps(dict(zip(("subreddit", "author", "score"), row))) for row in rows
    )


def make_request(request_id, host, offset_seconds, path="/", size=None):
    return request_id, host, START + timedelta(seconds=offset_seconds), path, size


@pytest.mark.parametrize(
    "query, key",
    [
        (steps.sorted_word_counts, lambda row: row.word.encode()),
        (steps.sorted_widest_ranges, lambda row: (-row.range, row.date, row.station)),
        (
            steps.ranked_comments,
            lambda row: (-row.relative_score, (row.author or "").encode()),
        ),
    ],
)
def test_sorted_queries_return_rows_in_order(spark, data_dir, as_if_large, query, key):
    sort_keys = list(map(key, query(spark, str(data_dir / "sf0.01")).collect()))
    assert len(sort_keys) > 20 and sort_keys == sorted(sort_keys)


def test_tsv_round_trip_preserves_tabs_and_backslashes(spark, tmp_path):
    rows = [
        (text, text) for text in ("a\tb", "a\\tb", "\\", "\\\\n\n\r", "\\\t\\", None)
    ]
    schema = "one string, two string"
    sinks.write_tsv(make_df(spark, rows, schema), str(tmp_path / "out"))
    assert_same_rows(
        sinks.read_tsv(spark, str(tmp_path / "out"), StructType.fromDDL(schema)), rows
    )


def test_reading_pairs_preserves_duplicates(spark, tmp_path):
    lines = [
        f"A,20240101,{reading},,"
        for reading in ("TMAX,55", "TMAX,55", "TMIN,-5", "TMIN,10")
    ]
    warehouse_dir = write_warehouse(
        tmp_path, weather_lines=make_line_rows([*lines, "B,20240101,TMAX,1,,"])
    )
    pairs = [("A", "20240101", 5.5, low) for low in (-0.5, 1.0)]
    assert_same_rows(steps.reading_pairs(spark, warehouse_dir), pairs * 2)


def test_reached_nodes_includes_up_to_six_hops(spark, tmp_path):
    lines = make_line_rows(f"{node}: {node + 1}" for node in range(100, 110))
    result_df = steps.reached_nodes(spark, write_warehouse(tmp_path, link_lines=lines))
    assert_same_rows(
        result_df, [(100, None, 0), *((100 + n, 99 + n, n) for n in range(1, 7))]
    )


def test_score_spread(spark, tmp_path):
    lines = comment_lines(
        *(("s", "a", n) for n in (9, 2, 4, 4, 4, 5, 5, 7)), ("t", "a", -1)
    )
    result_df = comments.subreddit_score_spread(
        spark, write_warehouse(tmp_path, comment_lines=lines)
    )
    assert_same_rows(
        result_df, [("s", 8, 2, 4, 9, 9, 2.0), ("t", 1, -1, -1, -1, -1, 0.0)]
    )


def test_trending_and_daily_top_pages(spark, tmp_path):
    prev_hour = "20240229-230000"
    curr_hour = "20240301-000000"
    isolated_hour = "20240301-050000"
    lines = [
        f"{prev_hour} en A 5",
        f"{prev_hour} en C 9",
        f"{curr_hour} en A 4",
        f"{curr_hour} en A 4",
    ]
    lines += [
        f"{curr_hour} en B 3",
        f"{curr_hour} en C 8",
        f"{curr_hour} en Main_Page 99",
        f"{isolated_hour} de D 1",
    ]
    warehouse_dir = write_warehouse(
        tmp_path, pagecount_lines=make_line_rows(f"{line} 0" for line in lines)
    )
    expected_trending = [(curr_hour, 1, "B", 3, 0, 3), (curr_hour, 2, "A", 8, 5, 3)]
    assert_same_rows(pageviews.trending_pages(spark, warehouse_dir), expected_trending)

    day1, day2 = date(2024, 2, 29), date(2024, 3, 1)
    expected_top = [
        (day1, "en", 1, "C", 9),
        (day1, "en", 2, "A", 5),
        (day2, "de", 1, "D", 1),
    ]
    expected_top += [
        (day2, "en", 1, "C", 8),
        (day2, "en", 2, "A", 8),
        (day2, "en", 3, "B", 3),
    ]
    assert_same_rows(pageviews.daily_top_pages(spark, warehouse_dir), expected_top)


def test_station_data_quality(spark, tmp_path):
    readings = [
        "0101,TMAX,1,,",
        "0101,TMAX,9,,",
        "0101,TMIN,5,,",
        "0105,TMAX,3,,",
        "0105,TMIN,1,,X",
    ]
    lines = make_line_rows(
        f"A,2024{reading}" for reading in (*readings, "0230,PRCP,M,,")
    )
    result_df = weather.station_data_quality(
        spark, write_warehouse(tmp_path, weather_lines=lines)
    )
    assert_same_rows(result_df, [("A", 6, 1, 1, 1, 1, 1, 3)])


def test_click_depth(spark, tmp_path):
    clicks = [
        ("a", 0, "/"),
        ("a", 1800, "/y?q"),
        ("a", 1801, "/z"),
        ("a", 3602, "/far"),
    ]
    clicks += [("b", 0, "/"), ("b", 0, "/x"), ("b", 5, "/z")]
    rows = [make_request(request_id, *click) for request_id, click in enumerate(clicks)]
    result_df = weblogs.site_click_depth(
        spark, write_warehouse(tmp_path, stored_requests=rows)
    )
    expected = [
        ("/", 0, None),
        ("/x", 1, "/"),
        ("/y", 1, "/"),
        ("/z", 2, "/x"),
        ("/far", None, None),
    ]
    assert_same_rows(result_df, expected)


def test_word_index_and_phrase_search(spark, tmp_path):
    lines_df = make_lines_df(spark, ["To be, or", "", "not to", "BE to"])
    index_df = build_index(lines_df, str(tmp_path / "index"), piece_size=2)
    expected = [
        ("to", 0, [1, 5]),
        ("to", 1, [7]),
        ("be", 0, [2, 6]),
        ("or", 0, [3]),
        ("not", 0, [4]),
    ]
    assert_same_rows(index_df.drop("file_name"), expected)
    assert_same_rows(find_phrase(index_df, "to be").select("position"), [(1,), (5,)])
    assert_same_rows(find_phrase(index_df, "To be to").select("position"), [(5,)])
    assert find_phrase(index_df, "?").count() == 0


def test_triangles(spark, tmp_path):
    lines = make_line_rows(["1: 2 3 4 1", "2: 1 3", "5:"])
    result_df = links.link_triangles(spark, write_warehouse(tmp_path, link_lines=lines))
    triangle_nodes = [(1, 3, 1, 1 / 3), (2, 2, 1, 1.0), (3, 2, 1, 1.0)]
    assert_same_rows(result_df, [*triangle_nodes, (4, 1, 0, None), (5, 0, 0, None)])


def test_heat_waves(spark, tmp_path):
    highs = {n: 100 for n in range(70) if n != 42} | {10: 300, 11: 310, 12: 101}
    highs |= {40: 300, 41: 300, 43: 300}
    start_date = date(2024, 2, 18)
    lines = [
        f"A,{start_date + timedelta(n):%Y%m%d},TMAX,{high},,"
        for n, high in highs.items()
    ]
    warehouse_dir = write_warehouse(
        tmp_path, weather_lines=make_line_rows([*lines, "A,20240229,TMAX,315,,"])
    )
    expected_row = ("A", date(2024, 2, 28), date(2024, 3, 1), 3, 31.25, 10.0)
    assert_same_rows(weather.station_heat_waves(spark, warehouse_dir), [expected_row])


def test_burst_windows_cross_minute_boundaries_and_are_end_exclusive(spark, tmp_path):
    offsets = [-500, 0, 0, 59.999999, 60, 200, 210, 220]
    rows = [make_request(n, "a", offset, size=2**n) for n, offset in enumerate(offsets)]
    rows += [
        make_request(20, "", 5),
        make_request(21, None, 5),
        (22, "b", None, "/", 1),
    ]
    result_df = weblogs.host_request_bursts(
        spark, write_warehouse(tmp_path, stored_requests=rows)
    )
    assert_same_rows(
        result_df, [("a", START, 3, 14), ("", START + timedelta(seconds=5), 1, 0)]
    )
