"""Tests for the line parsers. The malformed input lines are synthetic."""

import pytest
from pyspark.errors import PySparkException

from linemill.sources.access_log import parse_access_log
from linemill.sources.adjacency import parse_adjacency
from linemill.sources.comments import parse_comments
from linemill.sources.lines import (
    get_accepted_rows,
    fail_on_rejects,
    read_text_lines,
    get_rejected_rows,
)
from linemill.sources.pagecounts import parse_pagecounts
from linemill.sources.weather import (
    FULL_SCHEMA,
    SHORT_SCHEMA,
    parse_weather,
    read_weather_csv,
)
from tests.awkward_data import EDGE_CASE_LOG_LINES, EDGE_CASE_READINGS
from tests.support import assert_same_rows, make_lines_df, collect_rows


def parse_by_line(spark, parse, lines, *columns) -> dict:
    """Map each line to its parsed values for `columns`, or to None if it was rejected."""
    rows = parse(make_lines_df(spark, list(lines))).collect()
    return {
        row.line: None if row.reason else tuple(row[name] for name in columns)
        for row in rows
    }


def test_strict_and_coerced_score_parsing(spark):
    scores = {
        "6": (6, True, True),
        "-2147483648": (-(2**31), True, True),
        "2147483648": (2**31, False, True),
        '" 7 "': (7, False, True),
        "2.9": (2, False, True),
        "-2.9": (-2, False, True),
        "2.0": (2, False, True),
        "1e2": (100, False, True),
        "true": (1, False, True),
        **dict.fromkeys(['"2.9"', "null", "[1]", "9223372036854775808", "NaN", "007"]),
    }
    cases = {
        f'{{"subreddit":"a","author":"u","score":{raw_score}}}': expected
        for raw_score, expected in scores.items()
    }
    assert (
        parse_by_line(spark, parse_comments, cases, "score", "strict_ok", "coerced_ok")
        == cases
    )


def test_comment_name_fields_and_json_structure(spark):
    cases = {
        '{"subreddit":"\\u00e9 ","score":1}': ("é ", None, True, False),
        '{"subreddit":null,"author":null,"score":1}': (None, None, False, True),
        '{"subreddit":12,"author":3.5,"score":1}': ("12", "3.5", False, True),
        '{"subreddit":"a","author":true,"score":1} trailing': ("a", None, True, False),
        '{"author":"u","score":1}': None,
        '{"subreddit":"a","author":"u","score":1,"score":2}': None,
        '{"subreddit":"a","author":"u","post":{"score":1}}': None,
        '{"Subreddit":"a","author":"u","score":1}': None,
        "{'subreddit':'a','author':'u','score':1}": None,
        "7": None,
        "": None,
    }
    columns = "subreddit", "author", "strict_ok", "coerced_ok"
    assert parse_by_line(spark, parse_comments, cases, *columns) == cases


def test_pagecounts(spark):
    cases = {
        "\tkey\u00a0en  %41 007 - extra ": ("key", "en", "%41", 7, "-"),
        "key en Title 1": None,
        "key en Title 2.5 1": None,
        "": None,
    }
    columns = "hour_key", "lang", "title", "views", "bytes"
    assert parse_by_line(spark, parse_pagecounts, cases, *columns) == cases


def test_weather_parser_keeps_malformed_rows(spark):
    cases = {
        "A,20240101,TMAX,-56,,,E,0700,more": ("A", "20240101", -56, None, "0700"),
        '"A,B","",TMAX,"5",, ': ("A,B", None, 5, " ", None),
        " A ,x,TMAX, 5": (" A ", "x", None, None, None),
        "#A,x\\,TMAX,2147483648": ("#A", "x\\", None, None, None),
        "A,x,TMAX,٣": ("A", "x", None, None, None),
        "A,x,TMAX,1" + "," * 30_000: ("A", "x", 1, None, None),
        "\t": ("\t", None, None, None, None),
        ",": (None, None, None, None, None),
        "  ": None,
        "": None,
    }
    columns = "station", "date", "value", "qflag", "obstime"
    assert parse_by_line(spark, parse_weather, cases, *columns) == cases


@pytest.mark.parametrize("schema", [SHORT_SCHEMA, FULL_SCHEMA], ids=["six", "eight"])
def test_weather_csv_reader_matches_line_parser(spark, tmp_path, schema):
    (tmp_path / "readings.csv").write_text("\n".join(EDGE_CASE_READINGS))
    parsed_df = get_accepted_rows(
        parse_weather(make_lines_df(spark, EDGE_CASE_READINGS), schema)
    )
    csv_df = read_weather_csv(spark, str(tmp_path), schema)
    assert csv_df.schema == schema
    assert_same_rows(csv_df, parsed_df.select(*schema.names))


def test_access_log_parser_accepts_only_well_formed_anonymous_requests(spark):
    requests_df = get_accepted_rows(
        parse_access_log(make_lines_df(spark, EDGE_CASE_LOG_LINES))
    )
    assert collect_rows(requests_df.select("host", "datetime", "path", "bytes")) == [
        ("H1", "10/Mar/2024:02:30:00", "/ü?q=1", 5_000_000_000),
        ("h2", "31/Jun/2024:10:00:00", "/a", 7),
        ("h2", "-", "/a", 0),
    ]


def test_adjacency_lines(spark):
    many_neighbors = list(range(100_000))
    cases = {
        "1: 3 2 2 1": (1, [3, 2, 2, 1]),
        " :1:0::\t+2\u2003-3 ": (10, [2, -3]),
        "7": (7, []),
        "8: " + " ".join(map(str, many_neighbors)): (8, many_neighbors),
        **dict.fromkeys(
            ["", ":", ": 1", "1 : 2", "1: 2:", "1: 2.0", "1: 2-3", f"1: {2**63}"]
        ),
    }
    assert parse_by_line(spark, parse_adjacency, cases, "node", "neighbors") == cases


def test_rejected_lines_are_preserved_or_fail_the_job(spark):
    parsed_df = parse_adjacency(make_lines_df(spark, ["1: 2", " oops "]))
    assert collect_rows(get_rejected_rows(parsed_df)) == [
        (2, "input.txt", " oops ", "not a list of integers")
    ]
    with pytest.raises(PySparkException, match="malformed line in input.txt .*oops"):
        get_accepted_rows(fail_on_rejects(parsed_df)).count()


def test_line_ids_increase_monotonically_across_file_splits(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "700")
    for name, count in (("a.txt", 1_000), ("b.txt", 450)):
        (tmp_path / name).write_text("".join(f"{i}\n" for i in range(count)))
    rows = sorted(read_text_lines(spark, f"{tmp_path}/*.txt").collect())
    assert len({row.line_id for row in rows}) == 1_450
    assert [int(row.line) for row in rows if row.file_name == "a.txt"] == list(
        range(1_000)
    )


def test_numeric_subreddit_names_are_normalized(spark):
    lines = [
        f'{{"subreddit": {name}, "author": "a", "score": 1}}'
        for name in ("2", "2.0", "1e3")
    ]
    parsed_df = get_accepted_rows(
        parse_comments(make_lines_df(spark, lines), "coerced")
    )
    assert [row.subreddit for row in parsed_df.orderBy("line_id").collect()] == [
        "2",
        "2",
        "1000.0",
    ]
