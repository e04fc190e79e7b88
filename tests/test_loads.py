"""Tests for table loads. The malformed input lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from linemill.loads import ingest, validation
from linemill.loads.archive import archive_files
from linemill.loads.requests import RequestTable
from linemill.loads.weather import CurrentReadings, WidestRanges
from linemill.sources.external import REQUEST_SCHEMA
from linemill.sources.lines import LINE_SCHEMA, get_accepted_rows, read_line_table
from linemill.sources.weather import parse_weather
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_df,
    make_lines_df,
    make_line_rows,
    collect_rows,
)


@pytest.mark.parametrize(
    ("feed", "table"),
    [
        (ingest.COMMENTS, "comment_lines"),
        (ingest.PAGECOUNTS, "pagecount_lines"),
        (ingest.WEATHER, "weather_lines"),
        (ingest.ACCESS_LOG, "access_log_lines"),
        (ingest.LINKS, "link_lines"),
    ],
)
def test_every_line_is_loaded_or_quarantined(spark, tmp_path, feed, table):
    lines = generate_edge_case_tables()[table]
    loaded = ingest.ingest(
        make_df(spark, lines, LINE_SCHEMA), feed, str(tmp_path / "out")
    )
    quarantined = loaded.quarantine.collect()
    ids = [row.line_id for row in loaded.rows.collect() + quarantined]
    assert sorted(ids) == sorted(line[0] for line in lines)
    assert quarantined and all(row.reason and row[:3] in lines for row in quarantined)


def test_validation_writes_quarantine_before_failing(spark, tmp_path):
    valid_tables, invalid_tables = (
        {"link_lines": make_lines_df(spark, lines)}
        for lines in (["1: 2"], ["1: 2", "x"])
    )
    report = validation.validate(valid_tables, str(tmp_path / "good"), fail=True)
    assert collect_rows(report) == [("link_lines", "input.txt", 1, 1, 0, None)]
    with pytest.raises(validation.MalformedInputError):
        validation.validate(invalid_tables, str(tmp_path / "bad"), fail=True)
    assert collect_rows(spark.read.parquet(str(tmp_path / "bad"))) == [
        ("link_lines", 2, "input.txt", "x", "not a list of integers")
    ]


def test_archive_rerun_appends_only_new_files_with_new_ids(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table_path = str(tmp_path / "lines")
    input_dir.mkdir()
    (input_dir / "a.log").write_text("one\n\nthree\n")
    archive_files(spark, str(input_dir), table_path)
    (input_dir / "b.log").write_text("four\nfive\n")
    for _ in range(2):
        archive_files(spark, str(input_dir), table_path)
    file_a, file_b = (f"{name}.log in file:{input_dir}" for name in "ab")
    expected = make_line_rows(["one", "", "three"], file_a, 0) + make_line_rows(
        ["four", "five"], file_b, 3
    )
    assert_same_rows(read_line_table(spark, table_path), expected)


@pytest.mark.parametrize("stop_at", [0, 1])
def test_interrupted_request_load_can_be_retried(
    spark, tmp_path, stop_before_commit, stop_at
):
    table = RequestTable(spark, str(tmp_path))
    old_ts = datetime(2020, 1, 1)
    table.start_from(
        make_df(
            spark, [(key, "old", old_ts, "/", 0) for key in (1, 2, 9)], REQUEST_SCHEMA
        )
    )
    template = 'new - - [{}/Jun/2024:13:07:09 -0400] "GET /a HTTP/1.0" 200 5'
    lines_df = make_df(
        spark,
        make_line_rows([template.format(31), "junk", template.format("05")]) * 2,
        LINE_SCHEMA,
    )
    with stop_before_commit(stop_at):
        table.load(lines_df)
    for _ in range(2):
        table.load(lines_df)
    assert sorted(collect_rows(table.requests.read())) == [
        (1, "new", None, "/a", 5),
        (2, "old", old_ts, "/", 0),
        (3, "new", datetime(2024, 6, 5, 13, 7, 9), "/a", 5),
        (9, "old", old_ts, "/", 0),
    ]
    assert collect_rows(table.quarantine.read().select("line_id", "line")) == [
        (2, "junk")
    ]


def test_corrections_take_precedence_regardless_of_merge_order(spark, tmp_path):
    week1_rows = make_line_rows(
        ["A,20240101,TMAX,1", "A,20240101,TMIN,2", ",20240101,TMIN,3"], "week-1", 50
    )
    week2_rows = make_line_rows(
        ["A,20240101,TMAX,4", "A,20240101,TMAX,,,X", "A,soon,TMAX,6"], "week-2", 10
    )
    week2_rows += make_line_rows(["A"], "week-2", 52)
    current = CurrentReadings(spark, str(tmp_path))
    for batch in (week2_rows, week1_rows, week1_rows):
        current.merge(make_df(spark, batch, LINE_SCHEMA))
    assert_same_rows(
        current.readings.read(),
        [
            ("A", "20240101", "TMAX", None, "X", 11, "week-2"),
            ("A", "20240101", "TMIN", 2, None, 51, "week-1"),
            ("A", "soon", "TMAX", 6, None, 12, "week-2"),
        ],
    )
    quarantined_df = current.quarantine.read().select("file_name", "line_id", "reason")
    assert_same_rows(
        quarantined_df, [("week-1", 52, "no station"), ("week-2", 52, "no date")]
    )


def test_refresh_is_idempotent_and_updates_only_affected_dates(
    spark, tmp_path, stop_before_commit
):
    report = WidestRanges(spark, str(tmp_path))

    def load_batch(name, lines):
        report.update(
            get_accepted_rows(parse_weather(make_lines_df(spark, lines))), lit(name)
        )

    dates = "20240101", "20240102", "20240601"
    initial_lines = [
        f"A,{date},{reading}" for date in dates for reading in ("TMAX,50", "TMIN,0")
    ]
    load_batch("first", [*initial_lines, "B,20240101,TMAX,90"])
    june_partition = max(report.widest.listing().items())
    with stop_before_commit(1):
        load_batch("late", ["B,20240101,TMIN,0"])
    for _ in range(2):
        load_batch("late", ["B,20240101,TMIN,0"])
    assert sorted(collect_rows(report.widest.read())) == [
        ("20240101", "B", 9.0, "late"),
        ("20240102", "A", 5.0, "first"),
        ("20240601", "A", 5.0, "first"),
    ]
    assert max(report.widest.listing().items()) == june_partition
