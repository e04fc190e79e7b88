"""End-to-end CLI tests, from raw files to final output. All input is synthetic."""

import re
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from linemill.jobs.cli import main
from linemill.jobs.predictors import PREDICTORS
from linemill.loads.requests import RequestTable
from linemill.loads.weather import CurrentReadings, WidestRanges
from linemill.plans import catalog
from linemill.sources.external import ExternalStore
from linemill.streaming.words import WordCountStream
from tests.support import (
    assert_same_rows,
    make_df,
    make_line_rows,
    read_output_lines,
    write_warehouse,
)

TEXT = ["Hello, hello  WORLD!", "don't", "", "...3.14 Élan"]
COMMENTS = [
    '{"subreddit":"a","author":"u1","score":6,"body":"ignored"}',
    '{"subreddit":"a","author":null,"score":-2}',
    '{"subreddit":"b","author":"u3","score":4}',
    '{"subreddit":"b","author":"u1","score":4}',
    '{"subreddit":"Z","author":"u4","score":0}',
    '{"subreddit":"n","author":"u5","score":-3}',
    "not json",
]
PAGECOUNTS = [
    "20240101-000000 en Main_Page 900 1",
    "20240101-000000 en Special:Search 800 1",
    "20240101-000000 de Berlin 700 1",
    "20240101-000000 en special:kept 50 1 extra",
    "20240101-010000 en Ant 7 1",
    "20240101-010000 en Bee 7 1",
    "20240101-010000 en Cat 4 1",
    "20240101-010000 en Cat 4 1",
    "20240101-010000 fr Short 99",
]
READINGS = [
    "A,20240101,TMAX,250,,,N,",
    "A,20240101,TMIN,100,,,N,",
    "B,20240101,TMAX,101,,,N,",
    "B,20240101,TMIN,-49",
    "C,20240101,TMAX,900,,X,N,",
    "C,20240101,TMIN,0,,,N,",
    "A,20240102,TMAX,300,,,N,",
    "A,20240102,TMAX,300,,,N,0700,resent",
    "A,20240102,TMIN,100,,,N,",
    "B,20240102,TMAX,500,,,N,",
    "A,20240103,TMAX,10,,,N,",
    "A,20240103,TMIN,35,,,N,",
    "A,20240104,TMAX,oops,,,N,",
    "A,20240104,TMIN,10,,,N,",
]
LOG = [
    f'{host} - - [01/Jan/2024:00:00:01 -0400] "GET /a HTTP/1.0" 200 {size}'
    for host, sizes in {
        "h1": [100],
        "h2": [100, 200],
        "h3": [150, 50, 0],
        "h4": ["-"],
    }.items()
    for size in sizes
]
REQUESTS = [
    ("h1", None),
    ("h2", 150),
    ("h2", 50),
    ("h3", 100),
    ("h3", None),
    ("h3", 0),
    (None, 9),
]
LINKS = ["10: 20 30", "20: 40", "30: 40 10", "40: 50 40", "60: 10", "70:", "# remark"]
EXPECTED_CORRELATION_OUTPUT = "r = 0.5\nr^2 = 0.25\n"


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command on the given lines, writing to `tmp_path/out`."""

    def run_command(command, lines, *args, output=True):
        input_dir = tmp_path / "in"
        input_dir.mkdir(exist_ok=True)
        (input_dir / "links-simple-sorted.txt").write_text("\n".join(lines))
        output_args = [str(tmp_path / "out")] if output else []
        main([*command.split(), str(input_dir), *output_args, *args])
        return read_output_lines(tmp_path / "out")

    return run_command


def test_word_count(run):
    expected = ["14\t1", "3\t1", "don\t1", "hello\t2", "t\t1", "world\t1", "élan\t1"]
    assert run("word_count", TEXT) == expected


def test_subreddit_average(run, caplog):
    assert run("subreddit_average", COMMENTS) == [
        "Z\t0.0",
        "a\t2.0",
        "b\t4.0",
        "n\t-3.0",
    ]
    assert "skipped 1 malformed" in caplog.text


def test_relative_score(run, caplog):
    assert run("relative_score", COMMENTS) == [
        "3.0\tu1",
        "1.0\tu1",
        "1.0\tu3",
        "-1.0\t",
    ]
    assert "skipped 1 malformed" in caplog.text


def test_popular_pages(spark, run, tmp_path):
    top_pages = run("popular_pages", PAGECOUNTS, "--quarantine", str(tmp_path / "bad"))
    assert sorted(top_pages) == [
        "20240101-000000\t50\tspecial:kept",
        "20240101-010000\t7\tBee",
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bad")).select("line"), [(PAGECOUNTS[-1],)]
    )


@pytest.mark.parametrize(
    "command", ["subreddit_average", "relative_score", "popular_pages"]
)
def test_reports_malformed_lines_when_no_valid_rows_remain(run, caplog, command):
    assert run(command, ["junk", "more junk"]) == []
    assert "skipped 2 malformed" in caplog.text


@pytest.mark.parametrize(
    ("command", "lines", "arguments"),
    [
        ("subreddit_average", COMMENTS, []),
        ("relative_score", COMMENTS, []),
        ("popular_pages", PAGECOUNTS, []),
        ("shortest_path", LINKS, ["10", "40"]),
    ],
)
def test_fail_on_malformed_aborts_job(run, tmp_path, command, lines, arguments):
    with pytest.raises(Exception, match="malformed line"):
        run(command, lines, *arguments, "--fail-on-malformed")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "command", ["word_count", "subreddit_average", "relative_score", "popular_pages"]
)
def test_existing_output_is_not_overwritten(run, tmp_path, command):
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        run(command, COMMENTS)
    assert list((tmp_path / "out").iterdir()) == []


@pytest.mark.parametrize("command", ["temp_range_df", "temp_range_sql"])
def test_temperature_range_overwrites_output(run, command):
    assert run(command, READINGS[:2]) == ["20240101,A,15.0"]
    assert run(command, READINGS) == [
        "20240102,A,20.0",
        "20240102,A,20.0",
        "20240101,A,15.0",
        "20240101,B,15.0",
        "20240103,A,-2.5",
    ]


def test_log_correlation(run, capsys, caplog):
    run("log_correlation", LOG, output=False)
    assert capsys.readouterr().out == EXPECTED_CORRELATION_OUTPUT
    assert "skipped 1 malformed" in caplog.text


def test_table_correlation_from_files_and_catalog(spark, tmp_path, capsys):
    requests_df = make_df(spark, REQUESTS, "host string, bytes int")
    requests_df.write.orc(str(tmp_path / "logs.orc"))
    requests_df.write.saveAsTable("default.logs")
    main(["table_correlation", str(tmp_path), "logs", "--store", "orc"])
    main(["table_correlation", "default", "logs", "--store", "catalog"])
    assert capsys.readouterr().out == EXPECTED_CORRELATION_OUTPUT * 2


@pytest.mark.parametrize(
    ("kind", "address"),
    [
        (
            "cassandra",
            {"format": "org.apache.spark.sql.cassandra", "keyspace": "k", "table": "t"},
        ),
        ("jdbc", {"format": "jdbc", "dbtable": "k.t"}),
    ],
)
def test_external_store_passes_connector_specific_options(kind, address):
    mock_spark = MagicMock()
    ExternalStore(kind, {"setting": "value"}).read(mock_spark, "k", "t")
    mock_spark.read.options.assert_called_once_with(setting="value")
    mock_spark.read.options.return_value.load.assert_called_once_with(**address)


def test_shortest_path(run, tmp_path):
    run("shortest_path", LINKS, "10", "40")
    output_dir = tmp_path / "out"
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "iter-0",
        "iter-1",
        "path",
    ]
    assert read_output_lines(output_dir / "path") == ["10", "20", "40"]
    first_snapshot = ["10\t\t0", "20\t10\t1", "30\t10\t1", "40\t\t", "60\t\t", "70\t\t"]
    assert sorted(read_output_lines(output_dir / "iter-0")) == first_snapshot
    with pytest.raises(FileExistsError):
        run("shortest_path", LINKS, "10", "40")


def test_ingest(spark, run, tmp_path):
    run("ingest_feed links", LINKS)
    assert spark.read.parquet(str(tmp_path / "out/links")).count() == 8


def test_merge_weather_and_refresh_ranges(spark, run, tmp_path):
    run("merge_weather", READINGS)
    run("refresh_ranges", READINGS)
    assert CurrentReadings(spark, str(tmp_path / "out")).readings.read().count() == 13
    assert WidestRanges(spark, str(tmp_path / "out")).widest.read().count() == 5


def test_loads_and_streams_read_archived_lines(spark, run, tmp_path):
    archive, requests, counts = (
        str(tmp_path / name) for name in ("lines", "requests", "counts")
    )
    run("archive", LOG, archive, output=False)
    main(["load_requests", archive, requests])
    assert RequestTable(spark, requests).requests.read().count() == 6
    main(["stream", "word_count", archive, counts])
    assert dict(WordCountStream(spark, counts).result().collect())["get"] == 7


def test_query_sql_and_validate_commands_on_warehouse(spark, tmp_path, capsys):
    folder = write_warehouse(
        tmp_path / "warehouse", comment_lines=make_line_rows(COMMENTS)
    )
    main(["query", "subreddit_average", folder, "--output", str(tmp_path / "means")])
    assert spark.read.parquet(str(tmp_path / "means")).count() == 4
    main(["sql", "SELECT sum(score) AS total FROM comments", folder])
    assert "|9 " in capsys.readouterr().out
    main(["validate", folder, str(tmp_path / "checked")])
    report_df = spark.read.parquet(str(tmp_path / "checked/report"))
    assert_same_rows(report_df, [("comment_lines", "input.txt", 7, 6, 1, 7)])


@pytest.mark.parametrize("name", PREDICTORS)
def test_saved_model_scores_another_warehouse(spark, tmp_path, data_dir, name):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "out")
    main(["query", name, str(data_dir / "sf0.001"), "--keep", model_path])
    main(
        ["predict", name, model_path, str(data_dir / "sf0.01"), "--output", output_path]
    )
    assert spark.read.parquet(output_path).count() > 100


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(
        catalog.get_queries()
    )
