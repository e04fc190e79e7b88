"""Test streaming jobs with failures and late or out-of-order data."""

import json
import os
import time
from contextlib import suppress
from datetime import datetime, timedelta
from functools import partial
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linemill.plans import comments, links, pageviews, text, weather, weblogs
from linemill.sources.lines import LINE_SCHEMA
from linemill.streaming.comments import RelativeScoreStream, SubredditAverageStream
from linemill.streaming.links import HopDistanceStream
from linemill.streaming.pageviews import PopularPagesStream
from linemill.streaming.weather import TemperatureRangeStream
from linemill.streaming.weblogs import (
    HostSessionStream,
    HourlyTrafficStream,
    LogCorrelationStream,
)
from linemill.streaming.words import WordCountStream
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_line_rows,
    write_warehouse,
)


@pytest.fixture
def deliver(tmp_path, settings):
    """Return a helper that writes any given rows to a new input file and runs a job on new data."""
    settings("spark.sql.shuffle.partitions", "2")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(job, rows=None):
        if rows is not None:
            file_name = f"{len(list(input_dir.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(rows, job.input_schema), input_dir / file_name
            )
        job.watch(str(input_dir)).awaitTermination()

    return write_and_process


@pytest.mark.parametrize(
    ("make_job", "table", "statement"),
    [
        (WordCountStream, "text_lines", text.WORD_COUNT_SQL),
        (
            SubredditAverageStream,
            "comment_lines",
            comments.STREAM_SUBREDDIT_AVERAGE_SQL,
        ),
        (RelativeScoreStream, "comment_lines", comments.STREAM_RELATIVE_SCORE_SQL),
        (PopularPagesStream, "pagecount_lines", pageviews.POPULAR_PAGES_SQL),
        (TemperatureRangeStream, "weather_lines", weather.TEMP_RANGE_DF_SQL),
        (LogCorrelationStream, "access_log_lines", weblogs.STREAM_LOG_CORRELATION_SQL),
        (HourlyTrafficStream, "access_log_lines", weblogs.STREAM_HOURLY_TRAFFIC_SQL),
        (HostSessionStream, "stored_requests", weblogs.HOST_SESSIONS_SQL),
        (
            partial(HopDistanceStream, source=links.SOURCE),
            "link_lines",
            links.HOP_DISTANCES_SQL,
        ),
    ],
    ids="words averages scores pages ranges correlation hours sessions distances".split(),
)
def test_processes_exactly_once_when_interrupted_after_each_commit(
    spark, tmp_path, deliver, stop_after_each_commit, make_job, table, statement
):
    rows = generate_edge_case_tables()[table]
    if make_job is RelativeScoreStream:
        early = [r for r in rows if r[1] < "file-2"]
        late = [r for r in rows if r[1] >= "file-2"]
    else:
        early, late = rows[1::2], rows[::2]
    job = make_job(spark, str(tmp_path / "job"))
    deliver(job, early)

    with stop_after_each_commit():
        with pytest.raises(StreamingQueryException, match="stopped"):
            deliver(job, late)
        with suppress(StreamingQueryException):
            deliver(make_job(spark, job.folder))
    deliver(make_job(spark, job.folder))
    warehouse_dir = write_warehouse(tmp_path / "warehouse", **{table: rows})
    assert_matches_sql(job.result(), statement, warehouse_dir)


def test_tmin_from_month_late_text_file_joins_existing_tmax(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = TemperatureRangeStream(spark, str(tmp_path / "job"))
    batches = {
        "A,20240101,TMAX,50\nA,20240101,TMIN,0\nB,20240101,TMAX,90": (
            "20240101",
            "A",
            5.0,
        ),
        "B,20240101,TMIN,0": ("20240101", "B", 9.0),
    }
    for i, (content, expected_row) in enumerate(batches.items()):
        (input_dir / f"{i}.csv").write_text(content)
        mtime = time.time() - timedelta(days=30 * i).total_seconds()
        os.utime(input_dir / f"{i}.csv", (mtime, mtime))
        job.watch(str(input_dir), text=True).awaitTermination()
        assert_same_rows(job.result(), [expected_row])
    with pytest.raises(ValueError, match="needs ids"):
        HourlyTrafficStream(spark, str(tmp_path / "hours")).watch(
            str(input_dir), text=True
        )


def test_backfill_streams_multi_file_table_in_place(spark, tmp_path):
    table_dir = tmp_path / "lines"
    table_dir.mkdir()
    for i in range(6):
        lines = make_line_rows([json.dumps({"subreddit": "a", "score": i})], first_id=i)
        pq.write_table(make_arrow_table(lines, LINE_SCHEMA), table_dir / f"{i}.parquet")
    job = SubredditAverageStream(spark, str(tmp_path / "job"))
    assert_same_rows(job.backfill(str(table_dir)), [("a", 6, 15, 2.5)])
    assert job.averages.version() == 2


@pytest.mark.parametrize(
    ("names", "minutes", "in_place"),
    [
        ("abc", (1, 2, 3), True),
        ("abc", (3, 2, 1), False),
        ("abc", (1, 1, 1), False),
        ("abb", (1, 2, 3), False),
    ],
    ids=["in order", "reversed", "equally old", "split file"],
)
def test_backfill_copies_comments_only_when_files_are_out_of_order(
    spark, tmp_path, settings, names, minutes, in_place
):
    settings("spark.sql.shuffle.partitions", "2")
    table_dir = tmp_path / "lines"
    table_dir.mkdir()
    for i, (name, minute) in enumerate(zip(names, minutes), 1):
        comment = json.dumps({"subreddit": "a", "author": "u", "score": i})
        part_file = table_dir / f"{i}.parquet"
        pq.write_table(
            make_arrow_table(make_line_rows([comment], name, i), LINE_SCHEMA), part_file
        )
        os.utime(part_file, (60 * minute, 60 * minute))
    job = RelativeScoreStream(spark, str(tmp_path / "job"))
    job.replay = Mock(wraps=job.replay)
    running_means = [(2 + names.rindex(name)) / 2 for name in names]
    expected = [(i, "a", "u", i / mean) for i, mean in enumerate(running_means, 1)]
    assert_same_rows(job.backfill(str(table_dir)), expected)
    assert job.replay.called != in_place


def test_late_request_merges_two_sessions(spark, tmp_path, deliver):
    times = (
        datetime(2024, 5, 1, 23, 20),
        datetime(2024, 5, 2, 0, 20),
        datetime(2024, 5, 1, 23, 50),
    )
    requests = [(i, "h", event_time, "/", 1) for i, event_time in enumerate(times)]
    job = HostSessionStream(spark, str(tmp_path / "job"))
    deliver(job, requests[:2])
    assert job.result().count() == 2
    deliver(job, requests[2:])
    assert_same_rows(job.result(), [("h", times[0], times[1], 3, 3)])


def test_late_request_updates_multi_day_session_but_not_other_partitions(
    spark, tmp_path, deliver
):
    start = datetime(2024, 5, 1)
    later = datetime(2024, 5, 20)
    long_session = [
        (i, "h", start + i * timedelta(minutes=30), "/", 1) for i in range(200)
    ]
    job = HostSessionStream(spark, str(tmp_path / "job"))
    deliver(job, [*long_session, (500, "h", later, "/", 1)])
    last_partition = max(job.sessions.listing().items())
    deliver(job, [(501, "h", start + timedelta(hours=5), "/", 1)])
    expected = [("h", start, long_session[-1][2], 201, 201), ("h", later, later, 1, 1)]
    assert_same_rows(job.result(), expected)
    assert max(job.sessions.listing().items()) == last_partition


def test_new_link_shortens_paths_through_existing_links(spark, tmp_path, deliver):
    job = HopDistanceStream(spark, str(tmp_path / "job"), source=1, max_hops=3)
    deliver(job, make_line_rows(["1: 5", "5: 6 9", "6: 7", "7: 8", "2: 9"]))
    assert_same_rows(
        job.result(), [(1, None, 0), (5, 1, 1), (6, 5, 2), (9, 5, 2), (7, 6, 3)]
    )
    deliver(job, make_line_rows(["1: 6 2"]))
    assert_same_rows(
        job.result(),
        [
            (1, None, 0),
            (2, 1, 1),
            (5, 1, 1),
            (6, 1, 1),
            (7, 6, 2),
            (9, 2, 2),
            (8, 7, 3),
        ],
    )


def test_malformed_comments_are_quarantined_without_failing_stream(
    spark, tmp_path, deliver
):
    job = SubredditAverageStream(spark, str(tmp_path / "job"))
    deliver(job, make_line_rows(["made-up junk"]))
    deliver(
        job, make_line_rows([json.dumps({"subreddit": "a", "score": 3})], first_id=2)
    )
    assert_same_rows(job.result(), [("a", 1, 3, 3.0)])
    assert_same_rows(
        job.quarantine.read(), [(1, "input.txt", "made-up junk", "not valid JSON")]
    )


def test_relative_score_stream_rejects_out_of_order_file(spark, tmp_path, deliver):
    comment = json.dumps({"subreddit": "a", "author": "u", "score": 3})
    job = RelativeScoreStream(spark, str(tmp_path / "job"))
    deliver(job, make_line_rows([comment], "week-2"))
    with pytest.raises(StreamingQueryException, match="out of order: week-1"):
        deliver(job, make_line_rows([comment], "week-1", first_id=2))
    assert_same_rows(job.result(), [(1, "a", "u", 1.0)])
