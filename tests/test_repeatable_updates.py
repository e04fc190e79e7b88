"""Check updates for lost rows, duplicate rows and write amplification. All data is synthetic."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linemill.jobs import upkeep
from linemill.jobs.cli import main
from linemill.loads.deliveries import read_deliveries
from linemill.loads.requests import RequestTable
from linemill.loads.retention import RequestArchive
from linemill.loads.weather import CurrentReadings, WidestRanges
from linemill.plans import weblogs
from linemill.sources.external import REQUEST_SCHEMA
from linemill.sources.lines import LINE_SCHEMA, read_line_table
from linemill.storage.keyed import KeyedTable
from tests.support import assert_same_rows, make_df, make_line_rows, write_warehouse

LOG_LINE = 'h{0} - - [05/Jun/2024:13:07:09 -0400] "GET / HTTP/1.1" 200 {0}'
COMMENT_LINE = '{{"subreddit": "s{0}", "author": "a", "score": 3}}'
REQUESTS = [
    (1, "a", datetime(2024, 5, 1, 9), "/", 10),
    (2, "a", datetime(2024, 5, 1, 15), "/", None),
    (3, None, datetime(2024, 5, 2, 11), "/", None),
    (4, "a", datetime(2024, 5, 2, 12), "/", 7),
    (5, "a", None, "/", 1),
]


def write_input_files(tmp_path, **contents) -> list[str]:
    for folder, text in contents.items():
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / "readings.csv").write_text(text)
    return [str(tmp_path / folder / "readings.csv") for folder in contents]


def count_written_rows(folder) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def test_same_file_name_in_different_folders_loads_both_files(spark, tmp_path):
    week1_csv = "A,20240101,TMAX,50,,\nA,20240101,TMIN,0,,\nB,20240101,TMAX,90,,\n"
    paths = write_input_files(tmp_path, w1=week1_csv, w2="B,20240101,TMIN,0,,\n")
    ranges_path = str(tmp_path / "ranges")
    archive_path = str(tmp_path / "archive")
    for path in (*paths, f"{tmp_path}/w*"):
        upkeep.refresh_ranges(spark, path, ranges_path)
        upkeep.archive(spark, path, archive_path)
    widest_df = WidestRanges(spark, ranges_path).widest.read()
    assert_same_rows(widest_df.drop("delivery"), [("20240101", "B", 9.0)])
    assert sorted(
        row.line_id for row in read_line_table(spark, archive_path).collect()
    ) == [0, 1, 2, 3]

    (modified_path,) = write_input_files(tmp_path, w2="B,20240101,TMIN,-5,,\n")
    for job, output in (
        (upkeep.refresh_ranges, ranges_path),
        (upkeep.archive, archive_path),
    ):
        with pytest.raises(ValueError, match="other content"):
            job(spark, modified_path, output)


def test_merge_is_idempotent_when_files_are_rebatched(spark, tmp_path):
    paths = write_input_files(
        tmp_path, w1="A,20240101,TMAX,1,,\nbad\n", w2="bad\nA,20240101,TMAX,2,,\n"
    )
    current = CurrentReadings(spark, output := str(tmp_path / "current"))
    for path in paths:
        upkeep.merge_weather(spark, path, output)
    readings = current.readings.read().collect()
    quarantined = current.quarantine.read().collect()
    assert [(row.value, row.line_id) for row in readings] == [(2, 1)] and len(
        quarantined
    ) == 2
    upkeep.merge_weather(spark, f"{tmp_path}/w*", output)
    assert_same_rows(current.readings.read(), readings)
    assert_same_rows(current.quarantine.read(), quarantined)


def test_lines_are_numbered_per_file_regardless_of_splits(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "700")
    write_input_files(
        tmp_path,
        **{name: "".join(f"{n}\n" for n in range(900)) for name in ("w1", "w2")},
    )
    lines_df = read_deliveries(spark, f"{tmp_path}/w*").drop("file_name")
    assert_same_rows(lines_df, [(n, str(n)) for n in range(900)] * 2)


def test_resaving_host_sketches_keeps_request_counts_exact(spark, tmp_path):
    for count in (1, 2, 2):
        warehouse_dir = write_warehouse(
            tmp_path / "house", stored_requests=REQUESTS[:count]
        )
        daily_df = weblogs.approx_distinct_hosts(
            spark, warehouse_dir, keep=str(tmp_path / "sketches")
        )
        assert [row.requests for row in daily_df.collect()] == [count]


def test_keyed_table_keeps_latest_rows_and_compacts_runs(spark, tmp_path):
    schema = "key bigint, value bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    expected = {}
    for version in range(12):
        changes = {None: version, version // 2: version, 100 + version: 0}
        table.upsert(make_df(spark, changes.items(), schema), version)
        prev_expected = expected
        expected = expected | changes
    table.upsert(make_df(spark, [(0, -1)], schema), version=11)
    assert_same_rows(table.read(), list(expected.items()))
    assert_same_rows(table.read(before=11), list(prev_expected.items()))
    assert len(table.runs.listing()) <= math.log2(len(expected))


def test_loading_one_line_writes_one_request(spark, tmp_path):
    table = RequestTable(spark, str(tmp_path))
    table.start_from(
        make_df(spark, [(n, "old", None, "/", 0) for n in range(2000)], REQUEST_SCHEMA)
    )
    table.load(
        make_df(spark, make_line_rows([LOG_LINE.format(1)], first_id=7), LINE_SCHEMA)
    )
    assert count_written_rows(tmp_path) == 2001
    assert_same_rows(
        table.requests.read().groupBy("host").count(), [("old", 1999), ("h1", 1)]
    )


@pytest.mark.parametrize(
    "name, line",
    [
        ("word_count", "w{0}"),
        ("subreddit_average", COMMENT_LINE),
        ("relative_score", COMMENT_LINE),
        ("log_correlation", LOG_LINE),
        ("hourly_traffic", LOG_LINE),
        ("hop_distances", "0: {0}"),
    ],
)
def test_single_row_batch_has_low_write_amplification(spark, tmp_path, name, line):
    job = upkeep.STREAMS[name](spark, str(tmp_path), *[0] * (name == "hop_distances"))
    for batch_id, keys in enumerate((range(2000), [77])):
        count_before = count_written_rows(tmp_path)
        lines = make_line_rows(
            map(line.format, keys), f"file-{batch_id}", 5000 * batch_id
        )
        job.apply(job.prepare(make_df(spark, lines, LINE_SCHEMA)), batch_id)
    assert count_before >= 2000 and 0 < count_written_rows(tmp_path) - count_before <= 3


@pytest.mark.parametrize("stop_at", [1, 2])
def test_interrupted_expiry_completes_on_next_run(
    spark, tmp_path, stop_before_commit, stop_at
):
    archive = RequestArchive(spark, str(tmp_path))
    archive.start_from(make_df(spark, REQUESTS, REQUEST_SCHEMA))
    with stop_before_commit(stop_at):
        archive.expire(datetime(2024, 5, 1, 12))
    assert archive.read().agg(F.sum("requests")).first()[0] == len(REQUESTS)

    archive.expire(datetime(2024, 5, 2, 12))
    assert sorted(archive.superseded()) == sorted(archive.free_superseded()) != []
    assert archive.superseded() == []
    day1, day2 = date(2024, 5, 1), date(2024, 5, 2)
    totals = [(None, "a", day1, 2, 10), (None, None, day2, 1, 0)]
    assert_same_rows(
        archive.read(), [*totals, (4, "a", day2, 1, 7), (5, "a", None, 1, 1)]
    )


def test_files_from_earlier_runs_are_listed_but_not_deleted(spark, tmp_path, capsys):
    warehouse_dir = write_warehouse(tmp_path / "house", stored_requests=REQUESTS)
    output = str(tmp_path / "archive")
    for cutoff in ("2024-04-01", "2024-05-02"):
        main(
            [
                "expire_requests",
                f"{warehouse_dir}/stored_requests.parquet",
                output,
                cutoff,
                "--free",
            ]
        )
    capsys.readouterr()
    main(["unused", output])
    (unused_dir,) = capsys.readouterr().out.split()[-1:]
    assert unused_dir in RequestArchive(spark, output).superseded()
    # All rows from the first run remain on disk, plus the two in the rewritten daily partition.
    assert count_written_rows(tmp_path / "archive" / "requests") == len(REQUESTS) + 2
