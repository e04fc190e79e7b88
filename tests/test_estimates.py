"""Compare approximate queries with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr, when

from linemill.analyses import traffic, words
from linemill.functions.text import words as words_of
from linemill.plans import comments, steps, text, weblogs
from linemill.sources import warehouse
from linemill.sources.external import REQUEST_SCHEMA
from tests.awkward_data import generate_edge_case_tables
from tests.support import assert_same_rows, make_df, write_warehouse


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    tables = generate_edge_case_tables() if request.param == "awkward" else {}
    return write_warehouse(tmp_path_factory.mktemp(request.param), **tables)


def get_values_by_day(spark, folder, column) -> dict:
    values_by_day = defaultdict(list)
    for row in warehouse.stored_requests(spark, folder).collect():
        if row.datetime is not None and row[column] is not None:
            values_by_day[row.datetime.date()].append(row[column])
    return dict(values_by_day)


def assert_frequent_words(lines_df):
    counts = Counter(dict(words.word_counts(lines_df).collect()))
    total = counts.total()
    estimates = words.frequent_words(lines_df).collect()
    assert {row.word for row in estimates} >= {
        w for w in counts if counts[w] * 1_000 >= total
    }
    for word, estimate, total_words in estimates:
        assert total_words == total
        assert counts[word] >= total / 2_000 >= abs(estimate - counts[word])


def test_vocabulary_sizes(spark, folder):
    words_by_file = defaultdict(list, {None: []})
    lines_df = warehouse.text(spark, folder)
    for file_name, line_words in lines_df.select(
        "file_name", words_of("line")
    ).collect():
        words_by_file[file_name] += line_words
        words_by_file[None] += line_words
    rows = text.approx_vocabulary_size(spark, folder).collect()
    assert Counter(row.file_name for row in rows) == Counter(words_by_file.keys())
    for file_name, word_count, distinct_count in rows:
        assert word_count == len(words_by_file[file_name])
        assert distinct_count == pytest.approx(
            len(set(words_by_file[file_name])), rel=0.03
        )


def test_frequent_words(spark, folder):
    assert_frequent_words(warehouse.text(spark, folder))


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    row_id = col("id")
    word = (
        when(row_id % 1_000 == 1, "borderline")
        .when(row_id % 2_500 == 2, "rare")
        .when(row_id % 3 == 0, "hot")
        .otherwise(row_id.cast("string"))
    )
    assert_frequent_words(spark.range(200_000).select(word.alias("line")))


def test_distinct_hosts(spark, folder):
    hosts = get_values_by_day(spark, folder, "host")

    def count_hosts(first_day, num_days):
        days = (first_day + timedelta(offset) for offset in range(num_days))
        return pytest.approx(
            len({host for day in days for host in hosts.get(day, [])}), rel=0.03
        )

    daily_rows = weblogs.approx_distinct_hosts(spark, folder).collect()
    assert sorted(row.day for row in daily_rows) == sorted(hosts)
    for day, *metrics in daily_rows:
        assert metrics == [
            len(hosts[day]),
            count_hosts(day, 1),
            count_hosts(day - timedelta(6), 7),
        ]
    weekly_rows = weblogs.approx_weekly_hosts(spark, folder).collect()
    assert sum(row.requests for row in weekly_rows) == sum(map(len, hosts.values()))
    assert all(row.hosts == count_hosts(row.period_start, 7) for row in weekly_rows)


def test_host_sketches_merge_across_loads(spark, tmp_path):
    noon = datetime(2024, 5, 1, 12)
    for hosts in (["a", ""], ["a", "b"]):
        requests_df = make_df(
            spark, [(1, host, noon, "/", 0) for host in hosts], REQUEST_SCHEMA
        )
        sketches_df = traffic.save_host_sketches(
            requests_df, str(tmp_path / "sketches")
        )
    assert_same_rows(
        traffic.trailing_distinct_hosts(sketches_df), [(noon.date(), 4, 3, 3)]
    )


def assert_quantiles(row, sizes):
    sizes = sorted(sizes)
    rank_tolerance = 0.002 * len(sizes) + 1
    assert row.requests == len(sizes)
    for name, quantile in traffic.SIZE_QUANTILES.items():
        min_rank = bisect_left(sizes, row[name]) + 1
        max_rank = bisect_right(sizes, row[name])
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(sizes)
            <= max_rank + rank_tolerance
        )


def test_response_size_quantiles(spark, folder):
    sizes_by_day = get_values_by_day(spark, folder, "bytes")
    rows = weblogs.approx_response_size_quantiles(spark, folder).collect()
    assert sorted(row.day for row in rows) == sorted(sizes_by_day)
    for row in rows:
        assert_quantiles(row, sizes_by_day[row.day])


def test_quantiles_for_high_volume_day_with_sizes_beyond_double_precision(spark):
    min_size, count = 2**60 + 1, 300_000
    noon = expr("TIMESTAMP_NTZ '2024-05-01 12:00:00'")
    df = (
        spark.range(min_size, min_size + 2 * count, 2)
        .toDF("bytes")
        .withColumn("datetime", noon)
    )
    (row,) = traffic.response_size_quantiles(df).collect()
    assert_quantiles(row, range(min_size, min_size + 2 * count, 2))


def test_relative_score_percentiles(spark, folder):
    estimated_df = comments.approx_relative_score_percentile(spark, folder)
    exact_df = steps.comments_with_means(spark, folder).select(
        "line_id", "relative_score"
    )
    assert_same_rows(estimated_df.drop("percentile"), exact_df)
    rows = sorted(estimated_df.select("relative_score", "percentile").collect())
    scores = [row[0] for row in rows]
    percentiles = [row[1] for row in rows]
    assert percentiles == sorted(percentiles)
    for score, percentile in rows:
        min_rank = bisect_left(scores, score)
        max_rank = bisect_right(scores, score)
        assert (
            min_rank / len(rows) - 0.003 <= percentile <= max_rank / len(rows) + 0.003
        )
