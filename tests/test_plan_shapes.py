"""Check physical plans for what drives cost at scale: scans, parsing, shuffles and columns read."""

import re

import pytest

from linemill.plans import catalog
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, data_dir, settings):
    settings("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_physical_plan(
        catalog.get_queries()[name](spark, str(data_dir / "sf0.001"))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("word_count", 1),
        ("subreddit_average", 1),
        ("popular_pages", 1),
        ("log_correlation", 1),
        ("table_correlation", 1),
        ("approx_vocabulary_size", 2),
        ("daily_top_pages", 2),
        ("language_traffic_totals", 2),
        ("host_sessions", 2),
        ("node_degrees", 2),
        ("station_temperature_correlation", 3),
        ("temp_range_df", 4),
        ("temp_range_sql", 4),
    ],
)
def test_plan_has_single_scan_and_no_joins(plan, name, shuffles):
    plan_text = plan(name)
    assert plan_text.count("FileScan") == 1
    assert plan_text.count("Exchange hashpartitioning") <= shuffles
    assert not re.search("Join|Cartesian|Python", plan_text)
    assert "partial_" in plan_text.rsplit("Exchange", 1)[1]


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("subreddit_average", "parseJson"),
        ("popular_pages", "regexp_extract_all"),
        ("temp_range_df", "from_csv"),
        ("log_correlation", "HTTP"),
    ],
)
def test_each_line_is_parsed_once(plan, name, parser):
    assert plan(name).count(parser) == 1


def test_column_pruning_and_predicate_pushdown(plan):
    assert "ReadSchema: struct<line:string>" in plan("word_count")
    plan_text = plan("table_correlation")
    assert "ReadSchema: struct<host:string,bytes:bigint>" in plan_text
    assert "PushedFilters: [IsNotNull(host)]" in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "temp_range_df",
        "temp_range_sql",
        "daily_top_pages",
        "subreddit_distinctive_words",
    ],
)
def test_ranking_uses_partial_window_group_limit(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


def test_means_are_broadcast_only_below_threshold(plan, settings):
    assert "SortMergeJoin" not in plan("relative_score")
    settings("spark.sql.autoBroadcastJoinThreshold", "100b")
    assert re.search(r"SortMergeJoin .*_salt", plan("relative_score"))
