from collections import Counter
from itertools import accumulate, groupby

import pytest
from hypothesis import HealthCheck, example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    lit,
    md5,
    repeat,
    spark_partition_id,
)

from linemill.operators.joins import (
    RepeatedJoin,
    skew_aware_join,
    fits_broadcast,
    join_on,
)
from linemill.operators.ordering import with_running_totals, with_previous
from linemill.operators.ranking import (
    get_max_row_per_group,
    leaders,
    get_top_n_per_group,
)
from linemill.operators.rows import compute_once, repeat_rows
from linemill.storage.scratch import Sized, store
from tests.support import assert_same_rows, make_df, get_physical_plan

few_examples = hypothesis_settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
keyed_values = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "a", "z", None]), st.integers(-9, 9)),
    max_size=60,
)
SKEWED_PAIRS = [("hot", i % 7) for i in range(50)] + [("a", 1), (None, 2), (None, 3)]


def make_skewed_df(spark, num_rows=60_000):
    """Build a DataFrame where a third of the rows have key 0 and the rest have unique keys."""
    return spark.range(num_rows).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_sorted_groups(pairs):
    rows = [(key, position, value) for position, (key, value) in enumerate(pairs)]
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return rows, [
        list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_regular_join(spark, either_join, how):
    keys = ["hot"] * 40 + [None] * 30 + ["lonely"] * 30 + [f"k{i}" for i in range(60)]
    left_df = make_df(spark, list(enumerate(keys)), "id int, key string").select(
        "key", "id"
    )
    right_df = make_df(
        spark, [("hot", 1), ("hot", 2), (None, 3), ("k7", 4)], "key string, value int"
    )
    assert_same_rows(
        skew_aware_join(left_df, right_df, ["key"], how, null_safe=True),
        join_on(left_df, right_df, ["key"], how, null_safe=True),
    )


def test_skew_aware_join_spreads_hot_key_across_partitions(
    spark, as_if_large, settings
):
    settings("spark.sql.shuffle.partitions", "32")
    left_df = make_skewed_df(spark)
    right_df = spark.range(60_000).toDF("key")
    assert largest_partition_share(left_df.join(right_df, "key")) > 1 / 3
    assert largest_partition_share(skew_aware_join(left_df, right_df, ["key"])) < 2 / 32


def test_skew_aware_join_spreads_duplicate_rows_across_partitions(
    spark, as_if_large, settings
):
    settings("spark.sql.shuffle.partitions", "32")
    duplicates_df = spark.range(64_000, numPartitions=64).selectExpr(
        "id div 1000000 AS key"
    )
    joined_df = skew_aware_join(duplicates_df, spark.range(10).toDF("key"), ["key"])
    assert largest_partition_share(joined_df) < 1 / 8


def test_broadcast_threshold_uses_bytes_not_row_count(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "1MB")
    assert fits_broadcast(store(spark.range(10_000)))
    assert not fits_broadcast(
        store(spark.range(3).select(repeat(lit("x"), 10**6).alias("x")))
    )
    assert not fits_broadcast(
        store(spark.range(3).select(array_repeat("id", 10**5).alias("x")))
    )


def test_repeated_join_shuffles_only_changing_side(spark, as_if_large):
    right = Sized.of_numbers(spark.range(100).toDF("key"), 100)
    with RepeatedJoin(make_skewed_df(spark, 300), ["key"]) as repeated_join:
        joined_df = repeated_join.join(right)
        assert get_physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert joined_df.count() == 100 + 66
    assert "InMemoryTableScan" not in get_physical_plan(joined_df.select("key"))


@few_examples
@given(pairs=keyed_values)
@example(pairs=SKEWED_PAIRS)
def test_running_totals_continue_across_blocks(spark, as_if_large, pairs):
    rows, groups = make_sorted_groups(pairs)
    expected = [
        (*row, row_number, total)
        for group in groups
        for row_number, (row, total) in enumerate(
            zip(group, accumulate(r[2] for r in group)), 1
        )
    ]
    df = make_df(spark, rows, "key string, position int, value int")
    totals_df = with_running_totals(
        df, ["key"], ["position"], number=lit(1), total=col("value")
    )
    assert_same_rows(totals_df, expected)


@few_examples
@given(pairs=keyed_values)
@example(pairs=SKEWED_PAIRS)
def test_with_previous_lags_across_blocks(spark, as_if_large, pairs):
    rows, groups = make_sorted_groups(pairs)
    expected = [
        (row[1], prev_row[2] if prev_row else None)
        for group in groups
        for prev_row, row in zip([None, *group], group)
    ]
    df = make_df(spark, rows, "key string, position int, value int")
    lagged_df = with_previous(df, ["key"], ["position"], ["value"])
    assert_same_rows(lagged_df.select("position", "previous.value"), expected)


def test_row_numbering_spreads_single_group_across_partitions(
    spark, as_if_large, settings
):
    settings("spark.sql.shuffle.partitions", "32")
    numbered_df = with_running_totals(spark.range(60_000), [], ["id"], number=lit(1))
    assert largest_partition_share(numbered_df.filter("number = id + 1")) < 2 / 32


def test_top_rows_per_group(spark):
    rows = [("a", 7, "x"), ("a", 7, "y"), ("a", 1, "z"), ("b", None, "x")]
    df = make_df(spark, rows, "key string, score int, name string")
    assert_same_rows(leaders(df, ["key"], "score"), rows[:2])
    assert_same_rows(
        get_max_row_per_group(df, ["key"], ["score", "name"]), [rows[1], rows[3]]
    )
    ranked_df = get_top_n_per_group(df, ["key"], [desc("name")], 2)
    assert_same_rows(ranked_df, [(*rows[2], 1), (*rows[1], 2), (*rows[3], 1)])


@pytest.mark.parametrize("in_place", [0, 10])
def test_rows_are_repeated_in_chunks(spark, in_place):
    counts = {"one": 1, "exact": 10, "over": 11, "many": 205}
    df = make_df(spark, list(counts.items()), "name string, copies bigint")
    repeated_df = repeat_rows(df, "copies", in_place, piece=10)
    assert Counter(row.name for row in repeated_df.collect()) == counts


def test_repeat_rows_spreads_copies_across_partitions(spark):
    df = make_df(spark, [("only", 10_000)], "name string, copies bigint")
    assert largest_partition_share(repeat_rows(df, "copies", piece=10)) < 1 / 3


def test_compute_once_prevents_inlining_into_filters(spark):
    df = compute_once(spark.range(9), "digest", md5(col("id").cast("string")))
    assert (
        get_physical_plan(df.filter("digest > '1' AND digest < 'f'")).count("md5") == 1
    )
