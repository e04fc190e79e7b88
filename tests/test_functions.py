from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from linemill.functions import numbers, statistics, text, times
from tests.support import make_df


def evaluate(spark, column_fn, cases: dict) -> dict:
    input_df = make_df(spark, [(value,) for value in cases], "value string")
    return dict(input_df.select("value", column_fn(col("value"))).collect())


def test_words_split_on_ascii_punctuation_and_whitespace_only(spark):
    cases = {
        "Hello, hello  WORLD!": ["hello", "hello", "world"],
        "don't stop_me-now": ["don", "t", "stop", "me", "now"],
        "...3.14 Élan élan—vital": ["3", "14", "élan", "élan—vital"],
        "a\vb\fc\u00a0d": ["a", "b", "c\u00a0d"],
        "ΟΔΟΣ İ": "ΟΔΟΣ İ".lower().split(),
        "": [],
        None: None,
    }
    assert evaluate(spark, text.words, cases) == cases


def test_fields_split_on_unicode_whitespace(spark):
    cases = {
        " a\t\u00a0b\u2003c,d\u0085": ["a", "b", "c,d"],
        "a\u200bb": ["a\u200bb"],
        "  ": [],
    }
    assert evaluate(spark, text.fields, cases) == cases


def test_tsv_line_escapes_delimiters_and_keeps_null_fields(spark):
    df = make_df(spark, [(1.5, None, "a\tb\nc")], "x double, y string, z string")
    assert df.select(text.to_tsv_line("x", "y", "z")).first()[0] == "1.5\t\ta\\tb\\nc"


def test_integer_accepts_only_optional_sign_and_ascii_digits(spark):
    cases = {"007": 7, "+5": 5, "-9223372036854775808": -(2**63)}
    cases |= dict.fromkeys(
        ["9223372036854775808", " 1", "1\u2028", "2.0", "1e3", "٣", "-", ""]
    )
    assert evaluate(spark, numbers.integer, cases) == cases


def test_fractions_sort_exactly_beyond_double_precision(spark):
    n = 10**15
    fractions = [(n, n + 1), (n - 1, n), (1, 3), (n + 1, n + 2), (5, 5), (0, 9)]
    assert n / (n + 1) == (n - 1) / n
    sort_keys = numbers.fraction_sort_keys(col("top"), col("bottom"))
    actual = (
        make_df(spark, fractions, "top bigint, bottom bigint")
        .orderBy(*sort_keys)
        .collect()
    )
    assert [tuple(row) for row in actual] == sorted(
        fractions, key=lambda pair: Fraction(*pair)
    )


def test_compact_date_rejects_invalid_dates(spark):
    cases = {"20240229": date(2024, 2, 29)}
    cases |= dict.fromkeys(
        ["20230229", "20241301", "00000101", "2024-03-05", "202403051", ""]
    )
    assert evaluate(spark, times.compact_date, cases) == cases


def test_hour_start_accepts_only_valid_whole_hours(spark):
    cases = {"20240310-020000": datetime(2024, 3, 10, 2)}
    cases |= dict.fromkeys(
        ["20240310-240000", "20240310-023000", "20240230-000000", "x"]
    )
    assert evaluate(spark, times.hour_start, cases) == cases


def test_log_time_rejects_invalid_timestamps(spark):
    cases = {"10/Mar/2024:02:30:59": datetime(2024, 3, 10, 2, 30, 59)}
    cases |= dict.fromkeys(
        [
            "31/Jun/2024:00:00:00",
            "01/Jun/2024:23:59:60",
            "01/Jun/2024:24:00:00",
            "01/Mai/2024:00:00:00",
            "1/Jun/2024:00:00:00",
        ]
    )
    assert evaluate(spark, times.log_time, cases) == cases


@pytest.mark.parametrize(
    ("points", "r"),
    [
        ([(1, 100), (2, 300), (3, 200)], pytest.approx(0.5)),
        ([(1, 100), (2, 300), (3, 200), (None, 9), (50, None)], pytest.approx(0.5)),
        ([(x, 10**15 + 1) for x in range(49)], None),
        ([(1, 1)], None),
        ([], None),
    ],
)
def test_pearson(spark, points, r):
    points_df = make_df(spark, points, "x bigint, y bigint").repartition(3)
    assert points_df.agg(statistics.pearson(col("x"), col("y"))).first()[0] == r
