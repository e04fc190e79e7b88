"""Tests for shuffle volume and edge cases in WidestRanges updates. All readings are synthetic."""

from pyspark.sql.functions import lit

from linemill.loads.weather import READING_SCHEMA, WidestRanges
from tests.support import assert_same_rows, make_df, shuffle_writes


def test_update_shuffles_one_row_per_station_day_to_find_widest_ranges(spark, tmp_path):
    readings = [
        (f"S{n}", "20240101", observation, value, None)
        for n in range(5_000)
        for observation, value in (("TMAX", n), ("TMIN", -1))
    ]
    report = WidestRanges(spark, str(tmp_path))
    with shuffle_writes(spark) as shuffle_metrics:
        report.update(make_df(spark, readings, READING_SCHEMA), lit("first"))
    assert_same_rows(report.widest.read(), [("20240101", "S4999", 500.0, "first")])
    # Each reading is also shuffled once when it is written to its weekly partition.
    assert shuffle_metrics["rows"] < 1.6 * len(readings)


def test_ties_duplicates_and_edge_case_readings_across_batches(
    spark, either_join, tmp_path
):
    report = WidestRanges(spark, str(tmp_path))

    def load_batch(name, readings):
        report.update(make_df(spark, readings, READING_SCHEMA), lit(name))
        return report.widest.read()

    day = "20240101"
    first_batch = [
        ("A", day, "TMAX", 50),
        ("A", day, "TMAX", 50),
        ("A", day, "TMAX", 40),
    ]
    first_batch += [
        ("A", day, "TMIN", 0),
        ("A", day, "TMIN", -90, "X"),
        ("A", day, "TMIN", None),
    ]
    first_batch += [
        ("B", day, "TMAX", 60),
        (None, day, "TMAX", 900),
        (None, day, "TMIN", 0),
    ]
    first_batch += [
        ("A", None, "TMAX", 900),
        ("A", None, "TMIN", 0),
        ("A", "20240102", "TMAX", 7),
    ]
    first_batch += [
        ("A", "someday", "TMAX", -(2**31)),
        ("A", "someday", "TMIN", 2**31 - 1),
    ]
    extreme_row = ("someday", "A", (1 - 2**32) / 10, "first")
    assert_same_rows(
        load_batch("first", first_batch), [extreme_row, *[(day, "A", 5.0, "first")] * 2]
    )

    late_batch = [
        ("A", day, "TMIN", 0),
        ("B", day, "TMIN", 10),
        ("C", day, "TMIN", -500),
    ]
    expected = [extreme_row, *[(day, "A", 5.0, "late")] * 4, (day, "B", 5.0, "late")]
    assert_same_rows(load_batch("late", late_batch), expected)
    assert_same_rows(load_batch("empty", []), expected)
