"""Helpers for building small inputs and comparing results."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linemill.sources.lines import LINE_SCHEMA
from linemill.sources.warehouse import SCHEMAS

# Exercise large-data query plans by disabling automatic broadcasts and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}
DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema: str):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_line_rows(lines, file_name="input.txt", first_id=1):
    """Build rows matching LINE_SCHEMA, with consecutive IDs starting at `first_id`."""
    return [(first_id + index, file_name, line) for index, line in enumerate(lines)]


def make_lines_df(spark, lines):
    return make_df(spark, make_line_rows(lines), LINE_SCHEMA)


def write_warehouse(warehouse_dir: Path, **tables) -> str:
    """Write the warehouse tables as Parquet and return the directory. Omitted tables are empty."""
    warehouse_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            warehouse_dir / f"{name}.parquet",
        )
    return str(warehouse_dir)


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df) -> str:
    """Return the physical plan before AQE reoptimizes it."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffle_writes(spark):
    """Yield a Counter of the block's shuffle write `rows` and `bytes`, populated on exit."""
    sc, metrics = spark.sparkContext, Counter()
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Stage info may be missing: Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage_id):
            attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=attempt.shuffleWriteRecords(), bytes=attempt.shuffleWriteBytes()
            )


def read_output_lines(output_dir: Path) -> list[str]:
    """Read all lines from a text output directory in part-file order."""
    parts = sorted(output_dir.glob("part-*"))
    return [line for part in parts for line in part.read_text().split("\n")[:-1]]


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or row lists are equal as multisets, within float tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, query: str, warehouse_dir) -> None:
    """Assert that column names, types and rows match a DuckDB query over the warehouse."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{warehouse_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(query)
        types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        columns = list(zip(expected.columns, types))
        assert df.dtypes == columns, f"{df.dtypes} instead of {columns}"
        assert_same_rows(df, expected.fetchall())


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]
