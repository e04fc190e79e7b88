"""Text sinks. Given a sort order, output is globally sorted across part files in name order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, split, transform
from pyspark.sql.types import StructType

from linemill.functions.text import to_tsv_line, unescaped
from linemill.storage import files

# Escape quotes by doubling and preserve whitespace so values round-trip through the weather reader.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_tsv(df: DataFrame, path: str, order_by: Sequence[Column | str] = ()) -> None:
    """Write one line of tab-separated fields per row. Fails if `path` exists."""
    write_lines(df, to_tsv_line(*df.columns), path, order_by)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_tsv`, treating empty fields as null."""
    values = transform(split("value", "\t"), unescaped)
    fields_df = spark.read.text(path).select(values.alias("fields"))
    columns = (
        nullif(col("fields")[index], lit("")).cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    )
    return fields_df.select(*columns)


def write_lines(
    df: DataFrame, line: Column, path: str, order_by: Sequence[Column | str] = ()
) -> None:
    """Write the `line` expression as text for each row. Fails if `path` exists."""
    files.require_absent(df.sparkSession, path)
    _apply_ordering(df, order_by).select(line.cast("string")).write.text(path)


def replace_csv(
    df: DataFrame, path: str, order_by: Sequence[Column | str] = ()
) -> None:
    """Write headerless CSV to a staging directory, then replace `path` with it."""
    with files.replacing(df.sparkSession, path) as staging_path:
        _apply_ordering(df, order_by).write.options(**CSV_OPTIONS).csv(staging_path)


def _apply_ordering(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return df.orderBy(*order_by) if order_by else df
