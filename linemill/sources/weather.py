"""Parse daily weather station readings from headerless CSV.

Parsing is permissive: empty or missing fields become null, extra fields are ignored, whitespace is
preserved, and a `value` that is not a 32-bit integer becomes null. Temperatures are in tenths of a
degree and precipitation in tenths of a millimetre. A `qflag` marks a failed quality check.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    get,
    lit,
    nullif,
    regexp_extract,
    split,
    trim,
    when,
)
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from linemill.functions.numbers import integer
from linemill.operators.rows import compute_once
from linemill.sources.lines import get_accepted_rows, read_text_lines

# Field names in file order. The short format ends after the quality flag.
FIELD_NAMES = (
    "station",
    "date",
    "observation",
    "value",
    "mflag",
    "qflag",
    "sflag",
    "obstime",
)
FULL_SCHEMA = StructType(
    [
        StructField(name, IntegerType() if name == "value" else StringType())
        for name in FIELD_NAMES
    ]
)
SHORT_SCHEMA = FULL_SCHEMA[:6]

# Matches one field and its delimiter. Quotes are escaped by doubling; backslashes are literal.
CSV_FIELD = r'(?:"[^"]*+")*+[^,]*+,?'
CSV_OPTIONS = {"escape": '"'}


def read_weather_csv(
    spark: SparkSession, path: str, schema: StructType = FULL_SCHEMA
) -> DataFrame:
    """Read weather readings from a CSV file, directory or glob."""
    return get_accepted_rows(
        parse_weather(read_text_lines(spark, path), schema)
    ).select(*schema.names)


def parse_weather(lines: DataFrame, schema: StructType = FULL_SCHEMA) -> DataFrame:
    """Add the columns in `schema` and a `reason` column, which is set only for blank lines.

    Most lines have no quotes and are split on commas. The rest go through Spark's CSV parser,
    with extra fields removed first because a few thousand of them would fail the job.
    """
    line = col("line")
    truncated_line = regexp_extract(line, rf"\A(?:{CSV_FIELD}){{1,{len(schema)}}}", 0)
    string_schema = ", ".join(f"{name} string" for name in schema.names)
    csv_struct = when(
        line.contains('"'), from_csv(truncated_line, string_schema, CSV_OPTIONS)
    )
    records_df = compute_once(lines, "_quoted", csv_struct)
    records_df = compute_once(records_df, "_plain", split(line, ",", len(schema) + 1))

    columns = {}
    for index, field in enumerate(schema):
        unquoted = nullif(get("_plain", index), lit(""))
        text = when(col("_quoted").isNull(), unquoted).otherwise(
            col("_quoted")[field.name]
        )
        columns[field.name] = (
            integer(text, "int") if field.dataType == IntegerType() else text
        )
    columns["reason"] = when(trim(line) == "", "blank line")
    return records_df.withColumns(columns).drop("_quoted", "_plain")


def require_fields(parsed_df: DataFrame, *field_names: str) -> DataFrame:
    """Mark rows as rejected if any required field is null, preserving any existing `reason`."""
    null_reasons = (when(col(name).isNull(), f"no {name}") for name in field_names)
    return parsed_df.withColumn("reason", coalesce("reason", *null_reasons))
