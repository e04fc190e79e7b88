"""Parse whitespace-delimited hourly wiki page counts: `hour_key lang title views bytes`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, size, when

from linemill.functions.numbers import integer
from linemill.functions.text import fields
from linemill.operators.rows import compute_once

FIELD_NAMES = ("hour_key", "lang", "title", "views", "bytes")


def parse_pagecounts(lines: DataFrame) -> DataFrame:
    """Add the five parsed fields and `reason`. Only `views` is cast; extra fields are ignored."""
    columns = {name: get("_fields", index) for index, name in enumerate(FIELD_NAMES)}
    columns["views"] = integer(columns["views"])
    has_missing_fields = size("_fields") < len(FIELD_NAMES)
    columns["reason"] = when(has_missing_fields, "fewer than five fields").when(
        columns["views"].isNull(), "views is no 64-bit integer"
    )
    return (
        compute_once(lines, "_fields", fields("line"))
        .withColumns(columns)
        .drop("_fields")
    )
