"""Parse directed graph adjacency lists: `node: n1 n2 ...`, with one or more lines per node."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    exists,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    replace,
    size,
    when,
)

from linemill.operators.rows import compute_once

ADJACENCY_FILE = "links-simple-sorted.txt"

# Integers separated by Unicode whitespace. Colons are allowed anywhere in the first token only.
ADJACENCY_LINE = r"(?U)\A\s*+:*+[+-]?:*+[0-9][0-9:]*+(?:\s++[+-]?[0-9]++)*+\s*+\z"
NUMBER = r"[+-]?[0-9]+"


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Add `node`, `neighbors` (in input order, including duplicates) and `reason` columns.

    The whole line is rejected if any token is not a valid 64-bit integer.
    """
    tokens = regexp_extract_all(replace("line", lit(":")), lit(NUMBER), 0)
    parsed_ids = when(
        col("line").rlike(ADJACENCY_LINE), tokens.try_cast("array<bigint>")
    )
    ids = col("_ids")
    columns = {
        "node": ids[0],
        "neighbors": F.slice(ids, 2, size(ids)),
        "reason": when(ids.isNull(), "not a list of integers").when(
            exists(ids, isnull), "an id exceeds 64 bits"
        ),
    }
    return compute_once(lines, "_ids", parsed_ids).withColumns(columns).drop("_ids")


def explode_links(adjacency_df: DataFrame) -> DataFrame:
    """Return one (`src`, `dst`) row per edge, including duplicates and self-loops."""
    return adjacency_df.select(
        col("node").alias("src"), explode("neighbors").alias("dst")
    )


def format_adjacency_line(node_col: str, neighbors_col: str) -> Column:
    """Format a node and its neighbor array as a line that `parse_adjacency` can parse."""
    prefix = concat(col(node_col).cast("string"), lit(":"))
    return concat_ws(" ", prefix, col(neighbors_col).cast("array<string>"))
