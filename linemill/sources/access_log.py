"""Parser for web server logs in Common Log Format, for example:

host.example - - [06/Jun/2024:08:43:41 -0400] "GET /index.html HTTP/1.1" 200 6039
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, split, substr, when

from linemill.operators.rows import compute_once

# Matches an anonymous request with a numeric response size: host, timestamp and UTC offset, method,
# path, protocol, status and bytes. Anchored to the full line.
REQUEST_LINE = (
    r'\A\S+ - - \[\S+ [+-][0-9]+\] "[A-Z]+ \S+ HTTP/[0-9][.][0-9]" [0-9]+ [0-9]+\z'
)

# Field indices after splitting a matching line on spaces.
HOST, TIME, PATH, BYTES = 0, 3, 6, 9


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse log lines, adding `host`, `datetime` (unvalidated string), `path`, `bytes` and `reason`.

    Fields in a matching line contain no spaces, so one regex match and one split replace a separate
    regex extraction per field.
    """
    parts = col("_parts")
    response_size = parts[BYTES].try_cast("bigint")
    columns = {
        "host": parts[HOST],
        "datetime": substr(parts[TIME], lit(2)),
        "path": parts[PATH],
        "bytes": response_size,
        "reason": when(parts.isNull(), "not a request in Common Log Format").when(
            response_size.isNull(), "bytes exceeds 64 bits"
        ),
    }
    split_expr = when(col("line").rlike(REQUEST_LINE), split("line", " "))
    return compute_once(lines, "_parts", split_expr).withColumns(columns).drop("_parts")
