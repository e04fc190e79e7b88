"""Parse forum comments stored as one JSON object per line.

A line can be validated in two parse modes:

* **strict**: `subreddit` is a JSON string and `score` is a JSON integer that fits in 32 bits;
* **coerced**: `subreddit` and `author` are present as a string, number or null, and `score` can be
  cast to a 64-bit integer. Fractions are truncated toward zero, booleans map to 1 and 0, and a
  string must contain an integer.

Numeric values in name fields are normalized: `2.0` becomes `2`, and `1e3` becomes `1000.0`.
Objects with duplicate keys are invalid, and trailing text after the object is ignored.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_parse_json, when

from linemill.functions.variants import (
    coerced_field,
    coerced_integer,
    field_type,
    integer_field,
    is_name_field,
    string_field,
)
from linemill.operators.rows import compute_once

ParseMode = Literal["strict", "coerced", "either"]


def parse_comments(lines: DataFrame, reading: ParseMode = "either") -> DataFrame:
    """Add the parsed comment fields, the `strict_ok` and `coerced_ok` flags, and `reason`.

    `subreddit`, `author` and `score` are coerced. `author_name`, `body`, `comment_id`, `parent_id`
    and `created_utc` are null unless they have the expected JSON type.
    """
    document = col("_document")
    has_subreddit = is_name_field(document, "subreddit")
    has_author = is_name_field(document, "author")
    score = col("score")
    strict_ok = coalesce(
        (field_type(document, "subreddit") == "STRING")
        & (field_type(document, "score") == "BIGINT")
        & score.between(-(2**31), 2**31 - 1),
        lit(False),
    )
    coerced_ok = coalesce(has_subreddit & has_author & score.isNotNull(), lit(False))
    valid_by_mode = {
        "strict": strict_ok,
        "coerced": coerced_ok,
        "either": strict_ok | coerced_ok,
    }
    reject_reason = (
        when(document.isNull(), "not valid JSON")
        .when(score.isNull(), "no usable score")
        .otherwise("a field is missing or has the wrong type")
    )
    columns = {
        "subreddit": when(
            has_subreddit, coerced_field(document, "subreddit", "string")
        ),
        "author": when(has_author, coerced_field(document, "author", "string")),
        "strict_ok": strict_ok,
        "coerced_ok": coerced_ok,
        "author_name": string_field(document, "author"),
        "body": string_field(document, "body"),
        "comment_id": string_field(document, "id"),
        "parent_id": string_field(document, "parent_id"),
        "created_utc": integer_field(document, "created_utc"),
        "reason": when(~valid_by_mode[reading], reject_reason),
    }
    documents_df = compute_once(lines, "_document", try_parse_json("line"))
    documents_df = compute_once(
        documents_df, "score", coerced_integer(document, "score")
    )
    return documents_df.withColumns(columns).drop("_document")
