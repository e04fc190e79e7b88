"""Tokenize text into words and fields, and serialize fields as TSV lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
)

# A word is a sequence of characters other than ASCII punctuation and ASCII whitespace.
WORD_PATTERN = r"[^\p{Punct}\s]+"
# A field is a sequence of characters other than Unicode whitespace.
FIELD_PATTERN = r"(?U)\S+"
# Escape sequences for characters that would corrupt a TSV line.
TSV_ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, in order. Accents and curly quotes do not split words."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def fields(line: Column | str) -> Column:
    """Split a line on whitespace into non-empty fields."""
    return regexp_extract_all(line, lit(FIELD_PATTERN), 0)


def strip_query_string(path: Column | str) -> Column:
    """Remove the query string from a request path."""
    return substring_index(path, "?", 1)


def to_tsv_line(*column_names: str) -> Column:
    """Serialize the named columns as a TSV line, writing nulls as empty fields."""
    return concat_ws("\t", *(_tsv_field(name) for name in column_names))


def unescaped(field: Column) -> Column:
    """Unescape a field written by `to_tsv_line`."""

    def unescape_segment(segment: Column) -> Column:
        for character, escape in TSV_ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    # Split on escaped backslashes first, so every remaining backslash starts another escape.
    return array_join(transform(split(field, r"\\\\"), unescape_segment), "\\")


def _tsv_field(column_name: str) -> Column:
    text = col(column_name).cast("string")
    for character, escape in TSV_ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return coalesce(text, lit(""))
