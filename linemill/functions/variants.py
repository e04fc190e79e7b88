"""Type-aware extraction of top-level fields from JSON parsed as a variant."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_extract,
    schema_of_variant,
    substring_index,
    try_variant_get,
    when,
)

PADDED_INTEGER_PATTERN = r"(?U)\A\s*([+-]?[0-9]+)\s*\z"


def field_type(document: Column, name: str) -> Column:
    """Return a field's type, such as `STRING`, `BIGINT` or `DECIMAL(p,s)`.

    The result is `VOID` for a JSON null, and null if the field is missing.
    """
    return schema_of_variant(try_variant_get(document, f"$.{name}", "variant"))


def coerced_field(document: Column, name: str, data_type: str) -> Column:
    """Cast a field to `data_type` regardless of its JSON type; return null if the cast fails."""
    return try_variant_get(document, f"$.{name}", data_type)


def string_field(document: Column, name: str) -> Column:
    """Return a field if it is a JSON string, otherwise null."""
    return when(
        field_type(document, name) == "STRING", coerced_field(document, name, "string")
    )


def integer_field(document: Column, name: str) -> Column:
    """Return a field if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(
        field_type(document, name) == "BIGINT", coerced_field(document, name, "bigint")
    )


def coerced_integer(document: Column, name: str) -> Column:
    """Coerce a field to an integer, or return null if that is not possible.

    Numbers are truncated toward zero, booleans become 1 or 0, and integer strings are parsed.
    """
    digits = regexp_extract(
        coerced_field(document, name, "string"), PADDED_INTEGER_PATTERN, 1
    )
    from_string = when(
        field_type(document, name) == "STRING", digits.try_cast("bigint")
    )
    return from_string.otherwise(coerced_field(document, name, "bigint"))


def is_name_field(document: Column, name: str) -> Column:
    """Return whether a field is a valid name (string, number or JSON null); null if missing."""
    base_type = substring_index(field_type(document, name), "(", 1)
    return base_type.isin("STRING", "BIGINT", "DECIMAL", "DOUBLE", "VOID")
