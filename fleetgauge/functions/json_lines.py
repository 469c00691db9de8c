"""Strict JSON Lines parsing: each line must contain exactly one JSON object."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, column

BLANK = "blank"
CORRUPT = "corrupt"
PARSED = "parsed"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized per process so that an input line cannot end parsing early by spoofing the sentinel.
_END_SENTINEL = f"end_{secrets.token_hex(12)}"


def parse_with_sentinel(line: ColumnOrName, fields: str | None) -> Column:
    """Parse a line as the first element of a two-element array that ends with a sentinel.

    On its own, ``from_json`` ignores trailing text and returns partial results for truncated
    objects. The parser only reaches the sentinel if the line is well-formed. Elements are structs
    with the DDL schema ``fields``, or maps of keys to variant values if no fields are given.
    """
    array_json = F.concat(
        F.lit("["), column(line), F.lit(f',{{"{_END_SENTINEL}":true}}]')
    )
    elem_type = (
        f"struct<{fields}, {_END_SENTINEL} boolean>"
        if fields
        else "map<string, variant>"
    )
    return F.from_json(array_json, f"array<{elem_type}>", _STRICT_JSON_OPTIONS)


def extract_complete_object(parsed_array: Column) -> Column:
    """Extract the object from the result of :func:`parse_with_sentinel`.

    Returns null unless the line contained exactly one complete object.
    """
    is_complete = (F.size(parsed_array) == 2) & F.get(parsed_array, 1)[
        _END_SENTINEL
    ].isNotNull()
    return F.when(is_complete, F.get(parsed_array, 0))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def line_status(line: ColumnOrName, parsed: ColumnOrName) -> Column:
    return (
        F.when(column(parsed).isNotNull(), PARSED)
        .when(is_blank(line), BLANK)
        .otherwise(CORRUPT)
    )


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    type_map = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    spark_type = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    return F.map_from_arrays(F.lit(list(type_map)), F.lit(list(type_map.values())))[
        spark_type
    ]


def json_numbers(variants: Column) -> Column:
    """Cast a map of variants to a map of doubles. Values that are not JSON numbers become null."""
    return F.transform_values(
        variants,
        lambda _, value: F.when(json_type(value) == "number", value.try_cast("double")),
    )


def variant_of_type(value: ColumnOrName, spark_type: str) -> Column:
    """Return a variant's value if its type is exactly ``spark_type`` (no coercion), else null."""
    type_matches = F.schema_of_variant(value) == spark_type.upper()
    return F.when(type_matches, F.try_variant_get(value, "$", spark_type))
