"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_from_arrays,
    regexp_replace,
    schema_of_variant,
    substring,
    transform,
    transform_values,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)

from foliolake.functions.numbers import parse_integer

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark type name prefix -> JSON type. All other Spark types are numeric.
JSON_TYPES = {
    "STRI": "string",
    "OBJE": "object",
    "ARRA": "array",
    "BOOL": "boolean",
    "VOID": "null",
}

# Patterns for a number that may lose precision as a double, and for the next float literal outside a string.
LONG_NUMBER = r"\d[eE][+-]?\d{3}|[\d.]{17}"
NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE])|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
)
# A Unicode noncharacter, reserved for application-internal use.
NUMBER_SENTINEL = "\ufdd0"


def _parse_single_object(text: Column, data_type: str) -> Column:
    """Parse ``text`` as the Spark type ``data_type``. Return null unless it is exactly one strict JSON object.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is parsed as
    the first element of an array whose second element is the text's own hash. The parser only reads that checksum
    as the second element if there is no trailing content, and the input cannot forge it.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = when(
        text.rlike(r"\A\s*\{"), concat(lit("["), text, lit(","), checksum, lit("]"))
    )

    def unwrap_if_valid(elements: Column) -> Column:
        return when(get(elements, 1).cast("string") == checksum, get(elements, 0))

    # Bind the result to a lambda argument so the text is parsed only once, although it is referenced twice.
    return transform(
        array(from_json(wrapped, f"array<{data_type}>", STRICT_JSON)), unwrap_if_valid
    )[0]


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one strict JSON object. Null input returns false."""
    return _parse_single_object(text, "string").isNotNull()


def parse_object(text: Column) -> Column:
    """Parse ``text`` as a variant. Return null unless it is exactly one strict JSON object with no duplicate keys."""
    return _parse_single_object(text, "variant")


def get_entries_as_text(text: Column, field_name: str | Column) -> Column:
    """Return the object under the top-level ``field_name`` as a map of JSON text, with string values unquoted.

    Spark parses floats as doubles, so where that could lose precision they are temporarily encoded as
    sentinel-prefixed strings. Passing ``field_name`` as a Column requires an extra parse.
    """
    escaped = when(
        text.rlike(LONG_NUMBER),
        regexp_replace(text, NEXT_FLOAT_PATTERN, f'$1"{NUMBER_SENTINEL}$2"'),
    )
    text = escaped.otherwise(text)
    if isinstance(field_name, str):
        entries = from_json(text, f"`{field_name}` map<string,string>")[field_name]
    else:
        entries = from_json(
            try_element_at(from_json(text, "map<string,string>"), field_name),
            "map<string,string>",
        )
    return transform_values(
        entries,
        lambda _, value: regexp_replace(
            value, f'"{NUMBER_SENTINEL}([-+.eE0-9]+)"', "$1"
        ),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, array, object or null."""
    type_prefix = coalesce(substring(schema_of_variant(value), 1, 4), lit("VOID"))
    type_map = map_from_arrays(lit(list(JSON_TYPES)), lit(list(JSON_TYPES.values())))
    return coalesce(try_element_at(type_map, type_prefix), lit("number"))


def get_object_entries(value: Column, path: str = "$") -> Column:
    """Return the object at ``path`` in a variant as a map of variants, or null if it is missing or not an object."""
    return try_variant_get(value, path, "map<string,variant>")


def is_object(value: Column) -> Column:
    """Return whether a variant is a JSON object. Only objects cast to a struct, and the cast skips their fields."""
    return try_variant_get(value, "$", "struct<_: string>").isNotNull()


def string_value(value: Column) -> Column:
    """Extract a JSON string from a variant. Return null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def integer_value(value: Column) -> Column:
    """Extract a quoted or unquoted 64-bit integer from a variant. Return null for anything else, including ``4.0``."""
    return when(
        schema_of_variant(value).isin("BIGINT", "STRING"),
        parse_integer(value.cast("string")),
    )


def get_field_as_text(record: Column, field_name: str) -> Column:
    """Return a field of a variant object as unmodified text, or null if it is missing or JSON null."""
    return try_variant_get(record, f"$['{field_name}']", "string")
