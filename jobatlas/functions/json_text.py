"""Strict JSON parsing.

`from_json` is permissive: it accepts single quotes, ignores trailing content and coerces any
value to a string where the schema expects one. Ingestion must detect all three cases.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_VALUE = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")'
# Randomized so that it cannot collide with a key in the input.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

JSON_OBJECT = MapType(StringType(), StringType())


def parse_json_strict(text: Column, schema: DataType) -> Column:
    """Parse `text`, returning null unless it is exactly one JSON value that conforms to `schema`."""
    # The envelope has exactly its two expected keys only if the input is complete and has no trailing content.
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"document":'), text, F.lit(f',"{_SENTINEL}":null}}}}')
    )
    envelope_schema = (
        StructType()
        .add(_SENTINEL, MapType(StringType(), schema))
        .add("misfit", StringType())
    )
    # Bind the result to a lambda variable so Spark parses once instead of once per field access.
    validated = F.transform(
        F.array(F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)),
        lambda parsed: F.when(
            (F.map_keys(parsed[_SENTINEL]) == F.lit(["document", _SENTINEL]))
            & parsed["misfit"].isNull(),
            parsed[_SENTINEL]["document"],
        ),
    )
    return validated[0]


def blank_string_values(text: Column) -> Column:
    """Empty every string value in valid JSON, preserving keys and structure. See `json_value_type`."""
    return F.regexp_replace(text, _KEY_OR_STRING_VALUE, "$1$2$3")


def json_value_type(value: Column) -> Column:
    """Return the JSON type of a value read as a string from `blank_string_values` output, or null for JSON null."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(first_char == "", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char.isNotNull(), "number")
    )


def deduplicate_entries(json_object: Column) -> Column:
    """Return the (key, value) entries of a parsed JSON object, keeping the last occurrence of each key."""
    keys = F.map_keys(json_object)
    entries = F.map_entries(json_object)
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        F.filter(
            entries,
            lambda entry, index: ~F.array_contains(
                F.slice(keys, index + 2, F.size(keys)), entry["key"]
            ),
        )
    )
