"""Serialise and parse the flat JSON documents stored in the lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_values,
    octet_length,
    regexp_replace,
    schema_of_variant,
    size,
    substring_index,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOSSY_NUMBER_PATTERN = r":\s*+(?:-0|-?[0-9]++[.eE])"
_UNQUOTED_NUMBER_PATTERN = (
    r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'
)


def to_json_document(cells: Column) -> Column:
    """Serialise a struct or map of cells to a JSON object, keeping null fields."""
    return to_json(cells, {"ignoreNullFields": "false"})


def is_valid_json(document: Column) -> Column:
    """Return true if the text is exactly one JSON value, otherwise false or null.

    Spark's parser ignores trailing text after a value. To detect it, the document is wrapped in an
    array with a sentinel that must be parsed as the second element.
    """
    sentinel = xxhash64(document).cast("string")
    wrapped = concat(lit("["), document, lit(","), sentinel, lit("]"))
    return get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1) == sentinel


def to_lossless_json(document: Column) -> Column:
    """Rewrite the document so that Spark parses it losslessly.

    Spark's parser rounds fractional numbers, so numbers are quoted to preserve their digits.
    Nearly all documents end at their first closing brace and have no such number; these pass
    through unchanged. Any other document becomes null if it is not valid JSON.
    """
    quoted = when(
        is_valid_json(document),
        regexp_replace(document, _UNQUOTED_NUMBER_PATTERN, '$1"$2"'),
    )
    first_brace_pos = octet_length(substring_index(document, "}", 1)) + 1
    needs_rewrite = (first_brace_pos < octet_length(document)) | document.rlike(
        _LOSSY_NUMBER_PATTERN
    )
    return when(needs_rewrite, quoted).otherwise(document)


def extract_json_fields(
    document: Column, keys: Sequence[str], data_type: DataType
) -> Column:
    """Parse the values of the case-sensitive ``keys`` into a struct in a single pass.

    Missing keys and documents that are not objects yield null. Strings parse twice as fast as
    variants, but only variants preserve a value's JSON type.
    """
    return from_json(
        document,
        StructType([StructField(key, data_type) for key in keys]),
        _STRICT_JSON_OPTIONS,
    )


def extract_json_entries(document: Column) -> Column:
    """Return the ``key`` and variant ``value`` pairs as written, including duplicate keys."""
    return map_entries(from_json(document, "map<string,variant>", _STRICT_JSON_OPTIONS))


def deduplicate_keys(entries: Column) -> Column:
    """Deduplicate entries by key, keeping the last occurrence."""
    keys, count = entries["key"], size(entries)
    deduplicated = F.filter(
        entries, lambda e, i: ~array_contains(F.slice(keys, i + 2, count), e["key"])
    )
    return when(size(array_distinct(keys)) < count, deduplicated).otherwise(entries)


def variant_to_string(value: Column) -> Column:
    """Cast a variant that holds a JSON string to a string; return null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_to_string_map(document: Column) -> Column:
    """Parse the document into a map of keys to string values."""
    return from_json(document, "map<string,string>", _STRICT_JSON_OPTIONS)


def count_null_values(document: Column) -> Column:
    """Count the JSON null values in the document."""
    return size(
        F.filter(map_values(json_to_string_map(document)), lambda value: value.isNull())
    )
