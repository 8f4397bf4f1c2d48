"""Search raw JSON documents by key and value in a single scan, without a shuffle."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Iterable, Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    col,
    explode,
    inline,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    when,
)
from pyspark.sql.types import StringType, VariantType

from touchline.functions.documents import (
    to_lossless_json,
    is_valid_json,
    extract_json_fields,
)

Scalar = str | int | float | Decimal | bool | None
Pattern = Mapping[str, Scalar]


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def _unescaped_value_regex(value: Scalar) -> str:
    """Return a regex matching the start of the value in JSON without escape sequences."""
    if value is None or isinstance(value, str | bool):
        return re.escape(json.dumps(value, ensure_ascii=False))
    if isinstance(value, int | float | Decimal):
        return "[0-9-]"
    raise ValueError(f"patterns must be flat, but one holds {value!r}")


def _may_match(document: Column, pattern: Pattern) -> Column:
    """Build a regex prefilter that has no false negatives for documents without backslashes."""
    regexes = (
        rf"{_unescaped_value_regex(key)}\s*:\s*{_unescaped_value_regex(value)}"
        for key, value in pattern.items()
    )
    return _all_of(map(document.rlike, regexes))


def _json_value_equals(variant: Column, text: Column, expected: Scalar) -> Column:
    """Check that a JSON value, given as a variant and as text, has the expected type and value."""
    variant_type = schema_of_variant(variant)
    if expected is None:
        return is_variant_null(variant)
    if isinstance(expected, str):
        return (variant_type == "STRING") & (text == expected)
    if isinstance(expected, bool):
        return (variant_type == "BOOLEAN") & (text == json.dumps(expected))
    # Compare as doubles for sign and magnitude, then by significant digits to catch precision loss.
    digits = "".join(map(str, Decimal(str(expected)).as_tuple().digits)).strip("0")
    return (
        (variant_type != "STRING")
        & (text.try_cast("double") == float(expected))
        & (btrim(regexp_replace(text, "[eE].*|[.-]", ""), lit("0")) == digits)
    )


def find_documents(lake: DataFrame, patterns: Mapping[str, Pattern]) -> DataFrame:
    """Return each lake row once per matching pattern, with the pattern's name in ``pattern``.

    A document matches if it is a JSON object containing all of the pattern's keys with equal values
    of the same type. 1 equals 1.0 but not "1", null does not match a missing key, and the last
    value is used for duplicate keys. Only documents that pass a regex prefilter or contain escape
    sequences are parsed.
    """
    document = col("document")
    prefilters = (_may_match(document, pattern) for pattern in patterns.values())
    is_candidate = reduce(operator.or_, prefilters, document.contains("\\"))
    candidates = lake.where(
        when(is_candidate, document.rlike(r"\A\s*\{") & is_valid_json(document))
    )
    keys = sorted({key for pattern in patterns.values() for key in pattern})
    parse_specs = {
        "value": (document, VariantType()),
        "text": (to_lossless_json(document), StringType()),
    }
    for prefix, (source, data_type) in parse_specs.items() if keys else ():
        names = (f"{prefix}_{n}" for n in range(len(keys)))
        candidates = candidates.select(
            "*",
            inline(array(extract_json_fields(source, keys, data_type))).alias(*names),
        )

    def field_equals(key: str, expected: Scalar) -> Column:
        return _json_value_equals(
            *(col(f"{prefix}_{keys.index(key)}") for prefix in parse_specs), expected
        )

    names = (
        when(_all_of(map(field_equals, pattern, pattern.values())), name)
        for name, pattern in patterns.items()
    )
    matched_patterns = array_compact(array(*names).cast("array<string>"))
    return candidates.select(explode(matched_patterns).alias("pattern"), *lake.columns)
