"""Strict JSON parsing that distinguishes a missing key from an explicit null."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    transform,
    try_variant_get,
    when,
    zip_with,
)

from shipgauge.functions.columns import ColumnOrName, as_column

STRING_MARKER = "s"

_START, _END = uuid.uuid4().hex, uuid.uuid4().hex
_CORRUPT_RECORD_COLUMN = "_shipgauge_unparsed"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_SPACE = r"[ \t\r\n]*"
_STRING = r'"((?:[^"\\]++|\\.)*+")'
# Matches the start of a string that could be mistaken for an object after parsing.
_BRACE_STRING = r'"(?:\{|\\u007[bB])'


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Parse standard JSON with an explicit schema, ignoring unknown keys.

    A field declared as ``variant`` is null only when its key is missing.
    """
    return from_json(text, schema, _OPTIONS)


def parse_array(text: ColumnOrName, element_type: str = "string") -> Column:
    """Parse a JSON array; return null if it is malformed or any element has the wrong type.

    The ``string`` type accepts any element and returns nested objects and arrays as JSON strings.
    """
    # The parser ignores trailing content after the first value. To detect it, wrap the input as the
    # first of exactly two values in an object, under random keys that the input cannot forge.
    prefix = f'{{"pair":{{"{_START}":'
    suffix = f',"{_END}":[]}}}}'
    wrapped = concat(lit(prefix), as_column(text), lit(suffix))
    schema = f"pair map<string, array<{element_type}>>, {_CORRUPT_RECORD_COLUMN} string"

    def extract_elements(parsed: Column) -> Column:
        keys_match = map_keys(parsed["pair"]) == lit([_START, _END])
        return when(
            keys_match & parsed[_CORRUPT_RECORD_COLUMN].isNull(), parsed["pair"][_START]
        )

    return _evaluate_once(parse_json(wrapped, schema), extract_elements)


def with_marked_strings(text: ColumnOrName) -> Column:
    """Prefix every JSON string value and key with ``STRING_MARKER``.

    Values parsed as ``string`` lose their quotes. With the marker, the first character still
    identifies the original JSON type.
    """
    return regexp_replace(text, _STRING, f'"{STRING_MARKER}$1')


def split_json_objects(text: ColumnOrName) -> Column:
    """Extract a JSON array's objects as JSON strings; return null if it is not a valid array."""

    def keep_if_object(element: Column, marked: Column) -> Column:
        return when(marked.startswith("{"), element)

    elements = parse_array(text)
    type_checked = zip_with(
        elements, parse_array(with_marked_strings(text)), keep_if_object
    )
    candidates = when(as_column(text).rlike(_BRACE_STRING), type_checked).otherwise(
        elements
    )
    return F.filter(candidates, lambda element: element.startswith("{"))


def parse_objects(text: ColumnOrName, object_type: str) -> Column:
    """Parse a JSON array's objects as structs or maps; return null if it is not a valid array.

    The array is parsed in a single pass, falling back to per-object parsing only if that fails, so
    a non-object element or a type mismatch does not discard the remaining data.
    """
    fallback = transform(
        split_json_objects(text), lambda element: parse_json(element, object_type)
    )
    return coalesce(array_compact(parse_array(text, object_type)), fallback)


def is_empty_array(text: ColumnOrName) -> Column:
    """Check whether a string is an empty JSON array without parsing it."""
    return coalesce(
        as_column(text).rlike(rf"\A{_SPACE}\[{_SPACE}\]{_SPACE}\z"), lit(False)
    )


def count_or_zero(field: ColumnOrName) -> Column:
    """Extract a count from a ``variant`` field: 0 for a missing key, null for an explicit null."""
    field = as_column(field)
    return when(field.isNull(), 0).otherwise(try_variant_get(field, "$", "bigint"))


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, however often ``func`` references it."""
    return transform(array(expr), func)[0]
