"""Strict, type-preserving parsing of JSON objects with ``from_json``.

By default ``from_json`` ignores trailing content and does not distinguish ``7`` from ``"7"``. To preserve types, every
string is prefixed with a marker before parsing. Values are returned as *tokens*: a marker-prefixed string, or the JSON
representation of any other type. An unprefixed sentinel key, which the input cannot forge, is appended to detect where
the object ends.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    ltrim,
    map_entries,
    regexp_replace,
    startswith,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

from riskflow.functions.scalars import null_if_not_finite, matches_fully

STRING_MARKER = "~"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.?)*+"?)'
_PLAIN_DECIMAL_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"
_ANY_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _parse_object(text: Column, data_type: str) -> Column:
    marked_json = regexp_replace(text, _STRING_PATTERN, f'"{STRING_MARKER}$1')
    wrapped_json = concat(lit('{"items":['), marked_json, lit(',{"end":1}]}'))

    def extract_valid_object(parsed: Column) -> Column:
        items = parsed["items"]
        return when(
            isnull(parsed["unparsed"]) & isnotnull(get(items, 1)["end"]), get(items, 0)
        )

    parsed = from_json(
        wrapped_json, f"items array<{data_type}>, unparsed string", STRICT_JSON_OPTIONS
    )
    return transform(array(parsed), extract_valid_object)[0]


def parse_object_fields(text: Column, names: Iterable[str]) -> Column:
    """Parse the named fields for ``get_field_token``. Return null unless the text is exactly one JSON object."""
    return _parse_object(
        text,
        f"struct<end: string, {', '.join(f'`{STRING_MARKER}{name}`: string' for name in names)}>",
    )


def get_field_token(fields: Column, name: str) -> Column:
    """Return a field's token, or null if the field is missing or null. Duplicate keys resolve to the last value."""
    return fields[STRING_MARKER + name]


def to_token(value: str | float | bool) -> str:
    """Convert a Python value to its token representation."""
    return STRING_MARKER + value if isinstance(value, str) else json.dumps(value)


def parse_object_entries(text: Column) -> Column:
    """Return (``key``, ``token``) structs in input order, or null unless the text is exactly one JSON object."""
    entries = map_entries(_parse_object(text, "map<string, string>"))
    return transform(
        entries,
        lambda entry: struct(
            as_text(entry.key).alias("key"), entry.value.alias("token")
        ),
    )


def _strip_marker(value: Column) -> Column:
    return ltrim(value, lit(STRING_MARKER))


def as_text(value: Column) -> Column:
    """Return the value of a JSON string token, or null for other types."""
    return when(startswith(value, lit(STRING_MARKER)), substr(value, lit(2)))


def as_text_or_boolean(value: Column) -> Column:
    """Return the value of a JSON string token, or a boolean token as the string ``true`` or ``false``."""
    return when(value.isin("true", "false"), value).otherwise(as_text(value))


def as_number(value: Column) -> Column:
    """Cast a JSON number token to a double. A number that overflows a double has the quoted token ``"Infinity"``."""
    return when(value.rlike(r'\A[-0-9"]'), btrim(value, lit('"')).try_cast("double"))


def as_identifier(value: Column) -> Column:
    """Cast a JSON integer or digit string to a bigint. Return null for other values or on overflow."""
    return when(
        matches_fully(value, f"[-{STRING_MARKER}]?[0-9]++"),
        _strip_marker(value).try_cast("bigint"),
    )


def lenient_numeral(value: Column) -> Column:
    """Coerce a JSON number, boolean (as 1 or 0) or decimal string to a numeric string. Return null otherwise."""
    is_number = matches_fully(
        value, f"[-0-9].*+|{STRING_MARKER} *+{_ANY_DECIMAL_PATTERN} *+"
    )
    return (
        when(is_number, trim(_strip_marker(value)))
        .when(value == "true", "1")
        .when(value == "false", "0")
    )


def may_be_integer(value: Column) -> Column:
    """Check whether a token is eligible for integer parsing.

    Non-string tokens always are. Strings must be decimals with no exponent and digits on both sides of any point.
    """
    return ~startswith(value, lit(STRING_MARKER)) | matches_fully(
        value, f"{STRING_MARKER} *+{_PLAIN_DECIMAL_PATTERN} *+"
    )


def parse_finite_double(text: Column) -> Column:
    return null_if_not_finite(text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a numeric string as a bigint, or null if it is fractional or overflows.

    Only scientific notation is converted through a double.
    """
    number = text.try_cast("double")
    is_scientific_integer = text.contains("E") & (number % 1 == 0) & (number < 2.0**63)
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    return when(matches_fully(text, r"[+-]?[0-9]++(?:\.0++)?"), integer_part).when(
        is_scientific_integer, number.try_cast("bigint")
    )
