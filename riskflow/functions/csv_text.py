"""Column expressions for parsing uploaded CSV files.

Spark's CSV reader applies one header to all files and tolerates malformed quoting. Validation must check each file
against its own header and detect every error, so lines and fields are split with regular expressions instead. The
patterns use possessive quantifiers, so they run in linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    right,
    split,
    substr,
    transform,
    when,
)

from riskflow.functions.scalars import matches_fully, null_if_empty

# Field values that are treated as null.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
NUMBER_PATTERN = r" *+[+-]?(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:infinity|inf)) *+"
TRUE_PATTERN = "(?i:true)"
BOOLEAN_PATTERN = "(?i:true|false)"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT_PATTERN = r"[^,\r\n]*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+{_UNQUOTED_CONTENT_PATTERN}'
_WELL_FORMED_FIELD_PATTERN = (
    rf'(?>"{_QUOTED_CONTENT_PATTERN}"|(?!")){_UNQUOTED_CONTENT_PATTERN}'
)
_LINE_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
WELL_FORMED_LINE_PATTERN = (
    rf"{_WELL_FORMED_FIELD_PATTERN}(?:,{_WELL_FORMED_FIELD_PATTERN})*+"
)

# Inferred field types.
MISSING, NUMBER, BOOLEAN, TEXT = range(4)


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def extract_first_line(text: Column) -> Column:
    """Return the first non-empty line, or null if there is none."""
    return null_if_empty(regexp_extract(text, rf"\A[\r\n]*+({_LINE_PATTERN})", 1))


def split_lines(text: Column) -> Column:
    """Split text into non-empty lines on unquoted CR or LF. An unclosed quote consumes the rest of the text."""
    quote_aware_lines = regexp_extract_all(
        text, lit(rf"({_LINE_PATTERN})(?:[\r\n]++|\z)"), 1
    )
    plain_lines = split(replace(text, lit("\r"), lit("\n")), "\n")
    return array_remove(
        when(text.contains('"'), quote_aware_lines).otherwise(plain_lines), ""
    )


def _unquote_field(cell: Column) -> Column:
    quoted, suffix = (
        regexp_extract(cell, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    return when(
        cell.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(cell)


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Return null if the line has an unclosed quote."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    is_well_formed = matches_fully(line, WELL_FORMED_LINE_PATTERN)
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, transform(raw_fields, _unquote_field)
    )


def infer_field_type(cell: Column) -> Column:
    return (
        when(cell.isNull() | cell.isin(*NULL_MARKERS), MISSING)
        .when(matches_fully(cell, NUMBER_PATTERN), NUMBER)
        .when(matches_fully(cell, BOOLEAN_PATTERN), BOOLEAN)
        .otherwise(TEXT)
    )


def text_value(cell: Column) -> Column:
    """Replace values listed in ``NULL_MARKERS`` with null."""
    return when(~cell.isin(*NULL_MARKERS), cell)


def parse_number(text: Column) -> Column:
    """Parse a validated field as a double, with true as 1 and false as 0. Expects the output of ``text_value``."""
    is_boolean = right(text, lit(1)).isin("e", "E")
    return when(is_boolean, matches_fully(text, TRUE_PATTERN).cast("double")).otherwise(
        text.try_cast("double")
    )
