"""Column helpers for numbers, literals, strings and arrays."""

import json
import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat_ws,
    from_json,
    lit,
    log2,
    nanvl,
    nullif,
    size,
    try_divide,
    try_element_at,
    when,
)


def complex_literal(value: list | tuple | dict | None, data_type: str) -> Column:
    """Build an array, map or struct as one literal, which is far cheaper to build and plan than one per element."""
    return from_json(lit(None if value is None else json.dumps(value)), data_type)


def lookup_text(key: Column, mapping: Mapping[str, str]) -> Column:
    """Return the string mapped to ``key``, or null if the key is not found."""
    return try_element_at(complex_literal(dict(mapping), "map<string, string>"), key)


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def null_if_not_finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def null_if_nan(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in the given order, or null if there are none."""
    return null_if_empty(
        concat_ws(
            ", ", *(when(condition, name) for name, condition in conditions.items())
        )
    )


def bisect_array(sorted_array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the leading elements that satisfy ``predicate`` using binary search. All later elements must fail it."""
    num_bits = log2(size(sorted_array) + 1).cast("int") + 1
    steps = F.slice(
        complex_literal([2**bit for bit in range(30, -1, -1)], "array<int>"),
        -num_bits,
        num_bits,
    )

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        return when(
            predicate(try_element_at(sorted_array, next_index)), next_index
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
