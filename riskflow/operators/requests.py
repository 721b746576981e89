"""Parse and validate raw scoring request bodies into typed transactions."""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, isnotnull, isnull, transform, when

from riskflow.frames import with_costly_columns
from riskflow.functions import strict_json
from riskflow.functions.scalars import concat_matching_names
from riskflow.functions.strict_json import (
    as_text,
    lenient_numeral,
    parse_object_fields,
    get_field_token,
)

# Request fields, in order. All are numeric except "type".
FIELDS = (
    "step",
    "type",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
    "isFlaggedFraud",
)
INTEGER_FIELDS = ("step", "isFlaggedFraud")


def validate(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add a ``verdict``, plus ``bad_fields`` if invalid or the parsed values if valid."""
    return reduce(with_costly_columns, _parsing_steps(), requests.distinct()).select(
        *requests.columns, *_validation_result_columns()
    )


@cache
def _parsing_steps() -> tuple[dict[str, Column], ...]:
    """Build the expressions that parse ``body`` into one column per field.

    Cached because building them takes longer than validating a request.
    """
    fields = col("fields")

    def parse_field(name: str) -> Column:
        if name == "type":
            return as_text(get_field_token(fields, name))
        numeral = get("numerals", FIELDS.index(name))
        if name in INTEGER_FIELDS:
            return when(
                strict_json.may_be_integer(get_field_token(fields, name)),
                strict_json.parse_integer(numeral),
            )
        return strict_json.parse_finite_double(numeral)

    return (
        {"fields": parse_object_fields(col("body"), FIELDS)},
        {
            "numerals": transform(
                array(*(get_field_token(fields, name) for name in FIELDS)),
                lenient_numeral,
            )
        },
        {name: parse_field(name) for name in FIELDS},
        {"failing": concat_matching_names({name: isnull(name) for name in FIELDS})},
    )


@cache
def _validation_result_columns() -> tuple[Column, ...]:
    is_valid = isnull("failing")
    is_object = isnotnull("fields")
    return (
        when(is_valid, "valid")
        .when(is_object, "invalid")
        .otherwise("not_object")
        .alias("verdict"),
        when(is_object, col("failing")).alias("bad_fields"),
        *(when(is_valid, col(name)).alias(name.lower()) for name in FIELDS),
    )
