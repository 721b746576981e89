"""Transaction feature engineering and per-batch feature statistics."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, col, count, expr, get, inline, when

from riskflow.functions.scalars import complex_literal, null_if_not_finite

# Numeric features in model input order: seven raw columns, then four derived balance consistency features.
RAW_FEATURES = (
    "step",
    "amount",
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
    "isflaggedfraud",
)
BALANCE_FEATURES = {
    "origin_balance_delta": "oldbalanceorg - newbalanceorig",
    "destination_balance_delta": "newbalancedest - oldbalancedest",
    "origin_balance_error": "oldbalanceorg - amount - newbalanceorig",
    "destination_balance_error": "oldbalancedest + amount - newbalancedest",
}
NUMERIC_FEATURES = (*RAW_FEATURES, *BALANCE_FEATURES)
ALL_FEATURES = (*NUMERIC_FEATURES, "type")
TARGET = "isfraud"


def label() -> Column:
    """Return the target if it is 0 or 1, otherwise null."""
    return when(col(TARGET).isin(0, 1), col(TARGET).cast("int")).alias("label")


def feature_name(feature_index: Column | str) -> Column:
    return get(complex_literal(NUMERIC_FEATURES, "array<string>"), feature_index).alias(
        "feature"
    )


@cache
def numeric_features() -> tuple[Column, ...]:
    """Return the numeric feature columns as doubles, with non-finite values replaced by null."""
    formulas = {name: f"double({name})" for name in RAW_FEATURES} | BALANCE_FEATURES
    return tuple(
        null_if_not_finite(expr(formula)).alias(name)
        for name, formula in formulas.items()
    )


def build_feature_frame(transactions: DataFrame) -> DataFrame:
    """Select the IDs, features and ``label``. Account names are excluded so the model cannot memorize them."""
    return transactions.select(
        "row_id", "batch_id", *numeric_features(), "type", label()
    )


def per_feature(agg_func: Callable[[str], Column]) -> Column:
    """Apply ``agg_func`` to each numeric feature and return the results as an array column."""
    return array(*map(agg_func, NUMERIC_FEATURES))


def summarize_features(
    features: DataFrame, keys: Sequence[str], /, **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Return one row per group and ``feature``, with the group's ``rows_count`` and the given aggregates.

    Features are aggregated in wide format and then unpivoted, so each transaction is grouped only once.
    """
    aggregates = [
        per_feature(agg_func).alias(name) for name, agg_func in agg_funcs.items()
    ]
    wide_df = features.groupBy(*keys).agg(count("*").alias("rows_count"), *aggregates)
    wide_df = wide_df.withColumn(
        "feature", complex_literal(NUMERIC_FEATURES, "array<string>")
    )
    return wide_df.select(
        *keys, "rows_count", inline(arrays_zip("feature", *agg_funcs))
    )
