"""Imputation and one-hot encoding, fitted for any number of datasets at once.

A fitted preprocessor is a plain struct, so it can be joined to rows, stored in a table and applied without Python.
"""

import math
from functools import cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    mode,
    nvl2,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from riskflow.checkpoints import checkpoint
from riskflow.functions.scalars import complex_literal
from riskflow.operators.features import ALL_FEATURES, NUMERIC_FEATURES
from riskflow.operators.joins import GroupSizes, Lookup
from riskflow.operators.medians import exact_medians
from riskflow.sources.tables import PREPROCESSOR


def _most_frequent_type() -> Column:
    return mode("type", deterministic=True).alias("frequent_type")


def _fill_value_columns() -> dict[str, Column]:
    """Map each feature to its fill value in the row's ``preprocessor``."""
    medians = col("preprocessor.medians")
    numeric_fills = {name: get(medians, i) for i, name in enumerate(NUMERIC_FEATURES)}
    return numeric_fills | {"type": col("preprocessor.frequent_type")}


def fit_preprocessors(features: DataFrame, group_sizes: GroupSizes) -> DataFrame:
    """Fit one ``preprocessor`` per group, holding the exact medians, the most frequent type and all distinct types."""
    type_aggs = [_most_frequent_type(), sort_array(collect_set("type")).alias("types")]
    fitted_df = exact_medians(
        features, group_sizes, NUMERIC_FEATURES, "row_id", type_aggs
    )
    return fitted_df.select(
        *group_sizes.keys,
        struct("medians", "frequent_type", "types").alias("preprocessor")
    )


def compute_fill_values(features: DataFrame, key: str) -> DataFrame:
    """Compute the fill value and null count for each ``key`` and feature."""
    null_counts = array(*(count_if(isnull(name)) for name in ALL_FEATURES)).alias(
        "gaps"
    )
    fitted_df = exact_medians(
        features,
        GroupSizes.of(features, key),
        NUMERIC_FEATURES,
        "row_id",
        [_most_frequent_type(), null_counts],
    )
    per_feature_df = fitted_df.select(
        "*",
        posexplode(complex_literal(ALL_FEATURES, "array<string>")).alias(
            "no", "feature"
        ),
    )
    return per_feature_df.select(
        key,
        "feature",
        get("medians", "no").alias("fill_number"),
        when(col("feature") == "type", col("frequent_type")).alias("fill_text"),
        get("gaps", "no").alias("missing_count"),
    )


def with_preprocessor(features: DataFrame, preprocessor: Row | None) -> DataFrame:
    """Add the fitted preprocessor to every row as a literal column."""
    return features.withColumn(
        "preprocessor",
        complex_literal(preprocessor and preprocessor.asDict(), PREPROCESSOR),
    )


def imputed_count() -> Column:
    """Count the values in each row that ``impute`` will replace."""
    return sum(
        (isnull(name) & isnotnull(fill_value)).cast("int")
        for name, fill_value in _fill_value_columns().items()
    )


def impute(features: DataFrame) -> DataFrame:
    """Impute missing values using each row's ``preprocessor``.

    Also adds ``type_no``, the 1-based index of the row's one-hot entry, or 0 for an unknown type.
    """
    return features.withColumns(_imputed_columns())


@cache
def _imputed_columns() -> dict[str, Column]:
    imputed_cols = {
        name: coalesce(name, fill_value)
        for name, fill_value in _fill_value_columns().items()
    }
    return imputed_cols | {
        "type_no": zeroifnull(
            array_position("preprocessor.types", imputed_cols["type"])
        ).cast("int")
    }


def feature_vector() -> Column:
    """Assemble an imputed row into one array: the numeric features followed by the one-hot encoded type.

    Features that were entirely null during fitting are omitted, and unseen types are encoded as all zeros.
    """
    fill_values = _fill_value_columns()
    type_no = col("type_no")
    zero = lit(0.0)
    numeric_values = array(
        *(nvl2(fill_values[name], name, lit(math.nan)) for name in NUMERIC_FEATURES)
    )
    return concat(
        array_remove(numeric_values, math.nan),
        array_repeat(zero, type_no - 1),
        array_repeat(lit(1.0), least(type_no, lit(1))),
        array_repeat(zero, size("preprocessor.types") - type_no),
    ).alias("features")


def find_unseen_types(features: DataFrame, fitting_batch_id: int | None) -> DataFrame:
    """Return the types in each batch that an encoder fitted on ``fitting_batch_id`` would encode as all zeros."""
    type_counts_df = checkpoint(
        features.groupBy("batch_id", "type").agg(
            count("*").alias("rows_count"), count_if(col("label") == 1).alias("frauds")
        )
    )
    known_types = Lookup(
        type_counts_df.filter(col("batch_id") == fitting_batch_id).select("type"),
        "type",
    )
    unseen_df = known_types.attach(
        type_counts_df.filter(isnotnull("type") & lit(known_types.count > 0)),
        "left_anti",
        salt_by="batch_id",
    )
    batch_sizes = Lookup(
        type_counts_df.groupBy("batch_id").agg(F.sum("rows_count").alias("batch_rows")),
        "batch_id",
    )
    return batch_sizes.attach(unseen_df, salt_by="type").selectExpr(
        "batch_id",
        "type",
        "rows_count",
        "frauds",
        "rows_count / batch_rows AS batch_share",
    )
