"""Reproducible stratified train/validation splits with exact class quotas."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    raise_error,
    sort_array,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from riskflow.functions.scalars import complex_literal, lookup_text
from riskflow.operators.features import ALL_FEATURES, TARGET
from riskflow.operators.joins import GroupSizes, Lookup

VALIDATION_SHARE = 0.2
SEED = 42
MIN_CLASS_ROWS = 3

# The k-th smallest of n uniform samples lies within BAND / sqrt(n) of k / n, except with a probability below 1e-13
# (the Dvoretzky-Kiefer-Wolfowitz inequality).
BAND = 4

NOT_READY_REASONS = {
    "empty": "The batch has no rows.",
    "unlabelled": "The batch has rows whose label is neither 0 nor 1.",
    "one_class": "The batch holds only one class.",
    "too_few": f"The batch has fewer than {MIN_CLASS_ROWS} rows of one class.",
}


def count_labels(transactions: DataFrame, key: Column | str) -> DataFrame:
    """Count the total (``rows_count``), fraudulent (``frauds``) and ``unlabelled`` rows per ``key``."""
    target = col(TARGET)
    return transactions.groupBy(key).agg(
        count("*").alias("rows_count"),
        count_if(target == 1).alias("frauds"),
        (count("*") - count_if(target.isin(0, 1))).alias("unlabelled"),
    )


def with_readiness(label_counts: DataFrame) -> DataFrame:
    """Add a ``verdict`` on whether each batch can be split, and the ``reason`` if it can't.

    Null counts indicate an empty batch.
    """
    row_count = col("rows_count")
    minority_count = expr("least(frauds, rows_count - frauds)")
    verdict = (
        when(row_count == 0, "empty")
        .when(col("unlabelled") > 0, "unlabelled")
        .when(minority_count == 0, "one_class")
        .when(minority_count < MIN_CLASS_ROWS, "too_few")
        .otherwise("ready")
    )
    return label_counts.fillna(0, ["rows_count", "frauds", "unlabelled"]).withColumns(
        {
            "positive_rate": try_divide("frauds", row_count - col("unlabelled")),
            "verdict": verdict,
            "reason": lookup_text(verdict, NOT_READY_REASONS),
        }
    )


def check_readiness(transactions: DataFrame) -> DataFrame:
    """Return the label counts and readiness verdict for each non-empty batch."""
    return with_readiness(count_labels(transactions, "batch_id"))


def require_valid_share(validation_share: float) -> None:
    if not 0 < validation_share < 1:
        raise ValueError(
            f"The validation share must lie strictly between 0 and 1, not {validation_share}."
        )


def with_split_sizes(
    label_counts: DataFrame, validation_share: float = VALIDATION_SHARE
) -> DataFrame:
    """Add the row and fraud counts of each split, derived from ``rows_count`` and ``frauds``.

    The validation row count is rounded up and its fraud count is rounded half up, using exact arithmetic.
    """
    require_valid_share(validation_share)
    numerator, denominator = Fraction(str(validation_share)).as_integer_ratio()
    return label_counts.selectExpr(
        "*",
        f"double({validation_share}) AS validation_share",
        f"(CAST(rows_count AS DECIMAL(19, 0)) * {numerator} + {denominator - 1}) DIV {denominator} AS validation_rows",
        "(CAST(2 * frauds AS DECIMAL(19, 0)) * validation_rows + rows_count) DIV (2 * rows_count) AS validation_frauds",
        "rows_count - validation_rows AS train_rows",
        "frauds - validation_frauds AS train_frauds",
    )


def describe_datasets(
    batches: DataFrame, validation_share: float = VALIDATION_SHARE
) -> DataFrame:
    """Return the dataset metadata for each ready batch, derived from its label counts alone."""
    return with_split_sizes(
        batches.filter("verdict = 'ready'"), validation_share
    ).select(
        "batch_id",
        lit(TARGET).alias("target_column"),
        complex_literal(ALL_FEATURES, "array<string>").alias("feature_columns"),
        col("rows_count").alias("raw_rows_count"),
        col("train_rows").alias("train_rows_count"),
        col("validation_rows").alias("validation_rows_count"),
        try_divide("train_frauds", "train_rows").alias("train_positive_rate"),
        try_divide("validation_frauds", "validation_rows").alias(
            "validation_positive_rate"
        ),
    )


def dataset_sizes(
    label_counts: DataFrame, validation_share: float = VALIDATION_SHARE
) -> GroupSizes:
    """Return the label counts and split sizes for each ``dataset_id``."""
    return GroupSizes(
        with_split_sizes(
            label_counts.select("dataset_id", "rows_count", "frauds"), validation_share
        ),
        "dataset_id",
    )


def split_rows(df: DataFrame, sizes: GroupSizes, seed: int = SEED) -> DataFrame:
    """Add ``split`` to rows with ``dataset_id``, ``row_id`` and a 0/1 ``label``, given their ``dataset_sizes``.

    Row ids are hashed, and the rows with the lowest hashes in each class fill its validation quota. The hash is a
    permutation of 64-bit integers, so there are no ties. No class needs a full sort: hashes are uniform, so the cutoff
    lies in a narrow band, and only the O(sqrt(n)) hashes in that band are ranked.
    """
    row_hash = xxhash64(lit(seed).cast("bigint"), "row_id")
    quota = expr(
        "IF(label = 1, validation_frauds, validation_rows - validation_frauds)"
    )
    class_size = expr("IF(label = 1, frauds, rows_count - frauds)")
    offset = (row_hash / 2.0**64 + 0.5 - quota / class_size) * sqrt(class_size)
    bands_df = (
        sizes.attach(df, salt_by="row_id")
        .groupBy("dataset_id", "label", quota.alias("quota"))
        .agg(
            count_if(offset < -BAND).alias("below"),
            sort_array(collect_list(when(F.abs(offset) <= BAND, row_hash))).alias(
                "band"
            ),
        )
    )
    missing_cutoff_error = raise_error(
        "The validation quota could not be located; were the rows changed while they were split?"
    )
    cutoff = when(
        col("quota") > 0,
        coalesce(expr("get(band, int(quota - below - 1))"), missing_cutoff_error),
    )
    cutoffs = Lookup(
        bands_df.select("dataset_id", "label", cutoff.alias("cutoff")),
        "dataset_id",
        "label",
    )
    split_name = when(row_hash <= col("cutoff"), "validation").otherwise("train")
    return (
        cutoffs.attach(df, salt_by="row_id")
        .withColumn("split", split_name)
        .drop("cutoff")
    )
