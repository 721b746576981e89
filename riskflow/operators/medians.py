"""Exact medians per group, in bounded memory."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    floor,
    log2,
    posexplode,
    signum,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from riskflow.operators.joins import GroupSizes, Lookup
from riskflow.operators.ordered import UNBOUNDED_FRAME, CUMULATIVE_FRAME

VALUES_PER_GROUP = 50_000
BUCKETS_PER_DOUBLING = 16

# Larger than the absolute value of any double's binary exponent.
_EXPONENT_OFFSET = 1_100


def exact_medians(
    df: DataFrame,
    group_sizes: GroupSizes,
    columns: Sequence[str],
    salt_by: str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Return one row per group with a ``medians`` array, in the order of ``columns``, and the ``extra_aggs``.

    The keys must not be null and the columns must be finite doubles or null. Groups of up to ``VALUES_PER_GROUP``
    rows are collected and sorted. Larger groups are never collected: their values are counted in progressively finer
    buckets around the median.
    """
    keys = group_sizes.keys

    def compute_by_sorting(group_df: DataFrame) -> DataFrame:
        sorted_values = array(*(sort_array(collect_list(name)) for name in columns))
        medians_expr = "transform(medians, v -> get(v, int((size(v) - 1) / 2)) / 2 + get(v, int(size(v) / 2)) / 2)"
        return (
            group_df.groupBy(*keys)
            .agg(sorted_values.alias("medians"), *extra_aggs)
            .withColumn("medians", expr(medians_expr))
        )

    def compute_by_histogram(group_df: DataFrame) -> DataFrame:
        return (
            group_df.groupBy(*keys)
            .agg(*extra_aggs)
            .join(_narrow_brackets(group_df, keys, columns, salt_by), keys)
        )

    if group_sizes.largest <= VALUES_PER_GROUP:
        return compute_by_sorting(df)
    if group_sizes.count == 1:
        return compute_by_histogram(df)
    sized_df = group_sizes.attach(df, salt_by=salt_by)
    is_large = col("rows_count") > VALUES_PER_GROUP
    return compute_by_sorting(sized_df.filter(~is_large)).unionByName(
        compute_by_histogram(sized_df.filter(is_large))
    )


def _narrow_brackets(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], salt_by: str
) -> DataFrame:
    """Compute the median of each group and column by narrowing a bracket until its bounds are the two middle values.

    The initial buckets are logarithmic, so they suit any value range. Each later pass splits the bracket into
    ``VALUES_PER_GROUP`` equal-width buckets, or into its distinct values once it holds no more than that many. A
    trillion values take three or four passes.
    """
    series_keys = [*keys, "column_no"]
    values_df = df.select(
        *keys, salt_by, posexplode(array(*columns)).alias("column_no", "value")
    )
    value = col("value")
    low = col("low")
    high = col("high")
    log_bucket = floor((log2(F.abs(value)) + _EXPONENT_OFFSET) * BUCKETS_PER_DOUBLING)
    refined_bucket = (
        when(value < low, -math.inf)
        .when(value > high, math.inf)
        .when(col("settled") | (col("inside") <= VALUES_PER_GROUP), value)
        .otherwise(floor((value - low) / (high - low) * VALUES_PER_GROUP))
    )
    brackets = _find_median_buckets(
        values_df, series_keys, signum(value) * zeroifnull(log_bucket)
    )
    while not brackets.measured["all_settled"]:
        brackets = _find_median_buckets(
            brackets.attach(values_df, salt_by=salt_by), series_keys, refined_bucket
        )
    medians = sort_array(
        collect_list(struct("column_no", (low / 2 + high / 2).alias("median")))
    )
    return brackets.frame.groupBy(*keys).agg(medians["median"].alias("medians"))


def _find_median_buckets(
    values_df: DataFrame, series_keys: Sequence[str], bucket: Column
) -> Lookup:
    """Return the bounds of the median's bucket or, if it falls between two buckets, the nearest value in each."""
    buckets_df = values_df.groupBy(*series_keys, bucket.alias("bucket")).agg(
        count("value").alias("size"),
        F.min("value").alias("smallest"),
        F.max("value").alias("largest"),
    )
    bucket_window = Window.partitionBy(*series_keys).orderBy("bucket")
    cumulative_df = buckets_df.withColumns(
        {
            "through": F.sum("size").over(bucket_window.rowsBetween(*CUMULATIVE_FRAME)),
            "total": F.sum("size").over(bucket_window.rowsBetween(*UNBOUNDED_FRAME)),
        }
    )
    brackets_df = (
        cumulative_df.filter("total BETWEEN 2 * (through - size) AND 2 * through")
        .groupBy(*series_keys)
        .agg(
            expr("IF(count(*) = 2, min(largest), min(smallest)) AS low"),
            expr("IF(count(*) = 2, max(smallest), max(largest)) AS high"),
            expr("count(*) = 2 OR min(smallest) <=> max(largest) AS settled"),
            F.sum("size").alias("inside"),
        )
    )
    return Lookup(brackets_df, *series_keys, all_settled=F.min("settled"))
