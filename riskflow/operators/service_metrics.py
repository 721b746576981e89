"""Counters and latency distributions, rebuilt from the access log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    window,
    zeroifnull,
)

from riskflow.functions.addresses import normalize_endpoint
from riskflow.functions.scalars import complex_literal, null_if_not_finite

# Upper bounds of the histogram buckets, in seconds.
HTTP_BOUNDS = (0.01, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0)
TRAINING_BOUNDS = (10.0, 30.0, 60.0, 120.0, 300.0, 600.0, 1200.0, 3600.0)
INFERENCE_BOUNDS = (0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0)

WINDOW_SECONDS = 15
PERCENTILES = (50, 95, 99)
QUANTILE_ACCURACY = 2_000


def is_error() -> Column:
    return col("status_code") >= 400


def deduplicate_calls(access_log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate logged calls, selecting only ``request_id`` and ``columns`` to keep the shuffle small.

    ``columns`` may also name the derived ``endpoint`` and ``seconds`` (null if not finite). Calls that failed without
    a status code are assigned 500.
    """
    normalized_cols = {
        "endpoint": normalize_endpoint("url_path"),
        "status_code": coalesce("status_code", lit(500)),
        "seconds": null_if_not_finite(col("duration_seconds")),
    }
    return (
        access_log.withColumns(normalized_cols)
        .select("request_id", *columns)
        .distinct()
    )


def get_inference_calls(access_log: DataFrame, *columns: str) -> DataFrame:
    """Return the calls that reached the model. Status 422 means the request was rejected before inference."""
    return deduplicate_calls(
        access_log.filter(
            "http_method = 'POST' AND url_path = '/predict' AND NOT status_code <=> 422"
        ),
        *columns,
    )


def count_requests(access_log: DataFrame) -> DataFrame:
    keys = ["service", "http_method", "endpoint", "status_code"]
    return (
        deduplicate_calls(access_log, *keys)
        .groupBy(*keys)
        .agg(count("*").alias("requests"), count_if(is_error()).alias("errors"))
    )


def build_counters(
    df: DataFrame, conditions: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Return one row per metric and label with the ``total`` of rows matching its condition, including zero counts."""
    counts = (
        struct(
            lit(metric).alias("metric"),
            lit(label).alias("label"),
            count_if(condition).alias("total"),
        )
        for (metric, label), condition in conditions.items()
    )
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def build_histogram(
    observations: DataFrame, keys: Sequence[str], bounds: Sequence[float]
) -> DataFrame:
    """Build a cumulative histogram of ``seconds``: a row per group and upper bound ``le``, including empty buckets."""
    seconds = col("seconds")
    totals_df = (
        observations.filter(seconds.isNotNull())
        .groupBy(*keys)
        .agg(
            complex_literal([*map(str, bounds), "+Inf"], "array<string>").alias("le"),
            array(*(count_if(seconds <= bound) for bound in bounds), count("*")).alias(
                "bucket_count"
            ),
            count("*").alias("total_count"),
            zeroifnull(F.sum(seconds)).alias("total_seconds"),
        )
    )
    return totals_df.select(
        *keys, inline(arrays_zip("le", "bucket_count")), "total_count", "total_seconds"
    )


def estimate_latency_quantiles(access_log: DataFrame) -> DataFrame:
    """Estimate median and tail latency per endpoint from mergeable sketches with rank error 1/``QUANTILE_ACCURACY``."""
    keys = ["service", "endpoint"]
    quantiles = percentile_approx(
        "seconds", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        deduplicate_calls(access_log, *keys, "seconds")
        .filter("seconds IS NOT NULL")
        .groupBy(*keys)
        .agg(
            count("*").alias("requests"),
            *(
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(PERCENTILES)
            ),
            F.max("seconds").alias("max_seconds"),
        )
    )


def aggregate_request_windows(access_log: DataFrame) -> DataFrame:
    """Aggregate requests, errors and mean latency per service in epoch-aligned tumbling windows."""
    calls_df = deduplicate_calls(
        access_log, "service", "started_at", "status_code", "seconds"
    )
    windowed_df = calls_df.groupBy(
        "service", window("started_at", f"{WINDOW_SECONDS} seconds")
    ).agg(
        count("*").alias("requests"),
        count_if(is_error()).alias("errors"),
        (count("*") / WINDOW_SECONDS).alias("requests_per_second"),
        avg("seconds").alias("mean_seconds"),
    )
    return windowed_df.withColumn("window_start", col("window.start")).drop("window")
