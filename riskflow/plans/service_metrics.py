"""The platform's counters and latency histograms, rebuilt from its logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskflow.frames import union_all
from riskflow.functions.times import seconds_between
from riskflow.operators import registry, service_metrics
from riskflow.plans import records
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse


def http_request_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count requests and errors by service, method, endpoint and status."""
    return service_metrics.count_requests(
        Warehouse(spark, input_dir, output_dir).given(tables.API_REQUESTS)
    )


def http_latency_histogram(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a cumulative latency histogram for every service, method and endpoint."""
    group_keys = ["service", "http_method", "endpoint"]
    calls_df = service_metrics.deduplicate_calls(
        Warehouse(spark, input_dir, output_dir).given(tables.API_REQUESTS),
        *group_keys,
        "seconds"
    )
    return service_metrics.build_histogram(
        calls_df, group_keys, service_metrics.HTTP_BOUNDS
    )


def approx_latency_quantiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the median and tail latency of each endpoint over the whole access log."""
    return service_metrics.estimate_latency_quantiles(
        Warehouse(spark, input_dir, output_dir).given(tables.API_REQUESTS)
    )


def model_latency_histograms(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build cumulative histograms of training and inference duration."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    completed_jobs_df = records.read_job_table(warehouse).filter("status = 'completed'")
    training_durations_df = completed_jobs_df.select(
        seconds_between("started_at", "finished_at").alias("seconds")
    )
    inference_durations_df = service_metrics.get_inference_calls(
        warehouse.given(tables.API_REQUESTS), "seconds"
    )
    training_histogram_df = service_metrics.build_histogram(
        training_durations_df, [], service_metrics.TRAINING_BOUNDS
    )
    inference_histogram_df = service_metrics.build_histogram(
        inference_durations_df, [], service_metrics.INFERENCE_BOUNDS
    )
    return training_histogram_df.selectExpr(
        "'training_duration_seconds' AS metric", "*"
    ).union(
        inference_histogram_df.selectExpr("'inference_duration_seconds' AS metric", "*")
    )


def platform_counters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the job, registry and inference counters, and the active model version gauge."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    updates_df = (
        warehouse.read(tables.JOB_UPDATES).select("update_id", "update_kind").distinct()
    )
    rankings_df = registry.rank_models(records.read_models(warehouse))
    inferences_df = service_metrics.get_inference_calls(
        warehouse.given(tables.API_REQUESTS), "status_code"
    )
    update_kind = col("update_kind")
    is_promoted = col("promoted")
    job_conditions = {
        ("training_jobs_total", "queued"): update_kind == "queued",
        ("training_jobs_total", "completed"): update_kind == "completed",
        ("training_jobs_total", "failed"): update_kind == "failed",
        ("training_jobs_failed_total", ""): update_kind == "failed",
    }
    model_conditions = {
        ("models_registered_total", "best"): is_promoted,
        ("models_registered_total", "validated"): ~is_promoted,
    }
    inference_conditions = {
        ("inference_requests_total", ""): lit(True),
        ("inference_errors_total", ""): service_metrics.is_error(),
    }
    gauge_df = rankings_df.filter("status = 'best'").selectExpr(
        "'active_model_version_info' AS metric", "model_version AS label", "1L AS total"
    )
    counter_specs = [
        (updates_df, job_conditions),
        (rankings_df, model_conditions),
        (inferences_df, inference_conditions),
    ]
    return union_all(
        [
            *(
                service_metrics.build_counters(df, conditions)
                for df, conditions in counter_specs
            ),
            gauge_df,
        ]
    )
