"""Tables maintained by streaming aggregations.

Spark's RocksDB state store commits the aggregates together with the stream's progress, so no row is counted twice.
Each micro-batch writes only the groups that changed. Late data is never dropped, so there are no watermarks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, regexp_extract

from riskflow.operators import comparisons, drift, jobs, service_metrics
from riskflow.operators.ordered import Running, with_running_aggregates
from riskflow.plans import drift_store, records
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse
from riskflow.streaming.runner import run_stream


def _maintain_live_table(
    warehouse: Warehouse, table: tables.Table, agg_df: DataFrame, interval: str | None
) -> DataFrame:
    run_stream(
        warehouse,
        table.name,
        agg_df,
        lambda batch_df: warehouse.append(table, batch_df),
        interval,
    )
    return warehouse.written(table)


def job_status_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the job table from status updates that may be late, duplicated or out of order."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    states = jobs.aggregate_job_updates(
        warehouse.stream(tables.JOB_UPDATES).dropDuplicates(["job_id", "update_id"])
    )
    return _maintain_live_table(
        warehouse, tables.LIVE_JOBS, states.filter("created_at IS NOT NULL"), interval
    )


def model_quality_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each model's daily confusion matrix and mean score as scores arrive."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    daily_quality = comparisons.compute_daily_quality(
        warehouse.stream_given(tables.MODEL_SCORES)
    )
    return _maintain_live_table(
        warehouse, tables.DAILY_QUALITY, daily_quality, interval
    )


def request_rates_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain request and error rates per service in 15-second windows.

    The running total is computed at read time, since one late request would change it in every later window.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    windows = service_metrics.aggregate_request_windows(
        warehouse.stream_given(tables.API_REQUESTS)
    )
    stored_df = _maintain_live_table(
        warehouse, tables.REQUEST_WINDOWS, windows, interval
    )
    return with_running_aggregates(
        stored_df,
        ["service"],
        ["window_start"],
        running_total=Running(F.sum, "requests"),
    )


def drift_rows_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each batch's drift result against the champion's stored profile as its rows arrive.

    The state holds a few counts per batch and feature. These depend on the bins, so each reference has its own state.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    reference = drift_store.get_or_create_reference(
        warehouse, records.champion(warehouse).training_batch_id
    )

    def write_drift_results(ranks: DataFrame) -> None:
        latest_revision = F.max("revision").over(Window.partitionBy("batch_id"))
        latest_ranks = ranks.withColumn("latest", latest_revision).filter(
            "revision = latest"
        )
        warehouse.append(
            tables.LIVE_DRIFT,
            drift.summarize_drift(
                drift.compute_feature_drift(reference.attach(latest_ranks))
            ),
        )

    if reference.profile:
        counts = reference.ranks(
            reference.others(_read_batch_rows_stream(warehouse)),
            ["batch_id", "revision"],
        )
        run_stream(
            warehouse,
            f"drift_from_{reference.batch_id}",
            counts,
            write_drift_results,
            interval,
        )
    stored_df = warehouse.written(tables.LIVE_DRIFT)
    return stored_df.filter(col("reference_batch_id") == reference.batch_id).drop(
        "reference_batch_id"
    )


def _read_batch_rows_stream(warehouse: Warehouse) -> DataFrame:
    """Stream input and ingested rows. A batch rewritten by an ingestion retry is counted once per ``revision``."""
    revision = regexp_extract(input_file_name(), ".*/revision=([0-9]+)/", 1).cast(
        "bigint"
    )
    ingested_df = drift.select_monitored_features(
        warehouse.stream_written(tables.INGESTED_ROWS)
    ).withColumn("revision", revision)
    if not warehouse.input_dir:
        return ingested_df
    input_df = drift.select_monitored_features(
        warehouse.stream_given(tables.BATCH_ROWS)
    )
    return ingested_df.unionByName(input_df.withColumn("revision", lit(0)))
