"""Streaming jobs that ingest uploads and score prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from riskflow.frames import union_all
from riskflow.operators import events
from riskflow.plans.ingestion import ingest_pending_uploads
from riskflow.plans.model_store import ModelStore
from riskflow.plans.serving import serve_as_of_arrival
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse
from riskflow.streaming.runner import run_stream


def ingest_uploads_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None
) -> DataFrame:
    """Store each accepted upload and publish its event exactly once; return the outcome and counts per upload."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    uploads = warehouse.stream_given(tables.CSV_UPLOADS)
    run_stream(
        warehouse,
        "ingestion",
        uploads,
        lambda batch_df: ingest_pending_uploads(warehouse, batch_df),
        interval,
    )

    row_counts = (
        warehouse.written(tables.INGESTED_ROWS)
        .groupBy("batch_id")
        .agg(count("*").alias("stored_rows"))
    )
    published = events.decode(
        warehouse.written(tables.BROKER_MESSAGES, col("topic") == "data_ingested"),
        ["batch_id"],
    )
    event_counts = published.groupBy("batch_id").agg(count("*").alias("announcements"))
    decisions = warehouse.written(tables.UPLOAD_DECISIONS).select(
        "upload_id", "outcome", "batch_id"
    )
    accepted = decisions.filter("outcome = 'accepted'")
    accepted = accepted.join(row_counts, "batch_id", "left").join(
        event_counts, "batch_id", "left"
    )
    return union_all([decisions.filter("outcome = 'rejected'"), accepted]).fillna(
        0, ["stored_rows", "announcements"]
    )


def score_predict_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None
) -> DataFrame:
    """Score each request once with the champion as of its arrival, loading a model only when the champion changes."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    requests = warehouse.stream_given(tables.PREDICT_REQUESTS)
    store = ModelStore(warehouse)
    run_stream(
        warehouse,
        "scoring",
        requests,
        lambda batch_df: serve_as_of_arrival(warehouse, batch_df, store),
        interval,
    )
    return warehouse.written(tables.REQUEST_PREDICTIONS).drop("received_at")
