"""The job status table and reports on job outcomes and timing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from riskflow.checkpoints import checkpoint
from riskflow.functions.scalars import is_true
from riskflow.functions.times import seconds_between
from riskflow.operators import catalog, jobs, registry
from riskflow.operators.joins import Lookup
from riskflow.plans import records
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse


def job_status_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert job states from the status log into the job table, quarantining updates for jobs never queued."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    updates = warehouse.read(tables.JOB_UPDATES)
    states = checkpoint(jobs.aggregate_job_updates(updates))
    warehouse.upsert(tables.JOBS, states.filter("created_at IS NOT NULL"))
    unknown_jobs = Lookup(
        states.filter("created_at IS NULL").select("job_id"), "job_id"
    )
    warehouse.insert(
        tables.UNKNOWN_JOB_UPDATES,
        unknown_jobs.attach(updates, salt_by="update_id").distinct(),
    )
    return warehouse.written(tables.JOBS)


def look_up_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, job_id: str
) -> DataFrame:
    """Return the current state of one job, or raise ``LookupError`` if it was never queued."""
    job = records.read_job_table(Warehouse(spark, input_dir, output_dir)).filter(
        col("job_id") == job_id
    )
    if job.isEmpty():
        raise LookupError(f"Job {job_id!r} is unknown.")
    return job


def job_timing_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report weekly outcomes, queue waits and run times of training and retraining jobs."""
    return jobs.build_timing_report(
        records.read_job_table(Warehouse(spark, input_dir, output_dir))
    )


def overdue_jobs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find jobs that exceeded the 25-minute soft or 30-minute hard limit, including those orphaned by a dead worker."""
    return jobs.find_overdue_jobs(
        Warehouse(spark, input_dir, output_dir).read(tables.JOB_UPDATES)
    )


def retraining_latency(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the time from a batch's arrival to its retraining job being queued, started and registered."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    arrivals = warehouse.read(tables.BATCH_METADATA).selectExpr(
        "batch_id", "created_at AS arrived_at"
    )
    first_entry = registry.first_registered(struct("created_at", "promoted")).alias(
        "entry"
    )
    registrations = (
        registry.rank_models(records.read_models(warehouse))
        .groupBy("model_version")
        .agg(first_entry)
    )
    retraining_jobs = records.read_job_table(warehouse).filter(
        "job_type = 'retraining'"
    )
    with_arrival = Lookup(arrivals, "batch_id").attach(
        retraining_jobs, salt_by="job_id"
    )
    with_registration = Lookup(registrations, "model_version").attach(
        with_arrival, "left", salt_by="job_id"
    )
    return with_registration.select(
        "job_id",
        "batch_id",
        "status",
        seconds_between("arrived_at", "created_at").alias("seconds_to_queued"),
        seconds_between("arrived_at", "started_at").alias("seconds_to_started"),
        seconds_between("arrived_at", "entry.created_at").alias(
            "seconds_to_registered"
        ),
        is_true(col("entry.promoted")).alias("became_champion"),
    )


def untrained_batches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the uploaded batches that no registered model was trained on, with their job counts and last error."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    trained_ids = (
        records.read_models(warehouse)
        .selectExpr("training_batch_id AS batch_id")
        .distinct()
    )
    batches = catalog.filter_uploaded(warehouse.read(tables.BATCH_METADATA)).select(
        "batch_id", "client_id", "dataset_version"
    )
    is_failed = col("status") == "failed"
    job_stats = (
        records.read_job_table(warehouse)
        .groupBy("batch_id")
        .agg(
            count("*").alias("jobs"),
            count_if(is_failed).alias("failed_jobs"),
            count_if(col("status").isin("queued", "running")).alias("open_jobs"),
            max_by(
                "error_message", when(is_failed, struct("finished_at", "job_id"))
            ).alias("last_error"),
        )
    )
    return (
        batches.join(trained_ids, "batch_id", "left_anti")
        .join(job_stats, "batch_id", "left")
        .fillna(0)
    )
