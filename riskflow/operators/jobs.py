"""The status update log for training jobs and the current-state job table derived from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from riskflow.checkpoints import checkpoint
from riskflow.functions.scalars import complex_literal
from riskflow.functions.times import seconds_between, utc_week
from riskflow.operators.joins import GroupSizes
from riskflow.operators.medians import exact_medians

STATUSES = ("queued", "running", "completed", "failed")
UPDATE_KINDS = ("queued", "task_attached", "running", "completed", "failed")
SOFT_LIMIT_SECONDS = 25 * 60
HARD_LIMIT_SECONDS = 30 * 60


def _update_struct(kinds: list[str], *fields: str) -> Column:
    """Return the update as a struct that sorts by timestamp, or null if its kind is not in ``kinds``."""
    return when(
        col("update_kind").isin(kinds), struct("updated_at", "update_id", *fields)
    )


def aggregate_job_updates(updates: DataFrame) -> DataFrame:
    """Aggregate updates into one state row per ``job_id``. ``created_at`` is null until a ``queued`` update arrives.

    Each field is determined by the earliest or latest update of certain kinds, so a plain aggregation is equivalent
    to replaying the log. It is independent of arrival order and works unchanged on a stream. Only ``attempts``
    requires deduplicated input.
    """
    aggregated = updates.groupBy("job_id").agg(
        F.min(
            _update_struct(["queued"], "job_type", "batch_id", "dataset_version")
        ).alias("queued"),
        F.max(_update_struct(["task_attached"], "task_id")).alias("attached"),
        F.max(_update_struct(["running", "completed", "failed"], "update_kind")).alias(
            "moved"
        ),
        F.max(
            _update_struct(["completed", "failed"], "update_kind", "error_message")
        ).alias("ended"),
        F.max(_update_struct(["completed"], "model_version", "run_id")).alias(
            "completed"
        ),
        expr("max(IF(update_kind = 'running', updated_at, NULL)) AS last_start"),
        expr("min(IF(update_kind = 'failed', updated_at, NULL)) AS first_failure"),
        expr("count_if(update_kind = 'running') AS attempts"),
    )
    return aggregated.selectExpr(
        "job_id",
        "queued.job_type",
        "queued.batch_id",
        "queued.dataset_version",
        "attached.task_id",
        "coalesce(moved.update_kind, 'queued') AS status",
        "queued.updated_at AS created_at",
        "coalesce(last_start, first_failure) AS started_at",
        "ended.updated_at AS finished_at",
        "IF(ended.update_kind = 'failed', ended.error_message, NULL) AS error_message",
        "completed.model_version",
        "completed.run_id",
        "attempts",
    )


def build_job_table(updates: DataFrame) -> DataFrame:
    """Return the current state of every job that was queued. Duplicate updates do not affect the result."""
    return (
        aggregate_job_updates(updates).filter("created_at IS NOT NULL").drop("attempts")
    )


def build_status_updates(
    jobs: DataFrame,
    kind: Column,
    *fields: str,
    at: str | None = None,
    attempt: Column | int = 0,
) -> DataFrame:
    """Build one status update per job with the given ``fields``, timestamped from column ``at`` or the current time.

    ``update_id`` is derived from the job ID, ``attempt`` and ``kind``. IDs increase over a job's lifecycle, so they
    break ties between updates with the same timestamp.
    """
    sequence_number = attempt * len(UPDATE_KINDS) + array_position(
        complex_literal(UPDATE_KINDS, "array<string>"), kind
    )
    return jobs.select(
        "job_id",
        *fields,
        (shiftrightunsigned(xxhash64("job_id"), 4) + sequence_number).alias(
            "update_id"
        ),
        kind.alias("update_kind"),
        (col(at) if at else current_timestamp()).alias("updated_at"),
    )


def build_timing_report(jobs: DataFrame) -> DataFrame:
    """Summarize status counts, queue wait times and run times by week and job type."""
    status = col("status")
    job_timings = checkpoint(
        jobs.select(
            "job_id",
            "status",
            utc_week("created_at").alias("week_start"),
            coalesce("job_type", lit("training")).alias("job_type"),
            seconds_between("created_at", "started_at").alias("wait"),
            when(
                status == "completed", seconds_between("started_at", "finished_at")
            ).alias("run"),
        )
    )
    aggregates = [
        count("*").alias("jobs"),
        *(count_if(status == name).alias(f"{name}_jobs") for name in STATUSES),
        avg("wait").alias("mean_wait_seconds"),
        F.max("wait").alias("max_wait_seconds"),
        F.max("run").alias("longest"),
    ]
    return exact_medians(
        job_timings,
        GroupSizes.of(job_timings, "week_start", "job_type"),
        ["run"],
        "job_id",
        aggregates,
    ).selectExpr(
        "* EXCEPT (medians, longest)",
        "medians[0] AS median_run_seconds",
        "longest AS max_run_seconds",
    )


def find_overdue_jobs(updates: DataFrame) -> DataFrame:
    """Return finished or running jobs that exceeded a time limit, as of the latest update's timestamp."""
    as_of_micros = updates.agg(unix_micros(F.max("updated_at"))).first()[0] or 0
    is_running = col("status") == "running"
    end_time = when(is_running, timestamp_micros(lit(as_of_micros))).otherwise(
        col("finished_at")
    )
    run_seconds = seconds_between("started_at", end_time)
    return (
        build_job_table(updates)
        .filter(run_seconds > SOFT_LIMIT_SECONDS)
        .select(
            "job_id",
            "status",
            "batch_id",
            run_seconds.alias("run_seconds"),
            when(run_seconds > HARD_LIMIT_SECONDS, "hard")
            .otherwise("soft")
            .alias("limit_passed"),
            (is_running & (run_seconds > HARD_LIMIT_SECONDS)).alias("needs_restart"),
        )
    )
