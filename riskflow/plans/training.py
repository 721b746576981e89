"""Training job pipelines, from request submission to model registration."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    current_timestamp,
    desc,
    format_string,
    lit,
    sort_array,
    struct,
    when,
)

from riskflow.checkpoints import checkpoint
from riskflow.frames import union_all
from riskflow.functions.addresses import generate_content_id, generate_job_id
from riskflow.functions.scalars import null_if_empty
from riskflow.operators import catalog, drift, registry, split
from riskflow.operators.drift import BATCH_PAIR_KEYS
from riskflow.operators.hyperparameters import Hyperparameters
from riskflow.operators.training import TrainingConfig, TrainingError
from riskflow.plans import drift_store, job_runner, records
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse

_SPLIT_SIZE_COLUMNS = ("train_rows", "validation_rows", "validation_frauds")
_REQUEST_ORDER = ("requested_at", "request_id")
_DRIFT_NOTES = "Auto-retraining triggered by drift detection (reference_batch_id=%d, current_batch_id=%d)."


def submit_training_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue a job per training request, on the specified batch or its version's latest batch at request time."""
    return _submit_requests(Warehouse(spark, input_dir, output_dir)).drop(
        "requested_at"
    )


def _read_requests(warehouse: Warehouse, kind: str) -> DataFrame:
    return warehouse.given(tables.WORK_REQUESTS).filter(col("request_kind") == kind)


def _submit_requests(warehouse: Warehouse) -> DataFrame:
    requests = _read_requests(warehouse, "train").select(
        "request_id", "requested_at", "batch_id", "dataset_version"
    )
    resolved = checkpoint(
        catalog.resolve_training_requests(
            requests, warehouse.read(tables.BATCH_METADATA)
        )
    )
    job_runner.queue(
        warehouse, resolved.filter("outcome = 'queued'"), "training", at="requested_at"
    )
    return resolved


def run_training_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    validation_share: float = split.VALIDATION_SHARE,
    split_seed: int = split.SEED,
) -> DataFrame:
    """Train and register a separate model for each request, even if its batch was already used for training.

    Model versions are assigned in request order. A rerun resumes existing requests and adds only new ones.
    """
    config = TrainingConfig(validation_share=validation_share, split_seed=split_seed)
    warehouse = Warehouse(spark, input_dir, output_dir)
    resolved = _submit_requests(warehouse)
    details = _read_requests(warehouse, "train").selectExpr(
        "request_id", "notes", "'training' AS job_type"
    )
    jobs = resolved.filter("outcome = 'queued'").join(details, "request_id")
    outcomes = job_runner.run_jobs(
        warehouse, jobs, config, order=_REQUEST_ORDER
    ).withColumn("outcome", col("status"))
    update_kinds = sort_array(collect_list(struct("update_id", "update_kind")))[
        "update_kind"
    ]
    job_history = (
        warehouse.written(tables.JOB_UPDATES)
        .groupBy("job_id")
        .agg(update_kinds.alias("updates"))
    )
    return union_all(
        [outcomes.join(job_history, "job_id"), resolved.filter("outcome != 'queued'")]
    ).selectExpr(
        "request_id",
        "outcome",
        "batch_id",
        "job_id",
        "coalesce(updates, array()) AS updates",
        *_SPLIT_SIZE_COLUMNS,
        "metrics.roc_auc",
        "model_version",
        "model_status",
    )


def run_requests_holding_out_a_quarter(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the training requests with a larger, independently sampled validation set (25%, seed 7)."""
    return run_training_requests(
        spark, input_dir, output_dir, validation_share=0.25, split_seed=7
    )


def train_and_register(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_id: int | None = None,
    dataset_version: str | None = None,
    overrides: Mapping | None = None,
    notes: str | None = None,
    request_key: str | None = None,
    validation_share: float = split.VALIDATION_SHARE,
    split_seed: int = split.SEED,
    row_cap: int | None = None,
) -> DataFrame:
    """Train, evaluate, save and register one model, and promote it if it outperforms the champion.

    Uses ``batch_id`` if given, then the latest batch of ``dataset_version``, and otherwise the largest trainable batch.
    Raises ``LookupError`` for an unknown batch or version, and ``TrainingError`` after recording a failed job.

    Calling again with the same batch, settings and ``request_key`` resumes the same job; a new key creates a new model
    version. The key defaults to ``notes``.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    config = TrainingConfig(
        Hyperparameters.with_overrides(overrides), validation_share, split_seed, row_cap
    )
    batches = warehouse.read(tables.BATCH_METADATA)
    target_batch_id = _resolve_batch_id(warehouse, batches, batch_id, dataset_version)
    job = batches.filter(col("batch_id") == target_batch_id).select(
        "batch_id",
        "dataset_version",
        generate_job_id(
            col("batch_id"), lit(repr(config)), lit(request_key or notes or "")
        ).alias("job_id"),
        lit("training").alias("job_type"),
        lit(notes).cast("string").alias("notes"),
    )
    job_runner.queue(warehouse, job, "training")
    outcome = job_runner.run_jobs(warehouse, job, config, insist=True)
    if (
        failure := outcome.filter("error_message IS NOT NULL")
        .select("job_id", "error_message")
        .first()
    ):
        raise TrainingError(
            f"Job {failure.job_id} on batch {target_batch_id} failed: {failure.error_message}"
        )
    return outcome.selectExpr(
        "batch_id",
        "model_version",
        "model_status AS status",
        *_SPLIT_SIZE_COLUMNS,
        "trees",
        "metrics.roc_auc",
        "metrics.pr_auc",
        "metrics.f1_score AS best_f1",
        "metrics.f1_threshold",
    )


def _resolve_batch_id(
    warehouse: Warehouse, batches: DataFrame, batch_id: int | None, version: str | None
) -> int | None:
    if batch_id is not None:
        if batches.filter(col("batch_id") == batch_id).isEmpty():
            raise LookupError(f"Batch {batch_id} is not in the catalog.")
        return batch_id
    if version is not None:
        if (latest_batch_id := catalog.get_latest_batch_id(batches, version)) is None:
            raise LookupError(f"No uploaded batch has dataset version {version!r}.")
        return latest_batch_id
    trainable = split.check_readiness(records.read_transactions(warehouse)).filter(
        "verdict = 'ready'"
    )
    largest_batch = (
        trainable.join(batches, "batch_id", "left_semi")
        .orderBy(desc("rows_count"), "batch_id")
        .first()
    )
    return largest_batch and largest_batch.batch_id


def run_queued_jobs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all queued training jobs, and resume any left unfinished by an interrupted run on this output directory."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    job_table = records.read_job_table(warehouse)
    pending = job_table.filter("status = 'queued'")
    if warehouse.has_written(tables.JOB_UPDATES):
        started_jobs = warehouse.written(tables.JOB_UPDATES).filter(
            "update_kind = 'running'"
        )
        pending = pending.union(
            job_table.filter("status = 'running'").join(
                started_jobs, "job_id", "left_semi"
            )
        )
        model_summaries = warehouse.written(tables.MODEL_SUMMARIES)
        pending = pending.union(
            job_table.filter("status = 'failed'").join(
                model_summaries, "job_id", "left_semi"
            )
        )
    notes = concat(lit("Queued job "), "job_id").alias("notes")
    jobs = pending.select("job_id", "job_type", "batch_id", "dataset_version", notes)
    jobs = checkpoint(
        catalog.resolve_job_batches(jobs, warehouse.read(tables.BATCH_METADATA))
    )
    outcomes = job_runner.run_jobs(warehouse, jobs)
    return outcomes.select(
        "job_id",
        "batch_id",
        "status",
        *_SPLIT_SIZE_COLUMNS,
        "metrics.roc_auc",
        "model_version",
    )


def retrain_on_drift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reference_batch_id: int | None = None,
) -> DataFrame:
    """Check every uploaded batch for drift, and train and register a model on each one that has drifted.

    The reference defaults to the training batch of the best model, excluding models retrained in this output
    directory, so that a rerun resumes the same jobs instead of starting new ones.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    if reference_batch_id is None:
        reference_batch_id = registry.champion(
            _exclude_retrained_models(warehouse)
        ).training_batch_id
    reference = drift_store.get_or_create_reference(warehouse, reference_batch_id)
    warehouse.insert(
        tables.DRIFT_RESULTS,
        drift.summarize_drift(
            reference.compare_batches(records.read_monitored_rows(warehouse))
        ),
    )
    results = warehouse.written(tables.DRIFT_RESULTS).filter(
        col("reference_batch_id") == reference_batch_id
    )
    checks = results.join(
        catalog.filter_uploaded(warehouse.read(tables.BATCH_METADATA)),
        "batch_id",
        "left_semi",
    )
    jobs = job_runner.queue_retraining(warehouse, checks.filter("degraded"))
    outcomes = job_runner.run_jobs(warehouse, jobs)
    return (
        checks.select("batch_id", "degraded")
        .join(outcomes, "batch_id", "left")
        .select(
            "batch_id",
            col("degraded").alias("triggered"),
            when(col("degraded"), job_runner.DRIFTED)
            .otherwise(job_runner.NOT_DRIFTED)
            .alias("reason"),
            col("status").alias("job_status"),
            "validation_frauds",
            "metrics.roc_auc",
            "model_version",
            "model_status",
        )
    )


def _exclude_retrained_models(warehouse: Warehouse) -> DataFrame:
    models = records.read_models(warehouse)
    if not warehouse.has_written(tables.REGISTRY):
        return models
    retraining_updates = warehouse.written(tables.JOB_UPDATES).filter(
        "job_type = 'retraining'"
    )
    retrained_models = warehouse.written(tables.MODEL_SUMMARIES).join(
        retraining_updates, "job_id", "left_semi"
    )
    return models.join(
        retrained_models.select("model_version"), "model_version", "left_anti"
    )


def retrain_on_request(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run each requested drift check with the default thresholds, and retrain on drift using the request's notes."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return _check_and_retrain(warehouse, _read_requests(warehouse, "monitor"))


def retrain_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reference_batch_id: int,
    batch_id: int | None = None,
    dataset_version: str | None = None,
    notes: str | None = None,
) -> DataFrame:
    """Check one batch against a reference and, if it has drifted, train and register a model with the given ``notes``.

    Uses ``batch_id`` if given, otherwise the latest batch of ``dataset_version`` (default: the reference's version).
    Calling again with the same batch pair and notes resumes the same job.
    """
    request = spark.range(1, numPartitions=1).withColumns(
        {
            "request_id": generate_content_id(lit(notes or "")),
            "requested_at": current_timestamp(),
            "reference_batch_id": lit(reference_batch_id).cast("bigint"),
            "batch_id": lit(batch_id).cast("bigint"),
            "dataset_version": lit(dataset_version).cast("string"),
            "notes": lit(notes).cast("string"),
        }
    )
    return _check_and_retrain(Warehouse(spark, input_dir, output_dir), request).drop(
        "request_id"
    )


def _check_and_retrain(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    thresholds = {
        "psi_threshold": lit(drift.PSI_THRESHOLD),
        "positive_rate_threshold": lit(drift.RATE_THRESHOLD),
    }
    checks = drift_store.run_drift_checks(
        warehouse, requests.drop("notes").withColumns(thresholds)
    )
    drift_status = when(col("degraded"), job_runner.DRIFTED).otherwise(
        job_runner.NOT_DRIFTED
    )
    outcome = (
        when(col("outcome") == "completed", drift_status)
        .otherwise(col("outcome"))
        .alias("outcome")
    )
    checks = checkpoint(
        checks.select("request_id", outcome, *BATCH_PAIR_KEYS, "max_feature_psi")
    )

    versions = warehouse.read(tables.BATCH_METADATA).select(
        "batch_id", "dataset_version"
    )
    drifted = checks.filter(col("outcome") == job_runner.DRIFTED).join(
        versions, "batch_id"
    )
    jobs = drifted.join(
        requests.select(*_REQUEST_ORDER, "notes"), "request_id"
    ).withColumns(
        {
            "job_id": generate_job_id(
                col("request_id"),
                lit("requested retraining"),
                *map(col, BATCH_PAIR_KEYS),
            ),
            "job_type": lit("retraining"),
            "reason": col("outcome"),
            "notes": coalesce(
                null_if_empty("notes"),
                format_string(_DRIFT_NOTES, "reference_batch_id", "batch_id"),
            ),
        }
    )
    job_runner.queue(warehouse, jobs, "retraining")
    outcomes = job_runner.run_jobs(warehouse, jobs, order=_REQUEST_ORDER).selectExpr(
        "request_id",
        "status AS job_status",
        "validation_frauds",
        "metrics.roc_auc",
        "model_version",
        "model_status",
        "IF(status = 'completed', notes, NULL) AS notes",
    )
    check_results = checks.selectExpr(
        "request_id", "outcome", "batch_id AS current_batch_id", "max_feature_psi"
    )
    return check_results.join(outcomes, "request_id", "left")
