"""Definitions and schemas for all tables that the jobs read or write."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col

from riskflow.functions.addresses import client_key, folder_name
from riskflow.functions.times import utc_day, utc_month


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    ``key`` lists the columns used to deduplicate writes. In a ``mutable`` table, rows are upserted by key.
    ``folders`` maps partition columns to the expressions that compute them. Rows within a file are sorted by
    ``order``, which enables data skipping for filters on those columns. ``arrival``, if set, names the arrival
    timestamp column and adds a ``month`` partition derived from it.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    folders: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    order: tuple[str, ...] = ()
    mutable: bool = False
    format: str = "parquet"
    arrival: str | None = None

    def __post_init__(self):
        if self.arrival:
            object.__setattr__(
                self,
                "folders",
                {**self.folders, "month": lambda: utc_month(self.arrival)},
            )


# Platform source tables.

CSV_UPLOADS = Table(
    "csv_uploads",
    "upload_id bigint, client_id string, dataset_version string, file_name string, received_at timestamp, "
    "csv_text string",
    key=("upload_id",),
)
BATCH_METADATA = Table(
    "batch_metadata",
    "batch_id bigint, client_id string, dataset_version string, file_name string, storage_path string, "
    "rows_count bigint, status string, created_at timestamp",
    key=("batch_id",),
)
_TRANSACTION_SCHEMA = (
    "type string, amount double, nameorig string, oldbalanceorg double, newbalanceorig double, namedest string, "
    "oldbalancedest double, newbalancedest double, isfraud int, isflaggedfraud int"
)
BATCH_ROWS = Table(
    "batch_rows",
    f"row_id bigint, batch_id bigint, step bigint, {_TRANSACTION_SCHEMA}",
    key=("row_id",),
)
WORK_REQUESTS = Table(
    "work_requests",
    "request_id bigint, request_kind string, requested_at timestamp, batch_id bigint, dataset_version string, "
    "notes string, reference_batch_id bigint, psi_threshold double, positive_rate_threshold double",
    key=("request_id",),
)
JOB_UPDATES = Table(
    "job_updates",
    "update_id bigint, job_id string, update_kind string, updated_at timestamp, job_type string, batch_id bigint, "
    "dataset_version string, task_id string, error_message string, model_version string, run_id string",
    key=("job_id", "update_id"),
)
MODEL_REGISTRY = Table(
    "model_registry",
    "model_id bigint, model_version string, dataset_version string, training_batch_id bigint, model_path string, "
    "metrics_path string, primary_metric double, created_at timestamp, algorithm string, hyperparameters string, "
    "notes string, run_id string",
    key=("model_id",),
)
RUN_LOGS = Table(
    "run_logs",
    "entry_id bigint, run_id string, entry_kind string, entry_key string, text_value string, metric_value double, "
    "logged_at timestamp",
    key=("run_id", "entry_id"),
)
MODEL_SCORES = Table(
    "model_scores",
    "score_id bigint, model_version string, batch_id bigint, row_id bigint, fraud_score double, isfraud int, "
    "scored_at timestamp",
    key=("score_id",),
)
PREDICT_REQUESTS = Table(
    "predict_requests",
    "request_id bigint, received_at timestamp, body string",
    key=("request_id",),
)
API_REQUESTS = Table(
    "api_requests",
    "request_id bigint, service string, http_method string, url_path string, status_code int, "
    "duration_seconds double, started_at timestamp",
    key=("request_id",),
)
BROKER_MESSAGES = Table(
    "broker_messages",
    "message_id bigint, queue_name string, enqueued_at timestamp, body string",
    key=("message_id",),
    folders={"topic": lambda: col("queue_name")},
)
STORED_OBJECTS = Table(
    "stored_objects",
    "object_key string, bucket_name string, size_bytes bigint, modified_at timestamp",
    key=("bucket_name", "object_key"),
)

# Ingestion.

UPLOAD_VERDICTS = Table(
    "upload_verdicts",
    "upload_id bigint, verdict string, bad_columns string, rows_count bigint, message string",
    key=("upload_id",),
)
UPLOAD_ROWS = Table(
    "upload_rows",
    f"upload_id bigint, row_no bigint, step double, {_TRANSACTION_SCHEMA}",
    key=("upload_id",),
    order=("upload_id", "row_no"),
)
UPLOAD_DECISIONS = Table(
    "upload_decisions",
    "upload_id bigint, outcome string, reason string, message string, checksum string, "
    + BATCH_METADATA.schema,
    key=("upload_id",),
)
FINISHED_UPLOADS = Table("finished_uploads", "upload_id bigint", key=("upload_id",))
BAD_MANIFEST_LINES = Table(
    "bad_manifest_lines", "line string, reason string", key=("line",)
)

# A large file is stored as multiple rows; concatenate csv_text in part_no order to reconstruct it.
_FILE_PART_SCHEMA = f"{CSV_UPLOADS.schema}, part_no bigint"
REJECTED_UPLOADS = Table(
    "rejected_uploads",
    f"{_FILE_PART_SCHEMA}, reason string, message string",
    key=("upload_id",),
)
RAW_FILES = Table(
    "raw_files",
    f"batch_id bigint, storage_path string, {_FILE_PART_SCHEMA}",
    key=("batch_id",),
    folders={
        "client": lambda: folder_name(client_key("client_id")),
        "version": lambda: folder_name("dataset_version"),
        "day": lambda: utc_day("received_at"),
    },
)
INGESTED_ROWS = Table(
    "ingested_rows",
    f"row_id bigint, batch_id bigint, step double, {_TRANSACTION_SCHEMA}",
    key=("batch_id",),
)

# Datasets and models.

PREPROCESSOR = (
    "struct<medians: array<double>, frequent_type: string, types: array<string>>"
)
MODEL = "struct<bias: int, depth: int, features: array<int>, borders: array<double>, leaves: array<int>>"
METRICS = (
    "struct<roc_auc: double, pr_auc: double, precision: double, recall: double, f1_score: double, accuracy: double, "
    "precision_threshold: double, recall_threshold: double, f1_threshold: double, accuracy_threshold: double>"
)
_SUMMARY_SCHEMA = (
    "run_id string, hyperparameters string, validation_share double, split_seed bigint, train_rows bigint, "
    "train_frauds bigint, validation_rows bigint, validation_frauds bigint, trees int, training_seconds double, "
    f"metrics {METRICS}"
)
_FITTED_MODEL_SCHEMA = f"{_SUMMARY_SCHEMA}, preprocessor {PREPROCESSOR}, model {MODEL}"

UNTRAINABLE_BATCHES = Table(
    "untrainable_batches",
    "batch_id bigint, verdict string, reason string",
    key=("batch_id",),
)
PREPARED_ROWS = Table(
    "prepared_rows",
    "row_id bigint, batch_id bigint, label int, split string, features array<double>",
    key=("batch_id",),
    folders={"side": lambda: col("split")},
)
TRAINING_PREPROCESSORS = Table(
    "training_preprocessors",
    f"batch_id bigint, preprocessor {PREPROCESSOR}",
    key=("batch_id",),
)
BATCH_PREPROCESSORS = Table(
    "batch_preprocessors", TRAINING_PREPROCESSORS.schema, key=("batch_id",)
)
DATASETS = Table(
    "datasets",
    "batch_id bigint, validation_share double, seed bigint, target_column string, feature_columns array<string>, "
    "raw_rows_count bigint, train_rows_count bigint, validation_rows_count bigint, train_positive_rate double, "
    "validation_positive_rate double",
    key=("batch_id",),
)
MODEL_ARTIFACTS = Table(
    "model_artifacts",
    f"model_version string, job_id string, batch_id bigint, {_FITTED_MODEL_SCHEMA}",
    key=("model_version",),
    folders={"version": lambda: folder_name("model_version")},
    format="json",
)
MODEL_SUMMARIES = Table(
    "model_summaries",
    f"model_version string, job_id string, batch_id bigint, {_SUMMARY_SCHEMA}",
    key=("model_version",),
)
RUN_ARTIFACTS = Table(
    "run_artifacts",
    _FITTED_MODEL_SCHEMA,
    key=("run_id",),
    folders={"run": lambda: col("run_id")},
    format="json",
)
REGISTRY = Table(
    "registry",
    f"{MODEL_REGISTRY.schema}, status string, is_new boolean",
    key=("model_id",),
    mutable=True,
)
ARTIFACT_PATHS = Table(
    "artifact_paths",
    "model_id bigint, model_path string, metrics_path string",
    key=("model_id",),
    mutable=True,
)
EVALUATIONS = Table(
    "evaluations",
    f"model_version string, rows_count bigint, frauds bigint, metrics {METRICS}",
    key=("model_version",),
    mutable=True,
    format="json",
)

# Jobs and events.

JOBS = Table(
    "jobs",
    "job_id string, job_type string, batch_id bigint, dataset_version string, task_id string, status string, "
    "created_at timestamp, started_at timestamp, finished_at timestamp, error_message string, model_version string, "
    "run_id string",
    key=("job_id",),
    mutable=True,
)
LIVE_JOBS = Table(
    "live_jobs",
    "job_id string, job_type string, batch_id bigint, status string, started_at timestamp, finished_at timestamp, "
    "error_message string, model_version string, attempts bigint",
    key=("job_id",),
    mutable=True,
)
UNKNOWN_JOB_UPDATES = Table(
    "unknown_job_updates", JOB_UPDATES.schema, key=("update_id",)
)
ROUTED_EVENTS = Table(
    "routed_events",
    "message_id bigint, route string, enqueued_at timestamp, batch_id bigint, dataset_version string, "
    "client_id string, job_id string, model_version string, run_id string, service string, reason string, "
    "primary_metric double",
    key=("message_id",),
    folders={"topic": lambda: col("route")},
    arrival="enqueued_at",
)
QUARANTINED_MESSAGES = Table(
    "quarantined_messages",
    f"{BROKER_MESSAGES.schema}, consumer string, fault string",
    key=("message_id", "consumer"),
)

# Serving.

BATCH_PREDICTIONS = Table(
    "batch_predictions",
    "row_id bigint, batch_id bigint, model_version string, fraud_score double, prediction int",
    key=("row_id", "model_version"),
    folders={"version": lambda: folder_name("model_version")},
    order=("batch_id", "row_id"),
    mutable=True,
)
REQUEST_PREDICTIONS = Table(
    "request_predictions",
    "request_id bigint, received_at timestamp, outcome string, model_version string, fraud_score double, "
    "prediction int",
    key=("request_id",),
    arrival="received_at",
)
REJECTED_REQUESTS = Table(
    "rejected_requests",
    f"{PREDICT_REQUESTS.schema}, verdict string, bad_fields string",
    key=("request_id",),
)
MODEL_RELOADS = Table(
    "model_reloads",
    "message_id bigint, enqueued_at timestamp, outcome string, loaded_version string",
    key=("message_id",),
    arrival="enqueued_at",
)
ACTIVE_MODEL = Table(
    "active_model",
    "service string, model_version string, message_id bigint, loaded_at timestamp",
    key=("service",),
    mutable=True,
)

# Monitoring.

FEATURE_PROFILES = "array<struct<feature: string, mean_value: double, edges: array<double>, shares: array<double>>>"
FEATURE_RESULTS = "array<struct<feature: string, psi: double, reference_mean: double, current_mean: double, mean_delta: double>>"
PROFILES = Table(
    "profiles",
    "reference_batch_id bigint, reference_rows bigint, reference_positive_rate double, means array<double>, "
    "edges array<array<double>>, shares array<array<double>>",
    key=("reference_batch_id",),
)
UNPROFILED_BATCHES = Table(
    "unprofiled_batches", "batch_id bigint, empty_features string", key=("batch_id",)
)
DRIFT_RESULTS = Table(
    "drift_results",
    "batch_id bigint, reference_batch_id bigint, rows_count bigint, max_feature_psi double, "
    "drifted_features array<string>, reference_positive_rate double, current_positive_rate double, "
    f"positive_rate_delta double, degraded boolean, feature_results {FEATURE_RESULTS}",
    key=("batch_id", "reference_batch_id"),
)
PROFILE_DOCUMENTS = Table(
    "profile_documents",
    "path string, batch_id bigint, dataset_version string, rows_count bigint, positive_rate double, "
    f"features {FEATURE_PROFILES}",
    key=("batch_id",),
    folders={"version": lambda: folder_name("dataset_version")},
    format="json",
)
DRIFT_DOCUMENTS = Table(
    "drift_documents",
    "path string, reference_profile_path string, dataset_version string, psi_threshold double, "
    f"positive_rate_threshold double, {DRIFT_RESULTS.schema}",
    key=DRIFT_RESULTS.key,
    folders={
        "version": lambda: folder_name("dataset_version"),
        "reference": lambda: col("reference_batch_id"),
    },
    format="json",
)
MONITOR_ANSWERS = Table(
    "monitor_answers",
    "request_id bigint, outcome string, current_batch_id bigint, max_feature_psi double, positive_rate_delta double, "
    "degraded boolean, reference_batch_id bigint, psi_threshold double, positive_rate_threshold double",
    key=("request_id",),
)
MONITOR_REPORTS = Table(
    "monitor_reports",
    f"dataset_version string, psi_threshold double, positive_rate_threshold double, {DRIFT_RESULTS.schema}",
    key=(*DRIFT_RESULTS.key, "psi_threshold", "positive_rate_threshold"),
)
RETRAINING_DECISIONS = Table(
    "retraining_decisions",
    "message_id bigint, batch_id bigint, reference_batch_id bigint, decision string, max_feature_psi double, "
    "enqueued_at timestamp",
    key=("message_id",),
    arrival="enqueued_at",
)
LIVE_DRIFT = Table(
    "live_drift",
    "batch_id bigint, reference_batch_id bigint, rows_count bigint, max_feature_psi double, "
    "positive_rate_delta double, degraded boolean",
    key=DRIFT_RESULTS.key,
    mutable=True,
)
DAILY_QUALITY = Table(
    "daily_quality",
    "model_version string, score_day date, unscored bigint, unlabelled bigint, tp bigint, fp bigint, fn bigint, "
    "tn bigint, mean_score double, f1_score double",
    key=("model_version", "score_day"),
    mutable=True,
)
REQUEST_WINDOWS = Table(
    "request_windows",
    "service string, window_start timestamp, requests bigint, errors bigint, requests_per_second double, "
    "mean_seconds double",
    key=("window_start", "service"),
    mutable=True,
)
