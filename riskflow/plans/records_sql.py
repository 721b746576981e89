"""Common table expressions shared by the DuckDB queries of several jobs."""

FEATURES = """
unchecked_features AS (
    SELECT row_id, batch_id, step::DOUBLE AS step, amount, oldbalanceorg, newbalanceorig, oldbalancedest,
           newbalancedest, isflaggedfraud::DOUBLE AS isflaggedfraud,
           oldbalanceorg - newbalanceorig AS origin_balance_delta,
           newbalancedest - oldbalancedest AS destination_balance_delta,
           oldbalanceorg - amount - newbalanceorig AS origin_balance_error,
           oldbalancedest + amount - newbalancedest AS destination_balance_error,
           type, CASE WHEN isfraud IN (0, 1) THEN isfraud END AS label
    FROM batch_rows
),
features AS (
    SELECT row_id, batch_id,
           CASE WHEN isfinite(COLUMNS(* EXCLUDE (row_id, batch_id, type, label)))
                THEN COLUMNS(* EXCLUDE (row_id, batch_id, type, label)) END,
           type, label
    FROM unchecked_features
),
feature_values AS (
    FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (
        step, amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest, isflaggedfraud,
        origin_balance_delta, destination_balance_delta, origin_balance_error, destination_balance_error
    ))
)"""

LABEL_COUNTS = """
label_counts AS (
    SELECT batch_id, count(*) AS rows_count, count(*) FILTER (isfraud = 1) AS frauds,
           count(*) FILTER (isfraud = 0) AS others, frauds / nullif(frauds + others, 0) AS positive_rate,
           frauds + others = rows_count AND least(frauds, others) >= 3 AS ready
    FROM batch_rows GROUP BY batch_id
)"""

# Parquet statistics exclude NaN, and DuckDB may use them to evaluate isnan(). Checking the string value is reliable.
HAS_METRIC = "primary_metric::VARCHAR NOT LIKE '%nan'"

CHAMPION = f"""
champion AS (
    FROM model_registry WHERE {HAS_METRIC} ORDER BY primary_metric DESC, created_at, model_id LIMIT 1
)"""

MODEL_RANKINGS = f"""
standings AS (
    SELECT *, {HAS_METRIC} AND coalesce(primary_metric > metric_to_beat, TRUE) AS promoted
    FROM (
        SELECT *, row_number() OVER (ORDER BY created_at, model_id) AS registration_no,
               max(CASE WHEN {HAS_METRIC} THEN primary_metric END) OVER (
                   ORDER BY created_at, model_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) AS metric_to_beat
        FROM model_registry
    )
)"""

JOBS = """
job_histories AS (
    SELECT job_id,
           first(u ORDER BY updated_at, update_id) FILTER (update_kind = 'queued') AS queued,
           last(u ORDER BY updated_at, update_id) FILTER (update_kind = 'task_attached') AS attached,
           last(u ORDER BY updated_at, update_id) FILTER (update_kind = 'running') AS running,
           first(u ORDER BY updated_at, update_id) FILTER (update_kind = 'failed') AS failed,
           last(u ORDER BY updated_at, update_id) FILTER (update_kind = 'completed') AS completed,
           last(u ORDER BY updated_at, update_id) FILTER (update_kind IN ('completed', 'failed')) AS ended,
           last(u ORDER BY updated_at, update_id) FILTER (update_kind IN ('running', 'completed', 'failed')) AS moved
    FROM job_updates u GROUP BY job_id
),
jobs AS (
    SELECT job_id, queued.job_type, queued.batch_id, queued.dataset_version, attached.task_id,
           coalesce(moved.update_kind, 'queued') AS status, queued.updated_at AS created_at,
           coalesce(running.updated_at, failed.updated_at) AS started_at, ended.updated_at AS finished_at,
           CASE WHEN ended.update_kind = 'failed' THEN ended.error_message END AS error_message,
           completed.model_version, completed.run_id
    FROM job_histories WHERE queued.update_id IS NOT NULL
)"""

RUN_VALUES = """
run_values AS (
    FROM run_logs
    QUALIFY row_number() OVER (PARTITION BY run_id, entry_kind, entry_key ORDER BY logged_at DESC, entry_id DESC) = 1
)"""

OBJECTS = "objects AS (SELECT *, 's3://' || bucket_name || '/' || object_key AS address FROM stored_objects)"
