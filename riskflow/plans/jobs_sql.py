"""DuckDB queries for the job status table and its reports."""

from riskflow.plans.records_sql import JOBS, MODEL_RANKINGS

JOB_STATUS_TABLE = f"WITH {JOBS} SELECT * FROM jobs"

JOB_TIMING_REPORT = f"""
WITH {JOBS},
timed AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(created_at)))::DATE AS week_start,
           coalesce(job_type, 'training') AS job_type, status,
           (epoch_us(started_at) - epoch_us(created_at)) / 1e6 AS wait,
           CASE WHEN status = 'completed' THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 END AS run
    FROM jobs
)
SELECT week_start, job_type, count(*) AS jobs, count(*) FILTER (status = 'queued') AS queued_jobs,
       count(*) FILTER (status = 'running') AS running_jobs, count(*) FILTER (status = 'completed') AS completed_jobs,
       count(*) FILTER (status = 'failed') AS failed_jobs, avg(wait) AS mean_wait_seconds,
       max(wait) AS max_wait_seconds, median(run) AS median_run_seconds, max(run) AS max_run_seconds
FROM timed GROUP BY week_start, job_type
"""

OVERDUE_JOBS = f"""
WITH {JOBS},
timed AS (
    SELECT *,
           CASE WHEN status = 'running' THEN (SELECT max(updated_at) FROM job_updates) ELSE finished_at END AS ended_at
    FROM jobs
)
SELECT job_id, status, batch_id, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS run_seconds,
       CASE WHEN run_seconds > 1800 THEN 'hard' ELSE 'soft' END AS limit_passed,
       status = 'running' AND run_seconds > 1800 AS needs_restart
FROM timed WHERE run_seconds > 1500
"""

RETRAINING_LATENCY = f"""
WITH {JOBS}, {MODEL_RANKINGS}
SELECT job_id, batch_id, jobs.status, (epoch_us(jobs.created_at) - epoch_us(b.created_at)) / 1e6 AS seconds_to_queued,
       (epoch_us(started_at) - epoch_us(b.created_at)) / 1e6 AS seconds_to_started,
       (epoch_us(m.created_at) - epoch_us(b.created_at)) / 1e6 AS seconds_to_registered,
       coalesce(promoted, FALSE) AS became_champion
FROM jobs JOIN batch_metadata b USING (batch_id) LEFT JOIN standings m USING (model_version)
WHERE job_type = 'retraining'
"""

UNTRAINED_BATCHES = f"""
WITH {JOBS}
SELECT batch_id, client_id, b.dataset_version, count(job_id) AS jobs,
       count(*) FILTER (j.status = 'failed') AS failed_jobs,
       count(*) FILTER (j.status IN ('queued', 'running')) AS open_jobs,
       last(error_message ORDER BY finished_at, job_id) FILTER (j.status = 'failed') AS last_error
FROM batch_metadata b LEFT JOIN jobs j USING (batch_id)
WHERE b.status = 'uploaded' AND batch_id NOT IN (SELECT training_batch_id FROM model_registry)
GROUP BY batch_id, client_id, b.dataset_version
"""
