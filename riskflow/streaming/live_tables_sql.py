"""DuckDB queries for the expected contents of the live tables once all rows have arrived."""

from riskflow.plans.monitoring_sql import DRIFT_VERDICTS
from riskflow.plans.records_sql import JOBS

LIVE_JOBS = f"""
WITH {JOBS}
SELECT job_id, job_type, batch_id, status, started_at, finished_at, error_message, model_version,
       (SELECT count(DISTINCT update_id) FROM job_updates u WHERE u.job_id = jobs.job_id AND update_kind = 'running')
           AS attempts
FROM jobs
"""

DAILY_QUALITY = """
WITH scores AS (
    SELECT model_version, make_timestamp(epoch_us(scored_at))::DATE AS score_day, isfraud,
           CASE WHEN isfinite(fraud_score) THEN fraud_score END AS score
    FROM model_scores
)
SELECT model_version, score_day, count(*) - count(score) AS unscored,
       count(score) FILTER (isfraud IS NULL OR isfraud NOT IN (0, 1)) AS unlabelled,
       count(*) FILTER (score > 0.5 AND isfraud = 1) AS tp, count(*) FILTER (score > 0.5 AND isfraud = 0) AS fp,
       count(*) FILTER (score <= 0.5 AND isfraud = 1) AS fn, count(*) FILTER (score <= 0.5 AND isfraud = 0) AS tn,
       avg(score) AS mean_score, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM scores GROUP BY model_version, score_day
"""

REQUEST_WINDOWS = """
WITH calls AS (
    SELECT DISTINCT *, to_timestamp(floor(epoch_us(started_at) / 15e6) * 15) AS window_start FROM api_requests
)
SELECT service, window_start, count(*) AS requests,
       count(*) FILTER (status_code IS NULL OR status_code >= 400) AS errors, count(*) / 15 AS requests_per_second,
       avg(duration_seconds) FILTER (isfinite(duration_seconds)) AS mean_seconds,
       (sum(count(*)) OVER (PARTITION BY service ORDER BY window_start))::BIGINT AS running_total
FROM calls GROUP BY service, window_start
"""

LIVE_DRIFT = f"SELECT batch_id, rows_count, max_feature_psi, positive_rate_delta, degraded FROM ({DRIFT_VERDICTS})"
