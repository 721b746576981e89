"""DuckDB queries for the service counters and histograms."""

from riskflow.plans.records_sql import CHAMPION, JOBS, MODEL_RANKINGS

_CALLS = """
calls AS (
    SELECT DISTINCT *, regexp_replace(
        regexp_replace(url_path, '/jobs/[^/]+', '/jobs/{job_id}', 'g'), '/models/[^/]+', '/models/{model_version}', 'g'
    ) AS endpoint
    FROM api_requests
),
inferences AS (FROM calls WHERE http_method = 'POST' AND url_path = '/predict' AND status_code IS DISTINCT FROM 422)"""

HTTP_REQUEST_COUNTS = f"""
WITH {_CALLS}
SELECT service, http_method, endpoint, coalesce(status_code, 500) AS status_code, count(*) AS requests,
       count(*) FILTER (coalesce(status_code, 500) >= 400) AS errors
FROM calls GROUP BY ALL
"""

HTTP_LATENCY_HISTOGRAM = f"""
WITH {_CALLS}
SELECT service, http_method, endpoint, le, count(*) FILTER (duration_seconds <= le::DOUBLE) AS bucket_count,
       count(*) AS total_count, sum(duration_seconds) AS total_seconds
FROM (SELECT *, unnest(['0.01', '0.05', '0.1', '0.25', '0.5', '1.0', '2.5', '5.0', '10.0', '+Inf']) AS le FROM calls)
WHERE isfinite(duration_seconds) GROUP BY service, http_method, endpoint, le
"""

MODEL_LATENCY_HISTOGRAMS = f"""
WITH {_CALLS}, {JOBS},
bounds AS (
    SELECT 'training_duration_seconds' AS metric,
           unnest(['10.0', '30.0', '60.0', '120.0', '300.0', '600.0', '1200.0', '3600.0', '+Inf']) AS le
    UNION ALL
    SELECT 'inference_duration_seconds',
           unnest(['0.001', '0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1.0', '+Inf'])
),
observations AS (
    SELECT 'training_duration_seconds' AS metric, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS took
    FROM jobs WHERE status = 'completed'
    UNION ALL SELECT 'inference_duration_seconds', duration_seconds FROM inferences WHERE isfinite(duration_seconds)
)
SELECT metric, le, count(*) FILTER (took <= le::DOUBLE) AS bucket_count, count(took) AS total_count,
       coalesce(sum(took), 0) AS total_seconds
FROM bounds LEFT JOIN observations USING (metric) GROUP BY metric, le
"""

PLATFORM_COUNTERS = f"""
WITH {_CALLS}, {MODEL_RANKINGS}, {CHAMPION}
SELECT 'training_jobs_total' AS metric, kind AS label, count(DISTINCT update_id) AS total
FROM (SELECT unnest(['queued', 'completed', 'failed']) AS kind) LEFT JOIN job_updates ON update_kind = kind
GROUP BY kind
UNION ALL SELECT 'training_jobs_failed_total', '', count(DISTINCT update_id)
FROM job_updates WHERE update_kind = 'failed'
UNION ALL SELECT 'models_registered_total', 'best', count(*) FROM standings WHERE promoted
UNION ALL SELECT 'models_registered_total', 'validated', count(*) FROM standings WHERE NOT promoted
UNION ALL SELECT 'inference_requests_total', '', count(*) FROM inferences
UNION ALL SELECT 'inference_errors_total', '', count(*) FROM inferences WHERE status_code IS NULL OR status_code >= 400
UNION ALL SELECT 'active_model_version_info', model_version, 1 FROM champion
"""
