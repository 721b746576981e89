"""DuckDB queries that compute the results of the registry jobs."""

from riskflow.plans.records_sql import HAS_METRIC, RUN_VALUES, MODEL_RANKINGS

_STATUS = """CASE WHEN NOT promoted THEN 'validated'
    WHEN registration_no = max(registration_no) FILTER (promoted) OVER () THEN 'best' ELSE 'archived' END"""

REGISTRY_STATUS = f"""
WITH {MODEL_RANKINGS} SELECT model_version, registration_no, metric_to_beat, promoted, {_STATUS} AS status FROM standings
"""

CHAMPION_TIMELINE = f"""
WITH {MODEL_RANKINGS},
reigns AS (SELECT *, count(*) FILTER (promoted) OVER (ORDER BY registration_no) AS reign_no FROM standings)
SELECT model_version, reign_no::INT AS reign_no, training_batch_id, primary_metric, created_at AS valid_from,
       lead(created_at) OVER (ORDER BY registration_no) AS valid_to,
       primary_metric - lag(primary_metric) OVER (ORDER BY registration_no) AS metric_gain,
       (SELECT count(*) - 1 FROM reigns other WHERE other.reign_no = reigns.reign_no) AS challengers
FROM reigns WHERE promoted
"""

CHAMPION_AT_REQUEST = f"""
SELECT request_id, received_at, model_version, training_batch_id,
       (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS model_age_seconds
FROM predict_requests LEFT JOIN model_registry ON created_at <= received_at AND {HAS_METRIC}
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY primary_metric DESC, created_at, model_id) = 1
"""

REGISTRY_WITH_FINISHED_RUNS = f"""
WITH {RUN_VALUES},
waiting AS (
    SELECT run_id, version.text_value AS dataset_version, try_cast(batch.text_value AS BIGINT) AS training_batch_id,
           auc.metric_value AS primary_metric, row_number() OVER (ORDER BY auc.logged_at, run_id) AS place
    FROM (FROM run_values WHERE entry_kind = 'metric' AND entry_key = 'roc_auc') auc
    JOIN (FROM run_values WHERE entry_kind = 'param' AND entry_key = 'batch_id') batch USING (run_id)
    JOIN (FROM run_values WHERE entry_kind = 'param' AND entry_key = 'dataset_version') version USING (run_id)
    ANTI JOIN model_registry USING (run_id)
    WHERE isfinite(auc.metric_value) AND regexp_full_match(batch.text_value, '[0-9]{{1,18}}')
      AND version.text_value IS NOT NULL
),
highest AS (
    SELECT coalesce(max(try_cast(model_version[2:] AS BIGINT)), 0) AS number
    FROM model_registry WHERE regexp_full_match(model_version, 'v[0-9]{{3,}}')
),
merged AS (
    SELECT model_version, run_id, dataset_version, training_batch_id, primary_metric, FALSE AS is_new,
           row_number() OVER (ORDER BY created_at, model_id) AS registration_no
    FROM model_registry
    UNION ALL
    SELECT printf('v%03d', (FROM highest) + place), run_id, dataset_version, training_batch_id, primary_metric, TRUE,
           (SELECT count(*) FROM model_registry) + place
    FROM waiting
),
rated AS (
    SELECT *, {HAS_METRIC} AND NOT EXISTS (
        FROM merged earlier WHERE earlier.registration_no < merged.registration_no
            AND earlier.{HAS_METRIC} AND earlier.primary_metric >= merged.primary_metric
    ) AS promoted
    FROM merged
)
SELECT model_version, run_id, dataset_version, training_batch_id, primary_metric, {_STATUS} AS status, is_new
FROM rated
"""
