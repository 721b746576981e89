"""DuckDB queries for the experiment log reports."""

from riskflow.plans.records_sql import RUN_VALUES

COMPARE_RUNS = f"""
WITH {RUN_VALUES},
runs AS (
    SELECT run_id, map(list(entry_kind || ' ' || entry_key), list(text_value)) AS texts,
           map(list(entry_kind || ' ' || entry_key), list(metric_value)) AS numbers
    FROM run_values GROUP BY run_id
),
spans AS (SELECT run_id, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at FROM run_logs GROUP BY ALL)
SELECT run_id, texts['tag run_name'] AS run_name, texts['param dataset_version'] AS dataset_version,
       texts['param batch_id'] AS batch_id, texts['param iterations'] AS iterations, texts['param depth'] AS depth,
       texts['param learning_rate'] AS learning_rate, numbers['metric roc_auc'] AS roc_auc,
       numbers['metric pr_auc'] AS pr_auc, numbers['metric f1_score'] AS f1_score,
       numbers['metric f1_threshold'] AS f1_threshold, numbers['metric best_iteration'] AS best_iteration,
       numbers['metric training_duration_seconds'] AS training_duration_seconds, first_logged_at, last_logged_at,
       (SELECT first(model_version ORDER BY created_at, model_id) FROM model_registry m WHERE m.run_id = runs.run_id)
           AS model_version
FROM runs JOIN spans USING (run_id)
"""

TOP_RUNS_PER_VERSION = f"""
WITH {RUN_VALUES},
versions AS (
    SELECT run_id, text_value AS dataset_version FROM run_values
    WHERE entry_kind = 'param' AND entry_key = 'dataset_version' AND text_value IS NOT NULL
)
SELECT dataset_version, entry_key AS metric_name,
       (row_number() OVER (PARTITION BY dataset_version, entry_key ORDER BY metric_value DESC, logged_at, run_id))::INT
           AS place,
       run_id, metric_value
FROM run_values JOIN versions USING (run_id)
WHERE entry_kind = 'metric' AND entry_key IN ('roc_auc', 'pr_auc', 'f1_score') AND isfinite(metric_value)
QUALIFY place <= 3
"""
