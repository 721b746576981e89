"""DuckDB reference queries for the audit jobs."""

from riskflow.plans.records_sql import HAS_METRIC, JOBS, OBJECTS, RUN_VALUES

STORAGE_URI_PARSE = """
WITH paths AS (
    SELECT 'storage_path' AS path_kind, batch_id AS owner_id, storage_path AS path FROM batch_metadata
    UNION ALL SELECT 'model_path', model_id, model_path FROM model_registry
    UNION ALL SELECT 'metrics_path', model_id, metrics_path FROM model_registry
),
pieces AS (SELECT *, split(path, '/') AS parts, array_to_string(parts[4:], '/') AS rest FROM paths)
SELECT path_kind, owner_id, coalesce(starts_with(path, 's3://') AND parts[3] != '' AND rest != '', FALSE) AS is_valid,
       CASE WHEN is_valid THEN parts[3] END AS bucket_name, CASE WHEN is_valid THEN rest END AS object_key,
       CASE WHEN is_valid THEN parts[-1] END AS base_name
FROM pieces
"""

CATALOG_RECONCILIATION = f"""
WITH {OBJECTS},
stored AS (SELECT batch_id, count(*) AS n FROM batch_rows GROUP BY batch_id),
files AS (SELECT address, max(size_bytes) AS file_bytes FROM objects GROUP BY address)
SELECT batch_id, rows_count AS declared_rows, coalesce(n, 0) AS stored_rows, file_bytes,
       CASE WHEN status IS NULL THEN 'uncatalogued' WHEN status != 'uploaded' THEN 'not_uploaded'
            WHEN file_bytes IS NULL THEN 'file_missing' WHEN stored_rows = 0 THEN 'rows_missing'
            WHEN stored_rows != rows_count THEN 'count_differs' ELSE 'ok' END AS finding
FROM batch_metadata FULL JOIN stored USING (batch_id) LEFT JOIN files ON address = storage_path
"""

ARTIFACT_AUDIT = f"""
WITH {OBJECTS},
filled AS (SELECT address FROM objects WHERE size_bytes > 0),
paths AS (
    SELECT *, CASE WHEN suffix(model_path, '/model.joblib') THEN model_path[:-13] || 'preprocessor.joblib' END
        AS preprocessor_path
    FROM model_registry
),
flags AS (
    SELECT model_version, preprocessor_path, EXISTS (FROM filled WHERE address = model_path) AS model_found,
           EXISTS (FROM filled WHERE address = preprocessor_path) AS preprocessor_found,
           EXISTS (FROM filled WHERE address = metrics_path) AS metrics_found,
           coalesce(starts_with(model_path, 's3://models/models/' || model_version || '/'), FALSE) AS own_folder
    FROM paths
)
SELECT *, model_found AND preprocessor_found AND own_folder AS servable FROM flags
"""

REPOINTED_ARTIFACTS = f"""
WITH {OBJECTS},
rated AS (
    SELECT *, 's3://models/models/' || model_version || '/' AS folder,
           CASE WHEN model_path = folder || 'model.joblib' AND metrics_path = folder || 'metrics.json' THEN 'kept'
                WHEN model_version IN (
                    SELECT model_version FROM model_registry JOIN objects ON size_bytes > 0 AND address IN (
                        's3://models/models/' || model_version || '/model.joblib',
                        's3://models/models/' || model_version || '/preprocessor.joblib',
                        's3://models/models/' || model_version || '/metrics.json'
                    ) GROUP BY model_version HAVING count(DISTINCT address) = 3
                ) THEN 'repointed'
                ELSE 'stranded' END AS outcome
    FROM model_registry
)
SELECT model_id, model_version, outcome,
       if(outcome = 'repointed', folder || 'model.joblib', model_path) AS model_path,
       if(outcome = 'repointed', folder || 'metrics.json', metrics_path) AS metrics_path
FROM rated
"""

LINEAGE_AUDIT = f"""
WITH {JOBS}, {OBJECTS}, {RUN_VALUES},
links AS (
    SELECT job_id, batch_id, model_version, j.run_id, b.status IS NOT NULL AS batch_found,
           EXISTS (FROM objects WHERE address = storage_path) AS raw_file_found, model_id IS NOT NULL AS model_found,
           coalesce(training_batch_id = batch_id, FALSE) AS batch_matches,
           coalesce(m.run_id = j.run_id, FALSE) AS run_matches,
           EXISTS (FROM run_logs r WHERE r.run_id = j.run_id) AS run_found,
           EXISTS (FROM run_values r WHERE r.run_id = j.run_id AND entry_kind = 'metric' AND entry_key = 'roc_auc'
                   AND metric_value = primary_metric AND {HAS_METRIC}) AS metric_matches,
           EXISTS (FROM objects WHERE address = model_path) AND EXISTS (FROM objects WHERE address = metrics_path)
               AS artifacts_found
    FROM jobs j LEFT JOIN batch_metadata b USING (batch_id) LEFT JOIN model_registry m USING (model_version)
    WHERE j.status = 'completed'
)
SELECT *, batch_found AND raw_file_found AND model_found AND batch_matches AND run_matches AND run_found
          AND metric_matches AND artifacts_found AS consistent
FROM links
"""

ORPHAN_RECORDS = f"""
WITH {JOBS}, {OBJECTS}
SELECT 'job_without_model' AS finding, job_id AS subject
FROM jobs ANTI JOIN model_registry USING (model_version) WHERE status = 'completed'
UNION SELECT 'updates_without_job', job_id FROM job_updates ANTI JOIN jobs USING (job_id)
UNION SELECT 'model_without_batch', model_version
FROM model_registry ANTI JOIN batch_metadata ON batch_id = training_batch_id
UNION SELECT 'model_without_run', model_version FROM model_registry ANTI JOIN run_logs USING (run_id)
UNION SELECT 'run_without_model', run_id
FROM run_logs ANTI JOIN model_registry USING (run_id) WHERE entry_kind = 'metric' AND entry_key = 'roc_auc'
UNION SELECT 'scores_without_model', model_version FROM model_scores ANTI JOIN model_registry USING (model_version)
UNION SELECT 'file_without_batch', object_key
FROM objects ANTI JOIN batch_metadata ON address = storage_path WHERE bucket_name = 'raw-data'
UNION SELECT 'artifact_without_model', object_key
FROM objects ANTI JOIN model_registry ON model_version = split_part(object_key, '/', 2)
WHERE bucket_name = 'models' AND object_key LIKE 'models/%/%' AND split_part(object_key, '/', 2) NOT IN ('', 'pending')
"""
