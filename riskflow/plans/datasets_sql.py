"""DuckDB reference queries for the dataset jobs."""

from riskflow.plans.records_sql import CHAMPION, FEATURES, LABEL_COUNTS

LATEST_BATCH_PER_VERSION = """
SELECT dataset_version, batch_id, client_id, storage_path, created_at,
       count(*) OVER (PARTITION BY dataset_version) AS uploaded_batches,
       row_number() OVER (ORDER BY created_at DESC, batch_id DESC) = 1 AS is_newest_overall
FROM batch_metadata WHERE status = 'uploaded'
QUALIFY row_number() OVER (PARTITION BY dataset_version ORDER BY created_at DESC, batch_id DESC) = 1
"""

BATCH_ROW_CAP = """
SELECT row_id, batch_id, (row_number() OVER (PARTITION BY batch_id ORDER BY row_id))::INT AS row_no,
       step, type, amount, isfraud
FROM batch_rows QUALIFY row_no <= 100
"""

BALANCE_FEATURES = f"WITH {FEATURES} SELECT * FROM features"

BATCH_FEATURE_STATS = f"""
WITH {FEATURES}
SELECT batch_id, feature, count(value) AS values_count, count(*) - count(value) AS missing_count,
       min(value) + 0 AS min_value, max(value) + 0 AS max_value, avg(value) AS mean_value
FROM feature_values GROUP BY ALL
"""

IMPUTATION_VALUES = f"""
WITH {FEATURES},
types AS (SELECT batch_id, type, count(*) AS n FROM batch_rows GROUP BY ALL)
SELECT batch_id, feature, median(value) AS fill_number, NULL::VARCHAR AS fill_text,
       count(*) - count(value) AS missing_count
FROM feature_values GROUP BY batch_id, feature
UNION ALL
SELECT batch_id, 'type', NULL, first(type ORDER BY n DESC, type) FILTER (type IS NOT NULL),
       coalesce(max(n) FILTER (type IS NULL), 0)
FROM types GROUP BY batch_id
"""

TRAINING_READINESS = """
WITH counts AS (
    SELECT batch_id, count(row_id) AS rows_count, count(*) FILTER (isfraud = 1) AS frauds,
           count(*) FILTER (isfraud = 0) AS others
    FROM (SELECT batch_id FROM batch_metadata) FULL JOIN batch_rows USING (batch_id) GROUP BY batch_id
)
SELECT batch_id, rows_count, frauds, rows_count - frauds - others AS unlabelled,
       frauds / nullif(frauds + others, 0) AS positive_rate,
       CASE WHEN rows_count = 0 THEN 'empty' WHEN unlabelled > 0 THEN 'unlabelled'
            WHEN frauds = 0 OR others = 0 THEN 'one_class' WHEN frauds < 3 OR others < 3 THEN 'too_few'
            ELSE 'ready' END AS verdict
FROM counts
"""

DATASET_METADATA = f"""
WITH {LABEL_COUNTS},
quotas AS (
    SELECT batch_id, rows_count AS n, frauds, (n + 4) // 5 AS held, (2 * frauds * held + n) // (2 * n) AS held_frauds
    FROM label_counts WHERE ready
)
SELECT batch_id, dataset_version, file_name, storage_path, 'isfraud' AS target_column,
       ['step', 'amount', 'oldbalanceorg', 'newbalanceorig', 'oldbalancedest', 'newbalancedest', 'isflaggedfraud',
        'origin_balance_delta', 'destination_balance_delta', 'origin_balance_error', 'destination_balance_error',
        'type'] AS feature_columns,
       n AS raw_rows_count, n - held AS train_rows_count, held AS validation_rows_count,
       (frauds - held_frauds) / (n - held) AS train_positive_rate, held_frauds / held AS validation_positive_rate
FROM quotas JOIN batch_metadata USING (batch_id)
"""

UNSEEN_TYPES = f"""
WITH {CHAMPION}, {LABEL_COUNTS},
fitted AS (SELECT type FROM batch_rows WHERE batch_id = (SELECT training_batch_id FROM champion))
SELECT batch_id, type, count(*) AS rows_count, count(*) FILTER (isfraud = 1) AS frauds,
       count(*) / max(c.rows_count) AS batch_share
FROM batch_rows JOIN label_counts c USING (batch_id) ANTI JOIN fitted USING (type)
WHERE type IS NOT NULL AND EXISTS (FROM fitted)
GROUP BY batch_id, type
"""
