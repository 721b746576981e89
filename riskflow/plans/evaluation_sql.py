"""DuckDB queries for the evaluation jobs. ROC-AUC is computed from mid-ranks rather than by integrating the curve."""

from riskflow.plans.records_sql import CHAMPION

_VALID_SCORES = """
usable AS (SELECT *, fraud_score + 0 AS score FROM model_scores WHERE isfraud IN (0, 1) AND isfinite(fraud_score))"""


def _auc_sql(relation: str, group_keys: str, score_col: str = "score") -> str:
    return f"""(
    SELECT {group_keys}, count(*) AS rows_count, sum(isfraud)::BIGINT AS frauds,
           (sum(mid_rank * isfraud) - frauds * (frauds + 1) / 2) / nullif(frauds * (rows_count - frauds), 0) AS roc_auc,
           CASE WHEN frauds < rows_count THEN avg(precision_here) FILTER (isfraud = 1) END AS pr_auc
    FROM (
        SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank,
               avg(isfraud) OVER (PARTITION BY {group_keys} ORDER BY {score_col} DESC) AS precision_here
        FROM {relation} WINDOW up AS (PARTITION BY {group_keys} ORDER BY {score_col})
    ) GROUP BY {group_keys}
)"""


def _threshold_sweep_sql(group_keys: str) -> str:
    return f"""(
    SELECT {group_keys}, threshold_no::INT AS threshold_no, threshold,
           count(*) FILTER (score >= threshold AND isfraud = 1) AS tp,
           count(*) FILTER (score >= threshold AND isfraud = 0) AS fp,
           count(*) FILTER (score < threshold AND isfraud = 1) AS fn,
           count(*) FILTER (score < threshold AND isfraud = 0) AS tn,
           tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score, (tp + tn) / count(*) AS accuracy_score
    FROM (
        SELECT *, 0.01::DOUBLE + threshold_no * 0.01::DOUBLE AS threshold
        FROM (SELECT *, unnest(range(99)) AS threshold_no FROM usable)
    ) GROUP BY {group_keys}, threshold_no, threshold
)"""


THRESHOLD_SWEEP = (
    f"WITH {_VALID_SCORES} SELECT * FROM {_threshold_sweep_sql('model_version')}"
)

EVALUATE_MODELS = f"""
WITH {_VALID_SCORES},
best AS (
    SELECT model_version, max(precision_score) AS best_precision, max(recall_score) AS best_recall,
           max(f1_score) AS best_f1, max(accuracy_score) AS best_accuracy,
           first(threshold ORDER BY precision_score DESC, threshold) AS precision_threshold,
           first(threshold ORDER BY recall_score DESC, threshold) AS recall_threshold,
           first(threshold ORDER BY f1_score DESC, threshold) AS f1_threshold,
           first(threshold ORDER BY accuracy_score DESC, threshold) AS accuracy_threshold
    FROM {_threshold_sweep_sql("model_version")} GROUP BY model_version
)
SELECT * FROM {_auc_sql("usable", "model_version")} JOIN best USING (model_version)
"""

ROC_PR_CURVE = f"""
WITH {_VALID_SCORES}
SELECT DISTINCT model_version, dense_rank() OVER down AS point_no, score AS threshold,
       (sum(isfraud) OVER down)::BIGINT AS tp, (sum(1 - isfraud) OVER down)::BIGINT AS fp,
       tp / nullif(sum(isfraud) OVER (PARTITION BY model_version), 0) AS true_positive_rate,
       fp / nullif(sum(1 - isfraud) OVER (PARTITION BY model_version), 0) AS false_positive_rate,
       tp / (tp + fp) AS precision_score
FROM usable WINDOW down AS (PARTITION BY model_version ORDER BY score DESC)
"""

MODEL_QUALITY_BY_BATCH = f"""
WITH {_VALID_SCORES}
SELECT measured.*, nullif(primary_metric, 'nan'::DOUBLE) AS registered_auc, registered_auc - roc_auc AS auc_drop
FROM {_auc_sql("usable", "model_version, batch_id")} measured LEFT JOIN model_registry USING (model_version)
"""

MODEL_QUALITY_BY_TYPE = f"""
WITH {_VALID_SCORES},
decisions AS (
    SELECT model_version, coalesce(type, '(missing)') AS type, CASE WHEN isfinite(amount) THEN amount END AS amount,
           score > 0.5 AS flagged, usable.isfraud = 1 AS fraud
    FROM usable JOIN batch_rows USING (row_id)
)
SELECT model_version, type, count(*) FILTER (flagged AND fraud) AS tp, count(*) FILTER (flagged AND NOT fraud) AS fp,
       count(*) FILTER (fraud AND NOT flagged) AS fn, count(*) FILTER (NOT fraud AND NOT flagged) AS tn,
       tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
       coalesce(sum(amount) FILTER (flagged AND fraud), 0) AS caught_amount,
       coalesce(sum(amount) FILTER (fraud AND NOT flagged), 0) AS missed_amount
FROM decisions GROUP BY model_version, type
"""

CHAMPION_CHALLENGER = f"""
WITH {_VALID_SCORES}, {CHAMPION},
latest AS (
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY model_version, row_id ORDER BY scored_at DESC, score_id DESC) = 1
),
shared AS (
    SELECT other.model_version, own.isfraud, own.score AS champion_score, other.score
    FROM latest own JOIN latest other ON own.row_id = other.row_id AND own.model_version != other.model_version
    WHERE own.model_version = (SELECT model_version FROM champion)
),
splits AS (
    SELECT model_version, count(*) FILTER ((score > 0.5) != (champion_score > 0.5)) AS disagreements
    FROM shared GROUP BY model_version
)
SELECT model_version, own.rows_count AS shared_rows, own.frauds, own.roc_auc AS champion_auc,
       other.roc_auc AS challenger_auc, disagreements, coalesce(other.roc_auc > own.roc_auc, FALSE) AS challenger_wins
FROM splits JOIN {_auc_sql("shared", "model_version", "champion_score")} own USING (model_version)
JOIN {_auc_sql("shared", "model_version")} other USING (model_version)
"""

TUNED_THRESHOLD_TRANSFER = f"""
WITH {_VALID_SCORES},
firsts AS (SELECT model_version, first(batch_id ORDER BY scored_at, batch_id) AS batch_id FROM usable GROUP BY ALL),
tuned AS (
    SELECT model_version, batch_id AS tuning_batch_id,
           first(threshold ORDER BY f1_score DESC, threshold) AS tuned_threshold
    FROM {_threshold_sweep_sql("model_version, batch_id")} JOIN firsts USING (model_version, batch_id) GROUP BY ALL
)
SELECT model_version, batch_id, tuning_batch_id, tuned_threshold,
       count(*) FILTER (score >= tuned_threshold AND isfraud = 1) AS tp,
       count(*) FILTER (score >= tuned_threshold AND isfraud = 0) AS fp,
       count(*) FILTER (score < tuned_threshold AND isfraud = 1) AS fn,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS tuned_f1,
       2 * count(*) FILTER (score > 0.5 AND isfraud = 1)
           / greatest(count(*) FILTER (score > 0.5) + sum(isfraud), 1) AS served_f1
FROM usable JOIN tuned USING (model_version) WHERE batch_id != tuning_batch_id
GROUP BY model_version, batch_id, tuning_batch_id, tuned_threshold
"""
