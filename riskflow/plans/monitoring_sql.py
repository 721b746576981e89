"""DuckDB queries for the drift checks. Values are binned by comparing each one against every bin."""

from riskflow.plans.records_sql import CHAMPION, FEATURES, LABEL_COUNTS, MODEL_RANKINGS

_IN_BIN = (
    "value >= lower_edge AND (value < upper_edge OR (is_last AND value = upper_edge))"
)

_PROFILES = f"""{FEATURES}, {LABEL_COUNTS},
ranges AS (
    SELECT batch_id, feature, min(value) AS low, max(value) AS high, avg(value) AS mean_value,
           high - low <= 1e-8 + 1e-5 * abs(high) AS flat,
           CASE WHEN abs(low) <= 1e-8 THEN 1 ELSE 0.1::DOUBLE * abs(low) END AS pad
    FROM feature_values GROUP BY batch_id, feature
    QUALIFY count(low) OVER (PARTITION BY batch_id) = 11
),
bins AS (
    SELECT batch_id, feature, mean_value, bin_no::INT AS bin_no, flat OR bin_no = 9 AS is_last,
           CASE WHEN flat THEN low - pad ELSE low + bin_no * ((high - low) / 10) END AS lower_edge,
           CASE WHEN flat THEN high + pad WHEN bin_no = 9 THEN high
                ELSE low + (bin_no + 1) * ((high - low) / 10) END AS upper_edge
    FROM (SELECT *, unnest(range(CASE WHEN flat THEN 1 ELSE 10 END)) AS bin_no FROM ranges)
),
own_counts AS (
    SELECT bins.*, count(*) FILTER ({_IN_BIN}) AS n FROM bins JOIN feature_values USING (batch_id, feature) GROUP BY ALL
),
profiles AS (
    SELECT * EXCLUDE (n, floored, batch_id), batch_id AS reference_batch_id,
           floored / sum(floored) OVER (PARTITION BY batch_id, feature) AS reference_share
    FROM (SELECT *, greatest(n / sum(n) OVER (PARTITION BY batch_id, feature), 1e-6) AS floored FROM own_counts)
)"""

_PAIR_FEATURE_PARTITION = "PARTITION BY reference_batch_id, batch_id, feature"

# Must follow a CTE named ``pairs``.
_COMPARISONS = f"""
paired_bins AS MATERIALIZED (
    SELECT DISTINCT profiles.*, batch_id FROM pairs JOIN profiles USING (reference_batch_id)
),
counts AS (
    SELECT paired_bins.*, count(*) FILTER ({_IN_BIN}) AS current_count, avg(value) AS current_mean
    FROM paired_bins JOIN feature_values USING (batch_id, feature)
    GROUP BY ALL
),
shares AS (
    SELECT *, floored / sum(floored) OVER ({_PAIR_FEATURE_PARTITION}) AS current_share,
           (current_share - reference_share) * ln(current_share / reference_share) AS term
    FROM (
        SELECT *, greatest(current_count / greatest(sum(current_count) OVER ({_PAIR_FEATURE_PARTITION}), 1), 1e-6) AS floored
        FROM counts
    )
),
drifts AS (
    SELECT reference_batch_id, batch_id, feature, CASE WHEN sum(term) < 1e-12 THEN 0 ELSE sum(term) END AS psi,
           max(mean_value) AS reference_mean, max(current_mean) AS current_mean
    FROM shares GROUP BY reference_batch_id, batch_id, feature
),
verdicts AS MATERIALIZED (
    SELECT d.batch_id, reference_batch_id, max(own.rows_count) AS rows_count, max(psi) AS max_feature_psi,
           coalesce(list(feature ORDER BY feature) FILTER (psi >= 0.2), []) AS drifted_features,
           max(base.positive_rate) AS reference_positive_rate, max(own.positive_rate) AS current_positive_rate,
           abs(current_positive_rate - reference_positive_rate) AS positive_rate_delta,
           max_feature_psi >= 0.2 OR coalesce(positive_rate_delta >= 0.05, FALSE) AS degraded
    FROM drifts d
    JOIN label_counts own ON own.batch_id = d.batch_id JOIN label_counts base ON base.batch_id = reference_batch_id
    GROUP BY d.batch_id, reference_batch_id
)"""

_AGAINST_CHAMPION = f"""WITH {_PROFILES}, {CHAMPION},
pairs AS (
    SELECT (SELECT training_batch_id FROM champion) AS reference_batch_id, batch_id FROM label_counts
    WHERE batch_id != (SELECT training_batch_id FROM champion)
), {_COMPARISONS}"""

REFERENCE_PROFILES = f"""
WITH {_PROFILES}
SELECT batch_id, feature, rows_count, positive_rate, mean_value,
       list_append(list(lower_edge ORDER BY bin_no), last(upper_edge ORDER BY bin_no)) AS edges,
       list(reference_share ORDER BY bin_no) AS shares
FROM profiles JOIN label_counts ON batch_id = reference_batch_id
GROUP BY batch_id, feature, rows_count, positive_rate, mean_value
"""

FEATURE_DRIFT = f"""{_AGAINST_CHAMPION}
SELECT batch_id, feature, psi, reference_mean, current_mean, current_mean - reference_mean AS mean_delta FROM drifts
"""

DRIFT_VERDICTS = f"{_AGAINST_CHAMPION} SELECT * FROM verdicts"

DRIFT_BIN_BREAKDOWN = f"""{_AGAINST_CHAMPION}
SELECT batch_id, feature, bin_no, lower_edge, upper_edge, current_count, current_share, reference_share,
       CASE WHEN term < 1e-12 THEN 0 ELSE term END AS psi_term
FROM shares
"""

OUT_OF_RANGE_RATES = f"""{_AGAINST_CHAMPION},
spans AS (
    SELECT reference_batch_id, feature, min(lower_edge) AS low, max(upper_edge) AS high FROM profiles GROUP BY ALL
)
SELECT batch_id, feature, count(*) FILTER (value < low) AS below_count,
       count(*) FILTER (value BETWEEN low AND high) AS inside_count, count(*) FILTER (value > high) AS above_count,
       count(*) - count(value) AS missing_count,
       (below_count + above_count) / nullif(count(value), 0) AS out_of_range_rate
FROM pairs JOIN spans USING (reference_batch_id) JOIN feature_values USING (batch_id, feature)
GROUP BY batch_id, feature
"""

DRIFT_THRESHOLD_GRID = f"""{_AGAINST_CHAMPION},
grid AS (
    SELECT psi_threshold, unnest([0.01, 0.02, 0.05, 0.1]::DOUBLE[]) AS positive_rate_threshold
    FROM (SELECT unnest([0.05, 0.1, 0.2, 0.3, 0.5]::DOUBLE[]) AS psi_threshold)
),
triggers AS (
    SELECT grid.*, rows_count, max_feature_psi >= psi_threshold AS by_psi,
           coalesce(positive_rate_delta >= positive_rate_threshold, FALSE) AS by_rate
    FROM grid LEFT JOIN verdicts ON TRUE
)
SELECT psi_threshold, positive_rate_threshold, count(*) FILTER (by_psi AND NOT by_rate) AS psi_only,
       count(*) FILTER (by_rate AND NOT by_psi) AS rate_only, count(*) FILTER (by_psi AND by_rate) AS both_triggered,
       count(*) FILTER (NOT by_psi AND NOT by_rate) AS stable,
       coalesce(sum(rows_count) FILTER (by_psi OR by_rate), 0)::BIGINT AS degraded_rows
FROM triggers GROUP BY psi_threshold, positive_rate_threshold
"""

EXPORT_DRIFT_ARTIFACTS = f"""{_AGAINST_CHAMPION},
stamped AS (SELECT *, strftime(make_timestamp(epoch_us(created_at)), '%Y%m%dT%H%M%SZ') AS stamp FROM batch_metadata)
SELECT v.batch_id,
       printf('s3://monitoring-artifacts/reference-profiles/%s/batch_%d_%s.json',
              base.dataset_version, base.batch_id, base.stamp) AS reference_profile_path,
       printf('s3://monitoring-artifacts/drift-results/%s/reference_%d/current_%d_%s.json',
              base.dataset_version, base.batch_id, own.batch_id, own.stamp) AS drift_result_path,
       11 AS feature_count, max_feature_psi, positive_rate_delta, degraded
FROM verdicts v JOIN stamped own ON own.batch_id = v.batch_id JOIN stamped base ON base.batch_id = reference_batch_id
"""

DRIFT_VS_PREVIOUS_BATCH = f"""
WITH {_PROFILES},
pairs AS (
    SELECT batch_id, client_id,
           lag(batch_id) OVER (PARTITION BY client_id ORDER BY created_at, batch_id) AS reference_batch_id
    FROM batch_metadata SEMI JOIN batch_rows USING (batch_id) WHERE status = 'uploaded'
    QUALIFY reference_batch_id IS NOT NULL
), {_COMPARISONS}
SELECT pairs.*, max_feature_psi, positive_rate_delta, degraded
FROM pairs LEFT JOIN verdicts USING (batch_id, reference_batch_id)
"""

DRIFT_MATRIX = f"""
WITH {_PROFILES}, {MODEL_RANKINGS},
pairs AS (
    SELECT training_batch_id AS reference_batch_id, batch_id
    FROM standings JOIN label_counts ON promoted AND batch_id != training_batch_id
), {_COMPARISONS}
SELECT reference_batch_id, batch_id, max_feature_psi, positive_rate_delta, degraded,
       row_number() OVER (
           PARTITION BY batch_id ORDER BY round(max_feature_psi, 9), reference_batch_id
       ) = 1 AS is_closest
FROM verdicts
"""

MONITOR_RESULTS = f"""
WITH {_PROFILES},
pairs AS (
    SELECT request_id, reference_batch_id, base.batch_id IS NOT NULL AS has_reference,
           if(psi_threshold::VARCHAR NOT LIKE '%nan', psi_threshold, 0.2) AS psi_limit,
           if(positive_rate_threshold::VARCHAR NOT LIKE '%nan', positive_rate_threshold, 0.05) AS rate_limit,
           (SELECT last(b.batch_id ORDER BY b.created_at, b.batch_id) FROM batch_metadata b
            WHERE b.created_at <= requested_at AND CASE WHEN r.batch_id IS NOT NULL THEN b.batch_id = r.batch_id
                ELSE b.status = 'uploaded'
                     AND b.dataset_version = coalesce(nullif(r.dataset_version, ''), base.dataset_version) END
           ) AS batch_id
    FROM work_requests r
    LEFT JOIN batch_metadata base ON base.batch_id = reference_batch_id AND base.created_at <= requested_at
    WHERE request_kind = 'monitor'
), {_COMPARISONS}
SELECT request_id,
       CASE WHEN p.reference_batch_id IS NULL THEN 'bad_request'
            WHEN NOT has_reference OR p.batch_id IS NULL THEN 'not_found'
            WHEN p.batch_id = p.reference_batch_id THEN 'same_batch'
            WHEN v.batch_id IS NULL THEN 'failed' ELSE 'completed' END AS outcome,
       CASE WHEN has_reference THEN p.batch_id END AS current_batch_id, max_feature_psi, positive_rate_delta,
       max_feature_psi >= psi_limit OR coalesce(positive_rate_delta >= rate_limit, FALSE) AS degraded
FROM pairs p LEFT JOIN verdicts v
    ON v.batch_id = p.batch_id AND v.reference_batch_id = p.reference_batch_id
    AND has_reference AND v.batch_id != v.reference_batch_id
"""

ROLLING_REFERENCE_REPLAY = f"""
WITH RECURSIVE {_PROFILES},
feeds AS (
    SELECT batch_id, client_id, row_number() OVER (PARTITION BY client_id ORDER BY created_at, batch_id) AS place,
           ready AND batch_id IN (SELECT reference_batch_id FROM profiles) AS eligible
    FROM batch_metadata JOIN label_counts USING (batch_id) WHERE status = 'uploaded'
),
pairs AS (
    SELECT earlier.batch_id AS reference_batch_id, later.batch_id
    FROM feeds earlier JOIN feeds later ON earlier.client_id = later.client_id AND earlier.place < later.place
), {_COMPARISONS},
walk AS (
    SELECT batch_id, client_id, NULL::BIGINT AS reference_batch_id, NULL::DOUBLE AS max_feature_psi,
           NULL::BOOLEAN AS degraded, eligible AS becomes_reference, place
    FROM feeds WHERE place = 1
    UNION ALL
    SELECT f.batch_id, f.client_id, v.reference_batch_id, v.max_feature_psi, v.degraded,
           f.eligible AND coalesce(v.degraded, TRUE), f.place
    FROM walk w JOIN feeds f ON f.client_id = w.client_id AND f.place = w.place + 1
    LEFT JOIN verdicts v ON v.batch_id = f.batch_id
        AND v.reference_batch_id = CASE WHEN w.becomes_reference THEN w.batch_id ELSE w.reference_batch_id END
)
SELECT * EXCLUDE (place) FROM walk
"""
