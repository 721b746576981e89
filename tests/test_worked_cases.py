"""Tests for reports against hand-calculated results on small synthetic tables."""

import json
import math
from datetime import date

import pytest

from riskflow.plans import audits, evaluation, monitoring, registry, service_metrics
from tests.platform_data import (
    NAN,
    to_request_json,
    timestamp_at,
    catalog_entry,
    model,
    make_batch_with_amounts,
    write_platform,
)

# Population stability index (PSI) of bin proportions (3/4, 1/4) against (1/2, 1/2) and (1/4, 3/4), respectively.
SHIFTED_PSI = pytest.approx(math.log(3) / 4, abs=1e-4)
REVERSED_PSI = pytest.approx(math.log(3), abs=1e-4)


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def make_predictions(
    version: str, batch_id: int, *score_label_pairs: tuple[float, int]
) -> list[dict]:
    """Build one model's prediction records for the first rows of a batch from (score, label) pairs."""
    common_fields = {
        "model_version": version,
        "batch_id": batch_id,
        "scored_at": timestamp_at(batch_id),
    }
    return [
        common_fields
        | {
            "score_id": 1000 * int(version[1:]) + row_id,
            "row_id": row_id,
            "fraud_score": score,
            "isfraud": label,
        }
        for row_id, (score, label) in enumerate(score_label_pairs, 100 * batch_id)
    ]


def make_job_update(update_id: int, job_id: str, kind: str, **fields) -> dict:
    return {
        "update_id": update_id,
        "job_id": job_id,
        "update_kind": kind,
        "updated_at": timestamp_at(update_id),
    } | fields


@pytest.fixture(scope="module")
def feed(tmp_path_factory) -> str:
    """Write input tables with five eight-row batches and return their directory.

    The batches have 4, 4, 6, 6 and 2 low amounts, respectively. Batch 3 has too few fraud rows for training.
    """
    low_counts = {1: 4, 2: 4, 3: 6, 4: 6, 5: 2}
    rows = [
        row
        for batch_id, n_low in low_counts.items()
        for row in make_batch_with_amounts(
            batch_id, [1] * n_low + [3] * (8 - n_low), 3 - (batch_id == 3)
        )
    ]
    hour_amount_pairs = [
        (1, 1),
        (1, 3),
        (5, 1),
        (5, 1),
        (5, 1),
        (5, 3),
        (5, 99),
        (5, "much"),
    ]
    payloads = [
        (timestamp_at(hour), to_request_json(rows[0] | {"amount": amount}))
        for hour, amount in hour_amount_pairs
    ]
    request_overrides = [
        {"batch_id": 4},
        {"batch_id": 4, "psi_threshold": 0.3},
        {"batch_id": 3, "psi_threshold": 0.3},
        {"requested_at": timestamp_at(2.5)},
        {"batch_id": 5, "requested_at": timestamp_at(4.5)},
        {"batch_id": 1},
        {"reference_batch_id": None},
    ]
    request_defaults = {
        "request_kind": "monitor",
        "requested_at": timestamp_at(9),
        "reference_batch_id": 1,
    }
    return write_platform(
        tmp_path_factory.mktemp("feed"),
        batch_rows=rows,
        batch_metadata=list(map(catalog_entry, low_counts)),
        model_registry=[
            model(1, 1, 0.7),
            model(2, 4, 0.8),
            model(3, 5, 0.8),
            model(4, 5, NAN),
            model(5, 1, 0.9),
        ],
        predict_requests=[
            dict(request_id=i, received_at=timestamp, body=body)
            for i, (timestamp, body) in enumerate(payloads)
        ],
        work_requests=[
            request_defaults | overrides | {"request_id": i}
            for i, overrides in enumerate(request_overrides)
        ],
    )


def test_serving_drift_by_week(spark, feed):
    amount_drift_df = monitoring.serving_drift(spark, feed).filter("feature = 'amount'")
    assert collect_sorted_tuples(
        amount_drift_df,
        "week_start",
        "requests",
        "psi",
        "out_of_range_count",
        "current_mean",
        "drifted",
    ) == [
        (date(2025, 3, 24), 2, 0, 0, 2, False),
        (date(2025, 3, 31), 5, SHIFTED_PSI, 1, 21, True),
    ]


def test_drifted_batch_becomes_reference_if_trainable(spark, feed):
    replay_df = monitoring.rolling_reference_replay(spark, feed)
    assert collect_sorted_tuples(
        replay_df,
        "batch_id",
        "reference_batch_id",
        "max_feature_psi",
        "degraded",
        "becomes_reference",
    ) == [
        (1, None, None, None, True),
        (2, 1, 0, False, False),
        (3, 1, SHIFTED_PSI, True, False),
        (4, 1, SHIFTED_PSI, True, True),
        (5, 4, REVERSED_PSI, True, True),
    ]


def test_drift_matrix_compares_batches_to_all_champion_training_batches(spark, feed):
    matrix_df = monitoring.drift_matrix(spark, feed)
    assert collect_sorted_tuples(
        matrix_df,
        "batch_id",
        "reference_batch_id",
        "max_feature_psi",
        "degraded",
        "is_closest",
    ) == [
        (1, 4, SHIFTED_PSI, True, True),
        (2, 1, 0, False, True),
        (2, 4, SHIFTED_PSI, True, False),
        (3, 1, SHIFTED_PSI, True, False),
        (3, 4, 0, True, True),
        (4, 1, SHIFTED_PSI, True, True),
        (5, 1, SHIFTED_PSI, True, True),
        (5, 4, REVERSED_PSI, True, False),
    ]


def test_drift_checks_use_request_thresholds_and_timestamp(spark, feed):
    responses_df = monitoring.run_monitor_requests(spark, feed)
    assert collect_sorted_tuples(responses_df, *responses_df.columns) == [
        (0, "completed", 4, SHIFTED_PSI, 0, True),
        (1, "completed", 4, SHIFTED_PSI, 0, False),
        (2, "completed", 3, SHIFTED_PSI, 1 / 8, True),
        (3, "completed", 2, 0, 0, False),
        (4, "not_found", None, None, None, None),
        (5, "same_batch", 1, None, None, None),
        (6, "bad_request", None, None, None, None),
    ]


def test_model_with_tied_or_nan_metric_is_not_promoted(spark, feed):
    assert collect_sorted_tuples(
        registry.registry_status(spark, feed),
        "registration_no",
        "metric_to_beat",
        "promoted",
        "status",
    ) == [
        (1, None, True, "archived"),
        (2, 0.7, True, "archived"),
        (3, 0.8, False, "validated"),
        (4, 0.8, False, "validated"),
        (5, 0.8, True, "best"),
    ]


def test_score_equal_to_threshold_is_flagged(spark, tmp_path):
    input_dir = write_platform(
        tmp_path,
        model_scores=make_predictions(
            "v001", 1, (0.1, 0), (0.4, 1), (0.5, 0), (0.8, 1), (NAN, 1)
        ),
    )
    sweep_df = evaluation.threshold_sweep(spark, input_dir, thresholds=[0.4, 0.5, 0.9])
    assert collect_sorted_tuples(
        sweep_df, "threshold", "tp", "fp", "fn", "tn", "f1_score"
    ) == [
        (0.4, 2, 1, 0, 1, 0.8),
        (0.5, 1, 1, 1, 1, 0.5),
        (0.9, 0, 0, 2, 2, 0),
    ]


def test_challenger_is_compared_on_shared_rows_only(spark, tmp_path):
    champion_scores = make_predictions(
        "v001", 1, (0.1, 0), (0.4, 1), (0.6, 0), (0.8, 1)
    )
    challenger_scores = make_predictions(
        "v002", 1, (0.1, 0), (0.7, 1), (0.2, 0), (0.8, 1), (0.9, 0)
    )
    input_dir = write_platform(
        tmp_path,
        model_scores=champion_scores + challenger_scores,
        model_registry=[model(1, 1, 0.9)],
    )
    comparison_df = evaluation.champion_challenger(spark, input_dir)
    assert collect_sorted_tuples(comparison_df, *comparison_df.columns) == [
        ("v002", 4, 2, 0.75, 1, 2, True)
    ]


def test_threshold_tuned_on_first_batch_is_evaluated_on_next_batch(spark, tmp_path):
    rows = make_predictions("v001", 1, (0.205, 0), (0.305, 1)) + make_predictions(
        "v001", 2, (0.25, 1), (0.3, 0), (0.1, 1), (0.9, 1)
    )
    metrics_df = evaluation.tuned_threshold_transfer(
        spark, write_platform(tmp_path, model_scores=rows)
    )
    assert collect_sorted_tuples(metrics_df, *metrics_df.columns) == [
        ("v001", 2, 1, pytest.approx(0.21), 2, 1, 1, pytest.approx(2 / 3), 0.5)
    ]


def test_detects_all_orphan_record_types(spark, tmp_path):
    keys_by_bucket = {
        "raw-data": ["1.csv", "stray.csv"],
        "models": ["models/v001/m", "models/pending/m", "models/v007/m"],
    }
    log_entry = {
        "entry_kind": "metric",
        "entry_key": "roc_auc",
        "metric_value": 0.5,
        "logged_at": timestamp_at(1),
    }
    input_dir = write_platform(
        tmp_path,
        batch_metadata=[catalog_entry(1)],
        model_registry=[model(1, 1, 0.9, run_id="r1"), model(2, 8, 0.9)],
        job_updates=[
            make_job_update(1, "a", "queued"),
            make_job_update(2, "a", "completed"),
            make_job_update(3, "b", "failed"),
        ],
        run_logs=[log_entry | {"entry_id": i, "run_id": f"r{i}"} for i in (1, 2)],
        model_scores=make_predictions("v001", 1, (0.5, 1))
        + make_predictions("v005", 1, (0.5, 1)),
        stored_objects=[
            {"bucket_name": bucket, "object_key": key}
            for bucket, keys in keys_by_bucket.items()
            for key in keys
        ],
    )
    assert collect_sorted_tuples(
        audits.orphan_records(spark, input_dir), "finding", "subject"
    ) == [
        ("artifact_without_model", "models/v007/m"),
        ("file_without_batch", "stray.csv"),
        ("job_without_model", "a"),
        ("model_without_batch", "v002"),
        ("model_without_run", "v002"),
        ("run_without_model", "r2"),
        ("scores_without_model", "v005"),
        ("updates_without_job", "b"),
    ]


def test_counters_deduplicate_records(spark, tmp_path):
    base_request = {
        "service": "s",
        "http_method": "POST",
        "url_path": "/predict",
        "started_at": timestamp_at(1),
        "duration_seconds": 1,
    }
    requests = [
        base_request | {"request_id": i, "status_code": code}
        for i, code in enumerate([200, 422, 503, None])
    ]
    input_dir = write_platform(
        tmp_path,
        job_updates=[
            make_job_update(1, "a", "queued"),
            make_job_update(2, "a", "failed"),
            make_job_update(3, "a", "failed"),
        ]
        * 2,
        model_registry=[model(1, 1, 0.5), model(2, 1, 0.9), model(3, 1, 0.9)],
        api_requests=[
            *requests,
            requests[2],
            base_request | {"request_id": 9, "url_path": "/train", "status_code": 500},
        ],
    )
    assert collect_sorted_tuples(
        service_metrics.platform_counters(spark, input_dir), "metric", "label", "total"
    ) == [
        ("active_model_version_info", "v002", 1),
        ("inference_errors_total", "", 2),
        ("inference_requests_total", "", 3),
        ("models_registered_total", "best", 2),
        ("models_registered_total", "validated", 1),
        ("training_jobs_failed_total", "", 2),
        ("training_jobs_total", "completed", 0),
        ("training_jobs_total", "failed", 2),
        ("training_jobs_total", "queued", 1),
    ]
