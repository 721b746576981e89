"""Tests that approximate jobs stay within their error bounds."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import expr

from riskflow.plans import (
    datasets,
    evaluation,
    evaluation_sql,
    monitoring,
    monitoring_sql,
    service_metrics,
)
from tests import plain
from tests.platform_data import (
    timestamp_at,
    make_batch,
    model,
    make_batch_with_amounts,
    write_platform,
)
from tests.support import (
    index_by_key,
    read_deduplicated_rows,
    read_input_rows,
    collect_rows,
    run_sql,
)


def assert_rank(
    estimate: float, values: list[float], quantile: float, tolerance: float
) -> None:
    assert min(values) <= estimate <= max(values)
    assert np.mean(np.less(values, estimate)) <= quantile + tolerance
    assert np.mean(np.less_equal(values, estimate)) >= quantile - tolerance


def test_feature_medians(spark, any_dir):
    catalog = index_by_key(read_input_rows(any_dir, "batch_metadata"), "batch_id")
    features_df = datasets.balance_features(spark, any_dir)
    feature_names = features_df.columns[2:-2]
    values = [
        {"key": (catalog[row["batch_id"]]["dataset_version"], name), "value": row[name]}
        for row in collect_rows(features_df)
        for name in feature_names
        if row["batch_id"] in catalog and row[name] is not None
    ]
    groups = plain.group_rows(values, "key")
    estimates = collect_rows(datasets.approx_feature_medians(spark, any_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        group_values = [
            item["value"] for item in groups[row["dataset_version"], row["feature"]]
        ]
        assert row["values_count"] == len(group_values)
        assert_rank(row["median_estimate"], group_values, 0.5, 0.01)


def test_latency_quantiles(spark, any_dir):
    def get_endpoint_key(request: dict) -> tuple[str, str]:
        templated_path = re.sub("/jobs/[^/]+", "/jobs/{job_id}", request["url_path"])
        return request["service"], re.sub(
            "/models/[^/]+", "/models/{model_version}", templated_path
        )

    requests = [
        request
        for request in read_deduplicated_rows(any_dir, "api_requests")
        if np.isfinite(request["duration_seconds"])
    ]
    groups = plain.group_rows(
        [request | {"key": get_endpoint_key(request)} for request in requests], "key"
    )
    estimates = collect_rows(service_metrics.approx_latency_quantiles(spark, any_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        durations = [
            request["duration_seconds"]
            for request in groups[row["service"], row["endpoint"]]
        ]
        assert (row["requests"], row["max_seconds"]) == (len(durations), max(durations))
        for percentile in (50, 95, 99):
            assert_rank(
                row[f"p{percentile}_seconds"], durations, percentile / 100, 0.005
            )


def check_ranking_estimates(spark, input_dir: str) -> None:
    exact_metrics = [
        row
        for row in run_sql(input_dir, evaluation_sql.EVALUATE_MODELS)
        if row["roc_auc"] is not None
    ]
    estimates = index_by_key(
        evaluation.approx_ranking_metrics(spark, input_dir), "model_version"
    )
    assert len(estimates) == len(exact_metrics)
    for row in exact_metrics:
        estimate = estimates[row["model_version"]]
        assert (estimate["rows_count"], estimate["frauds"]) == (
            row["rows_count"],
            row["frauds"],
        )
        assert estimate["roc_auc_estimate"] == pytest.approx(row["roc_auc"], abs=0.005)
        assert estimate["pr_auc_estimate"] == pytest.approx(row["pr_auc"], abs=0.02)


def test_ranking_metrics(spark, any_dir):
    check_ranking_estimates(spark, any_dir)


def test_ranking_metrics_with_scores_in_same_bucket(spark, tmp_path):
    rng = random.Random(2)
    scales = [("tiny", 1e-9), ("huge", 1e9), ("usual", 0.5)] * 500
    scores = [
        {
            "score_id": index,
            "model_version": version,
            "batch_id": 1,
            "row_id": index,
            "scored_at": timestamp_at(0),
        }
        | {
            "isfraud": int(index % 7 == 0),
            "fraud_score": (rng.random() + 0.7 * (index % 7 == 0)) * scale,
        }
        for index, (version, scale) in enumerate(scales)
    ]
    check_ranking_estimates(spark, write_platform(tmp_path, model_scores=scores))


def check_drift_screen(spark, input_dir: str) -> None:
    exact_metrics = index_by_key(
        run_sql(input_dir, monitoring_sql.DRIFT_VERDICTS), "batch_id"
    )
    estimates = index_by_key(
        monitoring.approx_drift_screen(spark, input_dir), "batch_id"
    )
    assert estimates.keys() == exact_metrics.keys()
    for batch_id, row in exact_metrics.items():
        estimate = estimates[batch_id]
        psi = row["max_feature_psi"]
        assert estimate["rows_count"] == row["rows_count"]
        assert estimate["max_psi_estimate"] == pytest.approx(psi, abs=0.02 + psi / 10)
        assert estimate["rate_delta_estimate"] == pytest.approx(
            row["positive_rate_delta"]
        )
        assert estimate["suspect"] >= row["degraded"]


def test_drift_screen(spark, any_dir):
    check_drift_screen(spark, any_dir)


def test_drift_screen_with_sparse_bin_in_million_row_batch(spark, tmp_path):
    input_dir = write_platform(
        tmp_path,
        batch_rows=make_batch_with_amounts(1, [0, 100]),
        model_registry=[model(1, 1, 0.9)],
    )
    template_df = spark.read.parquet(f"{input_dir}/batch_rows.parquet").limit(1)
    large_df = template_df.withColumn(
        "row_id", expr("explode(sequence(1000000L, 1999999L))")
    ).withColumns(
        {"batch_id": expr("2L"), "amount": expr("IF(row_id % 250000 = 0, 100D, 0D)")}
    )
    large_df.write.mode("append").parquet(f"{input_dir}/batch_rows.parquet")
    assert monitoring.approx_drift_screen(
        spark, input_dir
    ).first().max_psi_estimate == pytest.approx(6.215, abs=1e-3)


def test_drift_screen_with_large_batches(spark, tmp_path):
    rows = (
        make_batch(1, 5_000, 500)
        + make_batch(2, 20_000, 2_000)
        + make_batch(3, 20_000, 2_000, 0.8)
        + make_batch(4, 20_000, 0, 200)
    )
    check_drift_screen(
        spark,
        write_platform(tmp_path, batch_rows=rows, model_registry=[model(1, 1, 0.9)]),
    )
