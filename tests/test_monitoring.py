"""Tests for drift checks and their persisted outputs, using cases small enough to verify by hand."""

import json
import math
from pathlib import Path

import pytest

from riskflow.plans import monitoring, monitoring_sql
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse
from tests import plain
from tests.platform_data import (
    add_file,
    catalog_entry,
    model,
    make_batch_with_amounts,
    write_platform,
)
from tests.support import assert_same_rows, index_by_key, read_input_rows, run_sql


@pytest.fixture
def folder(tmp_path) -> str:
    rows = (
        make_batch_with_amounts(1, [1, 1, 3, 3])
        + make_batch_with_amounts(2, [1, 2, 3, 4, 99, -5])
        + make_batch_with_amounts(3, [1, 1, 3, 3], 1)
    )
    return write_platform(
        tmp_path / "input",
        batch_rows=rows + make_batch_with_amounts(4, [None]),
        batch_metadata=[
            catalog_entry(1),
            catalog_entry(2),
            catalog_entry(3),
            catalog_entry(4, dataset_version="v2"),
        ],
        model_registry=[model(1, 1, 0.9)],
    )


def test_psi_excludes_out_of_range_values(spark, folder):
    amount_drift = index_by_key(
        monitoring.feature_drift(spark, folder, bin_count=2).filter(
            "feature = 'amount'"
        ),
        "batch_id",
    )
    assert amount_drift[2]["psi"] == pytest.approx(
        (1 / 3 - 1 / 2) * math.log(2 / 3) + (2 / 3 - 1 / 2) * math.log(4 / 3)
    )
    assert amount_drift[2]["current_mean"] == pytest.approx(104 / 6)
    assert (
        amount_drift[3]["psi"],
        amount_drift[4]["psi"],
        amount_drift[4]["mean_delta"],
    ) == (0, 0, None)


def test_positive_rate_threshold_is_inclusive(spark, folder, output_dir):
    def run_check(threshold: float) -> tuple:
        options = {
            "reference_batch_id": 1,
            "dataset_version": "v1",
            "positive_rate_threshold": threshold,
        }
        row = monitoring.monitor_batch(spark, folder, output_dir, **options).first()
        return (
            row.current_batch_id,
            row.max_feature_psi,
            row.positive_rate_delta,
            row.degraded,
        )

    assert [run_check(0.25), run_check(0.26), run_check(0.25)] == [
        (3, 0, 0.25, True),
        (3, 0, 0.25, False),
        (3, 0, 0.25, True),
    ]
    reports = index_by_key(
        Warehouse(spark, folder, output_dir).written(tables.MONITOR_REPORTS),
        "positive_rate_threshold",
    )
    assert (
        reports.keys() == {0.25, 0.26} and len(reports[0.25]["feature_results"]) == 11
    )


def test_compares_two_largest_batches_by_default(spark, folder, empty_dir):
    features = index_by_key(monitoring.monitor_batch(spark, folder), "feature")
    assert len(features) == 11
    assert list(features["amount"].values())[:3] == [2, 1, "v1"]
    assert features["amount"]["mean_delta"] == pytest.approx(2 - 104 / 6)
    assert monitoring.monitor_batch(spark, empty_dir).isEmpty()


def test_invalid_drift_check_raises_descriptive_error(spark, folder):
    add_file(folder, "batch_metadata", [catalog_entry(5)])
    for reference_id, current_id, error_pattern in [
        (1, 1, "itself"),
        (1, 9, "catalog"),
        (1, 5, "no rows"),
        (4, 1, "no profile"),
    ]:
        with pytest.raises((LookupError, ValueError), match=error_pattern):
            monitoring.monitor_batch(
                spark,
                folder,
                reference_batch_id=reference_id,
                current_batch_id=current_id,
            )
    with pytest.raises(LookupError, match="v3"):
        monitoring.monitor_batch(spark, folder, dataset_version="v3")


def test_incremental_runs_profile_only_new_batches(spark, folder, output_dir):
    monitoring.reference_profiles(spark, folder, output_dir)
    add_file(folder, "batch_rows", make_batch_with_amounts(5, [50, 50.0001]))
    profiles_df = monitoring.reference_profiles(spark, folder, output_dir)
    assert_same_rows(profiles_df, run_sql(folder, monitoring_sql.REFERENCE_PROFILES))
    near_constant_profiles = index_by_key(profiles_df.filter("batch_id = 5"), "feature")
    assert near_constant_profiles["amount"]["edges"] == pytest.approx([45, 55.0001])
    assert near_constant_profiles["isflaggedfraud"]["edges"] == [-1, 1]
    unprofiled = index_by_key(
        Warehouse(spark, folder, output_dir).written(tables.UNPROFILED_BATCHES),
        "batch_id",
    )
    assert list(unprofiled) == [4] and unprofiled[4]["empty_features"].startswith(
        "amount, "
    )


def test_stored_profile_is_reused_after_source_rows_expire(
    spark, folder, tmp_path, output_dir
):
    monitoring.reference_profiles(spark, folder, output_dir)
    retained_rows = [
        row for row in read_input_rows(folder, "batch_rows") if row["batch_id"] != 1
    ]
    pruned_dir = write_platform(
        tmp_path / "expired",
        batch_rows=retained_rows,
        model_registry=[model(1, 1, 0.9)],
    )
    verdicts_df = monitoring.drift_verdicts(spark, pruned_dir, output_dir)
    assert_same_rows(verdicts_df, run_sql(folder, monitoring_sql.DRIFT_VERDICTS))


def test_export_writes_strict_json_and_is_idempotent(spark, folder, output_dir):
    for _ in range(2):
        monitoring.export_drift_artifacts(spark, folder, output_dir)

    def read_lines(pattern: str) -> list[str]:
        return [
            line
            for path in Path(output_dir).glob(pattern)
            for line in path.read_text().splitlines()
        ]

    (profile,) = map(json.loads, read_lines("profile_documents/*/version=v1/*.json"))
    assert [
        len(feature["edges"]) - len(feature["shares"])
        for feature in profile["features"]
    ] == [1] * 11
    results = index_by_key(
        map(
            plain.json_object,
            read_lines("drift_documents/*/version=v1/reference=1/*.json"),
        ),
        "batch_id",
    )
    assert results.keys() == {2, 3, 4}
    assert (
        results[4]["feature_results"][1]["current_mean"],
        results[4]["psi_threshold"],
    ) == (None, 0.2)
