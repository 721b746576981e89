"""Tests for training jobs from request to model registration, including recovery from interrupted runs."""

import json
import re

import pytest

from riskflow.operators.training import TrainingError
from riskflow.plans import audits, jobs, monitoring_sql, registry, training
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse
from tests import plain
from tests.platform_data import (
    add_file,
    timestamp_at,
    make_batch,
    catalog_entry,
    model,
    write_platform,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_input_rows,
    collect_rows,
    run_sql,
    read_published_events,
    corrupt_files,
)


def make_queued_update(update_id: int, **fields) -> dict:
    return {
        "update_id": update_id,
        "job_id": f"job{update_id}",
        "update_kind": "queued",
        "updated_at": timestamp_at(9),
    } | fields


def make_training_request(request_id: int, kind: str, hour: int = 8, **fields) -> dict:
    return {
        "request_id": request_id,
        "request_kind": kind,
        "requested_at": timestamp_at(hour),
        "reference_batch_id": 1,
    } | fields


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the input tables for the training tests and return their directory.

    Batch 2 has the same distribution as batch 1, the champion's training batch. Batches 3 and 4
    have drifted, batch 5 has only one class, batch 6 is empty, and batch 7 has no catalog entry.
    """
    rows = (
        make_batch(1, 500, 50)
        + make_batch(2, 500, 50, seed=1)
        + make_batch(3, 600, 150)
        + make_batch(4, 300, 90)
        + make_batch(5, 40, 0)
    )
    return write_platform(
        tmp_path_factory.mktemp("training"),
        batch_rows=rows + make_batch(7, 900, 200),
        batch_metadata=[
            catalog_entry(batch_id, dataset_version="v1" if batch_id < 5 else "v2")
            for batch_id in range(1, 7)
        ],
        model_registry=[model(9, 1, 0.6)],
        work_requests=[
            make_training_request(1, "train", hour=9, batch_id=4),
            make_training_request(2, "train", batch_id=4, notes="earlier"),
            make_training_request(3, "train", batch_id=5),
            make_training_request(4, "train", dataset_version="unknown"),
            make_training_request(
                5,
                "monitor",
                hour=9,
                batch_id=3,
                notes="",
                psi_threshold=9.0,
                positive_rate_threshold=9.0,
            ),
            make_training_request(6, "monitor", notes="by hand"),
            make_training_request(7, "monitor", batch_id=2),
            make_training_request(8, "monitor", batch_id=5, notes="in vain"),
            make_training_request(9, "monitor", batch_id=6),
        ],
        job_updates=[
            make_queued_update(1, batch_id=3),
            make_queued_update(2, batch_id=3),
            make_queued_update(3, dataset_version="v1"),
            make_queued_update(4, batch_id=5),
            make_queued_update(5),
            make_queued_update(6, batch_id=7),
            make_queued_update(7, dataset_version="unknown"),
            make_queued_update(8, batch_id=1),
            make_queued_update(9, job_id="job8", update_kind="running"),
        ],
    )


def assert_consistent_platform(
    spark, input_dir: str, output_dir: str, new_models: int
) -> None:
    """Assert there is one champion and each new model is registered and published once, with complete lineage."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    models = index_by_key(warehouse.written(tables.REGISTRY), "model_version")
    new_versions = sorted(
        version for version, entry in models.items() if entry["is_new"]
    )
    assert new_versions == [f"v{10 + offset:03d}" for offset in range(new_models)]
    assert [entry for entry in models.values() if entry["status"] == "best"] == [
        plain.get_champion_at(models.values())
    ]
    assert models["v009"]["status"] == "archived"
    assert (
        sorted(
            event["model_version"]
            for event in read_published_events(warehouse, "training_completed")
        )
        == new_versions
    )
    deployed_versions = sorted(
        event["model_version"]
        for event in read_published_events(warehouse, "model_deployed")
    )
    assert deployed_versions == [
        version for version in new_versions if models[version]["status"] != "validated"
    ]
    lineage_by_version = index_by_key(
        audits.lineage_audit(spark, input_dir, output_dir), "model_version"
    )
    assert sorted(lineage_by_version) == new_versions
    for lineage in lineage_by_version.values():
        assert (
            lineage["run_matches"]
            and lineage["metric_matches"]
            and lineage["artifacts_found"]
        )
        # A job queued by dataset version has no batch ID to trace.
        assert (
            lineage["batch_found"]
            == lineage["batch_matches"]
            == (lineage["batch_id"] is not None)
        )


def test_requests_queue_jobs_using_catalog_as_of_request_time(
    spark, any_dir, output_dir
):
    def build_expected_response(request: dict) -> dict:
        available_batches = [
            entry for entry in catalog if entry["created_at"] <= request["requested_at"]
        ]
        batch, error_code = None, "bad_request"
        if request["batch_id"] is not None:
            batch, error_code = (
                index_by_key(available_batches, "batch_id").get(request["batch_id"]),
                "not_found",
            )
        elif request["dataset_version"] is not None:
            batch, error_code = (
                plain.get_latest_batch(available_batches, request["dataset_version"]),
                "not_found",
            )
        batch_fields = {
            name: batch and batch[name] for name in ("batch_id", "dataset_version")
        }
        return {
            "request_id": request["request_id"],
            "outcome": "queued" if batch else error_code,
        } | batch_fields

    catalog = read_input_rows(any_dir, "batch_metadata")
    requests = read_input_rows(any_dir, "work_requests")
    responses_df = training.submit_training_requests(spark, any_dir, output_dir)
    assert_same_rows(
        responses_df.drop("job_id"),
        [
            build_expected_response(row)
            for row in requests
            if row["request_kind"] == "train"
        ],
    )
    assert_same_rows(
        training.submit_training_requests(spark, any_dir, output_dir), responses_df
    )
    job_ids = index_by_key(
        responses_df.filter("job_id IS NOT NULL OR outcome = 'queued'"), "job_id"
    ).keys()
    assert all(re.fullmatch("train_[0-9a-f]{12}", job_id) for job_id in job_ids)
    warehouse = Warehouse(spark, any_dir, output_dir)
    assert (
        index_by_key(warehouse.written(tables.JOB_UPDATES), "job_id").keys() == job_ids
    )
    assert (
        index_by_key(
            read_published_events(warehouse, "training_requested"), "job_id"
        ).keys()
        == job_ids
    )


def test_interrupted_training_registers_model_once(
    spark, folder, output_dir, stopped_before
):
    with stopped_before(tables.REGISTRY):
        training.train_and_register(spark, folder, output_dir)
    assert not read_published_events(
        Warehouse(spark, folder, output_dir), "model_deployed"
    )
    with stopped_before(tables.JOB_UPDATES, nth=3):
        training.train_and_register(spark, folder, output_dir)
    (result,) = collect_rows(training.train_and_register(spark, folder, output_dir))
    assert list(result.values())[:6] == [3, "v010", "best", 480, 120, 30]
    assert result["roc_auc"] > 0.9
    assert_consistent_platform(spark, folder, output_dir, new_models=1)
    assert collect_rows(training.train_and_register(spark, folder)) == [result]


def test_trains_on_dataset_version_with_hyperparameter_overrides(
    spark, folder, output_dir
):
    options = {
        "dataset_version": "v1",
        "overrides": {"iterations": 2, "depth": 3},
        "notes": "it's a test",
    }
    result = training.train_and_register(spark, folder, output_dir, **options).first()
    assert result.batch_id == 4 and result.trees <= 2
    entry = registry.look_up_model(spark, folder, output_dir).first()
    assert (
        entry.model_version,
        entry.notes,
        json.loads(entry.hyperparameters)["depth"],
    ) == ("v010", "it's a test", 3)
    assert (
        registry.look_up_model(spark, folder, output_dir, model_version="v009")
        .first()
        .status
        == "archived"
    )
    assert index_by_key(
        audits.artifact_audit(spark, folder, output_dir), "model_version"
    )["v010"]["servable"]


def test_training_failure_is_recorded(spark, folder, output_dir):
    with pytest.raises(TrainingError, match="only one class"):
        training.train_and_register(spark, folder, output_dir, batch_id=5)
    (request,) = read_published_events(
        Warehouse(spark, folder, output_dir), "training_requested"
    )
    job = jobs.look_up_job(spark, folder, output_dir, job_id=request["job_id"]).first()
    assert (job.status, job.error_message) == (
        "failed",
        "The batch holds only one class.",
    )


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (training.train_and_register, {"batch_id": 7}),
        (training.train_and_register, {"dataset_version": "unknown"}),
        (jobs.look_up_job, {"job_id": "unknown"}),
        (registry.look_up_model, {"model_version": "v001"}),
    ],
)
def test_unknown_identifiers_raise_lookup_error(spark, folder, job, options):
    with pytest.raises(LookupError):
        job(spark, folder, **options)


def test_runs_all_queued_jobs_and_isolates_failures(
    spark, folder, output_dir, stopped_before
):
    with stopped_before(tables.RUN_LOGS):
        training.run_queued_jobs(spark, folder, output_dir)
    results = index_by_key(
        training.run_queued_jobs(spark, folder, output_dir), "job_id"
    )
    assert {
        job_id: (job["batch_id"], job["status"], job["validation_frauds"])
        for job_id, job in results.items()
    } == {
        "job1": (3, "completed", 30),
        "job2": (3, "completed", 30),
        "job3": (4, "completed", 18),
        "job4": (5, "failed", None),
        "job5": (6, "failed", None),
        "job6": (7, "failed", None),
        "job7": (None, "failed", None),
    }
    assert_consistent_platform(spark, folder, output_dir, new_models=3)
    job_states = index_by_key(
        jobs.job_status_table(spark, folder, output_dir), "job_id"
    )
    assert (
        len(
            {job_states[f"job{number}"]["error_message"] for number in range(4, 8)}
            - {None}
        )
        == 4
    )
    assert job_states["job8"]["status"] == "running"
    assert training.run_queued_jobs(spark, folder, output_dir).isEmpty()


def test_resumed_job_keeps_original_training_batch(
    spark, tmp_path, output_dir, stopped_before
):
    input_dir = write_platform(
        tmp_path / "input",
        batch_rows=make_batch(1, 50, 10) + make_batch(2, 90, 10),
        batch_metadata=[catalog_entry(1)],
        job_updates=[make_queued_update(1, dataset_version="v1")],
    )
    with stopped_before(tables.REGISTRY):
        training.run_queued_jobs(spark, input_dir, output_dir)
    add_file(input_dir, "batch_metadata", [catalog_entry(2)])
    job = training.run_queued_jobs(spark, input_dir, output_dir).first()
    assert (job.batch_id, job.train_rows) == (1, 40)
    assert (
        registry.look_up_model(spark, input_dir, output_dir).first().training_batch_id
        == 1
    )


def test_retrains_once_per_drifted_batch(spark, folder, output_dir, stopped_before):
    with stopped_before(tables.BROKER_MESSAGES, nth=3):
        training.retrain_on_drift(spark, folder, output_dir)
    results = index_by_key(
        training.retrain_on_drift(spark, folder, output_dir), "batch_id"
    )
    drift_results = index_by_key(
        run_sql(folder, monitoring_sql.DRIFT_VERDICTS), "batch_id"
    )
    assert all(
        row["triggered"] == drift_results[batch_id]["degraded"]
        for batch_id, row in results.items()
    )
    assert {
        batch_id: (row["reason"], row["job_status"], row["model_version"])
        for batch_id, row in results.items()
    } == {
        2: ("drift_threshold_not_exceeded", None, None),
        3: ("drift_threshold_exceeded", "completed", "v010"),
        4: ("drift_threshold_exceeded", "completed", "v011"),
        5: ("drift_threshold_exceeded", "failed", None),
    }
    assert_consistent_platform(spark, folder, output_dir, new_models=2)


def test_repointed_models_become_servable(spark, messy_dir, output_dir):
    def repoint_artifacts() -> list[dict]:
        return collect_rows(
            audits.repoint_model_artifacts(spark, messy_dir, output_dir).filter(
                "outcome = 'repointed'"
            )
        )

    repointed_models = repoint_artifacts()
    audit_by_version = index_by_key(
        audits.artifact_audit(spark, messy_dir, output_dir), "model_version"
    )
    assert repointed_models and all(
        audit_by_version[entry["model_version"]]["servable"]
        for entry in repointed_models
    )
    assert not repoint_artifacts()


def test_new_request_key_creates_version_without_loading_other_models(
    spark, folder, output_dir
):
    def train(request_key: str) -> tuple:
        options = {
            "batch_id": 3,
            "validation_share": 0.4,
            "split_seed": 5,
            "row_cap": 200,
        }
        return training.train_and_register(
            spark, folder, output_dir, request_key=request_key, **options
        ).first()[1:6]

    assert train("one") == ("v010", "best", 120, 80, 60)
    corrupt_files(output_dir, "model_artifacts/*/*/*.json")
    assert [train("two"), train("one")] == [
        ("v011", "validated", 120, 80, 60),
        ("v010", "best", 120, 80, 60),
    ]
    log_entries = (
        Warehouse(spark, folder, output_dir)
        .written(tables.RUN_LOGS)
        .select("entry_key", "text_value")
        .collect()
    )
    assert {
        ("validation_share", "0.4"),
        ("split_seed", "5"),
        ("row_cap", "200"),
    } <= set(log_entries)
    with pytest.raises(ValueError, match="share"):
        training.run_training_requests(spark, folder, validation_share=1)


def test_trains_separate_model_per_request(spark, folder, output_dir):
    results = index_by_key(
        training.run_requests_holding_out_a_quarter(spark, folder, output_dir),
        "request_id",
    )
    initial_updates = ["queued", "task_attached", "running"]
    columns = ("outcome", "updates", "validation_frauds", "model_version")
    assert [
        tuple(results[request_id][name] for name in columns)
        for request_id in range(1, 5)
    ] == [
        ("completed", [*initial_updates, "completed"], 23, "v011"),
        ("completed", [*initial_updates, "completed"], 23, "v010"),
        ("failed", [*initial_updates, "failed"], None, None),
        ("not_found", [], None, None),
    ]
    assert results[1]["roc_auc"] == results[2]["roc_auc"] > 0.9
    assert (
        index_by_key(
            training.run_requests_holding_out_a_quarter(spark, folder, output_dir),
            "request_id",
        )
        == results
    )
    assert_consistent_platform(spark, folder, output_dir, new_models=2)


def test_requested_drift_checks_retrain_with_request_notes(
    spark, folder, output_dir, stopped_before
):
    with stopped_before(tables.MODEL_SUMMARIES):
        training.retrain_on_request(spark, folder, output_dir)
    results_df = training.retrain_on_request(spark, folder, output_dir).orderBy(
        "request_id"
    )
    default_notes = "Auto-retraining triggered by drift detection (reference_batch_id=1, current_batch_id=3)."
    assert results_df.select(
        "outcome", "current_batch_id", "job_status", "model_version", "notes"
    ).collect() == [
        ("drift_threshold_exceeded", 3, "completed", "v011", default_notes),
        ("drift_threshold_exceeded", 4, "completed", "v010", "by hand"),
        ("drift_threshold_not_exceeded", 2, None, None, None),
        ("drift_threshold_exceeded", 5, "failed", None, None),
        ("failed", 6, None, None, None),
    ]
    assert_consistent_platform(spark, folder, output_dir, new_models=2)


def test_checks_drift_and_retrains_on_specified_batch(spark, folder, output_dir):
    result = training.retrain_batch(
        spark, folder, output_dir, reference_batch_id=1, batch_id=3, notes="asked"
    ).first()
    assert (result.job_status, result.model_status) == ("completed", "best")
    assert registry.look_up_model(spark, folder, output_dir).first().notes == "asked"
