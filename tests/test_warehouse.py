"""Tests for warehouse tables, the checkpoint directory and the CLI."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskflow import checkpoints, cli
from riskflow.parallel import run_in_parallel
from riskflow.plans import (
    datasets,
    evaluation,
    ingestion,
    jobs,
    maintenance,
    replay,
    serving,
    training,
)
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse
from riskflow.streaming import arrivals, consumers
from tests.platform_data import add_file, timestamp_at, write_platform
from tests.support import index_by_key, collect_rows


def get_job_statuses(warehouse: Warehouse) -> dict[str, str]:
    return {
        job_id: job["status"]
        for job_id, job in index_by_key(
            warehouse.written(tables.JOBS), "job_id"
        ).items()
    }


def set_statuses(warehouse: Warehouse, **by_job: str) -> None:
    warehouse.upsert(
        tables.JOBS,
        warehouse.spark.createDataFrame(
            list(by_job.items()), "job_id string, status string"
        ),
    )


def test_uncommitted_writes_are_ignored(spark, output_dir):
    warehouse = Warehouse(spark, None, output_dir)
    set_statuses(warehouse, a="queued")
    set_statuses(warehouse, a="running", b="queued")
    max(Path(output_dir).glob("jobs/*/_SUCCESS")).unlink()
    assert get_job_statuses(warehouse) == {"a": "queued"}
    set_statuses(warehouse, c="queued")
    assert get_job_statuses(warehouse) == {"a": "queued", "c": "queued"}


def test_concurrent_upserts_preserve_all_rows(spark, output_dir):
    writers = [
        partial(set_statuses, Warehouse(spark, None, output_dir), **{job_id: "queued"})
        for job_id in "abcd"
    ]
    run_in_parallel(spark, *writers)
    assert get_job_statuses(Warehouse(spark, None, output_dir)) == dict.fromkeys(
        "abcd", "queued"
    )


def test_compaction_preserves_rows_and_allows_later_upserts(spark, output_dir):
    warehouse = Warehouse(spark, None, output_dir)
    set_statuses(warehouse, a="queued", b="queued")
    set_statuses(warehouse, a="running")
    (report,) = collect_rows(
        maintenance.compact_tables(spark, None, output_dir, min_revisions=2)
    )
    assert warehouse.live_revisions(tables.JOBS) == [report["first_live_revision"]]
    assert get_job_statuses(warehouse) == {"a": "running", "b": "queued"}
    set_statuses(warehouse, b="failed")
    assert get_job_statuses(warehouse) == {"a": "running", "b": "failed"}


def test_job_table_reflects_update_log(spark, tmp_path, output_dir):
    def make_job_update(update_id: int, job_id: str, kind: str) -> dict:
        return {
            "update_id": update_id,
            "job_id": job_id,
            "update_kind": kind,
            "updated_at": timestamp_at(update_id),
        }

    input_dir = write_platform(
        tmp_path / "input",
        job_updates=[
            make_job_update(1, "a", "queued"),
            make_job_update(3, "b", "running"),
        ],
    )
    warehouse = Warehouse(spark, input_dir, output_dir)
    for _ in range(2):
        jobs.job_status_table(spark, input_dir, output_dir)
    assert get_job_statuses(warehouse) == {"a": "queued"}
    assert list(
        index_by_key(warehouse.written(tables.UNKNOWN_JOB_UPDATES), "update_id")
    ) == [3]
    add_file(
        input_dir,
        "job_updates",
        [make_job_update(2, "b", "queued"), make_job_update(4, "a", "failed")],
    )
    jobs.job_status_table(spark, input_dir, output_dir)
    assert get_job_statuses(warehouse) == {"a": "failed", "b": "running"}


def test_default_output_dir_is_under_session_checkpoint_dir(spark):
    assert Warehouse(spark, None).output_dir.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoints.get_checkpoint_dir(cluster_session)


@pytest.mark.parametrize(
    "job",
    [
        ingestion.parse_upload_rows,
        datasets.stratified_split,
        datasets.prepare_training_dataset,
        datasets.encode_for_champion,
        evaluation.approx_ranking_metrics,
        training.train_and_register,
        training.retrain_on_drift,
        serving.score_predict_requests,
        serving.score_stored_batches,
        arrivals.ingest_uploads_stream,
        consumers.model_reload_stream,
        consumers.auto_retraining_stream,
        replay.closed_loop_replay,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_tables_produce_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_cli_options_map_to_job_parameters(
    spark, command_line, messy_dir, tmp_path, capsys
):
    command_line(
        "threshold_sweep",
        "--input-dir",
        messy_dir,
        "--thresholds",
        "[0.25]",
        "--save-to",
        tmp_path / "sweep",
    )
    assert {
        row["threshold"]
        for row in collect_rows(spark.read.parquet(str(tmp_path / "sweep")))
    } == {0.25}
    assert "f1_score" in capsys.readouterr().out


def test_cli_exits_with_error_message_on_failed_lookup(command_line, messy_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        command_line("look_up_job", "--input-dir", messy_dir, "--job-id", "007")
    assert (exc_info.value.code, capsys.readouterr().err) == (
        1,
        "look_up_job: Job '007' is unknown.\n",
    )


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())
