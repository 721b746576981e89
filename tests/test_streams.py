"""Test that streaming jobs produce the same tables regardless of micro-batch boundaries or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from riskflow.plans import ingestion, monitoring, monitoring_sql, training
from riskflow.plans.jobs import job_status_table
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse
from riskflow.streaming import arrivals, consumers, live_tables, live_tables_sql
from tests import plain
from tests.platform_data import (
    INPUT_TABLES,
    add_file,
    to_csv,
    make_batch,
    catalog_entry,
    model,
    make_upload,
    write_platform,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_deduplicated_rows,
    read_input_rows,
    run_sql,
    read_published_events,
)

QUEUES = (
    "data_ingested",
    "training_requested",
    "retraining_requested",
    "training_completed",
    "model_deployed",
)
TEXT_FIELDS = (
    "dataset_version",
    "client_id",
    "job_id",
    "model_version",
    "run_id",
    "service",
    "reason",
)


def copy_platform(source: str, target: Path, **overrides: list[dict]) -> str:
    return write_platform(
        target,
        **{table: read_input_rows(source, table) for table in INPUT_TABLES} | overrides
    )


@pytest.fixture
def run_in_pieces(spark, messy_dir, tmp_path, output_dir, stopped_before):
    """Return a runner that streams a messy table in two shuffled halves, with one restart during the second.

    The champion's training batch is in the initial input, since the champion could not exist without it.
    """

    def run(job, source: str, final_table: tables.Table):
        rows = read_input_rows(messy_dir, source)
        random.Random(1).shuffle(rows)
        if source == "batch_rows":
            champion = plain.get_champion_at(
                read_input_rows(messy_dir, "model_registry")
            )
            rows.sort(key=lambda row: row["batch_id"] != champion["training_batch_id"])
        input_dir = copy_platform(
            messy_dir, tmp_path / "input", **{source: rows[: len(rows) // 2]}
        )
        job(spark, input_dir, output_dir)
        add_file(input_dir, source, rows[len(rows) // 2 :])
        with stopped_before(final_table):
            job(spark, input_dir, output_dir)
        return job(spark, input_dir, output_dir)

    return run


@pytest.mark.parametrize(
    ("job", "source", "table", "statement"),
    [
        (
            live_tables.job_status_stream,
            "job_updates",
            tables.LIVE_JOBS,
            live_tables_sql.LIVE_JOBS,
        ),
        (
            live_tables.model_quality_stream,
            "model_scores",
            tables.DAILY_QUALITY,
            live_tables_sql.DAILY_QUALITY,
        ),
        (
            live_tables.request_rates_stream,
            "api_requests",
            tables.REQUEST_WINDOWS,
            live_tables_sql.REQUEST_WINDOWS,
        ),
        (
            live_tables.drift_rows_stream,
            "batch_rows",
            tables.LIVE_DRIFT,
            live_tables_sql.LIVE_DRIFT,
        ),
    ],
    ids=["jobs", "quality", "request_rates", "drift"],
)
def test_live_tables_match_reference_sql(
    run_in_pieces, messy_dir, job, source, table, statement
):
    assert_same_rows(run_in_pieces(job, source, table), run_sql(messy_dir, statement))


def test_messages_are_routed_or_quarantined(
    spark, run_in_pieces, messy_dir, output_dir
):
    def build_expected_event(message: dict) -> dict:
        body, route = plain.json_object(message["body"]), message["queue_name"]
        has_batch_id = (
            plain.parse_json_identifier((body or {}).get("batch_id")) is not None
        )
        if (
            route not in QUEUES
            or body is None
            or (route == "data_ingested" and not has_batch_id)
        ):
            body, route = {}, "quarantine"
        return {
            "message_id": message["message_id"],
            "route": route,
            "enqueued_at": message["enqueued_at"],
            "batch_id": plain.parse_json_identifier(body.get("batch_id")),
            "primary_metric": plain.parse_json_number(body.get("primary_metric")),
        } | {
            name: body[name] if isinstance(body.get(name), str) else None
            for name in TEXT_FIELDS
        }

    messages = read_deduplicated_rows(messy_dir, "broker_messages")
    events_df = run_in_pieces(
        consumers.route_messages_stream, "broker_messages", tables.ROUTED_EVENTS
    )
    assert_same_rows(events_df, map(build_expected_event, messages))
    quarantined_df = (
        Warehouse(spark, None, output_dir)
        .written(tables.QUARANTINED_MESSAGES)
        .filter("fault IS NOT NULL")
    )
    invalid_messages = [
        message
        for message in messages
        if build_expected_event(message)["route"] == "quarantine"
    ]
    assert_same_rows(quarantined_df.drop("consumer", "fault"), invalid_messages)


def test_deploy_messages_reload_point_in_time_champion(
    spark, run_in_pieces, messy_dir, output_dir
):
    models = read_input_rows(messy_dir, "model_registry")
    expected = []
    deploy_messages = plain.group_rows(
        read_deduplicated_rows(messy_dir, "broker_messages"), "queue_name"
    )["model_deployed"]
    for message in sorted(
        deploy_messages, key=lambda msg: (msg["enqueued_at"], msg["message_id"])
    ):
        body = plain.json_object(message["body"])
        champion = plain.get_champion_at(models, message["enqueued_at"])
        if body is None:
            outcome = "malformed"
        elif body.get("service") not in (None, "inference-service"):
            outcome = "ignored"
        else:
            outcome = "reloaded" if champion and champion["model_path"] else "failed"
        version = champion["model_version"] if outcome == "reloaded" else None
        expected.append(
            {
                "message_id": message["message_id"],
                "outcome": outcome,
                "loaded_version": version,
            }
        )
    latest_reload = [row for row in expected if row["loaded_version"]][-1]

    reloads_df = run_in_pieces(
        consumers.model_reload_stream, "broker_messages", tables.MODEL_RELOADS
    )
    assert_same_rows(
        reloads_df, [row | {"is_active": row is latest_reload} for row in expected]
    )
    active_model_df = Warehouse(spark, None, output_dir).written(tables.ACTIVE_MODEL)
    assert list(index_by_key(active_model_df, "model_version")) == [
        latest_reload["loaded_version"]
    ]


def test_each_drifted_batch_pair_triggers_one_retraining_job(
    spark, run_in_pieces, messy_dir, output_dir
):
    models = read_input_rows(messy_dir, "model_registry")
    catalog = index_by_key(read_input_rows(messy_dir, "batch_metadata"), "batch_id")
    drift_matrix = run_sql(messy_dir, monitoring_sql.DRIFT_MATRIX)
    verdicts = {
        (row["batch_id"], row["reference_batch_id"]): row for row in drift_matrix
    }

    def build_expected_decision(message: dict) -> dict:
        batch_id = plain.parse_json_identifier(
            (plain.json_object(message["body"]) or {}).get("batch_id")
        )
        reference_id = (
            plain.get_champion_at(models, message["enqueued_at"]) or {}
        ).get("training_batch_id")
        verdict = (
            verdicts.get((batch_id, reference_id), {})
            if {batch_id, reference_id} <= catalog.keys()
            else {}
        )
        rules = {
            "malformed": batch_id is None,
            "no_champion": reference_id is None,
            "same_batch": batch_id == reference_id,
            "failed": not verdict,
            "retrain": verdict.get("degraded"),
        }
        return {
            "message_id": message["message_id"],
            "batch_id": batch_id,
            "reference_batch_id": reference_id,
            "decision": next(
                (name for name, applies in rules.items() if applies), "stable"
            ),
            "max_feature_psi": verdict.get("max_feature_psi"),
        }

    messages = read_deduplicated_rows(messy_dir, "broker_messages")
    expected = [
        build_expected_decision(message)
        for message in messages
        if message["queue_name"] == "data_ingested"
    ]
    decisions_df = run_in_pieces(
        consumers.auto_retraining_stream, "broker_messages", tables.RETRAINING_DECISIONS
    )
    assert_same_rows(decisions_df, expected)
    warehouse = Warehouse(spark, None, output_dir)
    drifted_pairs = {
        (row["batch_id"], row["reference_batch_id"])
        for row in expected
        if row["decision"] == "retrain"
    }
    retraining_requests = index_by_key(
        read_published_events(warehouse, "retraining_requested"), "job_id"
    )
    assert len(retraining_requests) == len(drifted_pairs) > 0
    assert (
        index_by_key(warehouse.written(tables.JOB_UPDATES), "job_id").keys()
        == retraining_requests.keys()
    )
    quarantined_ids = {
        row["message_id"]
        for row in expected
        if row["decision"] in ("malformed", "failed")
    }
    assert (
        index_by_key(
            warehouse.written(tables.QUARANTINED_MESSAGES), "message_id"
        ).keys()
        == quarantined_ids
    )


def test_new_upload_triggers_retraining_through_running_streams(
    spark, tmp_path, output_dir
):
    input_dir = write_platform(
        tmp_path / "input",
        batch_rows=make_batch(1, 200, 20),
        batch_metadata=[catalog_entry(1)],
        model_registry=[model(1, 1, 0.9)],
    )
    warehouse = Warehouse(spark, input_dir, output_dir)
    deadline = time.monotonic() + 300

    def wait_for(condition) -> None:
        while not condition():
            assert time.monotonic() < deadline and not any(
                future.done() and future.result() for future in futures
            )
            time.sleep(0.5)

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(job, spark, input_dir, output_dir, interval="1 second")
            for job in (
                arrivals.ingest_uploads_stream,
                consumers.auto_retraining_stream,
            )
        ]
        try:
            wait_for(lambda: len(spark.streams.active) == 2)
            add_file(
                input_dir,
                "csv_uploads",
                [make_upload(1, to_csv(make_batch(2, 200, 80)))],
            )
            wait_for(lambda: read_published_events(warehouse, "retraining_requested"))
            wait_for(
                lambda: not any(
                    query.status["isDataAvailable"] for query in spark.streams.active
                )
            )
        finally:
            for query in spark.streams.active:
                query.stop()
    assert [
        event["batch_id"]
        for event in read_published_events(warehouse, "retraining_requested")
    ] == [2]
    assert futures[1].result().first().decision == "retrain"


def test_live_tables_include_batch_job_output_from_same_directory(
    spark, tmp_path, output_dir
):
    input_dir = write_platform(
        tmp_path / "input",
        batch_rows=make_batch(1, 200, 20) + make_batch(2, 50, 9),
        batch_metadata=[catalog_entry(1), catalog_entry(2)],
        model_registry=[model(1, 1, 1.0)],
        csv_uploads=[make_upload(1, to_csv(make_batch(3, 100, 40)))],
    )
    ingestion.ingest_uploads(spark, input_dir, output_dir)
    training.train_and_register(spark, input_dir, output_dir, batch_id=3)
    live_jobs_df = live_tables.job_status_stream(spark, input_dir, output_dir).drop(
        "attempts"
    )
    live_drift_df = live_tables.drift_rows_stream(spark, input_dir, output_dir)
    assert (live_jobs_df.count(), live_drift_df.count()) == (1, 2)
    assert_same_rows(
        live_jobs_df,
        job_status_table(spark, input_dir, output_dir).select(*live_jobs_df.columns),
    )
    assert_same_rows(
        live_drift_df,
        monitoring.drift_verdicts(spark, input_dir, output_dir).select(
            *live_drift_df.columns
        ),
    )
    assert "RocksDB" in Path(output_dir, "_streams/live_jobs/offsets/0").read_text()
