"""Test the closed-loop replay against a sequential, event-by-event pass over the same history."""

from datetime import timedelta

from riskflow.plans import monitoring, replay
from tests import plain
from tests.platform_data import (
    to_csv,
    to_request_json,
    timestamp_at,
    make_batch,
    catalog_entry,
    model,
    make_upload,
    write_platform,
)
from tests.support import assert_same_rows, collect_rows


def with_noisy_labels(rows: list[dict], every: int) -> list[dict]:
    return [
        row | {"isfraud": 1 - row["isfraud"]} if i % every == 0 else row
        for i, row in enumerate(rows)
    ]


def test_replay_matches_sequential_event_processing(spark, tmp_path, output_dir):
    high_noise = with_noisy_labels(make_batch(1, 400, 40), every=3)
    low_noise = with_noisy_labels(make_batch(2, 400, 80), every=12)
    clean = make_batch(3, 400, 160)
    batches = [
        high_noise,
        high_noise,
        low_noise,
        low_noise,
        high_noise,
        make_batch(4, 50, 0),
        clean,
        clean,
        low_noise,
        clean,
    ]
    uploads = [
        make_upload(upload_id, to_csv(rows))
        for upload_id, rows in enumerate(batches, 1)
    ] + [make_upload(11, "")]
    existing_models = [model(7, 9, 1.5, created_at=timestamp_at(9.5))]
    input_dir = write_platform(
        tmp_path / "input",
        csv_uploads=uploads,
        batch_rows=make_batch(9, 300, 30),
        batch_metadata=[catalog_entry(9)],
        model_registry=existing_models,
        predict_requests=[
            {
                "request_id": hour,
                "received_at": timestamp_at(hour + 0.75),
                "body": to_request_json(clean[0]),
            }
            for hour in range(11)
        ],
    )
    history = sorted(
        collect_rows(replay.closed_loop_replay(spark, input_dir, output_dir)),
        key=lambda row: row["occurred_at"],
    )

    models = list(existing_models)
    for row in history:
        champion = plain.get_champion_at(models, row["occurred_at"]) or {}
        if row["kind"] == "request":
            assert row["model_version"] == champion.get("model_version")
            assert row["outcome"] == ("scored" if champion else "no_model")
        elif row["batch_id"]:
            assert row["reference_batch_id"] == champion.get("training_batch_id")
        if row["roc_auc"] is not None:
            assert (row["outcome"] == "promoted") == (
                row["roc_auc"] > champion.get("primary_metric", 0)
            )
            registered_at = row["occurred_at"] + timedelta(microseconds=1)
            registration = {
                "model_version": row["model_version"],
                "created_at": registered_at,
            }
            models.append(
                model(row["batch_id"], row["batch_id"], row["roc_auc"], **registration)
            )
    upload_events = [row for row in history if row["kind"] == "upload"]
    assert [row["outcome"] for row in upload_events] == [
        "promoted",
        "stable",
        "promoted",
        "stable",
        "retrained",
        "untrainable",
        "promoted",
        "stable",
        "retrained",
        "retrained",
        "rejected",
    ]

    batch_pair = {
        "current_batch_id": upload_events[4]["batch_id"],
        "reference_batch_id": upload_events[4]["reference_batch_id"],
    }
    drift_report = monitoring.monitor_batch(
        spark, input_dir, output_dir, **batch_pair
    ).first()
    assert (drift_report.degraded, drift_report.max_feature_psi) == (
        True,
        upload_events[4]["max_feature_psi"],
    )
    assert_same_rows(replay.closed_loop_replay(spark, input_dir, output_dir), history)
