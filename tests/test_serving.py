"""Tests for scoring with saved models, using synthetic requests."""

import json
from pathlib import Path

import pytest

from riskflow.plans import records, serving
from riskflow.plans.model_store import ArtifactError, ModelStore
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse
from riskflow.streaming.arrivals import score_predict_stream
from tests import plain
from tests.platform_data import (
    NAN,
    add_file,
    to_request_json,
    timestamp_at,
    make_batch,
    model,
    write_platform,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_deduplicated_rows,
    read_input_rows,
    pairwise_auc,
    collect_rows,
    corrupt_files,
)

UNSEEN_CATEGORY_ROWS = [
    row | ({"type": "VOUCHER"} if row["row_id"] % 50 == 0 else {})
    for row in make_batch(3, 400, 60)
]
MISSING_VALUE_ROWS = [
    row | {"amount": NAN, "type": None, "step": None, "isfraud": None}
    for row in make_batch(4, 3, 1)
]
ROWS = (
    make_batch(1, 800, 80)
    + make_batch(2, 800, 200)
    + UNSEEN_CATEGORY_ROWS
    + MISSING_VALUE_ROWS
)


def request(row: dict, hour: float = 50, **changes) -> dict:
    return {
        "request_id": row["row_id"],
        "received_at": timestamp_at(hour),
        "body": to_request_json(row),
    } | changes


def test_request_scores_match_batch_scores(spark, tmp_path, output_dir):
    requests = [
        *map(request, UNSEEN_CATEGORY_ROWS),
        request(UNSEEN_CATEGORY_ROWS[0]),
        request(MISSING_VALUE_ROWS[0], body="[]"),
    ]
    models = [model(1, 1, 0.9)]
    input_dir = write_platform(
        tmp_path / "input",
        batch_rows=ROWS,
        model_registry=models,
        predict_requests=requests,
    )
    for _ in range(2):
        batch_predictions = index_by_key(
            serving.score_stored_batches(spark, input_dir, output_dir), "row_id"
        )
        request_predictions = index_by_key(
            serving.score_predict_requests(spark, input_dir, output_dir), "request_id"
        )
    assert batch_predictions.keys() == {row["row_id"] for row in ROWS}
    assert spark.read.parquet(f"{output_dir}/batch_predictions").count() == len(ROWS)
    for row in batch_predictions.values():
        assert 0 < row["fraud_score"] < 1 and row["prediction"] == (
            row["fraud_score"] > 0.5
        )
    scores = [
        batch_predictions[row["row_id"]]["fraud_score"] for row in UNSEEN_CATEGORY_ROWS
    ]
    assert pairwise_auc(scores, [row["isfraud"] for row in UNSEEN_CATEGORY_ROWS]) > 0.9
    assert [
        request_predictions[row["row_id"]]["fraud_score"]
        for row in UNSEEN_CATEGORY_ROWS
    ] == scores
    assert list(request_predictions[MISSING_VALUE_ROWS[0]["row_id"]].values())[1:] == [
        "rejected",
        None,
        None,
        None,
    ]
    (rejected,) = collect_rows(
        Warehouse(spark, input_dir, output_dir).written(tables.REJECTED_REQUESTS)
    )
    assert (rejected["body"], rejected["verdict"]) == ("[]", "not_object")

    single_prediction = serving.score_transaction(
        spark, input_dir, output_dir, body=to_request_json(UNSEEN_CATEGORY_ROWS[1])
    ).first()
    assert (single_prediction.model_version, single_prediction.fraud_score) == (
        "v001",
        scores[1],
    )

    # Deliberately corrupt the saved model artifact.
    (artifact_path,) = Path(output_dir).glob("model_artifacts/*/version=v001/*.json")
    artifact_path.with_name(f".{artifact_path.name}.crc").unlink()
    for corrupt_content in (
        json.dumps(json.loads(artifact_path.read_text()) | {"preprocessor": "garbled"}),
        "no JSON at all",
    ):
        artifact_path.write_text(corrupt_content)
        with pytest.raises(ArtifactError, match="v001"):
            serving.score_predict_requests(spark, input_dir, output_dir)


def test_score_transaction_raises_on_invalid_request_or_missing_model(spark, empty_dir):
    with pytest.raises(ValueError, match="bad fields: amount"):
        serving.score_transaction(
            spark,
            empty_dir,
            body=to_request_json(UNSEEN_CATEGORY_ROWS[0] | {"amount": "much"}),
        )
    with pytest.raises(LookupError):
        serving.score_transaction(
            spark, empty_dir, body=to_request_json(UNSEEN_CATEGORY_ROWS[0])
        )


def test_scorer_uses_cached_model_until_reload_finds_usable_champion(
    spark, tmp_path, output_dir
):
    input_dir = write_platform(
        tmp_path / "input", batch_rows=ROWS, model_registry=[model(1, 1, 0.7)]
    )
    scorer = serving.Scorer(spark, input_dir, output_dir)
    body = to_request_json(UNSEEN_CATEGORY_ROWS[1])
    initial_prediction = scorer.score(body)
    corrupt_files(output_dir, "model_artifacts/*/*/*.json")
    add_file(input_dir, "model_registry", [model(2, 4, 0.8)])
    assert (scorer.reload(), scorer.score(body)) == ("v001", initial_prediction)
    add_file(input_dir, "model_registry", [model(3, 2, 0.9)])
    assert scorer.score(body) == initial_prediction
    assert scorer.reload() == scorer.score(body).model_version == "v003"


def test_champion_history_is_cached_until_registry_changes(spark, tmp_path, output_dir):
    input_dir = write_platform(tmp_path / "input", model_registry=[model(1, 1, 0.7)])
    warehouse = Warehouse(spark, input_dir, output_dir)
    history = records.ChampionHistory(warehouse)
    request_df = spark.createDataFrame(
        [request(UNSEEN_CATEGORY_ROWS[0])], tables.PREDICT_REQUESTS.schema
    )

    def get_champion_version() -> str:
        return (
            history.reigns()
            .attach(request_df, "received_at", "request_id")
            .first()
            .champion.model_version
        )

    assert get_champion_version() == "v001" and history.reigns() is history.reigns()
    add_file(input_dir, "model_registry", [model(2, 1, 0.8)])
    assert get_champion_version() == "v002"
    new_model_df = spark.createDataFrame(
        [model(3, 1, 0.9) | {"is_new": True}], tables.REGISTRY.schema
    )
    warehouse.append(tables.REGISTRY, new_model_df)
    assert get_champion_version() == "v003"


def test_untrainable_champion_produces_no_scores(spark, tmp_path):
    models = [model(1, 4, 0.9)]
    input_dir = write_platform(
        tmp_path,
        batch_rows=ROWS,
        model_registry=models,
        predict_requests=[request(UNSEEN_CATEGORY_ROWS[0])],
    )
    assert (
        serving.score_predict_requests(spark, input_dir).first().outcome == "no_model"
    )
    assert serving.score_stored_batches(spark, input_dir).isEmpty()


def test_stream_scores_each_request_once_with_point_in_time_champion(
    spark, tmp_path, output_dir, stopped_before
):
    hours = [0.9, 1, 4.9, 5]
    before_v001, at_v001, before_v005, at_v005 = (
        request(UNSEEN_CATEGORY_ROWS[1], hour, request_id=i)
        for i, hour in enumerate(hours)
    )
    input_dir = write_platform(
        tmp_path / "input",
        batch_rows=ROWS,
        model_registry=[model(1, 1, 0.8)],
        predict_requests=[before_v001, at_v001],
    )
    score_predict_stream(spark, input_dir, output_dir)
    add_file(input_dir, "model_registry", [model(3, 3, 0.7), model(5, 2, 0.9)])
    add_file(input_dir, "predict_requests", [at_v005, at_v005, at_v001, before_v005])
    with stopped_before(tables.REQUEST_PREDICTIONS):
        score_predict_stream(spark, input_dir, output_dir)
    predictions = index_by_key(
        score_predict_stream(spark, input_dir, output_dir), "request_id"
    )
    assert [predictions[i]["model_version"] for i in range(4)] == [
        None,
        "v001",
        "v001",
        "v005",
    ]
    assert (
        predictions[1]["fraud_score"]
        == predictions[2]["fraud_score"]
        != predictions[3]["fraud_score"]
    )


def test_large_data_code_paths_handle_messy_requests(spark, messy_dir, as_if_large):
    batches = plain.group_rows(read_input_rows(messy_dir, "batch_rows"), "batch_id")
    models = read_input_rows(messy_dir, "model_registry")

    def build_expected_prediction(request_row: dict) -> dict:
        champion = plain.get_champion_at(models, request_row["received_at"])
        outcome = (
            "scored"
            if champion and plain.is_ready(batches[champion["training_batch_id"]])
            else "no_model"
        )
        outcome = (
            outcome
            if plain.request_verdict(request_row)["verdict"] == "valid"
            else "rejected"
        )
        version = champion["model_version"] if outcome == "scored" else None
        return {
            "request_id": request_row["request_id"],
            "outcome": outcome,
            "model_version": version,
            "scored": bool(version),
        }

    predictions_df = score_predict_stream(spark, messy_dir)
    assert_same_rows(
        predictions_df.selectExpr(
            "request_id",
            "outcome",
            "model_version",
            "fraud_score IS NOT NULL AS scored",
        ),
        map(
            build_expected_prediction,
            read_deduplicated_rows(messy_dir, "predict_requests"),
        ),
    )


def test_micro_batch_does_not_reload_unchanged_model_or_scan_old_predictions(
    spark, tmp_path, output_dir
):
    input_dir = write_platform(
        tmp_path / "input", batch_rows=ROWS, model_registry=[model(1, 1, 0.9)]
    )
    warehouse = Warehouse(spark, input_dir, output_dir)
    store = ModelStore(warehouse)

    def score_micro_batch(hour: int, *request_ids: int) -> None:
        requests = [
            request(UNSEEN_CATEGORY_ROWS[0], hour, request_id=request_id)
            for request_id in request_ids
        ]
        serving.serve_as_of_arrival(
            warehouse,
            spark.createDataFrame(requests, tables.PREDICT_REQUESTS.schema),
            store,
        )

    score_micro_batch(2, 1, 9)
    corrupt_files(output_dir, "model_artifacts/*/*/*.json")
    corrupt_files(output_dir, "request_predictions/*/month=2025-03-01/*.parquet")
    score_micro_batch(100, 5)
    (prediction,) = (
        warehouse.history(tables.REQUEST_PREDICTIONS)
        .filter("month = '2025-04-01'")
        .collect()
    )
    assert (prediction.request_id, prediction.outcome) == (5, "scored")
