"""Score requests and stored transactions with registered models."""

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from riskflow.checkpoints import checkpoint_with_metrics
from riskflow.frames import alias_columns, union_all
from riskflow.functions.addresses import folder_name
from riskflow.operators import requests, scoring
from riskflow.operators.boosting import MODEL_INPUTS
from riskflow.operators.evaluation import is_flagged
from riskflow.operators.features import build_feature_frame, numeric_features
from riskflow.operators.joins import GroupSizes, Lookup
from riskflow.operators.preprocessing import impute, with_preprocessor
from riskflow.operators.trees import predict
from riskflow.parallel import run_in_parallel
from riskflow.plans import records
from riskflow.plans.model_store import ModelStore
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse

_REQUEST_COLUMNS = ("request_id", "received_at")
_PREDICTION_COLUMNS = ("model_version", "fraud_score", "prediction")


def _validate_new_requests(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Validate unprocessed requests and persist the rejected ones with their rejection reasons."""
    pending_df = warehouse.unseen(tables.REQUEST_PREDICTIONS, raw_df)
    is_rejected = col("verdict") != "valid"
    validated_df, metrics = checkpoint_with_metrics(
        requests.validate(pending_df), rejected=count_if(is_rejected)
    )
    if metrics["rejected"]:
        warehouse.insert(tables.REJECTED_REQUESTS, validated_df.filter(is_rejected))
    return validated_df.drop("body")


def _write_predictions(
    warehouse: Warehouse, unscored: DataFrame, scored: DataFrame | None = None
) -> None:
    result_dfs = [
        unscored.selectExpr(
            *_REQUEST_COLUMNS,
            "IF(verdict = 'valid', 'no_model', 'rejected') AS outcome",
        )
    ]
    if scored is not None:
        result_dfs.append(
            scored.selectExpr(
                *_REQUEST_COLUMNS, "'scored' AS outcome", *_PREDICTION_COLUMNS
            )
        )
    warehouse.append(tables.REQUEST_PREDICTIONS, union_all(result_dfs))


def serve_as_of_arrival(
    warehouse: Warehouse, raw_df: DataFrame, store: ModelStore
) -> None:
    """Score each new request with the champion model as of the time it was received."""
    validated_df = _validate_new_requests(warehouse, raw_df)
    assigned_df = store.history.reigns().attach(
        validated_df, "received_at", "request_id"
    )
    assigned_df = assigned_df.withColumn(
        "model_version", expr("IF(verdict = 'valid', champion.model_version, NULL)")
    )
    aggregations = [
        F.min("champion.training_batch_id").alias("training_batch_id"),
        count("*").alias("rows_count"),
    ]
    by_version = assigned_df.filter("model_version IS NOT NULL").groupBy(
        "model_version"
    )
    group_sizes = GroupSizes(by_version.agg(*aggregations), "model_version")
    artifacts_df = store.load(group_sizes.frame)
    joined_df = Lookup(artifacts_df.drop("model"), "model_version").attach(
        assigned_df, "left", salt_by="request_id"
    )
    features_df = joined_df.filter("preprocessor IS NOT NULL").select(
        *_REQUEST_COLUMNS, "model_version", "preprocessor", "type", *numeric_features()
    )
    inputs_df = impute(features_df).select(
        *_REQUEST_COLUMNS, "model_version", *MODEL_INPUTS
    )
    scored_df = scoring.score_by_version(
        inputs_df, artifacts_df, "request_id", group_sizes
    )
    _write_predictions(warehouse, joined_df.filter("preprocessor IS NULL"), scored_df)


def validate_predict_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw scoring requests against the request schema and parse the valid ones into typed columns."""
    raw_df = Warehouse(spark, input_dir, output_dir).given(tables.PREDICT_REQUESTS)
    return requests.validate(raw_df.select("request_id", "body")).drop("body")


def score_predict_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all requests with the current champion, loaded from its saved artifacts."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    artifact, validated_df = run_in_parallel(
        spark,
        lambda: ModelStore(warehouse).champion(),
        lambda: _validate_new_requests(
            warehouse, warehouse.given(tables.PREDICT_REQUESTS)
        ),
    )
    if artifact:
        features_df = validated_df.filter("verdict = 'valid'").select(
            *_REQUEST_COLUMNS, "type", *numeric_features()
        )
        scored_df = scoring.score(features_df, artifact).withColumn(
            "model_version", lit(artifact.model_version)
        )
        _write_predictions(
            warehouse, validated_df.filter("verdict != 'valid'"), scored_df
        )
    else:
        _write_predictions(warehouse, validated_df)
    return warehouse.written(tables.REQUEST_PREDICTIONS).drop("received_at")


class Scorer:
    """Scores individual requests with the champion, which is loaded lazily and cached until ``reload``.

    Each request runs one small Spark job, which applies the same validation and preprocessing as batch scoring.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str | None, output_dir: str | None = None
    ):
        self._spark = spark
        self._store = ModelStore(Warehouse(spark, input_dir, output_dir))
        self._artifact = None

    def reload(self) -> str | None:
        """Switch to the current champion if it can be loaded, and return the active model version."""
        self._artifact = self._store.champion() or self._artifact
        return self._artifact and self._artifact.model_version

    def score(self, body: str) -> Row:
        """Return the ``model_version``, ``fraud_score`` and ``prediction`` for a JSON request.

        Raises ``ValueError`` if the request is invalid and ``LookupError`` if no model is available.
        """
        if not self._artifact:
            self.reload()
        artifact = self._artifact
        validated_df = requests.validate(
            self._spark.range(1, numPartitions=1).select(lit(body).alias("body"))
        )
        features_df = validated_df.select(
            "verdict", "bad_fields", "type", *numeric_features()
        )
        (request,) = impute(
            with_preprocessor(features_df, artifact and artifact.preprocessor)
        ).collect()
        if request.verdict != "valid":
            reason = (
                f"has bad fields: {request.bad_fields}"
                if request.bad_fields
                else "is not a JSON object"
            )
            raise ValueError(f"The request {reason}.")
        if not artifact:
            raise LookupError("There is no model to score with.")
        score = predict(
            artifact.model.asDict(),
            [np.array([request[name] or 0]) for name in MODEL_INPUTS],
        ).item()
        return Row(
            model_version=artifact.model_version,
            fraud_score=score,
            prediction=int(is_flagged(score)),
        )


def score_transaction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, body: str
) -> DataFrame:
    """Score one JSON request with the champion. For multiple requests, reuse a ``Scorer``.

    Raises ``ValueError`` if the request is invalid and ``LookupError`` if no model is available.
    """
    result = Scorer(spark, input_dir, output_dir).score(body)
    return spark.range(1, numPartitions=1).select(
        *alias_columns({name: lit(result[name]) for name in _PREDICTION_COLUMNS})
    )


def score_stored_batches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every stored transaction with the champion, replacing its earlier predictions.

    The first run needs no shuffle. Later runs upsert only new or changed predictions, so no duplicates are stored.
    Each file is sorted by batch so that single-batch reads can skip the other batches.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    artifact = ModelStore(warehouse).champion()
    if not artifact:
        return warehouse.written(tables.BATCH_PREDICTIONS).limit(0)
    transactions_df = records.read_transactions(warehouse)
    version = lit(artifact.model_version)
    partition_filter = col("version") == folder_name(version)
    is_rerun = warehouse.has_written(tables.BATCH_PREDICTIONS)
    scored_df = scoring.score(
        build_feature_frame(transactions_df), artifact
    ).withColumn("model_version", version)
    warehouse.upsert(tables.BATCH_PREDICTIONS, scored_df, partition_filter)
    predictions_df = warehouse.written(tables.BATCH_PREDICTIONS, partition_filter)
    return (
        predictions_df.join(transactions_df, "row_id", "left_semi")
        if is_rerun
        else predictions_df
    )
