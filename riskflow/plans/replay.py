"""End-to-end replay of historical data: ingest, check for drift, retrain, promote and serve."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from riskflow.checkpoints import checkpoint, checkpoint_with_metrics
from riskflow.frames import union_all
from riskflow.operators import drift, registry, split
from riskflow.operators.drift import BATCH_PAIR_KEYS
from riskflow.operators.drift_checks import SortedBatches
from riskflow.operators.joins import Lookup
from riskflow.parallel import run_in_parallel
from riskflow.plans import ingestion, job_runner, records, serving
from riskflow.plans.model_store import ModelStore
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse

# A retrained model takes effect immediately after its batch arrives.
_REGISTERED_AT = "arrived_at + INTERVAL 1 MICROSECOND AS created_at"
_NEEDS_TRAINING = "degraded OR reference_batch_id IS NULL"


def closed_loop_replay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay history as if every upload were ingested on arrival, and return the outcome of each upload and request.

    Each accepted file is compared with the training batch of the champion as of its arrival. If it has drifted, or
    there is no champion yet, a model is trained on it and ranked with the historical registrations from then on.
    Requests are scored by the champion as of their arrival. The output directory matches what the platform would
    have produced.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    files_df = warehouse.given(tables.CSV_UPLOADS)
    ingestion.ingest_pending_uploads(warehouse, files_df)
    uploads = checkpoint(ingestion.read_upload_decisions(warehouse, files_df))
    arrivals = uploads.filter("outcome = 'accepted'").selectExpr(
        "batch_id", "created_at AS arrived_at"
    )
    champions_df = registry.get_promoted_models(
        warehouse.given(tables.MODEL_REGISTRY), "model_path"
    )
    champions_df = champions_df.drop(
        "registration_no", "metric_to_beat", "registrations", "promoted", "status"
    )

    champion_batches_df = champions_df.selectExpr("training_batch_id AS batch_id")
    transactions_df = records.filter_by_batches(
        records.read_transactions(warehouse),
        arrivals.select("batch_id").union(champion_batches_df),
    )
    features_df = drift.select_monitored_features(transactions_df)
    trainable_df, profiles, sorted_batches = run_in_parallel(
        spark,
        lambda: checkpoint(
            split.check_readiness(transactions_df).filter("verdict = 'ready'")
        ),
        lambda: drift.profile_batches(features_df),
        lambda: SortedBatches(features_df),
    )

    def fit_models(to_train_df: DataFrame, cached_models: Lookup | None) -> Lookup:
        """Fit each model once, in the first iteration that needs it, since a model depends only on its batch."""
        required_df = trainable_df.join(
            to_train_df.select("batch_id").union(champion_batches_df),
            "batch_id",
            "left_semi",
        )
        if cached_models is None:
            return job_runner.fit_batches(warehouse, required_df)
        if (
            unfitted_df := required_df.join(
                cached_models.frame, "batch_id", "left_anti"
            )
        ).isEmpty():
            return cached_models
        return Lookup(
            cached_models.frame.unionByName(
                job_runner.fit_batches(warehouse, unfitted_df).frame
            ),
            "batch_id",
        )

    drift_df, fitted_models = _replay_until_stable(
        arrivals,
        champions_df,
        lambda pairs_df: drift.summarize_drift(
            sorted_batches.compare(pairs_df, profiles)
        ),
        fit_models,
    )
    warehouse.insert(tables.DRIFT_RESULTS, drift_df.filter("degraded IS NOT NULL"))
    jobs_df = job_runner.queue_retraining(warehouse, drift_df.filter(_NEEDS_TRAINING))
    jobs_df = jobs_df.join(arrivals.selectExpr("batch_id", _REGISTERED_AT), "batch_id")
    job_results_df = job_runner.run_jobs(warehouse, jobs_df, fitted=fitted_models)
    serving.serve_as_of_arrival(
        warehouse,
        warehouse.given(tables.PREDICT_REQUESTS),
        ModelStore(warehouse, fitted_models),
    )
    return _build_history(
        uploads, drift_df, job_results_df, warehouse.written(tables.REQUEST_PREDICTIONS)
    )


def _replay_until_stable(
    arrivals: DataFrame,
    champions_df: DataFrame,
    check_drift: Callable,
    fit_models: Callable,
) -> tuple[DataFrame, Lookup]:
    """Return each batch's drift result against the champion as of its arrival, and the models fitted as a result.

    A promotion changes the reference for later batches, and therefore which of them trigger retraining. Each iteration
    rechecks the batches whose reference changed, until none changes. Promotions never affect earlier batches, so each
    iteration finalizes at least one more promotion, and promotions are rare.
    """

    def assign_references(models_df: DataFrame) -> DataFrame:
        assigned_df = registry.ChampionLookup(models_df).attach(
            arrivals, "arrived_at", "batch_id"
        )
        return assigned_df.selectExpr(
            "batch_id", "arrived_at", "champion.training_batch_id AS reference_batch_id"
        )

    changed_df = assign_references(champions_df)
    unchanged_dfs = []
    fitted_models = None
    while True:
        drift_df = checkpoint(
            union_all(
                [
                    changed_df.join(check_drift(changed_df), BATCH_PAIR_KEYS, "left"),
                    *unchanged_dfs,
                ]
            )
        )
        to_train_df = drift_df.filter(_NEEDS_TRAINING).select("batch_id", "arrived_at")
        fitted_models = fit_models(to_train_df, fitted_models)
        retrained_df = (
            fitted_models.attach(to_train_df, salt_by="batch_id")
            .filter("fit_error IS NULL")
            .selectExpr(
                "batch_id AS model_id",
                "batch_id AS training_batch_id",
                "metrics.roc_auc AS primary_metric",
                _REGISTERED_AT,
            )
        )
        pairs_df = assign_references(union_all([champions_df, retrained_df]))
        changed_df, metrics = checkpoint_with_metrics(
            pairs_df.subtract(drift_df.select(*pairs_df.columns)), arrivals=count("*")
        )
        if not metrics["arrivals"]:
            return drift_df, fitted_models
        unchanged_dfs = [drift_df.join(changed_df, "batch_id", "left_anti")]


def _build_history(
    uploads: DataFrame,
    drift_df: DataFrame,
    job_results_df: DataFrame,
    predictions_df: DataFrame,
) -> DataFrame:
    """Build the replay history, with one row per upload and per request."""
    outcome_expr = """CASE
        WHEN model_status IN ('best', 'archived') THEN 'promoted'
        WHEN status = 'completed' THEN 'retrained'
        WHEN status = 'failed' THEN 'untrainable'
        WHEN degraded IS NULL THEN 'unchecked'
        ELSE 'stable'
    END"""
    models_df = job_results_df.select(
        "batch_id", "status", "model_version", "model_status", "metrics.roc_auc"
    )
    batches_df = drift_df.select(*BATCH_PAIR_KEYS, "max_feature_psi", "degraded").join(
        models_df, "batch_id", "left"
    )
    upload_events_df = uploads.selectExpr(
        "'upload' AS kind",
        "upload_id AS subject_id",
        "created_at AS occurred_at",
        "batch_id",
    )
    event_dfs = [
        upload_events_df.join(batches_df, "batch_id").withColumn(
            "outcome", expr(outcome_expr)
        ),
        upload_events_df.filter("batch_id IS NULL").withColumn(
            "outcome", lit("rejected")
        ),
        predictions_df.selectExpr(
            "*",
            "'request' AS kind",
            "request_id AS subject_id",
            "received_at AS occurred_at",
        ),
    ]
    return union_all(event_dfs).select(
        "kind",
        "subject_id",
        "occurred_at",
        "outcome",
        *BATCH_PAIR_KEYS,
        "max_feature_psi",
        "model_version",
        "roc_auc",
        "fraud_score",
        "prediction",
    )
