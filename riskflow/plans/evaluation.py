"""Jobs that evaluate models from their prediction scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5

from riskflow.checkpoints import checkpoint
from riskflow.functions.scalars import null_if_nan
from riskflow.operators import (
    comparisons,
    evaluation,
    registry,
    runs,
    split,
    supplied_models,
    training,
)
from riskflow.operators.joins import Lookup
from riskflow.plans import records
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse

BY_MODEL = ["model_version"]


def _read_valid_scores(warehouse: Warehouse) -> DataFrame:
    return evaluation.filter_valid_scores(warehouse.given(tables.MODEL_SCORES))


def evaluate_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    thresholds: Sequence[float] = evaluation.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute all ten metrics for every model in the score log, store them as JSON and append them to the run log."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    curve_points = evaluation.compute_curve_points(
        _read_valid_scores(warehouse), BY_MODEL
    )
    results = checkpoint(
        evaluation.compute_all_metrics(curve_points, BY_MODEL, thresholds)
    )
    warehouse.upsert(
        tables.EVALUATIONS, results.select("*", evaluation.metrics_struct())
    )
    entries = runs.log_entries(
        results.withColumn(
            "run_id", md5(concat(lit("evaluation of "), "model_version"))
        ),
        params=runs.entry_map(
            {name: col(name) for name in ("model_version", "rows_count", "frauds")},
            "string",
        ),
        metrics=runs.entry_map(
            {name: col(column) for name, column in evaluation.LOGGED_METRICS.items()},
            "double",
        ),
        tags=runs.entry_map({"run_name": lit("evaluation_run")}, "string"),
    )
    warehouse.append(
        tables.RUN_LOGS,
        runs.changed_entries(entries, warehouse.written(tables.RUN_LOGS)),
    )
    return results


def threshold_sweep(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    thresholds: Sequence[float] = evaluation.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall, F1 and accuracy at each threshold."""
    return evaluation.sweep_thresholds(
        _read_valid_scores(Warehouse(spark, input_dir, output_dir)),
        BY_MODEL,
        thresholds,
    )


def roc_pr_curve(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return evaluation.compute_curves(
        _read_valid_scores(Warehouse(spark, input_dir, output_dir)), BY_MODEL
    )


def approx_ranking_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each model's ROC-AUC to within 0.005 and average precision to within 0.02 without sorting its scores."""
    estimates = evaluation.estimate_ranking_metrics(
        _read_valid_scores(Warehouse(spark, input_dir, output_dir)), BY_MODEL
    )
    return estimates.withColumnsRenamed(
        {"roc_auc": "roc_auc_estimate", "pr_auc": "pr_auc_estimate"}
    )


def model_quality_by_batch(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's ranking metrics per scored batch, and the drop from its registered ROC-AUC."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    group_keys = [*BY_MODEL, "batch_id"]
    batch_metrics = evaluation.compute_ranking_metrics(
        evaluation.compute_curve_points(_read_valid_scores(warehouse), group_keys),
        group_keys,
    )
    registered_auc = null_if_nan(registry.first_registered("primary_metric")).alias(
        "registered_auc"
    )
    auc_lookup = Lookup(
        records.read_models(warehouse).groupBy(*BY_MODEL).agg(registered_auc), *BY_MODEL
    )
    joined_metrics = auc_lookup.attach(batch_metrics, "left", salt_by="batch_id")
    return joined_metrics.withColumn("auc_drop", col("registered_auc") - col("roc_auc"))


def model_quality_by_type(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each model's served predictions by transaction type, including detected and missed fraud amounts."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return comparisons.summarize_decisions_by_type(
        _read_valid_scores(warehouse), records.read_transactions(warehouse)
    )


def champion_challenger(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the champion with each challenger, using only the transactions scored by both."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return comparisons.compare_with_champion(
        _read_valid_scores(warehouse), records.champion(warehouse).model_version
    )


def tuned_threshold_transfer(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether a threshold tuned on a model's first batch outperforms the serving threshold on its other batches."""
    return comparisons.evaluate_threshold_transfer(
        _read_valid_scores(Warehouse(spark, input_dir, output_dir))
    )


def evaluate_supplied_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model: supplied_models.Model = supplied_models.EMPTIED_ACCOUNT_RULE,
    thresholds: Sequence[float] = evaluation.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Evaluate a user-supplied ``model`` on the validation set of every trainable batch at the given ``thresholds``.

    The platform's models are evaluated on the same rows, so the metrics are directly comparable. See
    ``supplied_models`` for supported model types; the default is a rule-based baseline.
    """
    rows = records.read_training_rows(Warehouse(spark, input_dir, output_dir))
    validation_rows = training.prepare_batches(
        rows, split.check_readiness(rows)
    ).rows.filter("split = 'validation'")
    curve_points = evaluation.compute_curve_points(
        supplied_models.score(validation_rows, model), ["batch_id"]
    )
    return evaluation.compute_all_metrics(curve_points, ["batch_id"], thresholds)
