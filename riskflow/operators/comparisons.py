"""Compare the performance of served models across versions, batches and transaction types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    zeroifnull,
)

from riskflow.frames import alias_columns
from riskflow.functions.scalars import null_if_not_finite, safe_divide
from riskflow.functions.times import utc_day
from riskflow.operators import evaluation
from riskflow.operators.evaluation import confusion_counts, is_flagged, compute_metric
from riskflow.operators.features import label
from riskflow.operators.joins import Lookup

MISSING_TYPE = "(missing)"


def compare_with_champion(scored: DataFrame, champion_version: str | None) -> DataFrame:
    """Compare each challenger's ROC-AUC with the champion's on the rows both scored, using each model's latest scores."""
    latest_score_expr = max_by(
        struct("score", "label"), struct("scored_at", "score_id")
    )
    latest_scores = scored.groupBy("model_version", "row_id").agg(
        latest_score_expr.alias("latest")
    )
    is_champion = col("model_version") == champion_version
    champion_scores = latest_scores.filter(is_champion).selectExpr(
        "row_id", "latest.score AS champion_score", "latest.label"
    )
    stacked_scores = (
        latest_scores.filter(~is_champion)
        .join(champion_scores, "row_id")
        .select(
            "model_version",
            "label",
            (
                is_flagged(col("champion_score")) != is_flagged(col("latest.score"))
            ).alias("disagrees"),
            expr(
                "stack(2, TRUE, champion_score, FALSE, latest.score) AS (is_champion, score)"
            ),
        )
    )
    keys = ["model_version", "is_champion"]
    counts = stacked_scores.groupBy(*keys, "score").agg(
        *evaluation.class_counts(), count_if("disagrees").alias("split")
    )
    metrics = evaluation.compute_ranking_metrics(
        evaluation.with_cumulative_counts(counts, keys),
        keys,
        F.sum("split").alias("split"),
    )
    comparison = metrics.groupBy("model_version").agg(
        F.max("rows_count").alias("shared_rows"),
        F.max("frauds").alias("frauds"),
        max_by("roc_auc", "is_champion").alias("champion_auc"),
        min_by("roc_auc", "is_champion").alias("challenger_auc"),
        F.max("split").alias("disagreements"),
    )
    return comparison.withColumn(
        "challenger_wins", expr("(challenger_auc > champion_auc) IS TRUE")
    )


def evaluate_threshold_transfer(
    scored: DataFrame, thresholds: Sequence[float] = evaluation.DEFAULT_THRESHOLDS
) -> DataFrame:
    """Tune each model's F1 threshold on the first batch it scored and evaluate it on each remaining batch."""
    keys = ["model_version", "batch_id"]
    start_times = scored.groupBy(*keys).agg(F.min("scored_at").alias("started_at"))
    first_batch_id = min_by("batch_id", struct("started_at", "batch_id"))
    tuning_batches = start_times.groupBy("model_version").agg(
        first_batch_id.alias("batch_id")
    )
    tuning_rows = Lookup(tuning_batches, *keys).attach(
        scored, "left_semi", salt_by="score_id"
    )
    tuned_thresholds = evaluation.find_best_thresholds(
        tuning_rows, keys, thresholds
    ).selectExpr(
        "model_version",
        "batch_id AS tuning_batch_id",
        "f1_threshold AS tuned_threshold",
    )
    holdout_rows = (
        Lookup(tuned_thresholds, "model_version")
        .attach(scored, salt_by="score_id")
        .filter("batch_id != tuning_batch_id")
    )
    tp, fp, fn, _ = confusion_counts(is_flagged(col("score"))).values()
    batch_metrics = holdout_rows.groupBy(
        *keys, "tuning_batch_id", "tuned_threshold"
    ).agg(
        *alias_columns(confusion_counts(expr("score >= tuned_threshold"))),
        safe_divide(2 * tp, 2 * tp + fp + fn).alias("served_f1"),
    )
    return batch_metrics.select(
        expr("* EXCEPT (tn, served_f1)"),
        compute_metric("f1").alias("tuned_f1"),
        "served_f1",
    )


def summarize_decisions_by_type(
    scored: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute confusion counts, precision, recall, and caught and missed fraud amounts by model and transaction type.

    Both sides of the join are large. Scores are pre-aggregated by model and row to avoid skew from frequently scored rows.
    """
    transaction_details = transactions.select(
        "row_id",
        coalesce("type", lit(MISSING_TYPE)).alias("type"),
        null_if_not_finite(col("amount")).alias("amount"),
    )
    confusion_exprs = confusion_counts(is_flagged(col("score")))
    counts_by_row = scored.groupBy("model_version", "row_id").agg(
        *alias_columns(confusion_exprs)
    )
    counts_by_type = (
        counts_by_row.join(transaction_details, "row_id")
        .groupBy("model_version", "type")
        .agg(
            *(F.sum(name).alias(name) for name in confusion_exprs),
            expr("sum(tp * amount) AS caught"),
            expr("sum(fn * amount) AS missed"),
        )
    )
    return counts_by_type.select(
        expr("* EXCEPT (caught, missed)"),
        compute_metric("precision").alias("precision_score"),
        compute_metric("recall").alias("recall_score"),
        zeroifnull("caught").alias("caught_amount"),
        zeroifnull("missed").alias("missed_amount"),
    )


def compute_daily_quality(scores: DataFrame) -> DataFrame:
    """Compute each model's daily confusion counts, mean score and F1 from a raw score log (batch or streaming)."""
    cleaned_scores = scores.select(
        "model_version",
        "scored_at",
        null_if_not_finite(col("fraud_score")).alias("score"),
        label(),
    )
    daily_metrics = cleaned_scores.groupBy(
        "model_version", utc_day("scored_at").alias("score_day")
    ).agg(
        expr("count_if(score IS NULL) AS unscored"),
        expr("count_if(score IS NOT NULL AND label IS NULL) AS unlabelled"),
        *alias_columns(confusion_counts(is_flagged(col("score")))),
        avg("score").alias("mean_score"),
    )
    return daily_metrics.withColumn("f1_score", compute_metric("f1"))
