"""Binary classification metrics for many models at once.

Scored rows have a finite ``score`` and a 0/1 ``label``. They are first aggregated into class counts (``frauds`` and
``others``) per group and score. Their cumulative sums give the curve points from which all metrics are derived.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    get,
    greatest,
    lead,
    least,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from riskflow.checkpoints import checkpoint_with_metrics
from riskflow.frames import alias_columns
from riskflow.functions.scalars import complex_literal, is_finite
from riskflow.operators.joins import Lookup
from riskflow.operators.ordered import (
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    Running,
    with_running_aggregates,
)

DEFAULT_THRESHOLDS = tuple(0.01 + step * 0.01 for step in range(99))
SERVING_THRESHOLD = 0.5
HISTOGRAM_BUCKETS = 8192

# Classification metrics as (numerator, denominator) SQL expressions over the confusion matrix counts.
METRIC_FORMULAS = {
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
}

# Maps the ten metric names in the experiment log to their columns in the output of ``compute_all_metrics``.
LOGGED_METRICS = {
    "roc_auc": "roc_auc",
    "pr_auc": "pr_auc",
    "precision": "best_precision",
    "recall": "best_recall",
    "f1_score": "best_f1",
    "accuracy": "best_accuracy",
    **{f"{name}_threshold": f"{name}_threshold" for name in METRIC_FORMULAS},
}


def compute_metric(name: str) -> Column:
    """Compute a metric from ``METRIC_FORMULAS``, treating 0/0 as 0."""
    return zeroifnull(try_divide(*map(expr, METRIC_FORMULAS[name])))


def metrics_struct() -> Column:
    return struct(
        *(col(column).alias(name) for name, column in LOGGED_METRICS.items())
    ).alias("metrics")


def is_flagged(score: Column | float) -> Column | bool:
    """Return whether the score exceeds the serving threshold."""
    return score > SERVING_THRESHOLD


def confusion_counts(flagged: Column) -> dict[str, Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, ignoring rows with a null prediction or label."""
    is_fraud = col("label") == 1
    conditions = {
        "tp": flagged & is_fraud,
        "fp": flagged & ~is_fraud,
        "fn": ~flagged & is_fraud,
        "tn": ~flagged & ~is_fraud,
    }
    return {name: count_if(condition) for name, condition in conditions.items()}


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep score log rows with a finite score and a 0/1 label. Adding zero normalizes -0.0 to 0.0."""
    valid_scores = scores.filter(col("isfraud").isin(0, 1) & is_finite("fraud_score"))
    return valid_scores.selectExpr(
        "* EXCEPT (fraud_score, isfraud)",
        "fraud_score + 0D AS score",
        "isfraud AS label",
    )


def class_counts() -> list[Column]:
    return [expr("sum(label) AS frauds"), expr("sum(1 - label) AS others")]


def count_labels_by_score(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scored.groupBy(*keys, "score").agg(*class_counts())


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], **extra_aggregates: Running
) -> DataFrame:
    """Add ``tp`` and ``fp``, the fraud and non-fraud counts at or above each distinct score."""
    return with_running_aggregates(
        counts,
        keys,
        [desc("score")],
        tp=Running(F.sum, "frauds"),
        fp=Running(F.sum, "others"),
        **extra_aggregates,
    )


def with_cumulative_counts_bounded(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``with_cumulative_counts``, for groups with a small, bounded number of distinct scores."""
    window = (
        Window.partitionBy(*keys).orderBy(desc("score")).rowsBetween(*CUMULATIVE_FRAME)
    )
    return counts.withColumns(
        {"tp": F.sum("frauds").over(window), "fp": F.sum("others").over(window)}
    )


def compute_curve_points(
    scored: DataFrame, keys: Sequence[str], **extra_aggregates: Running
) -> DataFrame:
    return with_cumulative_counts(
        count_labels_by_score(scored, keys), keys, **extra_aggregates
    )


def compute_curves(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    totals = {
        f"all_{name}": Running(F.sum, name, UNBOUNDED_FRAME)
        for name in ("frauds", "others")
    }
    return compute_curve_points(
        scored, keys, point_no=Running.count(), **totals
    ).select(
        *keys,
        "point_no",
        col("score").alias("threshold"),
        "tp",
        "fp",
        try_divide("tp", "all_frauds").alias("true_positive_rate"),
        try_divide("fp", "all_others").alias("false_positive_rate"),
        compute_metric("precision").alias("precision_score"),
    )


def _auc_terms() -> dict[str, Column]:
    """Return each curve point's contribution to the AUC totals. Decimals keep the sums independent of row order."""
    return {
        "all_frauds": col("frauds"),
        "all_others": col("others"),
        "won_halves": expr(
            "CAST(others AS DECIMAL(14, 0)) * CAST(2 * tp - frauds AS DECIMAL(14, 0))"
        ),
        "precisions": expr(
            "IF(frauds > 0, CAST(frauds * (tp / (tp + fp)) AS DECIMAL(32, 18)), NULL)"
        ),
    }


def _with_auc_metrics(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the sums of ``_auc_terms`` with ROC AUC and PR AUC, which are null unless both classes are present."""
    return totals.selectExpr(
        *keys,
        "all_frauds + all_others AS rows_count",
        "all_frauds AS frauds",
        "try_divide(double(won_halves), 2D * all_frauds * all_others) AS roc_auc",
        "IF(all_others > 0, try_divide(double(precisions), all_frauds), NULL) AS pr_auc",
        f"* EXCEPT ({', '.join(keys)}, all_frauds, all_others, won_halves, precisions)",
    )


def compute_ranking_metrics(
    points: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Compute exact ``roc_auc`` (ties count half), ``pr_auc`` (average precision) and ``extra_aggregates`` per group."""
    sums = {name: F.sum(term) for name, term in _auc_terms().items()}
    return _with_auc_metrics(
        points.groupBy(*keys).agg(*alias_columns(sums), *extra_aggregates), keys
    )


def _build_threshold_grid(thresholds: Sequence[float]) -> list[float]:
    grid = sorted({float(threshold) + 0.0 for threshold in thresholds})
    if not grid or not all(map(math.isfinite, grid)):
        raise ValueError("At least one threshold is needed, and all must be finite.")
    return grid


def _compute_threshold_intervals(
    df: DataFrame, keys: Sequence[str], grid: Sequence[float], terms: dict[str, Column]
) -> DataFrame:
    """Compute the threshold index intervals ``[first_no, end_no)`` over which a group's confusion counts are constant.

    Rows are bucketed by how many thresholds their score meets and aggregated in one pass, leaving at most
    ``len(grid) + 1`` rows per group. Each interval includes the group's totals of ``terms``.
    """
    bucketizer = Bucketizer(
        splits=[-math.inf, *grid, math.inf], inputCol="score", outputCol="bucket"
    )
    buckets = bucketizer.transform(df).groupBy(
        *keys, col("bucket").cast("int").alias("reached")
    )
    window = Window.partitionBy(*keys).orderBy(desc("reached"))
    cumulative_counts = buckets.agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    ).select(
        *keys,
        "reached",
        *(
            F.sum(name).over(window.rowsBetween(*UNBOUNDED_FRAME)).alias(name)
            for name in terms
        ),
        F.sum("all_frauds").over(window).alias("frauds_from"),
        F.sum("all_others").over(window).alias("others_from"),
        lead("reached", default=0).over(window).alias("next_lower"),
        when(row_number().over(window) == 1, len(grid)).alias("beyond_all_scores"),
    )
    intervals = cumulative_counts.selectExpr(
        *keys,
        *terms,
        """stack(2,
            next_lower, reached, frauds_from, others_from,
            reached, beyond_all_scores, 0L, 0L
        ) AS (first_no, end_no, tp, fp)""",
    )
    return intervals.filter("first_no < end_no").selectExpr(
        "*", "all_frauds - tp AS fn", "all_others - fp AS tn"
    )


def _class_indicators() -> dict[str, Column]:
    return {"all_frauds": col("label"), "all_others": 1 - col("label")}


def _best_threshold_aggregates(grid: Sequence[float]) -> list[Column]:
    """Return aggregates for each metric's maximum and the lowest threshold that achieves it."""
    thresholds = complex_literal(grid, "array<double>")
    best_indices = {
        name: min_by("first_no", struct(-compute_metric(name), "first_no"))
        for name in METRIC_FORMULAS
    }
    return [
        *(
            F.max(compute_metric(name)).alias(f"best_{name}")
            for name in METRIC_FORMULAS
        ),
        *(
            get(thresholds, best_indices[name]).alias(f"{name}_threshold")
            for name in METRIC_FORMULAS
        ),
    ]


def sweep_thresholds(
    scored: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute confusion counts and metrics at each threshold. A score equal to the threshold predicts fraud."""
    grid = _build_threshold_grid(thresholds)
    threshold_counts = _compute_threshold_intervals(
        scored, keys, grid, _class_indicators()
    ).withColumn("no", expr("explode(sequence(first_no, end_no - 1))"))
    return threshold_counts.select(
        *keys,
        col("no").alias("threshold_no"),
        get(complex_literal(grid, "array<double>"), "no").alias("threshold"),
        "tp",
        "fp",
        "fn",
        "tn",
        *(compute_metric(name).alias(f"{name}_score") for name in METRIC_FORMULAS),
    )


def find_best_thresholds(
    scored: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    grid = _build_threshold_grid(thresholds)
    return (
        _compute_threshold_intervals(scored, keys, grid, _class_indicators())
        .groupBy(*keys)
        .agg(*_best_threshold_aggregates(grid))
    )


def compute_all_metrics(
    points: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute all ten logged metrics for each group."""
    grid = _build_threshold_grid(thresholds)
    terms = _auc_terms()
    return _with_auc_metrics(
        _compute_threshold_intervals(points, keys, grid, terms)
        .groupBy(*keys, *terms)
        .agg(*_best_threshold_aggregates(grid)),
        keys,
    )


def estimate_ranking_metrics(
    scored: DataFrame,
    keys: Sequence[str],
    roc_tolerance: float = 0.005,
    pr_tolerance: float = 0.02,
) -> DataFrame:
    """Estimate ROC AUC and PR AUC within the given tolerances, using a fixed-size score histogram per group.

    The order of scores within a bucket is unknown, but the resulting error can be bounded. The rare groups whose
    error bounds are not within tolerance fall back to exact evaluation.
    """
    bucket = (least(greatest("score", lit(0.0)), lit(1.0)) * HISTOGRAM_BUCKETS).cast(
        "int"
    )
    has_multiple_scores = (F.min("score") < F.max("score")).alias("mixed")
    histogram = scored.groupBy(*keys, bucket.alias("bucket")).agg(
        *class_counts(), has_multiple_scores
    )
    roc_error_bound = expr(
        "try_divide(sum(IF(mixed, frauds / 2 * others, 0)), double(sum(frauds)) * sum(others))"
    )
    precision_range = expr(
        "tp / (tp + fp - others) - (tp - frauds + 1) / (tp - frauds + 1 + fp)"
    )
    pr_error_term = when(
        expr("mixed AND frauds > 0"), col("frauds") * precision_range
    ).otherwise(0.0)
    within_tolerance = (roc_error_bound < roc_tolerance) & (
        try_divide(F.sum(pr_error_term), F.sum("frauds")) < pr_tolerance
    )

    points = with_cumulative_counts_bounded(
        histogram.withColumnRenamed("bucket", "score"), keys
    )
    estimates, checkpoint_metrics = checkpoint_with_metrics(
        compute_ranking_metrics(points, keys, within_tolerance.alias("certain")).filter(
            "roc_auc IS NOT NULL"
        ),
        doubtful=expr("count_if(NOT certain)"),
    )
    accepted_estimates = estimates.filter("certain").drop("certain")
    if not checkpoint_metrics["doubtful"]:
        return accepted_estimates
    fallback_groups = Lookup(estimates.filter("NOT certain").select(*keys), *keys)
    return accepted_estimates.unionByName(
        compute_ranking_metrics(
            compute_curve_points(
                fallback_groups.attach(scored, salt_by="score_id"), keys
            ),
            keys,
        )
    )
