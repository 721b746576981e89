"""Tests for evaluating externally supplied models."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from riskflow.plans import datasets, evaluation
from tests import plain
from tests.platform_data import make_batch, write_platform
from tests.support import index_by_key, pairwise_auc, collect_rows

THRESHOLDS = [0.9, 0.1, 0.5]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rows = make_batch(1, 300, 40) + make_batch(2, 200, 50) + make_batch(3, 20, 1)
    rows_with_nulls = [
        row | {"amount": None} if row["row_id"] % 9 == 0 else row for row in rows
    ]
    return write_platform(
        tmp_path_factory.mktemp("supplied"), batch_rows=rows_with_nulls
    )


@pytest.fixture(scope="module")
def held_out(spark, folder) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the imputed amounts and labels of the validation split, keyed by batch ID."""
    rows = collect_rows(
        datasets.prepare_training_dataset(spark, folder).filter("split = 'validation'")
    )
    return {
        batch_id: (
            np.array([row["features"][1] for row in batch_rows]),
            np.array([row["label"] for row in batch_rows]),
        )
        for batch_id, batch_rows in plain.group_rows(rows, "batch_id").items()
    }


def make_amount_classifier():
    class AmountClassifier:
        def predict_proba(self, features):
            return np.column_stack(
                [1 - features["amount"] / 1000, features["amount"] / 1000]
            )

    return AmountClassifier()


@pytest.mark.parametrize(
    "model",
    ["amount / 1000", make_amount_classifier()],
    ids=["expression", "classifier"],
)
def test_computes_metrics_with_custom_thresholds(spark, folder, held_out, model):
    results = index_by_key(
        evaluation.evaluate_supplied_model(
            spark, folder, model=model, thresholds=THRESHOLDS
        ),
        "batch_id",
    )
    assert results.keys() == held_out.keys() == {1, 2}
    for batch_id, (amounts, labels) in held_out.items():
        result, scores = results[batch_id], amounts / 1000
        accuracies = {
            threshold: np.mean((scores >= threshold) == labels)
            for threshold in sorted(THRESHOLDS)
        }
        assert result["roc_auc"] == pytest.approx(pairwise_auc(scores, labels))
        assert result["pr_auc"] == pytest.approx(
            plain.average_precision(scores.tolist(), labels.tolist())
        )
        assert result["best_accuracy"] == pytest.approx(max(accuracies.values()))
        assert result["accuracy_threshold"] == max(accuracies, key=accuracies.get)


def test_evaluates_spark_ml_pipeline_model(spark, folder, held_out):
    stages = [
        VectorAssembler(inputCols=["amount"], outputCol="features"),
        LogisticRegression(maxIter=3, regParam=1),
    ]
    pipeline_model = Pipeline(stages=stages).fit(
        datasets.balance_features(spark, folder).dropna()
    )
    results = index_by_key(
        evaluation.evaluate_supplied_model(spark, folder, model=pipeline_model),
        "batch_id",
    )
    assert results[1]["roc_auc"] == pytest.approx(pairwise_auc(*held_out[1]))


def test_default_rule_meets_baseline_roc_auc(spark, folder):
    assert all(
        row["roc_auc"] > 0.85
        for row in collect_rows(evaluation.evaluate_supplied_model(spark, folder))
    )


def test_scores_must_be_probabilities(spark, folder):
    with pytest.raises(PySparkException, match="not a probability"):
        evaluation.evaluate_supplied_model(spark, folder, model="amount")
