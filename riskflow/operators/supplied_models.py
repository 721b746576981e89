"""Score preprocessed rows with an externally supplied model.

A model receives the numeric features and ``type`` by name, with missing values imputed. It can be:

* a SQL expression or Column that evaluates to the fraud probability;
* a Spark ML model that adds a ``probability`` vector;
* an object whose ``predict_proba`` takes a pandas DataFrame and returns fraud probabilities, or one column per class.
"""

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskflow.operators.features import ALL_FEATURES

# Most fraudulent transactions empty an account through a transfer or cash withdrawal.
EMPTIED_ACCOUNT_RULE = """1 / (1 + exp(
    6 - 2 * int((type IN ('TRANSFER', 'CASH_OUT')) IS TRUE)
      - int((newbalanceorig = 0) IS TRUE)
      - 4 * int((amount = oldbalanceorg AND amount > 0) IS TRUE)
))"""


class Classifier(Protocol):
    def predict_proba(self, features: pd.DataFrame) -> np.ndarray: ...


Model = str | Column | Transformer | Classifier


def score(imputed_df: DataFrame, model: Model) -> DataFrame:
    """Return the ``batch_id``, ``label`` and ``score`` of each row. A score outside [0, 1] fails the job."""
    input_df = imputed_df.select("batch_id", "label", *ALL_FEATURES)
    if isinstance(model, str):
        model = expr(model)
    if isinstance(model, Column):
        scored_df = input_df.withColumn("score", model.cast("double"))
    elif isinstance(model, Transformer):
        scored_df = model.transform(input_df).withColumn(
            "score", vector_to_array("probability")[1]
        )
    elif hasattr(model, "predict_proba"):
        scored_df = _score_with_classifier(input_df, model)
    else:
        raise ValueError(
            "The model must be an expression, a Spark ML model or have a predict_proba method."
        )
    validated_score = "IF(score BETWEEN 0 AND 1, score + 0D, raise_error('The model gave a score that is not a probability.'))"
    return scored_df.select("batch_id", "label", expr(validated_score).alias("score"))


def _score_with_classifier(df: DataFrame, classifier: Classifier) -> DataFrame:
    def predict(pdf_iter: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdf_iter:
            scores = np.asarray(
                classifier.predict_proba(pdf[list(ALL_FEATURES)]), float
            )
            if scores.shape not in ((len(pdf),), (len(pdf), 2)):
                raise ValueError(
                    f"predict_proba must give one or two values per row, not the shape {scores.shape}."
                )
            yield pdf[["batch_id", "label"]].assign(
                score=scores.reshape(len(pdf), -1)[:, -1]
            )

    return df.mapInPandas(predict, "batch_id bigint, label int, score double")
