"""Score feature rows with saved models."""

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from riskflow.operators.boosting import MODEL_INPUTS, input_arrays
from riskflow.operators.evaluation import is_flagged
from riskflow.operators.joins import GroupSizes
from riskflow.operators.preprocessing import impute, with_preprocessor
from riskflow.operators.trees import predict

SHARD_ROWS = 100_000


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "prediction", is_flagged(col("fraud_score")).cast("int")
    )


def score(features: DataFrame, artifact: Row) -> DataFrame:
    """Add ``fraud_score`` and ``prediction`` using the artifact's ``model`` and ``preprocessor``, without a shuffle."""
    model = artifact.model.asDict()

    def predict_probabilities(*columns: pa.Array) -> pa.Array:
        return pa.array(predict(model, input_arrays(columns)))

    imputed_df = impute(with_preprocessor(features, artifact.preprocessor))
    return _with_prediction(
        imputed_df.withColumn(
            "fraud_score", arrow_udf(predict_probabilities, "double")(*MODEL_INPUTS)
        )
    )


def score_by_version(
    imputed_df: DataFrame, artifacts: DataFrame, row_key: str, version_sizes: GroupSizes
) -> DataFrame:
    """Score each row with its ``model_version``, replacing the model inputs with the score and prediction.

    ``version_sizes`` holds the row count per version. To avoid skew from heavily used versions, each version's rows
    are hashed into shards and its model is replicated to every shard.
    """
    num_shards = ceil(col("rows_count") / SHARD_ROWS)
    schema = (
        imputed_df.drop(*MODEL_INPUTS)
        .withColumn("fraud_score", lit(None).cast("double"))
        .schema
    )
    arrow_schema = to_arrow_schema(schema)

    def score_shard(rows: pa.Table, model_table: pa.Table) -> pa.Table:
        scores = (
            predict(
                model_table["model"][0].as_py(),
                input_arrays(rows.select(MODEL_INPUTS).columns),
            )
            if len(rows)
            else []
        )
        scored_table = rows.append_column("fraud_score", pa.array(scores, pa.float64()))
        return scored_table.select(arrow_schema.names).cast(arrow_schema)

    shard_id = pmod(xxhash64(row_key), num_shards).alias("shard")
    sharded_df = version_sizes.attach(imputed_df, salt_by=row_key).select(
        *imputed_df.columns, shard_id
    )
    all_shard_ids = explode(sequence(lit(0), num_shards - 1)).alias("shard")
    replicated_models_df = version_sizes.attach(
        artifacts, salt_by="model_version"
    ).select("model_version", "model", all_shard_ids)
    cogrouped = sharded_df.groupBy("model_version", "shard").cogroup(
        replicated_models_df.groupBy("model_version", "shard")
    )
    return _with_prediction(cogrouped.applyInArrow(score_shard, schema))
