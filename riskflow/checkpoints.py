"""Reliable checkpointing to the cluster's shared directory, so intermediate results survive executor loss."""

import json
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from riskflow.frames import alias_columns
from riskflow.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskflow-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/riskflow-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint the DataFrame and compute the given aggregate metrics in the same pass."""
    observed_df = df.observe("measures", *alias_columns(metrics))
    checkpointed_df = checkpoint(observed_df)
    # Avoid Observation: in Spark 4.1 it leaves the session unable to serialize MLlib models for its tasks.
    return checkpointed_df, json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply("measures").json()
    )
