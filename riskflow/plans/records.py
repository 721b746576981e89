"""Shared warehouse views and event publishing."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, to_json

from riskflow.frames import union_all
from riskflow.functions import addresses
from riskflow.operators import drift, events, jobs, registry
from riskflow.operators.joins import filter_by_keys
from riskflow.operators.uploads import MONITORING_COLUMNS, TRAINING_COLUMNS
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse


def read_transactions(warehouse: Warehouse) -> DataFrame:
    """Read the rows of all input and ingested batches. Files may hold fractional steps, so ``step``'s type may widen."""
    input_df = warehouse.given(tables.BATCH_ROWS)
    if warehouse.has_written(tables.INGESTED_ROWS):
        return input_df.unionByName(warehouse.written(tables.INGESTED_ROWS))
    return input_df


def filter_by_batches(df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``batch_id`` appears in ``batches_df``."""
    return filter_by_keys(df, batches_df, "batch_id", "row_id")


def read_training_rows(warehouse: Warehouse) -> DataFrame:
    """Read the stored transactions after validating that the required training columns exist."""
    warehouse.require_given_columns(tables.BATCH_ROWS, TRAINING_COLUMNS, "training")
    return read_transactions(warehouse)


def read_monitored_rows(warehouse: Warehouse) -> DataFrame:
    """Read the monitored features of the stored transactions after validating that the required columns exist."""
    warehouse.require_given_columns(tables.BATCH_ROWS, MONITORING_COLUMNS, "monitoring")
    return drift.select_monitored_features(read_transactions(warehouse))


def read_models(warehouse: Warehouse) -> DataFrame:
    """Read all registered models with their current artifact paths; ``is_new`` marks models added by jobs."""
    models_df = warehouse.given(tables.MODEL_REGISTRY).withColumn("is_new", lit(False))
    if warehouse.has_written(tables.ARTIFACT_PATHS):
        path_columns = ("model_path", "metrics_path")
        path_updates_df = warehouse.written(tables.ARTIFACT_PATHS).select(
            "model_id", struct(*path_columns).alias("moved")
        )
        current_paths = {name: coalesce(f"moved.{name}", name) for name in path_columns}
        models_df = (
            models_df.join(path_updates_df, "model_id", "left")
            .withColumns(current_paths)
            .drop("moved")
        )
    if warehouse.has_written(tables.REGISTRY):
        return models_df.unionByName(
            warehouse.written(tables.REGISTRY).filter("is_new").drop("status")
        )
    return models_df


def champion(warehouse: Warehouse) -> Row:
    return registry.champion(read_models(warehouse))


class ChampionHistory:
    """Cached champion lookup for a streaming query, rebuilt only when the registry changes."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._stamp = None
        self._reigns = None

    def reigns(self) -> registry.ChampionLookup:
        revisions = map(
            self._warehouse.live_revisions, (tables.REGISTRY, tables.ARTIFACT_PATHS)
        )
        if (
            cache_key := (
                self._warehouse.input_stamp(tables.MODEL_REGISTRY),
                *revisions,
            )
        ) != self._stamp:
            self._reigns, self._stamp = (
                registry.ChampionLookup(read_models(self._warehouse)),
                cache_key,
            )
        return self._reigns


def read_job_table(warehouse: Warehouse) -> DataFrame:
    return jobs.build_job_table(warehouse.read(tables.JOB_UPDATES))


def stored_objects(warehouse: Warehouse) -> DataFrame:
    """List stored objects by bucket and key, including the raw files and artifacts in the output directory."""

    def build_listing(table: tables.Table, path: Column, content: Column) -> DataFrame:
        group_keys = [
            addresses.extract_object_key(path).alias("object_key"),
            addresses.extract_bucket(path).alias("bucket_name"),
        ]
        return (
            warehouse.written(table)
            .groupBy(*group_keys)
            .agg(F.sum(octet_length(content)).alias("size_bytes"))
        )

    listings = [warehouse.given(tables.STORED_OBJECTS)]
    if warehouse.has_written(tables.RAW_FILES):
        listings.append(
            build_listing(tables.RAW_FILES, col("storage_path"), col("csv_text"))
        )
    if warehouse.has_written(tables.MODEL_ARTIFACTS):
        for column, filename in addresses.ARTIFACTS.items():
            path = addresses.build_model_uri("model_version", filename)
            listings.append(
                build_listing(tables.MODEL_ARTIFACTS, path, to_json(column))
            )
    return union_all(listings)


def publish(
    warehouse: Warehouse, df: DataFrame, topic: str, at: str | None = None
) -> None:
    """Publish one message per row of ``df``, skipping messages already in the topic."""
    warehouse.insert(
        tables.BROKER_MESSAGES,
        events.build_messages(df, topic, at=at),
        col("topic") == topic,
    )
