"""Model registration and champion tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from riskflow.frames import union_all
from riskflow.functions.addresses import (
    METRICS_FILE,
    MODEL_FILE,
    build_model_uri,
    parse_version_number,
)
from riskflow.operators import events, registry
from riskflow.plans import records
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse


def get_reserved_versions(warehouse: Warehouse) -> DataFrame:
    """Return the versions and run IDs that are registered or reserved by an unfinished job's saved model."""
    source_dfs = (
        records.read_models(warehouse),
        warehouse.written(tables.MODEL_SUMMARIES),
    )
    return union_all(df.select("model_version", "run_id") for df in source_dfs)


def register(warehouse: Warehouse, entries_df: DataFrame) -> DataFrame:
    """Add the entries with unregistered versions, in version order, and return the stored registry.

    Entries are ordered after all existing models unless they provide ``created_at``. New rows and status changes are
    committed in one revision, so readers never see two champions. Promotion events are published after the commit.
    """
    existing_df = records.read_models(warehouse)
    version_number = parse_version_number("model_version")
    combined_df = union_all(
        [
            existing_df.select("model_id", "created_at"),
            entries_df.select(version_number.alias("number")),
        ]
    )
    max_model_id, max_created_micros, min_version_number = (
        combined_df.agg(
            F.max("model_id"), unix_micros(F.max("created_at")), F.min("number")
        )
        .fillna(0)
        .first()
    )
    default_created_at = greatest(
        current_timestamp(), timestamp_micros(lit(max_created_micros))
    )
    new_models_df = entries_df.join(
        existing_df.select("model_version"), "model_version", "left_anti"
    ).withColumns(
        {
            "model_id": (version_number - min_version_number).cast("bigint")
            + (max_model_id + 1),
            "created_at": (
                col("created_at")
                if "created_at" in entries_df.columns
                else default_created_at
            ),
            "model_path": build_model_uri("model_version", MODEL_FILE),
            "metrics_path": build_model_uri("model_version", METRICS_FILE),
            "is_new": lit(True),
        }
    )
    warehouse.append(
        tables.REGISTRY,
        _find_status_changes(
            warehouse,
            union_all([existing_df, new_models_df]).select(*existing_df.columns),
        ),
    )
    registry_df = warehouse.written(tables.REGISTRY)
    promoted_df = registry_df.filter("is_new AND status != 'validated'").withColumn(
        "service", lit(events.SCORING_SERVICE)
    )
    records.publish(warehouse, promoted_df, "model_deployed")
    return registry_df


def _find_status_changes(warehouse: Warehouse, models: DataFrame) -> DataFrame:
    """Return the models not yet stored, plus any stored models whose status changes as a result.

    A model that wasn't promoted can neither be promoted later nor block another, so new models are ranked only with
    current and former champions.
    """
    champions_df = (
        warehouse.written(tables.REGISTRY)
        .filter("status != 'validated'")
        .withColumnRenamed("status", "before")
    )
    candidates_df = union_all(
        [warehouse.unwritten(tables.REGISTRY, models), champions_df]
    )
    return registry.with_status(candidates_df).filter("NOT status <=> before")


def look_up_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_version: str | None = None,
) -> DataFrame:
    """Return the registry entry and status of a version (default: the champion); raise ``LookupError`` if not found."""
    models_df = registry.with_status(
        records.read_models(Warehouse(spark, input_dir, output_dir))
    )
    entry_df = models_df.filter(
        "status = 'best'"
        if model_version is None
        else col("model_version") == model_version
    )
    if entry_df.isEmpty():
        raise LookupError(
            "There is no champion."
            if model_version is None
            else f"Model {model_version} is unknown."
        )
    return entry_df.drop(
        "is_new", "registration_no", "metric_to_beat", "registrations", "promoted"
    )


def registry_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all registrations under the promotion rule and return each model's status."""
    rankings_df = registry.rank_models(
        records.read_models(Warehouse(spark, input_dir, output_dir))
    )
    return rankings_df.select(
        "model_version", "registration_no", "metric_to_beat", "promoted", "status"
    )


def champion_timeline(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each champion's validity period, metric gain over its predecessor and number of unpromoted challengers."""
    return registry.build_champion_timeline(
        records.read_models(Warehouse(spark, input_dir, output_dir))
    )


def champion_at_request(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each scoring request to the champion model as of the time it was received."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    requests_df = (
        warehouse.given(tables.PREDICT_REQUESTS)
        .select("request_id", "received_at")
        .distinct()
    )
    return (
        registry.ChampionLookup(records.read_models(warehouse))
        .attach(requests_df, "received_at", "request_id")
        .selectExpr(
            "request_id",
            "received_at",
            "champion.model_version",
            "champion.training_batch_id",
            "(unix_micros(received_at) - champion.since) / 1e6 AS model_age_seconds",
        )
    )
