"""Consistency audits across the platform's stores, and repair jobs for lost events and stale paths."""

from pyspark.sql import DataFrame, SparkSession

from riskflow.checkpoints import checkpoint
from riskflow.operators import audits, catalog, events, jobs
from riskflow.plans import records
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse


def storage_uri_parse(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every batch and model storage URI into bucket and key, and flag invalid URIs."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return audits.parse_addresses(
        warehouse.read(tables.BATCH_METADATA), records.read_models(warehouse)
    )


def catalog_reconciliation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the batch catalog with the stored rows and raw files."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return audits.reconcile_catalog(
        warehouse.read(tables.BATCH_METADATA),
        records.read_transactions(warehouse),
        records.stored_objects(warehouse),
    )


def artifact_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that each registered model can be served from artifacts in its own version directory."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return audits.audit_artifacts(
        records.read_models(warehouse), records.stored_objects(warehouse)
    )


def repoint_model_artifacts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repoint registry entries with missing, malformed or pending paths to their versioned artifacts.

    Other jobs overwrite the shared pending directory, so serving from it may load the wrong model.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    artifact_paths = checkpoint(
        audits.repoint_artifacts(
            records.read_models(warehouse), records.stored_objects(warehouse)
        )
    )
    warehouse.append(
        tables.ARTIFACT_PATHS, artifact_paths.filter("outcome = 'repointed'")
    )
    return artifact_paths


def lineage_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify each completed job's lineage across the catalog, registry, experiment log and object store."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return audits.audit_lineage(
        records.read_job_table(warehouse),
        warehouse.read(tables.BATCH_METADATA),
        records.read_models(warehouse),
        warehouse.read(tables.RUN_LOGS),
        records.stored_objects(warehouse),
    )


def orphan_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List orphaned jobs, models, runs, scores and files, whose related record in another store is missing."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return audits.find_orphans(
        jobs.aggregate_job_updates(warehouse.read(tables.JOB_UPDATES)),
        records.read_models(warehouse),
        warehouse.read(tables.BATCH_METADATA),
        warehouse.read(tables.RUN_LOGS),
        warehouse.given(tables.MODEL_SCORES),
        records.stored_objects(warehouse),
    )


def republish_lost_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish expected batch and job events that never reached their queue."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    batches = catalog.filter_uploaded(warehouse.read(tables.BATCH_METADATA))
    published_messages = warehouse.read(tables.BROKER_MESSAGES)
    missing_messages = checkpoint(
        events.find_missing_messages(
            batches, checkpoint(records.read_job_table(warehouse)), published_messages
        )
    )
    warehouse.insert(tables.BROKER_MESSAGES, missing_messages)
    return missing_messages.selectExpr(
        "queue_name", "subject", "enqueued_at AS event_at", "body"
    )
