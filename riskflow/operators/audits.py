"""Consistency checks between the catalog, the job table, the registry, the experiment log and the object store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    regexp_extract,
    startswith,
    struct,
    substring_index,
)

from riskflow.frames import union_all
from riskflow.functions import addresses
from riskflow.functions.scalars import is_true
from riskflow.operators import registry, runs
from riskflow.operators.joins import Lookup

# Conditions that a completed job's data and model lineage must satisfy.
LINEAGE_CHECKS = {
    "batch_found": "storage_path IS NOT NULL",
    "raw_file_found": "raw_bytes IS NOT NULL",
    "model_found": "model IS NOT NULL",
    "batch_matches": "model.training_batch_id = batch_id",
    "run_matches": "model.run_id = run_id",
    "run_found": "logged IS NOT NULL",
    "metric_matches": "auc = model.primary_metric AND NOT isnan(auc)",
    "artifacts_found": "model_bytes IS NOT NULL AND metrics_bytes IS NOT NULL",
}


def _with_file_sizes(
    df: DataFrame, objects: DataFrame, id_column: str, /, **path_columns: str
) -> DataFrame:
    """Add a column per keyword with the size of the object its path column refers to, or null if the object is missing."""
    objects_by_uri = objects.groupBy(
        addresses.build_s3_uri("bucket_name", "object_key").alias("address")
    )
    size_lookup = Lookup(
        objects_by_uri.agg(F.max("size_bytes").alias("size_bytes")), "address"
    )
    for size_column, path_column in path_columns.items():
        joined = size_lookup.attach(
            df.withColumn("address", col(path_column)), "left", salt_by=id_column
        )
        df = joined.drop("address").withColumnRenamed("size_bytes", size_column)
    return df


def parse_addresses(catalog: DataFrame, models: DataFrame) -> DataFrame:
    """Parse every batch and model URI into its bucket, object key and base name."""

    def select_paths(df: DataFrame, id_column: str, path_column: str) -> DataFrame:
        return df.select(id_column, lit(path_column), path_column).toDF(
            "owner_id", "path_kind", "path"
        )

    model_paths = [
        select_paths(models, "model_id", path_column)
        for path_column in ("model_path", "metrics_path")
    ]
    object_key = addresses.extract_object_key("path")
    return union_all(
        [select_paths(catalog, "batch_id", "storage_path"), *model_paths]
    ).select(
        "path_kind",
        "owner_id",
        object_key.isNotNull().alias("is_valid"),
        addresses.extract_bucket("path").alias("bucket_name"),
        object_key.alias("object_key"),
        substring_index(object_key, "/", -1).alias("base_name"),
    )


def reconcile_catalog(
    catalog: DataFrame, transactions: DataFrame, objects: DataFrame
) -> DataFrame:
    """Reconcile each batch's catalog entry against its stored row count and raw file."""
    catalog_with_sizes = _with_file_sizes(
        catalog, objects, "batch_id", file_bytes="storage_path"
    )
    row_counts = transactions.groupBy("batch_id").agg(count("*").alias("found_rows"))
    return catalog_with_sizes.join(row_counts, "batch_id", "full").selectExpr(
        "batch_id",
        "rows_count AS declared_rows",
        "coalesce(found_rows, 0) AS stored_rows",
        "file_bytes",
        """CASE
            WHEN status IS NULL THEN 'uncatalogued'
            WHEN status != 'uploaded' THEN 'not_uploaded'
            WHEN file_bytes IS NULL THEN 'file_missing'
            WHEN found_rows IS NULL THEN 'rows_missing'
            WHEN found_rows != rows_count THEN 'count_differs'
            ELSE 'ok'
        END AS finding""",
    )


def audit_artifacts(models: DataFrame, objects: DataFrame) -> DataFrame:
    """Check that each model's artifacts exist and are non-empty, and that the model is stored in its version folder."""
    artifacts = list(addresses.ARTIFACTS)
    models_with_paths = models.withColumn(
        "preprocessor_path", addresses.build_preprocessor_uri("model_path")
    )
    check_results = _with_file_sizes(
        models_with_paths,
        objects,
        "model_id",
        **{f"{artifact}_bytes": f"{artifact}_path" for artifact in artifacts},
    ).select(
        "model_version",
        "preprocessor_path",
        *(
            is_true(col(f"{artifact}_bytes") > 0).alias(f"{artifact}_found")
            for artifact in artifacts
        ),
        is_true(
            startswith("model_path", addresses.build_model_uri("model_version"))
        ).alias("own_folder"),
    )
    return check_results.withColumn(
        "servable", expr("model_found AND preprocessor_found AND own_folder")
    )


def repoint_artifacts(models: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each model's corrected artifact paths with an outcome of ``kept``, ``repointed`` or ``stranded``.

    A model is repointed to its version folder only if all three artifacts exist there and are non-empty.
    """
    expected_paths = {
        f"own_{artifact}": addresses.build_model_uri("model_version", filename)
        for artifact, filename in addresses.ARTIFACTS.items()
    }
    models_with_sizes = _with_file_sizes(
        models.withColumns(expected_paths),
        objects,
        "model_id",
        **{f"{column}_bytes": column for column in expected_paths},
    )
    return models_with_sizes.selectExpr(
        "model_id",
        "model_version",
        """CASE
            WHEN model_path = own_model AND metrics_path = own_metrics THEN 'kept'
            WHEN own_model_bytes > 0 AND own_preprocessor_bytes > 0 AND own_metrics_bytes > 0 THEN 'repointed'
            ELSE 'stranded'
        END AS outcome""",
        "IF(outcome = 'repointed', own_model, model_path) AS model_path",
        "IF(outcome = 'repointed', own_metrics, metrics_path) AS metrics_path",
    )


def audit_lineage(
    jobs: DataFrame,
    catalog: DataFrame,
    models: DataFrame,
    run_entries: DataFrame,
    objects: DataFrame,
) -> DataFrame:
    """Validate each completed job's lineage: its batch, raw file, model, run and artifacts."""
    model_struct = struct(
        "training_batch_id", "run_id", "primary_metric", "model_path", "metrics_path"
    )
    logged_auc = runs.latest("metric", "roc_auc")["value"].alias("auc")
    lineage = jobs.filter("status = 'completed'").select(
        "job_id", "batch_id", "model_version", "run_id"
    )
    job_columns = lineage.columns
    for lookup in (
        Lookup(catalog.select("batch_id", "storage_path"), "batch_id"),
        Lookup(
            models.groupBy("model_version").agg(
                registry.first_registered(model_struct).alias("model")
            ),
            "model_version",
        ),
        Lookup(
            run_entries.groupBy("run_id").agg(count("*").alias("logged"), logged_auc),
            "run_id",
        ),
    ):
        lineage = lookup.attach(lineage, "left", salt_by="job_id")
    path_columns = {
        "raw_bytes": "storage_path",
        "model_bytes": "model.model_path",
        "metrics_bytes": "model.metrics_path",
    }
    checks = [
        is_true(expr(condition)).alias(name)
        for name, condition in LINEAGE_CHECKS.items()
    ]
    check_results = _with_file_sizes(lineage, objects, "job_id", **path_columns).select(
        *job_columns, *checks
    )
    return check_results.withColumn("consistent", expr(" AND ".join(LINEAGE_CHECKS)))


def find_orphans(
    job_states: DataFrame,
    models: DataFrame,
    catalog: DataFrame,
    run_entries: DataFrame,
    scores: DataFrame,
    objects: DataFrame,
) -> DataFrame:
    """Find records that reference a missing entity. ``job_states`` includes jobs that were never queued.

    References and existing entities are both normalized to ``(kind, name)`` keys and compared in a single anti-join.
    """

    def select_keys(
        df: DataFrame, kind: str, key_column: str, *extra_columns: Column
    ) -> DataFrame:
        return df.select(
            lit(kind).alias("kind"),
            col(key_column).cast("string").alias("name"),
            *extra_columns,
        )

    def select_references(
        df: DataFrame, finding: str, subject_column: str, kind: str, key_column: str
    ) -> DataFrame:
        return select_keys(
            df,
            kind,
            key_column,
            lit(finding).alias("finding"),
            col(subject_column).alias("subject"),
        )

    completed_jobs = job_states.filter(
        "created_at IS NOT NULL AND status = 'completed'"
    )
    auc_entries = run_entries.filter("entry_kind = 'metric' AND entry_key = 'roc_auc'")
    files = objects.select(
        "*",
        addresses.build_s3_uri("bucket_name", "object_key").alias("address"),
        regexp_extract("object_key", "^models/([^/]+)/", 1).alias("folder"),
    )
    raw_files = files.filter(col("bucket_name") == addresses.RAW_BUCKET)
    artifacts = files.filter(col("bucket_name") == addresses.MODEL_BUCKET).filter(
        "folder NOT IN ('', 'pending')"
    )
    references = [
        select_references(
            completed_jobs, "job_without_model", "job_id", "model", "model_version"
        ),
        select_references(
            job_states.filter("created_at IS NULL"),
            "updates_without_job",
            "job_id",
            "job",
            "job_id",
        ),
        select_references(
            models, "model_without_batch", "model_version", "batch", "training_batch_id"
        ),
        select_references(
            models, "model_without_run", "model_version", "logged run", "run_id"
        ),
        select_references(
            auc_entries, "run_without_model", "run_id", "registered run", "run_id"
        ),
        select_references(
            scores, "scores_without_model", "model_version", "model", "model_version"
        ),
        select_references(
            raw_files, "file_without_batch", "object_key", "batch file", "address"
        ),
        select_references(
            artifacts, "artifact_without_model", "object_key", "model", "folder"
        ),
    ]
    existing_keys = [
        select_keys(models, "model", "model_version"),
        select_keys(models, "registered run", "run_id"),
        select_keys(catalog, "batch", "batch_id"),
        select_keys(catalog, "batch file", "storage_path"),
        select_keys(run_entries, "logged run", "run_id"),
    ]
    key_lookup = Lookup(union_all(existing_keys).distinct(), "kind", "name")
    orphans = key_lookup.attach(
        union_all(references).distinct(), "left_anti", salt_by="subject"
    )
    return orphans.select("finding", "subject").distinct()
