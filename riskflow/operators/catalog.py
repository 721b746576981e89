"""Current and point-in-time batch lookups against the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from riskflow.functions.addresses import generate_job_id
from riskflow.functions.scalars import null_if_empty, null_if_nan
from riskflow.operators.drift import PSI_THRESHOLD, RATE_THRESHOLD
from riskflow.operators.joins import Lookup
from riskflow.operators.ordered import (
    PRECEDING_FRAME,
    Running,
    join_as_of,
    with_running_aggregates,
)

ARRIVAL_ORDER = ("created_at", "batch_id")


def filter_uploaded(catalog: DataFrame) -> DataFrame:
    return catalog.filter("status = 'uploaded'")


def _explode_scopes(catalog: DataFrame, empty_means_all: bool = True) -> DataFrame:
    """Return a row per uploaded batch and ``scope`` join key: its version and, if ``empty_means_all``, the empty string."""
    scope_expr = (
        "explode(array_distinct(array(dataset_version, '')))"
        if empty_means_all
        else "dataset_version"
    )
    return filter_uploaded(catalog).select(
        *ARRIVAL_ORDER, "dataset_version", expr(scope_expr).alias("scope")
    )


def get_latest_batch_id(
    catalog: DataFrame, dataset_version: str | None = None
) -> int | None:
    """Return the id of the latest uploaded batch for ``dataset_version``, or across all versions if none is given."""
    batches = filter_uploaded(catalog)
    if dataset_version:
        batches = batches.filter(col("dataset_version") == dataset_version)
    latest_batch = (
        batches.orderBy(*ARRIVAL_ORDER, ascending=False).select("batch_id").first()
    )
    return latest_batch and latest_batch.batch_id


def get_latest_batch_per_version(catalog: DataFrame) -> DataFrame:
    """Return the latest uploaded batch for each dataset version."""
    batch_struct = struct("batch_id", "client_id", "storage_path", "created_at")
    latest_per_version = (
        filter_uploaded(catalog)
        .groupBy("dataset_version")
        .agg(
            max_by(batch_struct, struct(*ARRIVAL_ORDER)).alias("newest"),
            count("*").alias("uploaded_batches"),
        )
    )
    is_latest = col("newest.batch_id") == get_latest_batch_id(catalog)
    return latest_per_version.select(
        "dataset_version",
        "newest.*",
        "uploaded_batches",
        is_latest.alias("is_newest_overall"),
    )


def with_previous_batch(batches: DataFrame) -> DataFrame:
    """Add ``reference_batch_id``, the same client's batch just before; null for a client's first."""
    with_previous = with_running_aggregates(
        batches,
        ["client_id"],
        ARRIVAL_ORDER,
        previous=Running(F.max, struct(*ARRIVAL_ORDER), PRECEDING_FRAME),
    )
    return with_previous.withColumn(
        "reference_batch_id", col("previous.batch_id")
    ).drop("previous")


def resolve_job_batches(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill each null ``batch_id`` with the latest uploaded batch for the job's ``dataset_version``."""
    latest_id = max_by("batch_id", struct(*ARRIVAL_ORDER)).alias("newest_id")
    latest_lookup = Lookup(
        _explode_scopes(catalog).groupBy("scope").agg(latest_id), "scope"
    )
    joined = latest_lookup.attach(
        jobs.withColumn("scope", coalesce("dataset_version", lit(""))),
        "left",
        salt_by="job_id",
    )
    return joined.withColumn("batch_id", coalesce("batch_id", "newest_id")).drop(
        "scope", "newest_id"
    )


def _build_catalog_lookup(catalog: DataFrame) -> Lookup:
    entries = catalog.selectExpr(
        "batch_id AS entry_id", "struct(batch_id, dataset_version, created_at) AS entry"
    )
    return Lookup(entries, "entry_id")


def _with_catalog_entry(
    requests: DataFrame, catalog_lookup: Lookup, id_column: str, output_column: str
) -> DataFrame:
    """Add the catalog entry referenced by ``id_column``, or null if it did not exist at ``requested_at``."""
    joined = catalog_lookup.attach(
        requests.withColumn("entry_id", col(id_column)), "left", salt_by="request_id"
    )
    return joined.withColumn(
        output_column, expr("IF(entry.created_at <= requested_at, entry, NULL)")
    ).drop("entry_id", "entry")


def _with_target_batch(
    requests: DataFrame, catalog_lookup: Lookup, scoped_batches: DataFrame
) -> DataFrame:
    """Add ``target_id`` and ``target_version`` for the requested batch.

    If ``batch_id`` is null, use the latest batch in the request's ``scope`` as of ``requested_at``.
    """
    with_entry = _with_catalog_entry(requests, catalog_lookup, "batch_id", "named")
    return join_as_of(
        with_entry,
        scoped_batches,
        ["scope"],
        ["requested_at", "request_id"],
        ARRIVAL_ORDER,
    ).selectExpr(
        "*",
        "IF(batch_id IS NULL, state.batch_id, named.batch_id) AS target_id",
        "IF(batch_id IS NULL, state.dataset_version, named.dataset_version) AS target_version",
    )


def resolve_training_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve each training request to a batch, and generate a job id if one is found."""
    outcome_expr = """CASE
        WHEN batch_id IS NULL AND dataset_version IS NULL THEN 'bad_request'
        WHEN target_id IS NULL THEN 'not_found'
        ELSE 'queued'
    END"""
    scoped_requests = requests.withColumn("scope", col("dataset_version"))
    return _with_target_batch(
        scoped_requests, _build_catalog_lookup(catalog), _explode_scopes(catalog)
    ).select(
        "request_id",
        "requested_at",
        expr(outcome_expr).alias("outcome"),
        col("target_id").alias("batch_id"),
        col("target_version").alias("dataset_version"),
        when(
            isnotnull("target_id"), generate_job_id(col("request_id"), lit("request"))
        ).alias("job_id"),
    )


def resolve_monitor_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve each drift check's reference batch, target batch and thresholds. ``refusal`` holds any rejection reason."""
    rejection_expr = """CASE
        WHEN reference_batch_id IS NULL THEN 'bad_request'
        WHEN baseline IS NULL OR target_id IS NULL THEN 'not_found'
        WHEN target_id = reference_batch_id THEN 'same_batch'
    END"""
    catalog_lookup = _build_catalog_lookup(catalog)
    with_baseline = _with_catalog_entry(
        requests, catalog_lookup, "reference_batch_id", "baseline"
    )
    scoped_requests = with_baseline.withColumn(
        "scope", coalesce(null_if_empty("dataset_version"), "baseline.dataset_version")
    )
    return _with_target_batch(
        scoped_requests, catalog_lookup, _explode_scopes(catalog, empty_means_all=False)
    ).select(
        "request_id",
        "reference_batch_id",
        expr("IF(baseline IS NULL, NULL, target_id) AS batch_id"),
        coalesce(null_if_nan("psi_threshold"), lit(PSI_THRESHOLD)).alias(
            "psi_threshold"
        ),
        coalesce(null_if_nan("positive_rate_threshold"), lit(RATE_THRESHOLD)).alias(
            "positive_rate_threshold"
        ),
        expr(rejection_expr).alias("refusal"),
    )
