"""Drift checks for stored batches and scoring traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
)

from riskflow.checkpoints import checkpoint
from riskflow.functions.addresses import build_drift_result_uri, build_profile_uri
from riskflow.functions.scalars import complex_literal, is_true
from riskflow.functions.times import utc_week
from riskflow.operators import (
    catalog,
    drift,
    drift_checks,
    registry,
    requests,
    rolling_reference,
    split,
)
from riskflow.operators.drift import BATCH_PAIR_KEYS, DRIFT_RESULT_COLUMNS
from riskflow.operators.drift_checks import Reference, SortedBatches
from riskflow.operators.features import NUMERIC_FEATURES, numeric_features
from riskflow.operators.joins import Lookup, is_in_ids
from riskflow.parallel import run_in_parallel
from riskflow.plans import drift_store, records
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse

PSI_GRID = (0.05, 0.1, 0.2, 0.3, 0.5)
RATE_GRID = (0.01, 0.02, 0.05, 0.1)

# The screening thresholds are slightly below the drift thresholds.
SUSPECT_PSI = 0.16
SUSPECT_RATE_DELTA = 0.045


def _explode_profile() -> Column:
    """Convert a profile to an array with one struct per feature."""
    feature_names = complex_literal(NUMERIC_FEATURES, "array<string>")
    return arrays_zip(feature_names, "means", "edges", "shares").cast(
        tables.FEATURE_PROFILES
    )


def _load_champion_reference(
    warehouse: Warehouse, features: DataFrame, bin_count: int = drift.BIN_COUNT
) -> Reference:
    """Load the champion's training batch as a reference. A stored profile with matching bins avoids a scan."""
    batch_id = records.champion(warehouse).training_batch_id
    stored = (
        drift_store.find_reference(warehouse, batch_id)
        if bin_count == drift.BIN_COUNT
        else None
    )
    return stored or Reference.of_batch(features, batch_id, bin_count)


def _compute_champion_drift(
    warehouse: Warehouse, bin_count: int = drift.BIN_COUNT
) -> DataFrame:
    features = records.read_monitored_rows(warehouse)
    return _load_champion_reference(warehouse, features, bin_count).compare_batches(
        features
    )


def reference_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every batch's profile for later checks to reuse, and return one row per batch and feature."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    drift_store.store_profiles(warehouse)
    return (
        warehouse.written(tables.PROFILES)
        .withColumn("own", explode(_explode_profile()))
        .selectExpr(
            "reference_batch_id AS batch_id",
            "own.feature",
            "reference_rows AS rows_count",
            "reference_positive_rate AS positive_rate",
            "own.mean_value",
            "own.edges",
            "own.shares",
        )
    )


def feature_drift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    bin_count: int = drift.BIN_COUNT,
) -> DataFrame:
    """Measure each feature's PSI and mean shift in every batch against the champion's training batch."""
    drift_metrics = _compute_champion_drift(
        Warehouse(spark, input_dir, output_dir), bin_count
    )
    return drift_metrics.select(
        "batch_id", "feature", "psi", "reference_mean", "current_mean", "mean_delta"
    )


def drift_verdicts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    psi_threshold: float = drift.PSI_THRESHOLD,
    rate_threshold: float = drift.RATE_THRESHOLD,
    bin_count: int = drift.BIN_COUNT,
) -> DataFrame:
    """Determine whether each batch has drifted from the champion's training batch."""
    drift_metrics = _compute_champion_drift(
        Warehouse(spark, input_dir, output_dir), bin_count
    )
    return drift.summarize_drift(drift_metrics, psi_threshold, rate_threshold).drop(
        "feature_results"
    )


def drift_bin_breakdown(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each bin's contribution to the drift from the champion's training batch."""
    return drift.compute_bin_contributions(
        _compute_champion_drift(Warehouse(spark, input_dir, output_dir))
    )


def out_of_range_rates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the values that PSI ignores: those missing or outside the range of the champion's training batch."""
    return _compute_champion_drift(Warehouse(spark, input_dir, output_dir)).selectExpr(
        "batch_id",
        "feature",
        "below AS below_count",
        "inside AS inside_count",
        "above AS above_count",
        "rows_count - values_count AS missing_count",
        "try_divide(below + above, values_count) AS out_of_range_rate",
    )


def drift_threshold_grid(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    psi_thresholds: Sequence[float] = PSI_GRID,
    rate_thresholds: Sequence[float] = RATE_GRID,
) -> DataFrame:
    """Count the batches that would trigger retraining under each pair of thresholds, to help tune them."""
    return drift.sweep_drift_thresholds(
        drift_verdicts(spark, input_dir, output_dir), psi_thresholds, rate_thresholds
    )


def approx_drift_screen(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag the batches that have drifted or are close to a drift threshold.

    The metrics are exact and come from a single scan without a join. Sampling would not reduce I/O, and a few rows in
    a sparse bin can shift the PSI by more than any useful error bound.
    """
    is_suspect = (col("max_psi_estimate") >= SUSPECT_PSI) | (
        col("rate_delta_estimate") >= SUSPECT_RATE_DELTA
    )
    estimates = drift_verdicts(spark, input_dir, output_dir).selectExpr(
        "batch_id",
        "rows_count",
        "max_feature_psi AS max_psi_estimate",
        "positive_rate_delta AS rate_delta_estimate",
    )
    return estimates.withColumn("suspect", is_true(is_suspect))


def serving_drift(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each week's valid scoring requests with the champion's training batch."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    valid_requests = requests.validate(warehouse.given(tables.PREDICT_REQUESTS)).filter(
        "verdict = 'valid'"
    )
    null_label = lit(None).cast("int").alias("label")
    weekly = valid_requests.select(
        *numeric_features(), utc_week("received_at").alias("week_start"), null_label
    )
    return (
        _load_champion_reference(warehouse, records.read_monitored_rows(warehouse))
        .compare(weekly, ["week_start"])
        .select(
            "week_start",
            "feature",
            col("rows_count").alias("requests"),
            "psi",
            expr("below + above AS out_of_range_count"),
            "current_mean",
            (col("psi") >= drift.PSI_THRESHOLD).alias("drifted"),
        )
    )


def _read_client_batches(warehouse: Warehouse) -> DataFrame:
    """Return the non-empty uploaded batches with their client, creation time and training readiness."""
    batches = catalog.filter_uploaded(warehouse.read(tables.BATCH_METADATA)).select(
        "batch_id", "client_id", "created_at"
    )
    return batches.join(
        split.check_readiness(records.read_transactions(warehouse)).select(
            "batch_id", "verdict"
        ),
        "batch_id",
    )


def drift_vs_previous_batch(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each batch against the same client's previous one, to detect a sudden change in one feed."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    features = records.read_monitored_rows(warehouse)
    profiles, client_batches = run_in_parallel(
        spark,
        lambda: drift.profile_batches(features),
        lambda: catalog.with_previous_batch(_read_client_batches(warehouse)),
    )
    pairs = client_batches.filter("reference_batch_id IS NOT NULL")
    results = drift.summarize_drift(
        drift_checks.compute_pairwise_drift(features, pairs, profiles)
    )
    return pairs.join(results, BATCH_PAIR_KEYS, "left").select(
        "batch_id", "client_id", "reference_batch_id", *DRIFT_RESULT_COLUMNS
    )


def drift_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare every batch with the training batch of each past or present champion, and flag the closest.

    A champion must outperform all earlier models, so the number of champions is roughly logarithmic in registry size.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    features = records.read_monitored_rows(warehouse)
    training_ids = registry.get_promoted_models(
        records.read_models(warehouse)
    ).selectExpr("training_batch_id AS batch_id")
    profiles, batches = run_in_parallel(
        spark,
        lambda: drift.profile_batches(
            records.filter_by_batches(features, training_ids)
        ),
        lambda: SortedBatches(features),
    )
    references = Lookup(
        profiles.frame.selectExpr("reference_batch_id", "TRUE AS listed"), "listed"
    )
    pairs = references.attach(
        batches.ids.withColumn("listed", isnotnull("batch_id")), salt_by="batch_id"
    )
    results = drift.summarize_drift(
        batches.compare(pairs.filter("batch_id != reference_batch_id"), profiles)
    )
    psi_window = Window.partitionBy("batch_id").orderBy(
        F.round("max_feature_psi", 9), "reference_batch_id"
    )
    is_closest = row_number().over(psi_window) == 1
    return results.select(
        "reference_batch_id",
        "batch_id",
        *DRIFT_RESULT_COLUMNS,
        is_closest.alias("is_closest"),
    )


def rolling_reference_replay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay each client's batches against a rolling reference, as if every retrained model became champion."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    features = records.read_monitored_rows(warehouse)
    profiles, batches = run_in_parallel(
        spark, lambda: drift.profile_batches(features), lambda: SortedBatches(features)
    )
    profiled = profiles.frame.selectExpr(
        "reference_batch_id AS batch_id", "TRUE AS profiled"
    )
    is_eligible = is_true(expr("profiled AND verdict = 'ready'"))
    client_batches = (
        _read_client_batches(warehouse)
        .join(profiled, "batch_id", "left")
        .withColumn("eligible", is_eligible)
    )
    return rolling_reference.replay(
        client_batches,
        lambda pairs: drift.summarize_drift(batches.compare(pairs, profiles)),
    )


def export_drift_artifacts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the champion's reference profile and every drift result as JSON documents, and read the results back."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    features = records.read_monitored_rows(warehouse)
    batches = warehouse.read(tables.BATCH_METADATA)
    reference = _load_champion_reference(warehouse, features)
    profile_document = reference.attach(
        batches.filter(col("batch_id") == reference.batch_id)
    ).select(
        "batch_id",
        "dataset_version",
        build_profile_uri("dataset_version", "batch_id", "created_at").alias("path"),
        col("reference_rows").alias("rows_count"),
        col("reference_positive_rate").alias("positive_rate"),
        _explode_profile().alias("features"),
    )
    if profile_metadata := profile_document.select("dataset_version", "path").first():
        warehouse.insert(tables.PROFILE_DOCUMENTS, profile_document)
        version = lit(profile_metadata.dataset_version)
        results = drift.summarize_drift(reference.compare_batches(features))
        documents = results.join(
            batches.select("batch_id", "created_at"), "batch_id"
        ).withColumns(
            {
                "path": build_drift_result_uri(
                    version, "reference_batch_id", "batch_id", "created_at"
                ),
                "reference_profile_path": lit(profile_metadata.path),
                "dataset_version": version,
                "psi_threshold": lit(drift.PSI_THRESHOLD),
                "positive_rate_threshold": lit(drift.RATE_THRESHOLD),
            }
        )
        warehouse.insert(tables.DRIFT_DOCUMENTS, documents)
    return warehouse.written(
        tables.DRIFT_DOCUMENTS, col("reference") == str(reference.batch_id)
    ).selectExpr(
        "batch_id",
        "reference_profile_path",
        "path AS drift_result_path",
        "size(feature_results) AS feature_count",
        *DRIFT_RESULT_COLUMNS,
    )


def run_monitor_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every requested drift check as of its request time, storing profiles and results."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    monitor_requests = (
        warehouse.given(tables.WORK_REQUESTS)
        .filter("request_kind = 'monitor'")
        .drop("notes")
    )
    results = drift_store.run_drift_checks(
        warehouse, warehouse.unwritten(tables.MONITOR_ANSWERS, monitor_requests)
    )
    warehouse.append(tables.MONITOR_ANSWERS, results)
    return warehouse.written(tables.MONITOR_ANSWERS).select(
        "request_id", "outcome", "current_batch_id", *DRIFT_RESULT_COLUMNS
    )


def monitor_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reference_batch_id: int | None = None,
    current_batch_id: int | None = None,
    dataset_version: str | None = None,
    psi_threshold: float = drift.PSI_THRESHOLD,
    positive_rate_threshold: float = drift.RATE_THRESHOLD,
) -> DataFrame:
    """Check one batch against a reference batch, feature by feature, storing the profile and the result.

    The reference defaults to the largest catalogued batch that has a profile. The current batch defaults to the latest
    batch of ``dataset_version`` if given, otherwise to the largest remaining batch. Raises ``LookupError`` if a
    specified batch is unknown, and ``ValueError`` if it can't be compared.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    features = records.read_monitored_rows(warehouse)
    batches = warehouse.read(tables.BATCH_METADATA)
    if current_batch_id is None and dataset_version is not None:
        if (
            current_batch_id := catalog.get_latest_batch_id(batches, dataset_version)
        ) is None:
            raise LookupError(
                f"No uploaded batch has dataset version {dataset_version!r}."
            )
    reference_id, current_id = _resolve_batch_pair(
        features, batches, reference_batch_id, current_batch_id
    )
    thresholds = {
        "psi_threshold": lit(psi_threshold),
        "positive_rate_threshold": lit(positive_rate_threshold),
    }
    if None not in (reference_id, current_id):
        reference = drift_store.get_or_create_reference(warehouse, reference_id)
        drift_metrics = reference.compare_batches(
            features.filter(col("batch_id") == current_id)
        )
        versions = batches.selectExpr(
            "batch_id AS reference_batch_id", "dataset_version"
        )
        result = drift.summarize_drift(
            drift_metrics, psi_threshold, positive_rate_threshold
        ).join(versions, "reference_batch_id")
        warehouse.insert(tables.MONITOR_REPORTS, result.withColumns(thresholds))
    report = warehouse.written(tables.MONITOR_REPORTS)
    for name, value in (
        thresholds | {"reference_batch_id": reference_id, "batch_id": current_id}
    ).items():
        report = report.filter(col(name) == value)
    return report.selectExpr(
        "reference_batch_id",
        "batch_id AS current_batch_id",
        "dataset_version",
        "inline(feature_results)",
        "rows_count",
        "max_feature_psi",
        "reference_positive_rate",
        "current_positive_rate",
        "positive_rate_delta",
        "degraded",
    )


def _resolve_batch_pair(
    features: DataFrame,
    batches: DataFrame,
    reference_id: int | None,
    current_id: int | None,
) -> tuple[int | None, int | None]:
    """Validate the specified batch ids and default each missing one to the largest eligible batch."""
    specified_ids = [
        batch_id for batch_id in (reference_id, current_id) if batch_id is not None
    ]
    if len(specified_ids) == 2:
        if reference_id == current_id:
            raise ValueError(f"Batch {reference_id} can't be checked against itself.")
        features, batches = (
            df.filter(is_in_ids("batch_id", specified_ids))
            for df in (features, batches)
        )
    batch_stats = drift.compute_bin_edges(features).select(
        "batch_id", "reference_rows", "empty_features"
    )
    batch_stats = checkpoint(
        batches.select("batch_id").join(batch_stats, "batch_id", "left")
    )
    for batch_id in specified_ids:
        if (stats := batch_stats.filter(col("batch_id") == batch_id).first()) is None:
            raise LookupError(f"Batch {batch_id} is not in the catalog.")
        if not stats.reference_rows:
            raise ValueError(f"Batch {batch_id} has no rows.")
        if batch_id == reference_id and stats.empty_features:
            raise ValueError(
                f"Batch {batch_id} has no profile, as it lacks values of: {stats.empty_features}."
            )

    def get_largest_batch_id(
        candidates: DataFrame, excluded_id: int | None
    ) -> int | None:
        eligible = candidates.filter(
            (col("reference_rows") > 0) & ~col("batch_id").eqNullSafe(excluded_id)
        )
        largest_batch = eligible.orderBy(desc("reference_rows"), "batch_id").first()
        return largest_batch and largest_batch.batch_id

    if reference_id is None:
        reference_id = get_largest_batch_id(
            batch_stats.filter("empty_features IS NULL"), current_id
        )
    return reference_id, (
        get_largest_batch_id(batch_stats, reference_id)
        if current_id is None
        else current_id
    )
