"""Storage for reference profiles and drift results, which are computed on first request and then reused.

Concurrent jobs may write the same result, so readers deduplicate.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from riskflow.checkpoints import checkpoint, checkpoint_with_metrics
from riskflow.operators import catalog, drift, drift_checks
from riskflow.operators.drift import BATCH_PAIR_KEYS, DRIFT_RESULT_COLUMNS
from riskflow.operators.drift_checks import Reference, SortedBatches
from riskflow.operators.joins import GroupSizes, Lookup
from riskflow.parallel import run_in_parallel
from riskflow.plans import records
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse


def store_profiles(
    warehouse: Warehouse, reference_ids: DataFrame | None = None
) -> None:
    """Store a profile for each unprofiled batch, or record the empty features that prevent profiling it.

    If ``reference_ids`` is given, only batches in its ``reference_batch_id`` column are considered.
    """
    features = records.read_monitored_rows(warehouse)
    if reference_ids is None and warehouse.has_written(tables.PROFILES):
        reference_ids = features.selectExpr("batch_id AS reference_batch_id").distinct()
    if reference_ids is not None:
        unprofiled_batches = warehouse.unwritten(tables.PROFILES, reference_ids).toDF(
            "batch_id"
        )
        if warehouse.has_written(tables.PROFILES) and unprofiled_batches.isEmpty():
            return
        features = records.filter_by_batches(features, unprofiled_batches)
    bin_edges, metrics = checkpoint_with_metrics(
        drift.compute_bin_edges(features), lacking=count("empty_features")
    )
    if metrics["lacking"]:
        warehouse.insert(
            tables.UNPROFILED_BATCHES, bin_edges.filter("empty_features IS NOT NULL")
        )
    warehouse.insert(tables.PROFILES, drift.build_profiles(features, bin_edges))


def find_reference(warehouse: Warehouse, batch_id: int | None) -> Reference | None:
    """Load a batch's stored profile as a ``Reference``, or return None if there is none."""
    if not warehouse.has_written(tables.PROFILES):
        return None
    profile_row = (
        warehouse.written(tables.PROFILES)
        .filter(col("reference_batch_id") == batch_id)
        .first()
    )
    return profile_row and Reference(profile_row.asDict())


def get_or_create_reference(warehouse: Warehouse, batch_id: int | None) -> Reference:
    """Return a batch's ``Reference``, computing and storing its profile if needed."""
    if existing := find_reference(warehouse, batch_id):
        return existing
    reference = Reference.of_batch(records.read_monitored_rows(warehouse), batch_id)
    if reference.profile:
        warehouse.append(
            tables.PROFILES, reference.attach(warehouse.spark.range(1, numPartitions=1))
        )
    return reference


def _load_profiles(warehouse: Warehouse, pairs: DataFrame) -> Lookup:
    reference_ids = pairs.select("reference_batch_id").distinct()
    store_profiles(warehouse, reference_ids)
    profiles = warehouse.written(tables.PROFILES).join(
        reference_ids, "reference_batch_id"
    )
    return Lookup(profiles.dropDuplicates(["reference_batch_id"]), "reference_batch_id")


def _store_results(warehouse: Warehouse, pairs: DataFrame) -> None:
    def prepare_rows() -> DataFrame | SortedBatches | None:
        references_per_batch = GroupSizes.of(pairs, "batch_id")
        if not references_per_batch.count:
            return None
        batch_rows = records.filter_by_batches(
            records.read_monitored_rows(warehouse), references_per_batch.frame
        )
        return (
            batch_rows
            if references_per_batch.largest <= drift_checks.FEW_REFERENCES
            else SortedBatches(batch_rows)
        )

    profiles, rows = run_in_parallel(
        warehouse.spark, lambda: _load_profiles(warehouse, pairs), prepare_rows
    )
    if rows is None:
        return
    is_sorted = isinstance(rows, SortedBatches)
    drift_metrics = (
        rows.compare(pairs, profiles)
        if is_sorted
        else drift_checks.compute_pairwise_drift(rows, pairs, profiles)
    )
    warehouse.append(tables.DRIFT_RESULTS, drift.summarize_drift(drift_metrics))


def check_pairs(warehouse: Warehouse, pairs: DataFrame) -> Lookup:
    """The verdicts on pairs of ``batch_id`` and ``reference_batch_id``; none where rows or a profile are lacking."""
    pairs = checkpoint(pairs.select(*BATCH_PAIR_KEYS).distinct())
    _store_results(warehouse, warehouse.unwritten(tables.DRIFT_RESULTS, pairs))
    results = (
        warehouse.written(tables.DRIFT_RESULTS)
        .select(*BATCH_PAIR_KEYS, *DRIFT_RESULT_COLUMNS)
        .join(pairs, BATCH_PAIR_KEYS)
    )
    return Lookup(results.dropDuplicates(BATCH_PAIR_KEYS), *BATCH_PAIR_KEYS)


def run_drift_checks(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Resolve and run drift check requests. Each gets its own ``outcome``, so one failure doesn't block the others."""
    resolved_requests = checkpoint(
        catalog.resolve_monitor_requests(
            requests, warehouse.read(tables.BATCH_METADATA)
        )
    )
    results = check_pairs(warehouse, resolved_requests.filter("refusal IS NULL"))
    return results.attach(resolved_requests, "left", salt_by="request_id").withColumns(
        {
            "outcome": expr(
                "coalesce(refusal, IF(max_feature_psi IS NULL, 'failed', 'completed'))"
            ),
            "current_batch_id": col("batch_id"),
            "degraded": drift.is_degraded(
                col("psi_threshold"), col("positive_rate_threshold")
            ),
        }
    )
