"""Load saved models. A version's model and preprocessor are stored in one record, so they always stay in sync."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from riskflow.checkpoints import checkpoint, checkpoint_with_metrics
from riskflow.frames import alias_columns
from riskflow.functions.addresses import folder_name
from riskflow.functions.scalars import complex_literal
from riskflow.operators import split
from riskflow.operators.joins import LISTED_KEYS, Lookup
from riskflow.plans import records
from riskflow.plans.job_runner import fit_batches
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse


class ArtifactError(RuntimeError):
    """Raised when a saved model is unusable. Scoring without its preprocessor would silently give wrong predictions."""


class ModelStore:
    """Loads registered models and caches the last result for as long as the same versions are requested.

    A version without artifacts in the output directory is first fitted on its training batch and saved, reusing the
    fit from ``fitted`` if provided. The version is skipped if its batch can't be trained on.
    """

    def __init__(self, warehouse: Warehouse, fitted: Lookup | None = None):
        self._warehouse, self._fitted = warehouse, fitted
        self._versions, self._loaded = set(), None
        self.history = records.ChampionHistory(warehouse)

    def load(self, models: DataFrame) -> DataFrame:
        """Return the saved ``model`` and ``preprocessor`` for each of the distinct registered ``models``."""
        requested = models.selectExpr("model_version", "training_batch_id AS batch_id")
        versions = {
            row.model_version
            for row in requested.orderBy("model_version")
            .limit(LISTED_KEYS + 1)
            .collect()
        }
        if len(versions) > LISTED_KEYS:
            return self._read_or_fit(requested, None)[0]
        if not (versions and versions <= self._versions):
            self._loaded, is_complete = self._read_or_fit(requested, versions)
            self._versions = versions if is_complete else set()
        return self._loaded.join(requested, "model_version", "left_semi")

    def champion(self) -> Row | None:
        """Return the champion's artifacts, or ``None`` if there is no champion or it can't be fitted."""
        version, batch_id = records.champion(self._warehouse)
        if version is None:
            return None
        key_cols = {
            "model_version": lit(version),
            "batch_id": lit(batch_id).cast("bigint"),
        }
        requested = self._warehouse.spark.range(1, numPartitions=1).select(
            *alias_columns(key_cols)
        )
        return self._read_or_fit(requested, {version})[0].first()

    def _read_or_fit(
        self, requested: DataFrame, versions: set[str] | None
    ) -> tuple[DataFrame, bool]:
        """Fit any missing models, then return the artifacts and whether they cover all ``versions``."""
        saved, version_count = self._read(requested, versions)
        if versions is None or version_count < len(versions):
            missing = checkpoint(requested.join(saved, "model_version", "left_anti"))
            transactions = records.filter_by_batches(
                records.read_transactions(self._warehouse), missing
            )
            fitted = self._fitted or fit_batches(
                self._warehouse, split.check_readiness(transactions)
            )
            artifacts = fitted.attach(missing, salt_by="model_version").filter(
                "fit_error IS NULL"
            )
            self._warehouse.append(tables.MODEL_ARTIFACTS, artifacts)
            saved, version_count = self._read(requested, versions)
        return saved, versions is not None and version_count == len(versions)

    def _read(
        self, requested: DataFrame, versions: set[str] | None
    ) -> tuple[DataFrame, int]:
        """Return one record per version and the record count, or raise ``ArtifactError`` if any is corrupt.

        Only the partitions for ``versions`` are read. A job interrupted before claiming its version may have left an
        orphaned record in one of them, so the latest record with a matching batch id is used.
        """
        stored = self._warehouse.history(tables.MODEL_ARTIFACTS).withColumn(
            "file", col("_metadata.file_path")
        )
        if not self._warehouse.has_written(tables.MODEL_ARTIFACTS):
            return stored.select("model_version", "preprocessor", "model"), 0
        if versions is not None:
            partition_values = transform(
                complex_literal(sorted(versions), "array<string>"), folder_name
            )
            stored = stored.filter(array_contains(partition_values, col("version")))
        is_corrupt = expr(
            "preprocessor.medians IS NULL OR preprocessor.types IS NULL OR model.leaves IS NULL"
        )
        flagged = stored.join(
            requested.withColumn("is_wanted", lit(True)),
            ["model_version", "batch_id"],
            "left",
        )
        latest = (
            flagged.filter(col("is_wanted") | is_corrupt)
            .groupBy("model_version")
            .agg(
                max_by(struct("preprocessor", "model", "file"), "revision").alias(
                    "record"
                )
            )
        )
        metric_exprs = {
            "versions": count("*"),
            "damaged": F.min(when(is_corrupt, col("file"))),
        }
        loaded, metrics = checkpoint_with_metrics(
            latest.select("model_version", "record.*"), **metric_exprs
        )
        if metrics["damaged"]:
            raise ArtifactError(
                f"The preprocessor or model in {metrics['damaged']} can't be loaded."
            )
        return loaded.drop("file"), metrics["versions"]
