"""Training pipeline for labelled transactions: split, impute, fit boosted trees and evaluate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lit

from riskflow.checkpoints import checkpoint
from riskflow.frames import ensure_parallelism
from riskflow.functions.scalars import lookup_text
from riskflow.operators import boosting, evaluation, split
from riskflow.operators.features import TARGET, build_feature_frame
from riskflow.operators.hyperparameters import Hyperparameters
from riskflow.operators.joins import GroupSizes, Lookup, filter_by_keys
from riskflow.operators.ordered import Running, with_running_aggregates
from riskflow.operators.preprocessing import fit_preprocessors, impute

ALGORITHM = "boosted_trees"


class TrainingError(RuntimeError):
    """A model could not be trained on the given data."""


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for a training job. If ``row_cap`` is set, only the first ``row_cap`` rows per batch are used."""

    settings: Hyperparameters = Hyperparameters()
    validation_share: float = split.VALIDATION_SHARE
    split_seed: int = split.SEED
    row_cap: int | None = None

    def __post_init__(self):
        split.require_valid_share(self.validation_share)
        if self.row_cap is not None and self.row_cap < 1:
            raise ValueError(f"The row cap must be positive, not {self.row_cap}.")

    def capped(self, transactions: DataFrame) -> DataFrame:
        if self.row_cap is None:
            return transactions
        numbered_df = with_running_aggregates(
            transactions, ["batch_id"], ["row_id"], row_no=Running.count()
        )
        return numbered_df.filter(col("row_no") <= self.row_cap).drop("row_no")


@dataclass(frozen=True)
class Datasets:
    """Split and imputed ``rows``, with the train/validation ``sizes`` and fitted preprocessor per ``dataset_id``."""

    rows: DataFrame
    sizes: GroupSizes
    preprocessors: Lookup


def pooled_dataset_id() -> Column:
    """Return the constant ``dataset_id`` used when all rows are pooled into one dataset."""
    return lit(0).cast("bigint").alias("dataset_id")


def filter_labelled(transactions: DataFrame) -> DataFrame:
    return transactions.filter(col(TARGET).isin(0, 1))


def prepare_batches(
    transactions: DataFrame,
    batches: DataFrame,
    validation_share: float = split.VALIDATION_SHARE,
    seed: int = split.SEED,
) -> Datasets:
    """Build one dataset per ready batch in ``batches``, which holds rows from ``split.check_readiness``."""
    ready_df = batches.filter("verdict = 'ready'").withColumnRenamed(
        "batch_id", "dataset_id"
    )
    sizes = split.dataset_sizes(ready_df, validation_share)
    features = build_feature_frame(transactions).withColumn(
        "dataset_id", col("batch_id")
    )
    return _prepare(
        filter_by_keys(features, sizes.frame, "dataset_id", "row_id"), sizes, seed
    )


def prepare_pooled(transactions: DataFrame) -> Datasets:
    """Build a single dataset from all labelled rows. Raise ``TrainingError`` unless both classes are present."""
    labelled_df = filter_labelled(transactions)
    sizes = split.dataset_sizes(split.count_labels(labelled_df, pooled_dataset_id()))
    counts = sizes.frame.first()
    if counts is None:
        raise TrainingError("There are no labelled rows to train on.")
    if counts.frauds in (0, counts.rows_count):
        raise TrainingError(f"All {counts.rows_count} labelled rows are of one class.")
    return _prepare(
        build_feature_frame(labelled_df).select("*", pooled_dataset_id()),
        sizes,
        split.SEED,
    )


def _prepare(features: DataFrame, sizes: GroupSizes, seed: int) -> Datasets:
    """Split and impute the features, fitting preprocessors on the training split only to avoid data leakage.

    Several passes follow, so the narrow feature rows are checkpointed to avoid rereading and recomputing them.
    """
    split_df = split.split_rows(
        checkpoint(ensure_parallelism(features, "row_id")), sizes, seed
    )
    fitted_df = fit_preprocessors(split_df.filter("split = 'train'"), sizes).withColumn(
        "split_seed", lit(seed)
    )
    preprocessors = Lookup(fitted_df.join(sizes.frame, "dataset_id"), "dataset_id")
    return Datasets(
        impute(preprocessors.attach(split_df, salt_by="row_id")), sizes, preprocessors
    )


def train(datasets: Datasets, trials: boosting.Trials) -> DataFrame:
    """Train a model per dataset and trial, returning one row each with sizes, preprocessor, model, curve and metrics.

    A failed fit has a ``fit_error`` instead of the model, curve and metrics.
    """
    fits_df = boosting.fit(datasets.rows, datasets.sizes, trials)
    keys = ["dataset_id", "trial"]
    # The number of distinct scores per model is bounded, regardless of how many rows it has scored.
    cumulative_counts_df = evaluation.with_cumulative_counts_bounded(
        fits_df.select(*keys, inline("validation_counts")), keys
    )
    metrics_df = evaluation.compute_all_metrics(cumulative_counts_df, keys).select(
        *keys, evaluation.metrics_struct()
    )
    evaluated_df = fits_df.drop("validation_counts").join(metrics_df, keys, "left")
    result_df = evaluated_df.join(datasets.preprocessors.frame, "dataset_id")
    params_json = lookup_text(
        col("trial"), {trial: params.to_json() for trial, params in trials.items()}
    )
    return result_df.withColumn("hyperparameters", params_json)
