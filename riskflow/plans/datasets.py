"""Jobs that build features, train/validation splits and model-ready datasets from stored batches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, percentile_approx, row_number

from riskflow.checkpoints import checkpoint
from riskflow.operators import catalog, preprocessing, split, training
from riskflow.operators.features import build_feature_frame, summarize_features
from riskflow.operators.joins import GroupSizes, Lookup
from riskflow.operators.ordered import Running, with_running_aggregates
from riskflow.parallel import run_in_parallel
from riskflow.plans import records
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse

MEDIAN_ACCURACY = 500


def latest_batch_per_version(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest uploaded batch per dataset version, used for requests that specify only a version."""
    return catalog.get_latest_batch_per_version(
        Warehouse(spark, input_dir, output_dir).read(tables.BATCH_METADATA)
    )


def look_up_batch(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, batch_id: int
) -> DataFrame:
    """Return a batch's catalog entry, or raise ``LookupError`` if there is none."""
    entry = (
        Warehouse(spark, input_dir, output_dir)
        .read(tables.BATCH_METADATA)
        .filter(col("batch_id") == batch_id)
    )
    if entry.isEmpty():
        raise LookupError(f"Batch {batch_id} is not in the catalog.")
    return entry


def batch_row_cap(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cap: int = 100,
) -> DataFrame:
    """Keep the first ``cap`` rows of every batch, in file order, for quick experiments."""
    output_columns = ("step", "type", "amount", "isfraud")
    transactions = records.read_transactions(
        Warehouse(spark, input_dir, output_dir)
    ).select("row_id", "batch_id", *output_columns)
    if cap <= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        # Up to this threshold, Spark applies the window group limit before the shuffle, avoiding shuffling entire batches.
        numbered_rows = transactions.withColumn(
            "row_no",
            row_number().over(Window.partitionBy("batch_id").orderBy("row_id")),
        )
    else:
        numbered_rows = with_running_aggregates(
            transactions, ["batch_id"], ["row_id"], row_no=Running.count()
        )
    row_no = col("row_no")
    return numbered_rows.filter(row_no <= cap).select(
        "row_id", "batch_id", row_no.cast("int"), *output_columns
    )


def balance_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the model's feature DataFrame for all stored transactions."""
    return build_feature_frame(
        records.read_transactions(Warehouse(spark, input_dir, output_dir))
    )


def batch_feature_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the non-null count, missing count, min, max and mean of each numeric feature per batch."""
    features = balance_features(spark, input_dir, output_dir)
    return summarize_features(
        features, ["batch_id"], values_count=count, low=F.min, high=F.max, mean=avg
    ).selectExpr(
        "batch_id",
        "feature",
        "values_count",
        "rows_count - values_count AS missing_count",
        "low + 0D AS min_value",
        "high + 0D AS max_value",
        "mean AS mean_value",
    )


def imputation_values(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute imputation values per batch: exact medians and the most frequent transaction type."""
    return preprocessing.compute_fill_values(
        balance_features(spark, input_dir, output_dir), "batch_id"
    )


def approx_feature_medians(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate feature medians per dataset version in a single pass, with a rank error well below 1%."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    version_lookup = Lookup(
        warehouse.read(tables.BATCH_METADATA).select("batch_id", "dataset_version"),
        "batch_id",
    )
    summary = summarize_features(
        version_lookup.attach(
            build_feature_frame(records.read_transactions(warehouse)), salt_by="row_id"
        ),
        ["dataset_version"],
        values_count=count,
        median_estimate=lambda feature: percentile_approx(
            feature, 0.5, MEDIAN_ACCURACY
        ),
    )
    return summary.filter("values_count > 0").drop("rows_count")


def training_readiness(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each batch is ready for training, and if not, why."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    label_counts = split.count_labels(records.read_transactions(warehouse), "batch_id")
    all_batches = label_counts.join(
        warehouse.read(tables.BATCH_METADATA).select("batch_id"), "batch_id", "full"
    )
    return split.with_readiness(all_batches).drop("reason")


def stratified_split(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    validation_share: float = split.VALIDATION_SHARE,
    seed: int = split.SEED,
) -> DataFrame:
    """Pool all labelled transactions and split them into train and validation sets with exact stratification by label."""
    labelled_rows = training.filter_labelled(
        records.read_transactions(Warehouse(spark, input_dir, output_dir))
    )
    split_sizes = split.dataset_sizes(
        split.count_labels(labelled_rows, training.pooled_dataset_id()),
        validation_share,
    )
    pooled_rows = labelled_rows.select(
        "row_id", col("isfraud").alias("label"), training.pooled_dataset_id()
    )
    return split.split_rows(pooled_rows, split_sizes, seed).select(
        "row_id", "label", "split"
    )


def dataset_metadata(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute dataset metadata for each trainable batch in the catalog, without performing the split."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    batch_metadata = warehouse.read(tables.BATCH_METADATA).select(
        "batch_id", "dataset_version", "file_name", "storage_path"
    )
    return batch_metadata.join(
        split.describe_datasets(
            split.check_readiness(records.read_transactions(warehouse))
        ),
        "batch_id",
    )


def prepare_training_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    validation_share: float = split.VALIDATION_SHARE,
    seed: int = split.SEED,
) -> DataFrame:
    """Store the encoded train and validation rows of every trainable batch, with its preprocessor and metadata.

    Untrainable batches are recorded with the reason. Batches prepared by an earlier run are skipped.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    if warehouse.has_written(tables.DATASETS):
        has_different_options = (col("validation_share") != validation_share) | (
            col("seed") != seed
        )
        if (
            not warehouse.written(tables.DATASETS)
            .filter(has_different_options)
            .isEmpty()
        ):
            raise ValueError(
                "The output folder holds datasets with another validation share or seed."
            )
    training_rows = records.read_training_rows(warehouse)
    batches = checkpoint(split.check_readiness(training_rows))
    split_options = {"validation_share": lit(validation_share), "seed": lit(seed)}
    metadata = split.describe_datasets(batches, validation_share).withColumns(
        split_options
    )
    pending_batches = warehouse.unwritten(tables.PREPARED_ROWS, batches)
    datasets, *_ = run_in_parallel(
        spark,
        lambda: training.prepare_batches(
            training_rows, pending_batches, validation_share, seed
        ),
        lambda: warehouse.insert(tables.DATASETS, metadata),
        lambda: warehouse.insert(
            tables.UNTRAINABLE_BATCHES, batches.filter("verdict != 'ready'")
        ),
    )
    preprocessors = datasets.preprocessors.frame.withColumnRenamed(
        "dataset_id", "batch_id"
    )
    warehouse.insert(tables.TRAINING_PREPROCESSORS, preprocessors)
    warehouse.append(
        tables.PREPARED_ROWS, datasets.rows.select("*", preprocessing.feature_vector())
    )
    return warehouse.written(tables.PREPARED_ROWS)


def encode_for_champion(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a preprocessor on the champion's full training batch, and encode every stored row with it."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    features = build_feature_frame(records.read_transactions(warehouse))
    is_training_batch = col("batch_id") == records.champion(warehouse).training_batch_id
    training_features = features.filter(is_training_batch)
    warehouse.insert(
        tables.BATCH_PREPROCESSORS,
        preprocessing.fit_preprocessors(
            training_features, GroupSizes.of(training_features, "batch_id")
        ),
    )
    preprocessor_row = (
        warehouse.written(tables.BATCH_PREPROCESSORS).filter(is_training_batch).first()
    )
    rows = preprocessing.with_preprocessor(
        features if preprocessor_row else features.limit(0),
        preprocessor_row and preprocessor_row.preprocessor,
    )
    imputed = preprocessing.impute(
        rows.withColumn("imputed_count", preprocessing.imputed_count())
    )
    return imputed.select("row_id", preprocessing.feature_vector(), "imputed_count")


def unseen_types(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find transaction types absent from the champion's training batch, which are silently encoded as all zeros."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    features = build_feature_frame(records.read_transactions(warehouse))
    return preprocessing.find_unseen_types(
        features, records.champion(warehouse).training_batch_id
    )
