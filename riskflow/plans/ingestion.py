"""Validate uploaded files and ingest them as batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, shiftleft

from riskflow.checkpoints import checkpoint, checkpoint_with_metrics
from riskflow.frames import alias_columns
from riskflow.operators import uploads
from riskflow.operators.joins import Lookup
from riskflow.parallel import run_in_parallel
from riskflow.plans import records
from riskflow.sources import landing, tables
from riskflow.sources.warehouse import Warehouse


def ingest_pending_uploads(warehouse: Warehouse, files: DataFrame) -> None:
    """Validate, store, catalog and publish events for the uploads that no earlier run has finished.

    Decisions are written first, which fixes the batch ids. Every later step is idempotent and adds only the rows not
    written since then, so after an interruption the next run completes the same batches. A batch is catalogued after
    its data is written, and its event is published last.
    """
    files = uploads.as_parts(
        _filter_new_files(warehouse, tables.FINISHED_UPLOADS, files)
    )
    _store_decisions(warehouse, files)
    pending = warehouse.history(tables.UPLOAD_DECISIONS).join(
        files, "upload_id", "left_semi"
    )
    decisions, metrics = checkpoint_with_metrics(
        pending, first_revision=F.min("revision")
    )
    if metrics["first_revision"] is None:
        return
    recent_view = warehouse.since(metrics["first_revision"])
    accepted = decisions.filter("outcome = 'accepted'")
    run_in_parallel(
        warehouse.spark,
        lambda: _store_raw_files(recent_view, files, accepted),
        lambda: _store_rows(recent_view, files, accepted),
        lambda: _quarantine_rejected(
            recent_view, files, decisions.filter("outcome = 'rejected'")
        ),
    )
    recent_view.insert(tables.BATCH_METADATA, accepted)
    records.publish(recent_view, accepted, "data_ingested")
    recent_view.append(tables.FINISHED_UPLOADS, decisions)


def read_upload_decisions(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    return warehouse.written(tables.UPLOAD_DECISIONS).join(
        files, "upload_id", "left_semi"
    )


def _join_unwritten_files(
    warehouse: Warehouse, table: tables.Table, files: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Join ``files`` to the ``metadata`` rows not yet written to ``table``, without shuffling the file contents."""
    return Lookup(warehouse.unwritten(table, metadata), "upload_id").attach(
        files, salt_by="upload_id"
    )


def _filter_new_files(
    warehouse: Warehouse, table: tables.Table, files: DataFrame
) -> DataFrame:
    """Return the files that no earlier run has written to ``table``."""
    if not warehouse.has_written(table):
        return files
    return _join_unwritten_files(warehouse, table, files, files.select("upload_id"))


def _store_decisions(warehouse: Warehouse, files: DataFrame) -> None:
    """Validate the files that have no decision yet and store their decisions."""
    new_files = _filter_new_files(warehouse, tables.UPLOAD_DECISIONS, files)
    verdicts = uploads.validate(
        new_files.withColumn("checksum", coalesce("parts_checksum", uploads.checksum()))
    )
    verdicts, last_id = run_in_parallel(
        warehouse.spark,
        lambda: checkpoint(verdicts),
        lambda: _get_last_batch_id(warehouse),
    )
    warehouse.append(
        tables.UPLOAD_DECISIONS, uploads.build_upload_decisions(verdicts, last_id)
    )


def _store_raw_files(
    warehouse: Warehouse, files: DataFrame, accepted: DataFrame
) -> None:
    """Store accepted uploads, rebalanced by partition and part number because file creation dominates write cost."""
    storage_paths = accepted.select("upload_id", "batch_id", "storage_path")
    unwritten = _join_unwritten_files(warehouse, tables.RAW_FILES, files, storage_paths)
    partition_cols = {
        name: tables.RAW_FILES.folders[name]() for name in ("client", "version")
    }
    warehouse.append(
        tables.RAW_FILES,
        unwritten.select("*", *alias_columns(partition_cols)).hint(
            "rebalance", *partition_cols, "part_no"
        ),
    )


def _store_rows(warehouse: Warehouse, files: DataFrame, accepted: DataFrame) -> None:
    """Store parsed rows. ``row_id`` holds the batch id in its upper 32 bits and the row number in its lower 32."""
    unparsed = _join_unwritten_files(
        warehouse, tables.INGESTED_ROWS, files, accepted.select("upload_id", "batch_id")
    )
    row_id = shiftleft("batch_id", 32) + col("row_no")
    warehouse.append(
        tables.INGESTED_ROWS,
        uploads.parse_transactions(unparsed, ["batch_id"]).withColumn("row_id", row_id),
    )


def _quarantine_rejected(
    warehouse: Warehouse, files: DataFrame, rejected: DataFrame
) -> None:
    reasons = rejected.select("upload_id", "reason", "message")
    warehouse.append(
        tables.REJECTED_UPLOADS,
        _join_unwritten_files(warehouse, tables.REJECTED_UPLOADS, files, reasons),
    )


def _get_last_batch_id(warehouse: Warehouse) -> int:
    """Return the highest batch id that is catalogued or already assigned to an upload."""
    assigned_ids = warehouse.given(tables.BATCH_METADATA).select("batch_id")
    assigned_ids = assigned_ids.union(
        warehouse.written(tables.UPLOAD_DECISIONS).select("batch_id")
    )
    return assigned_ids.agg(F.max("batch_id")).first()[0] or 0


def _get_ingested_batches(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    accepted_ids = (
        read_upload_decisions(warehouse, files)
        .filter("outcome = 'accepted'")
        .select("batch_id", "upload_id")
    )
    catalog = warehouse.written(tables.BATCH_METADATA)
    return catalog.join(accepted_ids, "batch_id").select("upload_id", *catalog.columns)


def _ingest_landed(warehouse: Warehouse, listing: landing.Landing) -> DataFrame:
    if listing.bad_lines is not None:
        warehouse.insert(tables.BAD_MANIFEST_LINES, listing.bad_lines)
    listed_uploads = checkpoint(listing.uploads)
    ingest_pending_uploads(
        warehouse,
        listing.read(warehouse.unwritten(tables.FINISHED_UPLOADS, listed_uploads)),
    )
    return _get_ingested_batches(warehouse, listed_uploads)


def ingest_uploads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest uploads from ``landing_dir``, or the ``csv_uploads`` table by default, and return their catalog rows."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    if landing_dir:
        return _ingest_landed(warehouse, landing.list_landing(spark, landing_dir))
    files = warehouse.given(tables.CSV_UPLOADS)
    ingest_pending_uploads(warehouse, files)
    return _get_ingested_batches(warehouse, files)


def ingest_files(
    spark: SparkSession,
    input_dir: str | None,
    output_dir: str | None = None,
    *,
    path: str,
    client_id: str,
    dataset_version: str,
) -> DataFrame:
    """Ingest one client's CSV file or directory of files and return their catalog rows."""
    listing = landing.list_client_files(spark, path, client_id, dataset_version)
    return _ingest_landed(Warehouse(spark, input_dir, output_dir), listing)


def validate_uploads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each upload and store its verdict (the first failed check, if any) with a message for the sender."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    files = _filter_new_files(
        warehouse, tables.UPLOAD_VERDICTS, warehouse.given(tables.CSV_UPLOADS)
    )
    warehouse.append(tables.UPLOAD_VERDICTS, uploads.validate(files))
    return warehouse.written(tables.UPLOAD_VERDICTS).drop("message")


def parse_upload_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the typed rows of all valid uploads, sorted to enable data skipping when reading a single upload."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    files = _filter_new_files(
        warehouse, tables.UPLOAD_ROWS, warehouse.given(tables.CSV_UPLOADS)
    )
    valid_ids = Lookup(
        uploads.validate(files).filter("verdict = 'valid'").select("upload_id"),
        "upload_id",
    )
    warehouse.append(
        tables.UPLOAD_ROWS,
        uploads.parse_transactions(valid_ids.attach(files, salt_by="upload_id")),
    )
    return warehouse.written(tables.UPLOAD_ROWS)


def upload_column_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the missing, numeric, boolean and text cells of each required column to explain its inferred type."""
    return uploads.profile_columns(
        Warehouse(spark, input_dir, output_dir).given(tables.CSV_UPLOADS)
    )


def upload_bad_cells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every invalid cell in a numeric or flag column so that senders can fix their files."""
    return uploads.find_bad_cells(
        Warehouse(spark, input_dir, output_dir).given(tables.CSV_UPLOADS)
    )


def upload_header_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each header for missing columns required by ingestion, training and monitoring."""
    return uploads.check_headers(
        Warehouse(spark, input_dir, output_dir).given(tables.CSV_UPLOADS)
    )


def upload_checksums(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Checksum every upload and link each client's duplicate files to the original upload."""
    return uploads.find_duplicates(
        Warehouse(spark, input_dir, output_dir).given(tables.CSV_UPLOADS)
    )


def client_ingest_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report validation results and the most common failure per client and month."""
    return uploads.build_client_report(
        uploads.validate(
            Warehouse(spark, input_dir, output_dir).given(tables.CSV_UPLOADS)
        )
    )
