"""Read CSV files from a landing directory as uploads.

Files are listed first so that only those still needed are opened. Each is read once into a snapshot, so the stored
content matches the validated content even if a client overwrites the file between the two steps.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    expr,
    from_json,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from riskflow.checkpoints import checkpoint, checkpoint_with_metrics
from riskflow.frames import union_all
from riskflow.functions.addresses import generate_content_id
from riskflow.functions.scalars import complex_literal
from riskflow.operators.joins import LISTED_KEYS, Lookup
from riskflow.operators.uploads import as_parts
from riskflow.sources import large_files

MANIFEST_SCHEMA = (
    "upload_id bigint, client_id string, dataset_version string, file_name string, received_at timestamp, "
    "size_bytes bigint"
)
MANIFEST_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

_MANIFEST_ERROR_EXPR = """CASE
    WHEN entry._corrupt_record IS NOT NULL THEN 'malformed'
    WHEN entry.upload_id IS NULL OR entry.received_at IS NULL OR entry.size_bytes IS NULL THEN 'incomplete'
END"""


@dataclass(frozen=True)
class Landing:
    """Landing ``files`` and their pending ``uploads``, each with a ``uri``, ``size_bytes`` and ``modified_at``.

    ``bad_lines`` holds the invalid manifest lines and their ``reason``, or None if there are none.
    """

    files: DataFrame
    uploads: DataFrame
    bad_lines: DataFrame | None = None

    def read(self, selected_uploads: DataFrame) -> DataFrame:
        """Read the text of the selected uploads. Invalid UTF-8 yields null, which marks the file as unreadable."""
        size = col("size_bytes")
        is_large = size > large_files.PART_BYTES
        is_small = size.between(1, large_files.PART_BYTES)
        metrics = {
            "small": count_if(is_small),
            "large_bytes": F.sum(when(is_large, size)),
            "oldest": unix_micros(F.min(when(is_small, col("modified_at")))),
        }
        lookup = Lookup(selected_uploads, "uri", **metrics)
        files = self.files.filter(_file_pruning_filter(lookup, is_small)).filter(
            col("length") <= large_files.PART_BYTES
        )
        contents = files.selectExpr(
            "_metadata.file_path AS uri",
            "try_validate_utf8(string(content)) AS csv_text",
        )
        empty_files = lookup.frame.filter(size == 0).withColumn("csv_text", lit(""))
        parts = as_parts(
            checkpoint(
                lookup.attach(contents, salt_by="uri")
                .unionByName(empty_files)
                .hint("rebalance")
            )
        )
        if large_bytes := lookup.measured["large_bytes"]:
            large_uploads = Lookup(lookup.frame.filter(is_large), "upload_id")
            parts = large_files.read_in_parts(large_uploads, large_bytes).unionByName(
                parts
            )
        return parts.drop("uri", "size_bytes", "modified_at")


def _file_pruning_filter(lookup: Lookup, is_small: Column) -> Column:
    """Build a filter that prunes files before they are opened: by path for a few files, else by modification time."""
    if lookup.measured["small"] > LISTED_KEYS:
        return col("_metadata.file_modification_time") >= timestamp_micros(
            lit(lookup.measured["oldest"])
        )
    uris = [row.uri for row in lookup.frame.filter(is_small).select("uri").collect()]
    return array_contains(
        complex_literal(uris, "array<string>"), col("_metadata.file_path")
    )


def _find_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the binaryFile DataFrame and a metadata-only listing. Spark omits empty files from both."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files, files.selectExpr(
        "_metadata.file_path AS uri",
        "substring_index(path, '/', -1) AS base_name",
        "length AS size_bytes",
        "modificationTime AS modified_at",
    )


def list_landing(spark: SparkSession, landing_dir: str) -> Landing:
    """List all clients' uploads, stored as ``files/<upload_id>.csv`` and described by JSON lines under ``manifest``.

    An upload is included only once its file size matches the manifest's ``size_bytes``, so a partially written file
    is deferred to a later run.
    """
    entry = from_json(
        "line",
        f"{MANIFEST_SCHEMA}, _corrupt_record string",
        {"timestampFormat": MANIFEST_TIME_FORMAT},
    )
    lines = (
        spark.read.text(f"{landing_dir}/manifest")
        .toDF("line")
        .filter("trim(line) != ''")
    )
    manifest = lines.withColumn("entry", entry).withColumn(
        "reason", expr(_MANIFEST_ERROR_EXPR)
    )
    manifest, metrics = checkpoint_with_metrics(manifest, faults=count("reason"))
    files, listing = _find_files(spark, f"{landing_dir}/files")
    upload_files = listing.withColumn(
        "upload_id", expr("try_cast(replace(base_name, '.csv') AS BIGINT)")
    ).drop("base_name")
    joined = (
        manifest.filter("reason IS NULL")
        .select("entry.*")
        .join(upload_files, ["upload_id", "size_bytes"], "left")
    )
    uploads = (
        joined.filter("uri IS NOT NULL OR size_bytes = 0")
        .drop("_corrupt_record")
        .dropDuplicates(["upload_id"])
    )
    return Landing(
        files,
        uploads,
        manifest.filter("reason IS NOT NULL").distinct() if metrics["faults"] else None,
    )


def list_client_files(
    spark: SparkSession, path: str, client_id: str, dataset_version: str
) -> Landing:
    """List every file at ``path`` as an upload from one client. A modified file counts as a new upload."""
    files, listing = _find_files(spark, path)
    # Recover empty files from Spark's file index, which includes them and is already in memory.
    uris = explode(
        complex_literal(
            [uri.replace(":///", ":/", 1) for uri in files.inputFiles()],
            "array<string>",
        )
    )
    empty_files = (
        spark.range(1)
        .select(uris.alias("uri"))
        .join(listing, "uri", "left_anti")
        .selectExpr(
            "uri",
            "url_decode(replace(substring_index(uri, '/', -1), '+', '%2B')) AS base_name",
            "0L AS size_bytes",
        )
    )
    metadata = {
        "upload_id": generate_content_id("uri", "modified_at"),
        "client_id": lit(client_id).cast("string"),
        "dataset_version": lit(dataset_version).cast("string"),
        "received_at": coalesce("modified_at", current_timestamp()),
    }
    return Landing(
        files,
        union_all([listing, empty_files])
        .withColumns(metadata)
        .withColumnRenamed("base_name", "file_name"),
    )
