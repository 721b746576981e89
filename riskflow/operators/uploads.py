"""Validation and parsing of uploaded CSV files, using each file's own header.

Input DataFrames have ``upload_id`` and ``csv_text``. Files are split into lines in the task that reads them. Expensive
cell parsing runs per line, so large files are distributed across tasks, then summarized per file by partial aggregation.

Validation and parsing also accept multipart files, with one row per part (see ``as_parts``).
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    get,
    isnull,
    lit,
    min_by,
    octet_length,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    struct,
    transform,
    when,
)

from riskflow.checkpoints import checkpoint
from riskflow.frames import ensure_parallelism, with_costly_columns
from riskflow.functions import csv_text
from riskflow.functions.addresses import client_key, build_raw_file_uri
from riskflow.functions.csv_text import BOOLEAN, MISSING, NUMBER, TEXT
from riskflow.functions.scalars import complex_literal, null_if_empty, lookup_text
from riskflow.functions.times import utc_month
from riskflow.operators.joins import Lookup
from riskflow.operators.ordered import Running, with_running_aggregates

# Required columns of a transaction file in their standard order, then grouped by expected type.
REQUIRED_COLUMNS = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
)
NUMERIC_COLUMNS = (
    "step",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)
TEXT_COLUMNS = ("type", "nameOrig", "nameDest")
FLAG_COLUMNS = ("isFraud", "isFlaggedFraud")

TRAINING_COLUMNS = tuple(sorted((*NUMERIC_COLUMNS, "type", *FLAG_COLUMNS)))
MONITORING_COLUMNS = (*NUMERIC_COLUMNS, "isFlaggedFraud", "isFraud")

MESSAGES = {
    "not_csv": "The file name must end in .csv",
    "unreadable": "The file has no header, an unclosed quote or a row longer than its header",
    "missing_columns": "The header lacks required columns",
    "no_rows": "The file has a header but no data",
    "empty_columns": "These required columns have no value in any row",
    "bad_types": "These columns hold values of the wrong type",
    "no_client": "The upload names no client",
    "no_version": "The upload names no dataset version",
    "valid": "The file passed all checks",
}

LARGE_FILE_BYTES = 16 << 20
LINES_PER_CHUNK = 1024

_SINGLE_PART_DEFAULTS = {
    "part_no": "0L",
    "lines_before": "0L",
    "header_line": "string(NULL)",
    "parts_checksum": "string(NULL)",
}


def as_parts(uploads: DataFrame) -> DataFrame:
    """Represent each whole file as a single part. Input that is already in parts is returned unchanged.

    A part contains complete lines and has a zero-based ``part_no`` and a ``lines_before`` offset. Parts of a multipart
    file also have the file's ``header_line`` and a ``parts_checksum`` computed over all part checksums.
    """
    if "part_no" in uploads.columns:
        return uploads
    return uploads.selectExpr(
        "*", *(f"{value} AS {name}" for name, value in _SINGLE_PART_DEFAULTS.items())
    )


def part_text() -> Column:
    text = col("csv_text")
    return when(col("part_no") == 0, csv_text.strip_byte_order_mark(text)).otherwise(
        text
    )


@cache
def _line_cells() -> Column:
    return csv_text.split_fields(col("line"))


def _column_name() -> Column:
    return get(complex_literal(REQUIRED_COLUMNS, "array<string>"), "column_no")


def _is_column_in(columns: Sequence[str]) -> Column:
    return col("column_no").isin(*map(REQUIRED_COLUMNS.index, columns))


def _with_header(uploads: DataFrame) -> DataFrame:
    """Add ``header``, the file's column names, or null if the header is missing or unparseable."""
    header_line = coalesce("header_line", csv_text.extract_first_line(part_text()))
    return (
        as_parts(uploads)
        .withColumn("line", header_line)
        .withColumn("header", _line_cells())
        .drop("line")
    )


def _parse_lines(uploads: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Return one row per line (the header is ``row_no`` 0) with its ``cells`` and required column indices (``places``)."""
    required = complex_literal(REQUIRED_COLUMNS, "array<string>")
    file_metadata = {
        "is_large": octet_length("csv_text") > LARGE_FILE_BYTES,
        "width": array_size("header"),
        "places": transform(
            required, lambda name: array_position("header", name).cast("int") - 1
        ),
    }
    # A part with null text yields a single unparseable line.
    numbered_lines = posexplode(
        coalesce(csv_text.split_lines(part_text()), array(lit(None)))
    ).alias("row_no", "line")
    lines = (
        _with_header(uploads)
        .withColumns(file_metadata)
        .select(
            "upload_id",
            *passthrough_columns,
            *file_metadata,
            "lines_before",
            numbered_lines,
        )
    )
    lines = lines.withColumn("row_no", col("lines_before") + col("row_no")).drop(
        "lines_before"
    )
    partitioned_lines = ensure_parallelism(
        lines,
        "upload_id",
        floor(col("row_no") / LINES_PER_CHUNK),
        always=col("is_large"),
    )
    return with_costly_columns(partitioned_lines, {"cells": _line_cells()})


def _explode_required_cells(
    uploads: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per line and required column. The inferred type (``kind``) is null for header cells."""
    exploded = _parse_lines(uploads, passthrough_columns).select(
        "*", posexplode_outer("places").alias("column_no", "place")
    )
    cells = exploded.selectExpr(
        "*",
        "get(cells, place) AS cell",
        "cells IS NULL OR size(cells) > width AS broken",
    )
    typed_cells = cells.withColumn(
        "kind", when(col("row_no") > 0, csv_text.infer_field_type(col("cell")))
    )
    is_numeric_flag = _is_column_in(FLAG_COLUMNS) & (col("kind") == NUMBER)
    return typed_cells.withColumn(
        "not_binary", is_numeric_flag & ~col("cell").try_cast("double").isin(0.0, 1.0)
    )


def _summarize_columns(uploads: DataFrame) -> DataFrame:
    """Return cell counts and a ``mistyped`` flag for each required column of each file with at least one line.

    As is usual in CSV schema inference, a single cell of a different type makes the whole column text.
    """
    kind_by_count_column = {
        "missing_cells": MISSING,
        "number_cells": NUMBER,
        "boolean_cells": BOOLEAN,
        "text_cells": TEXT,
    }
    counts = (
        _explode_required_cells(uploads)
        .groupBy("upload_id", "column_no")
        .agg(
            expr("max(place) >= 0 AS in_header"),
            bool_or("broken").alias("unreadable"),
            F.max("row_no").alias("data_rows"),
            count_if("not_binary").alias("not_binary_cells"),
            *(
                count_if(col("kind") == kind).alias(name)
                for name, kind in kind_by_count_column.items()
            ),
        )
    )
    inferred_kind = expr("""CASE
        WHEN number_cells + boolean_cells + text_cells = 0 THEN 'empty'
        WHEN boolean_cells + text_cells = 0 THEN 'number'
        WHEN number_cells + text_cells = 0 THEN 'boolean'
        ELSE 'text'
    END""")
    has_type_mismatch = ((inferred_kind == "text") != _is_column_in(TEXT_COLUMNS)) | (
        col("not_binary_cells") > 0
    )
    return counts.withColumns(
        {"inferred_kind": inferred_kind, "mistyped": has_type_mismatch}
    )


def _columns_where(condition: str, order: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Aggregate a file's column summaries into the comma-separated names matching ``condition``, or null if none match."""
    matching_names = collect_list(when(expr(condition), _column_name()))
    return null_if_empty(
        array_join(
            array_intersect(complex_literal(order, "array<string>"), matching_names),
            ", ",
        )
    )


def _message(verdict: Column) -> Column:
    return concat(
        concat_ws(": ", lookup_text(verdict, MESSAGES), "bad_columns"), lit(".")
    )


def validate(uploads: DataFrame) -> DataFrame:
    """Validate each upload, replacing its text with ``verdict``, ``bad_columns``, ``rows_count`` and ``message``."""
    file_checks = (
        _summarize_columns(uploads)
        .groupBy("upload_id")
        .agg(
            bool_or("unreadable").alias("unreadable"),
            F.max("data_rows").alias("data_rows"),
            _columns_where("NOT in_header").alias("absent"),
            _columns_where("inferred_kind = 'empty'").alias("empty"),
            _columns_where(
                "mistyped", (*NUMERIC_COLUMNS, *TEXT_COLUMNS, *FLAG_COLUMNS)
            ).alias("mistyped"),
        )
    )
    upload_metadata = (
        as_parts(uploads).filter("part_no = 0").drop("csv_text", *_SINGLE_PART_DEFAULTS)
    )
    validated_uploads = upload_metadata.join(
        file_checks, "upload_id", "left"
    ).selectExpr(
        *upload_metadata.columns,
        r"""CASE
            WHEN (file_name RLIKE r'(?i)\.csv\z') IS NOT TRUE THEN 'not_csv'
            WHEN unreadable IS NOT FALSE THEN 'unreadable'
            WHEN absent IS NOT NULL THEN 'missing_columns'
            WHEN data_rows = 0 THEN 'no_rows'
            WHEN empty IS NOT NULL THEN 'empty_columns'
            WHEN mistyped IS NOT NULL THEN 'bad_types'
            ELSE 'valid'
        END AS verdict""",
        """CASE verdict
            WHEN 'missing_columns' THEN absent WHEN 'empty_columns' THEN empty WHEN 'bad_types' THEN mistyped
        END AS bad_columns""",
        "IF(verdict IN ('empty_columns', 'bad_types', 'valid'), data_rows, 0L) AS rows_count",
    )
    return validated_uploads.withColumn("message", _message(col("verdict")))


def parse_transactions(
    valid_uploads: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse valid uploads into transactions numbered by ``row_no``, keeping each file's ``passthrough_columns``."""
    required_cells = transform(
        "places", lambda index: csv_text.text_value(get("cells", index))
    )
    rows = with_costly_columns(
        _parse_lines(valid_uploads, passthrough_columns).filter("row_no > 0"),
        {"texts": required_cells},
    )

    def parse_column(column: str) -> Column:
        text = get("texts", REQUIRED_COLUMNS.index(column))
        if column in TEXT_COLUMNS:
            return text
        return csv_text.parse_number(text).cast(
            "int" if column in FLAG_COLUMNS else "double"
        )

    parsed_columns = [
        parse_column(column).alias(column.lower()) for column in REQUIRED_COLUMNS
    ]
    return rows.select(
        "upload_id", *passthrough_columns, col("row_no").cast("bigint"), *parsed_columns
    )


def profile_columns(uploads: DataFrame) -> DataFrame:
    """Count cells by inferred type for each required column of each parseable file."""
    return (
        _summarize_columns(uploads)
        .filter("in_header AND NOT unreadable")
        .select(
            "upload_id",
            _column_name().alias("column_name"),
            "missing_cells",
            "number_cells",
            "boolean_cells",
            "text_cells",
            "inferred_kind",
        )
    )


def find_bad_cells(uploads: DataFrame) -> DataFrame:
    """Return the invalid cells in numeric and flag columns. Only files containing one are parsed a second time."""
    invalid_columns = _summarize_columns(uploads).filter(
        expr("mistyped AND NOT unreadable") & ~_is_column_in(TEXT_COLUMNS)
    )
    invalid_columns_lookup = Lookup(
        invalid_columns.groupBy("upload_id").agg(
            collect_list("column_no").alias("faulty")
        ),
        "upload_id",
    )
    cells = _explode_required_cells(
        invalid_columns_lookup.attach(uploads, salt_by="upload_id"), ["faulty"]
    )
    error_type = when(col("kind").isin(BOOLEAN, TEXT), "not_number").when(
        col("not_binary"), "not_binary"
    )
    return (
        cells.filter("array_contains(faulty, column_no)")
        .select(
            "upload_id",
            col("row_no").cast("bigint"),
            _column_name().alias("column_name"),
            col("cell").alias("cell_text"),
            error_type.alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )


def check_headers(uploads: DataFrame) -> DataFrame:
    """Report each header's missing columns per pipeline stage, its extra columns and whether it has duplicate names."""
    required, training, monitoring = (
        complex_literal(columns, "array<string>")
        for columns in (REQUIRED_COLUMNS, TRAINING_COLUMNS, MONITORING_COLUMNS)
    )
    return (
        _with_header(uploads)
        .withColumn("names", coalesce("header", array()))
        .select(
            "upload_id",
            array_except(required, "names").alias("missing_for_ingest"),
            array_except(training, "names").alias("missing_for_training"),
            array_except(monitoring, "names").alias("missing_for_monitoring"),
            array_except("names", required).alias("extra_columns"),
            (size(array_distinct("names")) < size("names")).alias("has_repeated_name"),
        )
    )


def checksum() -> Column:
    return sha2("csv_text", 256).alias("checksum")


def find_duplicates(uploads: DataFrame) -> DataFrame:
    """Return each file's size and SHA-256, plus the count and earliest ID of identical uploads from the same client."""
    size_bytes = octet_length("csv_text").cast("bigint").alias("size_bytes")
    # Wrap client_id in a struct to make the join key null-safe.
    client_key = struct("client_id").alias("sender")
    checksums = checkpoint(
        uploads.select("upload_id", "received_at", client_key, size_bytes, checksum())
    )
    checksum_groups = checksums.groupBy("checksum", "sender").agg(
        count("*").alias("copies"),
        min_by("upload_id", struct("received_at", "upload_id")).alias("first_id"),
    )
    duplicates = Lookup(checksum_groups.filter("copies > 1"), "checksum", "sender")
    return duplicates.attach(checksums, "left", salt_by="upload_id").selectExpr(
        "upload_id",
        "size_bytes",
        "checksum",
        "coalesce(copies, 1) AS copies",
        "coalesce(first_id, upload_id) AS first_upload_id",
    )


def build_client_report(validated_uploads: DataFrame) -> DataFrame:
    """Aggregate validation results by client and month."""
    group_keys = [
        client_key("client_id").alias("client_key"),
        utc_month("received_at").alias("month_start"),
    ]
    counts_by_verdict = validated_uploads.groupBy(*group_keys, "verdict").agg(
        count("*").alias("files"), F.sum("rows_count").alias("size")
    )
    return counts_by_verdict.groupBy("client_key", "month_start").agg(
        expr("sum(files) AS uploads"),
        expr("sum(IF(verdict = 'valid', files, 0)) AS valid_files"),
        expr("sum(IF(verdict = 'valid', size, 0)) AS valid_rows"),
        expr("sum(IF(verdict = 'valid', 0, files)) / sum(files) AS rejected_share"),
        expr(
            "min_by(verdict, struct(-files, verdict)) FILTER (WHERE verdict != 'valid') AS top_fault"
        ),
    )


def build_upload_decisions(
    validated_uploads: DataFrame, last_batch_id: int
) -> DataFrame:
    """Accept or reject validated uploads, assigning batch IDs (in arrival order) and storage paths to accepted ones."""
    rejection_reason = (
        when(col("verdict") != "valid", col("verdict"))
        .when(client_key("client_id") == "", "no_client")
        .when(isnull(null_if_empty("dataset_version")), "no_version")
    )
    is_accepted = isnull("reason")
    accepted_count = Running(F.sum, is_accepted.cast("int"))
    storage_uri = build_raw_file_uri(
        "client_id", "dataset_version", "received_at", "upload_id"
    )
    return with_running_aggregates(
        validated_uploads.withColumn("reason", rejection_reason),
        [],
        ["received_at", "upload_id"],
        taken=accepted_count,
    ).withColumns(
        {
            "outcome": when(is_accepted, "accepted").otherwise("rejected"),
            "message": _message(coalesce("reason", "verdict")),
            "batch_id": when(is_accepted, col("taken") + last_batch_id),
            "storage_path": when(is_accepted, storage_uri),
            "status": when(is_accepted, "uploaded"),
            "created_at": col("received_at"),
        }
    )
