"""Read large CSV files in parallel by splitting them into parts at row boundaries.

Whether a line break ends a row depends on all preceding quotes, so each chunk is first scanned independently for both
initial states: inside and outside a quoted field. A sequential pass over the scan results then resolves the quote
state and selects safe split offsets, and the resulting parts are read in parallel.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, expr, lead, sha2, zeroifnull

from riskflow.checkpoints import checkpoint
from riskflow.functions import csv_text
from riskflow.functions.csv_text import WELL_FORMED_LINE_PATTERN
from riskflow.operators.joins import Lookup
from riskflow.operators.ordered import PRECEDING_FRAME
from riskflow.operators.uploads import part_text
from riskflow.sources.file_systems import resolve_file_system

PART_BYTES = 8 << 20
PARTS_PER_TASK = 8
SEARCH_BYTES = 1 << 16

_CHUNK_SCHEMA = "upload_id bigint, start bigint, length bigint, opens boolean, stays_open boolean, row_start bigint"


def read_in_parts(files: Lookup, total_bytes: int) -> DataFrame:
    """Read files (``upload_id``, ``uri``, ``size_bytes``) as parts, in the format ``operators.uploads`` expects."""
    part_bytes = PART_BYTES
    parallelism = files.frame.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, total_bytes // (part_bytes * PARTS_PER_TASK))

    def scan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_scan_chunk(**row, length=part_bytes) for row in batch.to_pylist()]
            )

    offsets = f"explode(sequence(0L, size_bytes - 1, {part_bytes}L)) AS offset"
    chunks = (
        files.frame.selectExpr("upload_id", "uri", offsets)
        .repartition(num_tasks)
        .mapInArrow(scan_chunks, _CHUNK_SCHEMA)
    )
    chunks_by_file = chunks.filter("length > 0").groupBy("upload_id")
    split_offsets = chunks_by_file.applyInArrow(
        _choose_split_offsets, "upload_id bigint, part_no bigint, start bigint"
    )
    part_window = Window.partitionBy("upload_id").orderBy("part_no")
    spans = files.attach(
        split_offsets.withColumn("end", lead("start").over(part_window)),
        salt_by="part_no",
    )
    spans = spans.selectExpr(
        "upload_id", "part_no", "uri", "start", "coalesce(end, size_bytes) AS end"
    )
    contents = spans.repartition(num_tasks).mapInArrow(
        _read_spans, "upload_id bigint, part_no bigint, content binary"
    )
    parts = checkpoint(
        contents.selectExpr(
            "upload_id", "part_no", "try_validate_utf8(string(content)) AS csv_text"
        )
    )

    part_summaries = parts.select(
        "upload_id",
        "part_no",
        array_size(csv_text.split_lines(part_text())).alias("lines"),
        csv_text.extract_first_line(part_text()).alias("first_line"),
        sha2("csv_text", 256).alias("digest"),
    )
    file_summaries = part_summaries.groupBy("upload_id").agg(
        expr(
            "min_by(first_line, part_no) FILTER (WHERE first_line IS NOT NULL) AS header_line"
        ),
        expr(
            "sha2(array_join(sort_array(collect_list((part_no, digest))).digest, ''), 256) AS parts_checksum"
        ),
    )
    lines_before = zeroifnull(
        F.sum("lines").over(part_window.rowsBetween(*PRECEDING_FRAME))
    ).alias("lines_before")
    part_metadata = part_summaries.select("upload_id", "part_no", lines_before).join(
        file_summaries, "upload_id"
    )
    return Lookup(
        part_metadata.join(files.frame, "upload_id"), "upload_id", "part_no"
    ).attach(parts, salt_by="part_no")


def _open(uri: str) -> pa.NativeFile:
    file_system, path = resolve_file_system(uri)
    return file_system.open_input_file(path)


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the position following the first line break at or after ``offset``, or the file size if there is none."""
    while data := file.read_at(SEARCH_BYTES, offset):
        if line_break := re.search(rb"[\r\n]", data):
            return offset + line_break.end()
        offset += len(data)
    return file.size()


def _scan_chunk(upload_id: int, uri: str, offset: int, length: int) -> dict:
    """Scan a line-aligned chunk and return its quote state transitions.

    ``opens`` is whether the chunk ends inside a quoted field when it starts outside one. When it starts inside one,
    ``stays_open`` is whether it also ends inside one, and ``row_start`` is the offset of its first new row, or -1.
    """
    with _open(uri) as file:
        start = _find_next_line_start(file, offset) if offset else 0
        data = file.read_at(_find_next_line_start(file, offset + length) - start, start)
    well_formed_pattern = re.compile(
        rf"{WELL_FORMED_LINE_PATTERN}(?:[\r\n]{WELL_FORMED_LINE_PATTERN})*+".encode()
    )
    content = data.removeprefix(BOM_UTF8) if start == 0 else data
    quote_prefixed = b'"' + data
    first_row = re.match(rf"{WELL_FORMED_LINE_PATTERN}[\r\n]".encode(), quote_prefixed)
    return {
        "upload_id": upload_id,
        "start": start,
        "length": len(data),
        "opens": b'"' in content and not well_formed_pattern.fullmatch(content),
        "stays_open": not well_formed_pattern.fullmatch(quote_prefixed),
        "row_start": start + first_row.end() - 1 if first_row else -1,
    }


def _choose_split_offsets(stretches: pa.Table) -> pa.Table:
    split_offsets, in_quotes = set(), False
    for chunk in stretches.sort_by("start").to_pylist():
        split_offsets.add(chunk["row_start" if in_quotes else "start"])
        in_quotes = chunk["stays_open" if in_quotes else "opens"]
    starts = sorted(split_offsets - {-1})
    upload_id = stretches["upload_id"][0].as_py()
    return pa.table(
        {
            "upload_id": [upload_id] * len(starts),
            "part_no": range(len(starts)),
            "start": starts,
        }
    )


def _read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for span in (row for batch in batches for row in batch.to_pylist()):
        with _open(span["uri"]) as file:
            content = file.read_at(span["end"] - span["start"], span["start"])
        yield pa.record_batch(
            {
                "upload_id": [span["upload_id"]],
                "part_no": [span["part_no"]],
                "content": [content],
            }
        )
