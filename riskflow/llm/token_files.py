"""Store token ids in Simple-8b files that a trainer can read without Spark.

A folder contains ``data/*.s8b`` and a Parquet ``manifest``. Each file is a sequence of segments, and documents never span
segments. The manifest has one row per segment: its ``file``, its ``offset`` and ``length`` in bytes, its ``documents``
and ``tokens`` counts, and ``start``, the offset of its first token in the corpus. Readers only use segments listed in the
manifest, so orphaned files from failed tasks are harmless.

Segment layout (little-endian): the magic bytes ``S8B1``; five 32-bit counts of documents, blocks, words, escapes and bytes
per escape; then the words, the document ids and token counts, the per-block word and escape offsets, the escapes, and one
byte per document that is 1 if its id is null. Segments are zero-padded to a multiple of 8 bytes.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from riskflow.checkpoints import checkpoint
from riskflow.llm.arrays import lengths_to_offsets, iter_text_chunks
from riskflow.llm.rows import text_or_empty
from riskflow.llm.simple8b import PackedIds, pack, unpack
from riskflow.llm.tokenizing import Encoder
from riskflow.operators.ordered import PRECEDING_FRAME, Running, with_running_aggregates
from riskflow.sources.file_systems import resolve_file_system

MAGIC = b"S8B1"
HEADER_FORMAT = "<4s5I"
SEGMENT_TEXT_BYTES = 2 << 20
SEGMENTS_PER_READER = 32
MANIFEST_SCHEMA = (
    "part long, file string, offset long, length long, documents long, tokens long"
)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, *, end_id: int
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids with their ``doc_id``, preserving row order.

    Writes one file per partition, without a shuffle. ``folder`` must be an absolute path or a URI that PyArrow can open
    on every executor. The write fails if it already contains a manifest.

    Null or empty texts produce only the end id, and long texts are not truncated. Null ids and duplicate rows are
    preserved. Other columns are ignored. Empty input produces an empty manifest and no data files.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        yield from _write_file(
            _encode_segments(batches, tokenizer_broadcast.value["encoder"], end_id),
            folder,
        )

    segments = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(write_partition, MANIFEST_SCHEMA)
    manifest = with_running_aggregates(
        checkpoint(segments),
        [],
        ["part", "offset"],
        start=Running(F.sum, "tokens", PRECEDING_FRAME),
    )
    manifest.withColumn("start", zeroifnull("start")).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_file_system(folder)
        for segment in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{segment['file']}") as file:
                doc_ids, token_counts, packed = deserialize_segment(
                    file.read_at(segment["length"], segment["offset"])
                )
            offsets = lengths_to_offsets(token_counts)
            values = unpack(packed).astype("<u4", copy=False)
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(values),
            ]
            ids = pa.Array.from_buffers(pa.binary(), len(token_counts), buffers)
            columns = [doc_ids, segment["start"] + offsets[:-1], token_counts, ids]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    num_partitions = max(
        manifest.count() // SEGMENTS_PER_READER, spark.sparkContext.defaultParallelism
    )
    return manifest.repartition(num_partitions).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def serialize_segment(
    doc_ids: pa.Array, token_counts: np.ndarray, packed: PackedIds
) -> bytes:
    bytes_per_escape = 2 if packed.escapes.max(initial=0) < 1 << 16 else 4
    counts = (
        len(doc_ids),
        len(packed.word_offsets) - 1,
        len(packed.words),
        len(packed.escapes),
        bytes_per_escape,
    )
    offsets = (packed.word_offsets, packed.escape_offsets)
    arrays = (
        packed.words,
        doc_ids.fill_null(0),
        token_counts,
        *offsets,
        packed.escapes,
        doc_ids.is_null(),
    )
    body = b"".join(
        np.asarray(values, dtype).tobytes()
        for values, (dtype, _) in zip(arrays, _get_segment_layout(*counts))
    )
    return struct.pack(HEADER_FORMAT, MAGIC, *counts) + body + bytes(-len(body) % 8)


def deserialize_segment(segment: bytes) -> tuple[pa.Array, np.ndarray, PackedIds]:
    """Parse a segment into document ids, token counts and packed token ids."""
    magic, *counts = struct.unpack_from(HEADER_FORMAT, segment)
    if magic != MAGIC:
        raise ValueError("These bytes are not a segment of a token file.")
    arrays = []
    offset = struct.calcsize(HEADER_FORMAT)
    for dtype, count in _get_segment_layout(*counts):
        arrays.append(np.frombuffer(segment, dtype, count, offset))
        offset += arrays[-1].nbytes
    words, doc_ids, token_counts, word_offsets, escape_offsets, escapes, is_null = (
        arrays
    )
    return (
        pa.array(doc_ids, mask=is_null),
        token_counts,
        PackedIds(words, escapes, word_offsets, escape_offsets),
    )


def _get_segment_layout(
    num_docs: int,
    num_blocks: int,
    num_words: int,
    num_escapes: int,
    bytes_per_escape: int,
) -> list[tuple[str, int]]:
    """Return the dtype and length of each array in a segment."""
    per_document = [("<i8", num_docs)] * 2
    per_block = [("<u4", num_blocks + 1)] * 2
    return [
        ("<u8", num_words),
        *per_document,
        *per_block,
        (f"<u{bytes_per_escape}", num_escapes),
        ("?", num_docs),
    ]


def _encode_segments(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[bytes, int, int]]:
    """Tokenize the batches and yield each serialized segment with its document and token counts."""
    for batch in batches:
        row_offset = 0
        for texts in iter_text_chunks(batch["text"], SEGMENT_TEXT_BYTES):
            ids, offsets = encoder.encode(texts)
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            doc_ids = batch["doc_id"][row_offset : row_offset + len(texts)]
            yield serialize_segment(
                doc_ids, np.diff(offsets) + 1, pack(terminated_ids)
            ), len(texts), len(terminated_ids)
            row_offset += len(texts)


def _write_file(
    segments: Iterator[tuple[bytes, int, int]], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write the segments, if any, to a file unique to this task attempt and yield their manifest rows."""
    if (first_segment := next(segments, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    relative_path = f"data/part-{partition_id:06d}-{uuid.uuid4().hex}.s8b"
    manifest_rows = []
    fs, root = resolve_file_system(folder)
    fs.create_dir(f"{root}/data")
    with fs.open_output_stream(f"{root}/{relative_path}") as file:
        for segment, num_docs, num_tokens in chain([first_segment], segments):
            location = {
                "part": partition_id,
                "file": relative_path,
                "offset": file.tell(),
                "length": len(segment),
            }
            manifest_rows.append(
                location | {"documents": num_docs, "tokens": num_tokens}
            )
            file.write(segment)
    yield pa.RecordBatch.from_pylist(manifest_rows)
