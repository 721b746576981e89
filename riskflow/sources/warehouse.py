"""Table storage for one platform: a read-only input directory and an append-only output directory."""

import logging
import re
import threading
import time
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc
from pyspark.sql.types import StructType

from riskflow.checkpoints import new_checkpoint_path
from riskflow.frames import require_columns
from riskflow.sources.tables import Table

log = logging.getLogger(__name__)

# A revision number is the write's start time in microseconds, followed by one digit for the revision type.
# A snapshot contains the full table, so it supersedes all earlier revisions.
ADDITION, SNAPSHOT = 0, 1

_SUCCESS_MARKER = "/_SUCCESS"
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Never skip a file because of its age, and process any backlog in bounded micro-batches.
_STREAM_OPTIONS = {
    "recursiveFileLookup": True,
    "maxFileAge": "36500d",
    "maxFilesPerTrigger": 1_000,
}


@cache
def _column_types(schema: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


class Warehouse:
    """Reads ``input_dir/NAME.parquet`` and writes ``output_dir/NAME/revision=N``.

    Data is never overwritten. Each write creates a revision that becomes visible once Spark marks it successful, so
    writes are atomic, a DataFrame stays pinned to the revisions it was created from, and jobs can append to a table
    concurrently. Without an ``output_dir``, output goes to a new directory under the session's checkpoint directory.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str | None, output_dir: str | None = None
    ):
        self.spark = spark
        self.input_dir = input_dir
        self._output_dir = output_dir
        self._naming = threading.Lock()
        self._checked = set()
        self._first_revision = 0

    @property
    def output_dir(self) -> str:
        with self._naming:
            self._output_dir = self._output_dir or new_checkpoint_path(self.spark)
        return self._output_dir

    def since(self, revision: int) -> "Warehouse":
        """Return a view that reads only ``revision`` and later, and assigns higher revision numbers to its writes.

        A job that started at that revision can use it to find its own output without scanning the full history.
        """
        view = Warehouse(self.spark, self.input_dir, self.output_dir)
        view._first_revision = revision
        return view

    def given(self, table: Table) -> DataFrame:
        """Read the input table, or return an empty DataFrame if there is no input directory."""
        paths = [self._input_path(table)] if self.input_dir else []
        return self.spark.read.schema(table.schema).parquet(*paths)

    def require_given_columns(
        self, table: Table, columns: tuple[str, ...], purpose: str
    ) -> None:
        """Raise ``ValueError`` if the input files are missing any of ``columns``; ``given`` would read them as null."""
        if self.input_dir and (table.name, columns) not in self._checked:
            require_columns(
                self.spark.read.parquet(self._input_path(table)), columns, purpose
            )
            self._checked.add((table.name, columns))

    def written(
        self, table: Table, partition_filter: Column | None = None
    ) -> DataFrame:
        """Read the current rows of the output table, optionally restricted by ``partition_filter``."""
        revisions = self.live_revisions(table)
        df = self._load(table, revisions)
        if partition_filter is not None:
            df = df.filter(partition_filter)
        if table.mutable and len(revisions) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*table.key).orderBy(desc("revision"))
            )
            df = df.withColumn("age", row_number).filter("age = 1").drop("age")
        return df.drop("revision", *table.folders)

    def history(self, table: Table) -> DataFrame:
        """Read all live revisions with their ``revision`` and partition columns, including superseded rows."""
        return self._load(table, self.live_revisions(table))

    def read(self, table: Table) -> DataFrame:
        """Return the union of the table's input and output rows."""
        input_df = self.given(table)
        return (
            input_df.unionByName(self.written(table))
            if self.has_written(table)
            else input_df
        )

    def has_written(self, table: Table) -> bool:
        return bool(self.live_revisions(table))

    def input_stamp(self, table: Table) -> tuple:
        """Return a fingerprint that changes when input files are added or replaced, without opening any file."""
        if not self.input_dir:
            return ()
        path = self._hadoop_path(self._input_path(table))
        status = self._file_system_of(path).getFileStatus(path)
        return status.getModificationTime(), *sorted(self.given(table).inputFiles())

    def unwritten(
        self, table: Table, df: DataFrame, partition_filter: Column | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the output partitions matching ``partition_filter``."""
        if not self.has_written(table):
            return df
        return df.join(
            self.written(table, partition_filter).select(*table.key).distinct(),
            list(table.key),
            "left_anti",
        )

    def unseen(self, table: Table, incoming_df: DataFrame) -> DataFrame:
        """Return the distinct incoming rows with a new ID, scanning only their month partitions and ID range."""
        if not self.has_written(table):
            return incoming_df.distinct()
        (key,) = table.key
        month = table.folders["month"]().cast("string")
        min_id, max_id, months = incoming_df.agg(
            F.min(key), F.max(key), collect_set(month)
        ).first()
        existing_df = self.written(table, col("month").isin(months)).filter(
            col(key).between(min_id, max_id)
        )
        return incoming_df.distinct().join(existing_df, key, "left_anti")

    def append(self, table: Table, df: DataFrame) -> None:
        """Write ``df`` as a single revision, filling missing table columns with null."""
        self._write(table, df, ADDITION)

    def insert(
        self, table: Table, df: DataFrame, partition_filter: Column | None = None
    ) -> None:
        """Append only rows with a new key, so retries are idempotent."""
        self.append(table, self.unwritten(table, df, partition_filter))

    def upsert(
        self, table: Table, df: DataFrame, partition_filter: Column | None = None
    ) -> None:
        """Upsert into a mutable table, writing only new or changed rows."""
        if self.has_written(table):
            df = self._conform(table, df).subtract(
                self.written(table, partition_filter)
            )
        self.append(table, df)

    def compact(self, table: Table) -> int:
        """Write the current rows as a snapshot that supersedes all earlier revisions, and return its number."""
        return self._write(table, self.written(table).hint("rebalance"), SNAPSHOT)

    def live_revisions(self, table: Table) -> list[int]:
        """Return the committed revisions that have not been superseded by a snapshot."""
        committed = self._revisions(table, _SUCCESS_MARKER)
        latest_snapshot = max(
            (revision for revision in committed if revision % 10 == SNAPSHOT), default=0
        )
        return [
            revision
            for revision in committed
            if revision >= max(latest_snapshot, self._first_revision)
        ]

    def stream_given(self, table: Table) -> DataFrame:
        """Read the input table as a file stream. Uses a glob pattern because the table may be a single file."""
        return self._stream(table, f"{self.input_dir}/{table.name}.{{parquet}}")

    def stream_written(self, table: Table) -> DataFrame:
        """Stream the rows appended to the output table, with at-least-once delivery."""
        return self._stream(table, self._path(table, "*"))

    def stream(self, table: Table) -> DataFrame:
        """Return the union of the table's input and output streams."""
        output_stream = self.stream_written(table)
        return (
            self.stream_given(table).unionByName(output_stream)
            if self.input_dir
            else output_stream
        )

    @staticmethod
    def _conform(table: Table, df: DataFrame) -> DataFrame:
        source_columns = set(df.columns)
        casts = (
            f"CAST({name if name in source_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in _column_types(table.schema).items()
        )
        return df.selectExpr(*casts)

    def _write(self, table: Table, df: DataFrame, revision_type: int) -> int:
        latest_micros = max([self._first_revision, *self._revisions(table)]) // 10
        revision = max(time.time_ns() // 1000, latest_micros + 1) * 10 + revision_type
        output_df = self._conform(table, df)
        if table.folders:
            output_df = output_df.withColumns(
                {name: build_expr() for name, build_expr in table.folders.items()}
            )
        if table.order:
            output_df = output_df.sortWithinPartitions(*table.folders, *table.order)
        writer = (
            output_df.write.format(table.format)
            .partitionBy(*table.folders)
            .options(**_WRITE_OPTIONS)
        )
        writer.save(self._path(table, revision))
        log.info("Wrote %s", self._path(table, revision))
        return revision

    def _load(self, table: Table, revisions: list[int]) -> DataFrame:
        schema = ", ".join(
            [
                table.schema,
                "revision bigint",
                *(f"{name} string" for name in table.folders),
            ]
        )
        reader = self.spark.read.schema(schema).format(table.format)
        if revisions:
            reader = reader.option("basePath", f"{self.output_dir}/{table.name}")
        return reader.load([self._path(table, revision) for revision in revisions])

    def _stream(self, table: Table, pattern: str) -> DataFrame:
        return (
            self.spark.readStream.schema(table.schema)
            .options(**_STREAM_OPTIONS)
            .parquet(pattern)
        )

    def _input_path(self, table: Table) -> str:
        return f"{self.input_dir}/{table.name}.parquet"

    def _path(self, table: Table, revision: int | str) -> str:
        return f"{self.output_dir}/{table.name}/revision={revision}"

    def _revisions(self, table: Table, marker: str = "") -> list[int]:
        """List the table's revision numbers, optionally only those whose directory contains ``marker``."""
        if not self._output_dir:
            return []
        pattern = self._hadoop_path(self._path(table, "*") + marker)
        # Concatenate the paths in the JVM to avoid one Py4J call per path.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.globStatus(pattern)
        )
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(
            map(int, re.findall(rf"/revision=([0-9]+){marker}[,}}]", listing))
        )

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        return self._file_system_of(self._hadoop_path(self.output_dir))

    def _file_system_of(self, path):
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration())
