"""Table compaction for an output directory that many runs or micro-batches have appended to."""

from pyspark.sql import DataFrame, SparkSession

from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse

# These tables grow through bulk loads rather than small writes, so compacting them is expensive and gains little.
BULK_TABLES = (
    tables.RAW_FILES,
    tables.UPLOAD_ROWS,
    tables.INGESTED_ROWS,
    tables.PREPARED_ROWS,
    tables.BATCH_PREDICTIONS,
)


def compact_tables(
    spark: SparkSession,
    input_dir: str | None,
    output_dir: str,
    *,
    min_revisions: int = 50,
) -> DataFrame:
    """Compact each non-bulk table with at least ``min_revisions`` revisions into one, and list the compacted tables.

    Run this only while no other job writes to the directory. Nothing is deleted: revision directories numbered below
    ``first_live_revision`` can be expired once no query is reading them.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    all_tables = [
        value for value in vars(tables).values() if isinstance(value, tables.Table)
    ]
    candidates = [table for table in all_tables if table not in BULK_TABLES]
    report = [
        (table.name, revision_count, warehouse.compact(table))
        for table in candidates
        if (revision_count := len(warehouse.live_revisions(table)))
        >= max(min_revisions, 2)
    ]
    return spark.createDataFrame(
        report, "table_name string, merged_revisions int, first_live_revision bigint"
    )
