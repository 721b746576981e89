"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

BYTES_PER_CORE = 32 << 20


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_costly_columns(frame: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns through a single-row generator, so downstream filters reuse them instead of recomputing them."""
    return frame.select("*", inline(array(struct(*alias_columns(columns)))))


def ensure_parallelism(
    frame: DataFrame, *partition_cols: Column | str, always: Column | None = None
) -> DataFrame:
    """Repartition across all cores before expensive per-row work.

    Spark already splits large sources by size, so for those only the rows matching the ``always`` condition are
    shuffled.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    if _estimate_source_partitions(frame) <= parallelism:
        return frame.repartition(parallelism, *partition_cols)
    return (
        frame
        if always is None
        else frame.filter(~always).union(
            frame.filter(always).repartition(*partition_cols)
        )
    )


def _estimate_source_partitions(df: DataFrame) -> float:
    """Estimate the partition count of the plan's first source.

    For a checkpoint, use the actual partition count, since its size is only an estimate.
    """
    source = df._jdf.queryExecution().analyzed().collectLeaves().head()
    if source.nodeName() == "LogicalRDD":
        return source.rdd().getNumPartitions()
    return source.stats().sizeInBytes() / BYTES_PER_CORE


def require_columns(frame: DataFrame, required: Iterable[str], purpose: str) -> None:
    """Raise a ``ValueError`` listing any required columns missing from the DataFrame."""
    present = {name.lower() for name in frame.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise ValueError(
            f"Columns needed for {purpose} are missing: {', '.join(missing)}"
        )
