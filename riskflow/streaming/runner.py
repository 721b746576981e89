"""Run streaming queries that write to the warehouse."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskflow.sources.warehouse import Warehouse

# Without watermarks, state grows with the number of distinct IDs. RocksDB keeps it on disk instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

_query_start_lock = threading.Lock()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any state store settings the session has not set. A query copies them at startup."""
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame], None],
    interval: str | None,
) -> None:
    """Pass the new or changed rows of each micro-batch to ``handler``.

    Offsets and state are checkpointed under ``name`` in the output directory. An interrupted micro-batch is replayed,
    so ``handler`` must be idempotent: it should insert by key, or write rows that replace earlier ones.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.output_dir}/_streams/{name}")
        .foreachBatch(lambda batch_df, _: handler(batch_df))
        .trigger(**trigger)
    )
    with _apply_state_settings(warehouse.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
