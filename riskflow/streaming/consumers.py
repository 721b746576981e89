"""Event queue consumers.

The streaming queries are stateless. Each consumer deduplicates against its own output table, so a message is processed
once no matter how late it is redelivered. Unprocessable messages are quarantined instead of failing the query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, struct, when

from riskflow.checkpoints import checkpoint_with_metrics
from riskflow.operators import events
from riskflow.operators.drift import BATCH_PAIR_KEYS
from riskflow.parallel import run_in_parallel
from riskflow.plans import drift_store, job_runner, records
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse
from riskflow.streaming.runner import run_stream

_RELOAD_OUTCOME = """CASE
    WHEN fault IS NOT NULL THEN 'malformed'
    WHEN NOT for_scoring THEN 'ignored'
    WHEN coalesce(champion.model_path, '') = '' THEN 'failed'
    ELSE 'reloaded'
END AS outcome"""

_RETRAINING_DECISION = """CASE
    WHEN batch_id IS NULL THEN 'malformed'
    WHEN reference_batch_id IS NULL THEN 'no_champion'
    WHEN batch_id = reference_batch_id THEN 'same_batch'
    WHEN degraded IS NULL THEN 'failed'
    WHEN degraded THEN 'retrain'
    ELSE 'stable'
END AS decision"""


def _read_messages(warehouse: Warehouse, topic: str | None = None) -> DataFrame:
    """Stream the input messages and those published by jobs, optionally filtered by ``topic``."""
    stream = warehouse.stream(tables.BROKER_MESSAGES)
    return stream.filter(col("queue_name") == topic) if topic else stream


def _quarantine_messages(
    warehouse: Warehouse, consumer: str, messages: DataFrame, faults: int
) -> None:
    if faults:
        invalid_messages = messages.filter("fault IS NOT NULL").withColumn(
            "consumer", lit(consumer)
        )
        warehouse.insert(tables.QUARANTINED_MESSAGES, invalid_messages)


def route_messages_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None
) -> DataFrame:
    """Decode messages from all queues into a single typed table partitioned by topic."""
    warehouse = Warehouse(spark, input_dir, output_dir)

    def process_batch(messages: DataFrame) -> None:
        new_messages = warehouse.unseen(tables.ROUTED_EVENTS, messages)
        decoded, metrics = checkpoint_with_metrics(
            events.decode(new_messages), faults=count("fault")
        )
        _quarantine_messages(warehouse, "router", decoded, metrics["faults"])
        is_valid = isnull("fault")
        fields = {name: when(is_valid, col(name)) for name in events.FIELDS}
        topic = when(is_valid, col("queue_name")).otherwise("quarantine")
        warehouse.append(
            tables.ROUTED_EVENTS, decoded.withColumns(fields | {"route": topic})
        )

    run_stream(warehouse, "router", _read_messages(warehouse), process_batch, interval)
    return warehouse.written(tables.ROUTED_EVENTS)


def model_reload_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None
) -> DataFrame:
    """Track the active model. A deploy event only triggers a reload; the registry determines which model to load."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    history = records.ChampionHistory(warehouse)

    def process_batch(messages: DataFrame) -> None:
        decoded = events.decode(
            warehouse.unseen(tables.MODEL_RELOADS, messages), ["service"]
        )
        version_expr = (
            "IF(outcome = 'reloaded', champion.model_version, NULL) AS loaded_version"
        )
        with_champion = history.reigns().attach(decoded, "enqueued_at", "message_id")
        reload_events = with_champion.selectExpr("*", _RELOAD_OUTCOME, version_expr)
        reload_events, metrics = checkpoint_with_metrics(
            reload_events, faults=count("fault")
        )
        _quarantine_messages(
            warehouse, "model_reload", reload_events, metrics["faults"]
        )
        successful_reloads = reload_events.filter("outcome = 'reloaded'").select(
            lit(events.SCORING_SERVICE).alias("service"),
            col("loaded_version").alias("model_version"),
            "message_id",
            col("enqueued_at").alias("loaded_at"),
        )
        latest = F.max(struct("loaded_at", "message_id", "model_version")).alias(
            "latest"
        )
        active = (
            successful_reloads.unionByName(warehouse.written(tables.ACTIVE_MODEL))
            .groupBy("service")
            .agg(latest)
        )
        warehouse.append(tables.ACTIVE_MODEL, active.select("service", "latest.*"))
        warehouse.append(tables.MODEL_RELOADS, reload_events)

    run_stream(
        warehouse,
        "model_reload",
        _read_messages(warehouse, "model_deployed"),
        process_batch,
        interval,
    )
    active = warehouse.written(tables.ACTIVE_MODEL).first()
    reloads = warehouse.written(tables.MODEL_RELOADS).drop("enqueued_at")
    return reloads.withColumn(
        "is_active", col("message_id").eqNullSafe(active and active.message_id)
    )


def auto_retraining_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None
) -> DataFrame:
    """Queue retraining when an ingested batch drifts from the training batch of the champion as of event time."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    history = records.ChampionHistory(warehouse)

    def process_batch(messages: DataFrame) -> None:
        decoded = events.decode(
            warehouse.unseen(tables.RETRAINING_DECISIONS, messages), ["batch_id"]
        )
        reference_expr = "champion.training_batch_id AS reference_batch_id"
        ingest_events = (
            history.reigns()
            .attach(decoded, "enqueued_at", "message_id")
            .selectExpr("*", reference_expr)
        )
        ingest_events, metrics = checkpoint_with_metrics(
            ingest_events, messages=count("*")
        )
        if not metrics["messages"]:
            return
        pairs = (
            ingest_events.filter("batch_id != reference_batch_id")
            .select(*BATCH_PAIR_KEYS)
            .distinct()
        )
        for key in BATCH_PAIR_KEYS:
            pairs = pairs.join(
                warehouse.read(tables.BATCH_METADATA).select("batch_id").toDF(key),
                key,
                "left_semi",
            )
        with_drift = drift_store.check_pairs(warehouse, pairs).attach(
            ingest_events, "left", salt_by="message_id"
        )
        fault = expr("IF(decision = 'failed', 'batches_cannot_be_compared', fault)")
        decisions = with_drift.selectExpr("*", _RETRAINING_DECISION).withColumn(
            "fault", fault
        )
        has_drifted = col("decision") == "retrain"
        decisions, metrics = checkpoint_with_metrics(
            decisions, faults=count("fault"), drifted=count_if(has_drifted)
        )
        steps = [
            lambda: _quarantine_messages(
                warehouse, "auto_retraining", decisions, metrics["faults"]
            )
        ]
        if metrics["drifted"]:
            steps.append(
                lambda: job_runner.queue_retraining(
                    warehouse, decisions.filter(has_drifted)
                )
            )
        run_in_parallel(spark, *steps)
        warehouse.append(tables.RETRAINING_DECISIONS, decisions)

    run_stream(
        warehouse,
        "auto_retraining",
        _read_messages(warehouse, "data_ingested"),
        process_batch,
        interval,
    )
    return warehouse.written(tables.RETRAINING_DECISIONS).drop("enqueued_at")
