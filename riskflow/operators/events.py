"""Build and decode platform event messages, and find those that were never sent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from riskflow.frames import union_all, with_costly_columns
from riskflow.functions.addresses import generate_content_id
from riskflow.functions.strict_json import (
    as_identifier,
    as_number,
    as_text,
    parse_object_fields,
    get_field_token,
)

SCORING_SERVICE = "inference-service"

# Payload fields for each queue, in addition to event_type.
TOPICS = {
    "data_ingested": ("batch_id", "dataset_version", "client_id"),
    "training_requested": ("batch_id", "dataset_version", "job_id"),
    "retraining_requested": ("batch_id", "dataset_version", "job_id", "reason"),
    "training_completed": ("model_version", "run_id", "primary_metric", "job_id"),
    "model_deployed": (
        "model_version",
        "service",
        "primary_metric",
        "model_path",
        "run_id",
    ),
}

# Parser for each field that consumers read.
FIELDS = {
    "batch_id": as_identifier,
    "dataset_version": as_text,
    "client_id": as_text,
    "job_id": as_text,
    "model_version": as_text,
    "run_id": as_text,
    "service": as_text,
    "reason": as_text,
    "primary_metric": as_number,
}


def build_messages(
    df: DataFrame,
    topic: str,
    *passthrough_columns: str,
    at: str | None = None,
    without: Sequence[str] = ()
) -> DataFrame:
    """Build one ``topic`` message per row from the columns matching the topic's fields. Null fields are serialized.

    ``enqueued_at`` comes from the column named by ``at``, defaulting to the current timestamp.
    """
    payload = struct(
        lit(topic).alias("event_type"),
        *(name for name in TOPICS[topic] if name not in without),
    )
    messages = df.select(
        *passthrough_columns,
        lit(topic).alias("queue_name"),
        (col(at) if at else current_timestamp()).alias("enqueued_at"),
        to_json(payload, {"ignoreNullFields": "false"}).alias("body"),
    )
    return messages.withColumn("message_id", generate_content_id("body"))


def decode(
    raw_messages: DataFrame, field_names: Sequence[str] = tuple(FIELDS)
) -> DataFrame:
    """Parse ``batch_id``, ``service`` and ``field_names`` into typed columns, and set ``fault`` for invalid messages.

    ``for_scoring`` is true if the message targets the scoring service, which is the default when no service is specified.
    """
    tokens = {
        name: get_field_token(col("fields"), name)
        for name in ("batch_id", "service", *field_names)
    }
    parsed = with_costly_columns(
        raw_messages, {"fields": parse_object_fields(col("body"), tokens)}
    )
    typed = parsed.withColumns(
        {name: FIELDS[name](token) for name, token in tokens.items()}
    )
    error_code = (
        when(~col("queue_name").isin(*TOPICS), "unknown_queue")
        .when(isnull("fields"), "not_a_json_object")
        .when(
            expr("queue_name = 'data_ingested' AND batch_id IS NULL"),
            "no_usable_batch_id",
        )
    )
    for_scoring = tokens["service"].isNull() | col("service").eqNullSafe(
        SCORING_SERVICE
    )
    return typed.withColumns({"fault": error_code, "for_scoring": for_scoring}).drop(
        "fields"
    )


def find_missing_messages(
    batches: DataFrame, jobs: DataFrame, sent_messages: DataFrame
) -> DataFrame:
    """Return expected batch and job messages that were never sent, with the batch or job ID in ``subject``.

    Messages are rebuilt from the catalog and job table, which don't record the retraining reason or model metric.
    """
    batches = batches.withColumn("subject", col("batch_id").cast("string"))
    jobs = jobs.withColumn("subject", col("job_id"))
    dispatched_jobs = jobs.filter("task_id IS NOT NULL")
    sources_by_topic = {
        "data_ingested": (batches, "created_at"),
        "training_requested": (
            dispatched_jobs.filter("NOT job_type <=> 'retraining'"),
            "created_at",
        ),
        "retraining_requested": (
            dispatched_jobs.filter("job_type = 'retraining'"),
            "created_at",
        ),
        "training_completed": (jobs.filter("status = 'completed'"), "finished_at"),
    }
    expected_messages = union_all(
        build_messages(
            source_df,
            topic,
            "subject",
            at=timestamp_column,
            without=("reason", "primary_metric"),
        )
        for topic, (source_df, timestamp_column) in sources_by_topic.items()
    )
    sent_keys = decode(sent_messages, ["job_id"]).selectExpr(
        "queue_name",
        "IF(queue_name = 'data_ingested', string(batch_id), job_id) AS subject",
    )
    return expected_messages.join(
        sent_keys.distinct(), ["queue_name", "subject"], "left_anti"
    )
