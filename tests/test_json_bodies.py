"""Tests comparing JSON handling against Python's parser. Payloads are synthetic and deliberately corrupted."""

import json
import random

from pyspark.sql.functions import col

from riskflow.functions import strict_json
from riskflow.operators import requests
from riskflow.plans import audits, jobs_sql, serving
from riskflow.sources.warehouse import Warehouse
from tests import plain
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_deduplicated_rows,
    read_input_rows,
    collect_rows,
    run_sql,
    read_published_events,
)

DEFAULTS = {
    "loss_function": "Logloss",
    "eval_metric": "AUC",
    "bootstrap_type": "Bernoulli",
    "iterations": 300,
    "learning_rate": 0.1,
    "depth": 5,
    "l2_leaf_reg": 3,
    "subsample": 0.8,
    "random_strength": 1,
    "random_seed": 42,
    "verbose": False,
    "allow_writing_files": False,
}


def generate_mutated_json() -> list[str]:
    rng = random.Random(11)
    tokens = [
        *'{}[]",:\\ \n\t~$1e-.',
        "null",
        "NaN",
        "'",
        "\x00",
        "\ufeff",
        '{"end":1}',
        "]}",
        '"unparsed":1',
        "/**/",
    ]
    payloads = [
        '{},{"end":1}]}',
        '{}],"items":[{}',
        '{"a":"' + '\\"' * 200_000,
        '{"a":"' + "\\n" * 200_000 + '"}',
    ]
    for _ in range(20_000):
        fragments = list('{"a": "x\\"y", "b": [1, {"c": "~"}], "a": "$1", "n": -1.5e3}')
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(fragments) + 1)
            fragments[position : position + rng.randrange(3)] = rng.choices(
                tokens, k=rng.randrange(2)
            )
        payloads.append("".join(fragments))
    return payloads


def test_parses_only_well_formed_json_objects(spark):
    payloads = generate_mutated_json()
    fields = strict_json.parse_object_fields(col("text"), ["a", "n"])
    parsed_df = spark.createDataFrame(
        enumerate(payloads), "no int, text string"
    ).select(
        "no",
        fields.isNotNull().alias("has_fields"),
        strict_json.parse_object_entries(col("text")).isNotNull().alias("has_entries"),
        strict_json.as_text(strict_json.get_field_token(fields, "a")).alias("a"),
        strict_json.as_number(strict_json.get_field_token(fields, "n")).alias("n"),
    )
    for index, row in index_by_key(parsed_df, "no").items():
        body = plain.json_object(payloads[index])
        text = (body or {}).get("a")
        number = (body or {}).get("n")
        is_object = body is not None
        expected = [
            index,
            is_object,
            is_object,
            text if isinstance(text, str) else None,
            plain.parse_json_number(number),
        ]
        assert list(row.values()) == expected, payloads[index]


def test_predict_request_validation_matches_reference(spark, any_dir):
    expected = map(
        plain.request_verdict, read_deduplicated_rows(any_dir, "predict_requests")
    )
    assert_same_rows(serving.validate_predict_requests(spark, any_dir), expected)


def test_lost_events_are_republished_exactly_once(spark, any_dir, output_dir):
    def make_event(topic: str, subject, event_at, record: dict, *fields: str) -> dict:
        body = {"event_type": topic} | {name: record[name] for name in fields}
        return {
            "queue_name": topic,
            "subject": str(subject),
            "event_at": event_at,
            "body": body,
        }

    expected_events = [
        make_event(
            "data_ingested",
            row["batch_id"],
            row["created_at"],
            row,
            "batch_id",
            "dataset_version",
            "client_id",
        )
        for row in read_input_rows(any_dir, "batch_metadata")
        if row["status"] == "uploaded"
    ]
    for job in run_sql(any_dir, jobs_sql.JOB_STATUS_TABLE):
        if job["task_id"] is not None:
            topic = (
                "retraining_requested"
                if job["job_type"] == "retraining"
                else "training_requested"
            )
            expected_events.append(
                make_event(
                    topic,
                    job["job_id"],
                    job["created_at"],
                    job,
                    "batch_id",
                    "dataset_version",
                    "job_id",
                )
            )
        if job["status"] == "completed":
            fields = ("model_version", "run_id", "job_id")
            expected_events.append(
                make_event(
                    "training_completed",
                    job["job_id"],
                    job["finished_at"],
                    job,
                    *fields,
                )
            )
    existing_keys = []
    for message in read_input_rows(any_dir, "broker_messages"):
        body, topic = plain.json_object(message["body"]) or {}, message["queue_name"]
        batch_id = plain.parse_json_identifier(body.get("batch_id"))
        existing_keys.append(
            (topic, str(batch_id) if topic == "data_ingested" else body.get("job_id"))
        )
    lost_events = [
        event
        for event in expected_events
        if (event["queue_name"], event["subject"]) not in existing_keys
    ]

    republished_rows = collect_rows(
        audits.republish_lost_events(spark, any_dir, output_dir)
    )
    assert_same_rows(
        [row | {"body": json.loads(row["body"])} for row in republished_rows],
        lost_events,
    )
    assert audits.republish_lost_events(spark, any_dir, output_dir).isEmpty()
    topic = lost_events[0]["queue_name"]
    published_bodies = read_published_events(
        Warehouse(spark, any_dir, output_dir), topic
    )
    assert_same_rows(
        published_bodies,
        [event["body"] for event in lost_events if event["queue_name"] == topic],
    )


def test_amounts_accept_more_string_formats_than_integers(spark):
    numeric_strings = ["7.", ".5", "1e2", "1E2", " 7.0 ", "\t7", "1e999", "inf"]
    bodies = [
        dict.fromkeys(requests.FIELDS, "1") | {name: text}
        for name in ("amount", "step")
        for text in numeric_strings
    ]
    raw_df = spark.createDataFrame(
        list(enumerate(map(json.dumps, bodies))), "no int, body string"
    )
    validated_rows = requests.validate(raw_df).orderBy("no").collect()
    assert [row.amount for row in validated_rows[:8]] == [
        7,
        0.5,
        100,
        100,
        7,
        None,
        None,
        None,
    ]
    assert [row.step for row in validated_rows[8:]] == [
        None,
        None,
        None,
        None,
        7,
        None,
        None,
        None,
    ]
