"""Builders for test input directories. All clients, accounts, files and messages are synthetic."""

import json
import math
import random
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskflow.sources import tables

INPUT_TABLES = {
    table.name: table
    for table in (
        tables.CSV_UPLOADS,
        tables.BATCH_METADATA,
        tables.BATCH_ROWS,
        tables.WORK_REQUESTS,
        tables.JOB_UPDATES,
        tables.MODEL_REGISTRY,
        tables.RUN_LOGS,
        tables.MODEL_SCORES,
        tables.PREDICT_REQUESTS,
        tables.API_REQUESTS,
        tables.BROKER_MESSAGES,
        tables.STORED_OBJECTS,
    )
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
HEADER = (
    "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,"
    "isFlaggedFraud"
)
REQUEST_FIELDS = [
    name
    for name in HEADER.split(",")
    if name not in ("nameOrig", "nameDest", "isFraud")
]
NAN, INF = math.nan, math.inf
EDGE_CASE_URIS = ("s3://raw-data/", "S3://a/b", "s3:///b", "s3://a/b\n/")
EDGE_CASE_SCORES = (None, NAN, INF, -0.0, 0.0, 0.06, 0.5, 1.5)


def timestamp_at(hours: float) -> datetime:
    """Return a timestamp offset by `hours` from a base time just before a week and month boundary."""
    return datetime(2025, 3, 30, 20, tzinfo=UTC) + timedelta(hours=hours)


def add_file(input_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to an input table atomically, as a running stream requires. Missing columns are null."""
    columns = [column.split() for column in INPUT_TABLES[table_name].schema.split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])
    table_dir = Path(input_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_platform(input_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables and return their directory. Tables not given in `rows` are empty."""
    for table_name in INPUT_TABLES:
        add_file(input_dir, table_name, rows.get(table_name, []))
    return str(input_dir)


def make_transaction(rng: random.Random, is_fraud: bool, scale: float = 1.0) -> dict:
    """Generate a random transaction. Most fraudulent transactions empty the origin account."""
    orig_balance = round(rng.uniform(100, 1000), 2)
    amount = (
        orig_balance
        if rng.random() < (0.9 if is_fraud else 0.02)
        else round(rng.uniform(1, 100) * scale, 2)
    )
    dest_balance = round(rng.uniform(0, 1000) * scale, 2)
    return {
        "step": rng.randint(1, 11),
        "type": rng.choice(
            ["TRANSFER", "CASH_OUT"]
            if is_fraud
            else ["TRANSFER", "CASH_OUT", "PAYMENT", "DEBIT"]
        ),
        "amount": amount,
        "nameorig": f"C{rng.randrange(999)}",
        "oldbalanceorg": orig_balance,
        "newbalanceorig": round(orig_balance - amount, 2),
        "namedest": f"M{rng.randrange(999)}",
        "oldbalancedest": dest_balance,
        "newbalancedest": round(dest_balance + amount, 2),
        "isfraud": int(is_fraud),
        "isflaggedfraud": 0,
    }


def make_batch(
    batch_id: int,
    row_count: int,
    fraud_count: int,
    scale: float = 1.0,
    seed: int | None = None,
) -> list[dict]:
    rng = random.Random(batch_id if seed is None else seed)
    return [
        {
            "row_id": batch_id * 100_000 + index,
            "batch_id": batch_id,
            **make_transaction(rng, index < fraud_count, scale),
        }
        for index in range(row_count)
    ]


def make_batch_with_amounts(
    batch_id: int, amounts: list[float | None], fraud_count: int = 0
) -> list[dict]:
    """Build a batch of transactions that differ only in amount and label."""
    shared_fields = {
        name: value
        for name, value in make_batch(1, 1, 0)[0].items()
        if name not in ("row_id", "batch_id", "isfraud")
    }
    return [
        row | shared_fields | {"amount": amount}
        for row, amount in zip(make_batch(batch_id, len(amounts), fraud_count), amounts)
    ]


def catalog_entry(batch_id: int, **changes) -> dict:
    return {
        "batch_id": batch_id,
        "client_id": "client",
        "dataset_version": "v1",
        "file_name": "batch.csv",
        "storage_path": f"s3://raw-data/{batch_id}.csv",
        "rows_count": 0,
        "status": "uploaded",
        "created_at": timestamp_at(batch_id),
    } | changes


def model(
    model_id: int, training_batch_id: int, primary_metric: float, **changes
) -> dict:
    version = f"v{model_id:03d}"
    return {
        "model_id": model_id,
        "model_version": version,
        "dataset_version": "v1",
        "training_batch_id": training_batch_id,
        "model_path": f"s3://models/models/{version}/model.joblib",
        "metrics_path": f"s3://models/models/{version}/metrics.json",
        "primary_metric": primary_metric,
        "created_at": timestamp_at(model_id),
    } | changes


def make_upload(upload_id: int, csv_text: str, **changes) -> dict:
    return {
        "upload_id": upload_id,
        "client_id": "client",
        "dataset_version": "v1",
        "file_name": "batch.csv",
        "received_at": timestamp_at(upload_id),
        "csv_text": csv_text,
    } | changes


def to_csv(rows: list[dict]) -> str:
    return (
        "\n".join(
            [
                HEADER,
                *(
                    ",".join(str(row[name.lower()]) for name in HEADER.split(","))
                    for row in rows
                ),
            ]
        )
        + "\n"
    )


def to_request_json(row: dict) -> str:
    return json.dumps({name: row[name.lower()] for name in REQUEST_FIELDS})


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_dirty_rows(rng: random.Random) -> list[dict]:
    rows = make_batch(1, 600, 60) + make_batch(2, 600, 60, seed=1)
    for batch_id in range(3, 31):
        use_baseline_rate = rng.random() < 0.6
        row_count = rng.choice([1, 7, 60, 200]) if not use_baseline_rate else 300
        fraud_count = (
            row_count // 10 if use_baseline_rate else rng.choice([0, 2, 3, 20])
        )
        rows += make_batch(batch_id, row_count, fraud_count, rng.choice([1, 1, 1, 0.3]))
    edge_cases = {
        "step": [None, 500],
        "type": [
            None,
            "transfer",
            " TRANSFER",
            "送金",
            "it's",
            "a\\b",
            "${x}",
            "",
            "\U0001f4b8",
            "Ａ",
        ],
        "amount": [None, NAN, INF, -0.0, -5.0],
        "oldbalancedest": [None, -INF],
        "isflaggedfraud": [None, 1],
    }
    for row in rows:
        for column, values in edge_cases.items():
            if rng.random() < 0.02:
                row[column] = rng.choice(values)
        row |= {
            5: {"oldbalancedest": None},
            6: {"isfraud": None},
            7: {"isfraud": rng.choice([0, 0, 1, 2, None])},
            8: {"amount": 50.0, "step": 0},
            9: {"type": None},
            10: {"amount": 1e9},
        }.get(row["batch_id"], {})
    return rows


def _generate_dirty_json(rng: random.Random, fields: dict) -> str | None:
    """Serialize `fields` as a JSON object, randomly corrupting individual fields or the whole payload."""
    edge_cases = [
        "null",
        "true",
        "false",
        '"7"',
        '"007"',
        '"+7.50"',
        '"7."',
        '" 7"',
        '"1e3"',
        '"-3"',
        '"٣"',
        '""',
        "7.0",
        "7.5",
        "1e2",
        "1e999",
        "-0.0",
        "9223372036854775807",
        "9223372036854775808",
        '"9223372036854775807"',
        "1e-40",
        "[1]",
        '{"a": 1, "a": 2}',
        "NaN",
        "01",
        "'7'",
        '"a\\u00e9\\n"',
        '"inference-service"',
        '"other"',
        '"true"',
        "-3",
    ]
    pairs = [(name, json.dumps(value)) for name, value in fields.items()]
    if rng.random() < 0.5:
        pairs.insert(
            rng.randrange(len(pairs) + 1),
            (rng.choice([*fields, "extra", "end"]), rng.choice(edge_cases)),
        )
    if rng.random() < 0.3:
        pairs.append((rng.choice(list(fields)), rng.choice(edge_cases)))
    if rng.random() < 0.1:
        name, value = pairs.pop(rng.randrange(len(pairs)))
        pairs += rng.choice([[], [(name.upper(), value)]])
    text = "{" + ", ".join(f'"{name}": {value}' for name, value in pairs) + "}"
    variants = [
        None,
        "",
        "null",
        "7",
        "{}",
        text[:-9],
        f"[{text}]",
        text + " x",
        text + "]",
        f"{text},{text}",
    ]
    variants.append(f" {text}\n")
    return rng.choice(variants) if rng.random() < 0.15 else text


def write_dirty_platform(input_dir: Path) -> str:
    rng = random.Random(7)
    choice = rng.choice

    def random_timestamp() -> datetime:
        return timestamp_at(rng.randrange(60) / 2)

    batch_ids = [None, *range(1, 36)]
    versions = ["v1", "V1", "v2", "é 1"]
    run_ids = [f"run{index}" for index in range(30)]
    model_versions = [f"v{index:03d}" for index in range(1, 28)]
    rows = _generate_dirty_rows(rng)
    catalog = [
        catalog_entry(
            batch_id,
            client_id=choice(["big", "big", "big", "Big", "small"]),
            dataset_version=choice(versions),
            rows_count=choice([300, 60]),
            status=choice(["uploaded"] * 9 + ["pending"]),
            created_at=random_timestamp(),
            **choice([{}] * 9 + [{"storage_path": path} for path in EDGE_CASE_URIS]),
        )
        for batch_id in [*range(1, 29), 32, 33]
    ]
    default_params = {
        "depth": 5,
        "learning_rate": 0.1,
        "l2_leaf_reg": 3,
        "verbose": False,
        "eval_metric": "AUC",
    }
    models = [
        model(
            model_id,
            rng.randint(1, 35),
            choice([NAN, round(0.5 + model_id // 2 / 40, 3), 0.6]),
            created_at=timestamp_at(2 + model_id // 3),
            run_id=choice([None, *run_ids]),
            hyperparameters=_generate_dirty_json(rng, default_params),
            **choice(
                [{}] * 5
                + [
                    {"model_path": path}
                    for path in (None, "", "s3://models/models/pending/model.joblib")
                ]
            ),
        )
        for model_id in range(1, 24)
    ] + [
        model(24, 1, 0.95, created_at=timestamp_at(20)),
        model(25, 3, 0.95, created_at=timestamp_at(20)),
    ]
    job_updates = [
        {
            "update_id": update_id,
            "job_id": f"job{rng.randrange(70)}",
            "update_kind": choice(
                [
                    "queued",
                    "queued",
                    "task_attached",
                    "running",
                    "completed",
                    "failed",
                    "paused",
                ]
            ),
            "updated_at": timestamp_at(
                rng.randrange(8) * choice([25, 27.5, 30, 600]) / 60
            ),
            "job_type": choice([None, "training", "retraining"]),
            "batch_id": choice(batch_ids),
            "dataset_version": choice([None, "", *versions]),
            "task_id": choice([None, f"task{update_id}", f"task{update_id}"]),
            "error_message": choice([None, f"error {update_id}"]),
            "model_version": choice([None, *model_versions]),
            "run_id": choice([None, "unlogged", *run_ids]),
        }
        for update_id in range(320)
    ]
    log_keys = [("metric", "roc_auc"), ("metric", "pr_auc"), ("metric", "f1_score")]
    log_keys += [("param", "batch_id"), ("param", "depth")]
    log_keys += [
        ("param", "dataset_version"),
        ("tag", "dataset_version"),
        ("tag", "run_name"),
        ("param", "roc_auc"),
    ]
    run_logs = [
        {
            "entry_id": entry_id,
            "run_id": choice(run_ids),
            "entry_kind": kind,
            "entry_key": key,
            "text_value": choice([None, "1", "1", "2", "2", "03", "4\n", "9" * 19]),
            "metric_value": choice([None, NAN, INF, 0.6, 0.6, 0.7, 0.96, 0.97, 0.98]),
            "logged_at": timestamp_at(rng.randrange(4)),
        }
        for entry_id, (kind, key) in enumerate(rng.choices(log_keys, k=700))
    ]
    scores = [
        {
            "score_id": score_id,
            "model_version": version,
            "batch_id": row["batch_id"],
            "row_id": choice([row["row_id"]] * 20 + [-1]),
            "fraud_score": choice(
                [rng.random(), round(rng.random(), 2), choice(EDGE_CASE_SCORES)]
            ),
            "isfraud": 0 if version == "v003" else choice([0, 0, 0, 1, 1, None, 2]),
            "scored_at": random_timestamp(),
        }
        for score_id, (version, row) in enumerate(
            zip(
                rng.choices(["v024", "v024", "v002", "v003", "v999"], k=1200),
                rng.choices(rows[::25], k=1200),
            )
        )
    ]
    predict_requests = [
        {
            "request_id": request_id,
            "received_at": random_timestamp(),
            "body": _generate_dirty_json(rng, json.loads(to_request_json(row))),
        }
        for request_id, row in enumerate(make_batch(99, 900, 90))
    ]
    url_paths = [
        "/predict",
        "/predict",
        "/predict/",
        "/jobs/",
        "/jobs/a/models/b/",
        "/models/jobs/x",
        "/Jobs/a",
        "/jobs/a\nb",
    ]
    api_requests = [
        {
            "request_id": request_id,
            "service": choice(["scoring", "scoring", "intake"]),
            "http_method": choice(["POST", "POST", "GET"]),
            "url_path": choice(url_paths),
            "status_code": choice([200, 200, 399, 400, 422, 500, None]),
            "duration_seconds": choice(
                [
                    rng.expovariate(5),
                    rng.expovariate(5),
                    choice([0.01, 0.1, 10.0, 11.0, NAN, INF]),
                ]
            ),
            "started_at": timestamp_at(4 + rng.randrange(-40, 40) / 480),
        }
        for request_id in range(500)
    ]
    queues = (
        ["data_ingested"] * 3
        + ["model_deployed"] * 2
        + ["training_requested", "training_completed", "stray"]
    )
    messages = [
        {
            "message_id": message_id,
            "queue_name": choice(queues),
            "enqueued_at": random_timestamp(),
            "body": _generate_dirty_json(
                rng,
                {
                    "batch_id": choice(batch_ids),
                    "job_id": f"job{message_id % 70}",
                    "service": None,
                    "primary_metric": 0.5,
                },
            ),
        }
        for message_id in range(300)
    ]
    object_keys = [("raw-data", f"{batch_id}.csv") for batch_id in range(1, 40)]
    object_keys += [("models", "models/x"), ("other", "models/x/y")]
    object_keys += [
        ("models", f"models/{version}/{file_name}")
        for version in ["pending", *model_versions]
        for file_name in ("model.joblib", "preprocessor.joblib", "metrics.json")
    ]
    objects = [
        {
            "bucket_name": bucket,
            "object_key": key,
            "size_bytes": choice([0, 5, 9, 9, 9]),
            "modified_at": random_timestamp(),
        }
        for bucket, key in object_keys
        if rng.random() < 0.9
    ]
    work_requests = [
        {
            "request_id": request_id,
            "request_kind": choice(["train", "monitor"]),
            "requested_at": timestamp_at(rng.randrange(20, 80) / 2),
            "batch_id": choice([None, choice(batch_ids)]),
            "dataset_version": choice([None, None, "", "unknown", *versions]),
            "reference_batch_id": choice(batch_ids),
            "psi_threshold": choice([None, NAN, 0.0, 0.5, 50.0]),
            "positive_rate_threshold": choice([None, NAN, 0.0, 0.5]),
        }
        for request_id in range(240)
    ]
    rows_by_table = {
        "csv_uploads": [
            make_upload(
                upload_id,
                choice(["", "é", to_csv(rows[:3])]),
                client_id=choice([None, "", "a", "A"]),
                received_at=random_timestamp(),
            )
            for upload_id in range(40)
        ],
        "batch_metadata": catalog,
        "batch_rows": rows,
        "work_requests": work_requests,
        "job_updates": _with_duplicates(rng, job_updates),
        "model_registry": models,
        "run_logs": _with_duplicates(rng, run_logs),
        "model_scores": scores,
        "predict_requests": _with_duplicates(rng, predict_requests),
        "api_requests": _with_duplicates(rng, api_requests),
        "broker_messages": _with_duplicates(rng, messages),
        "stored_objects": objects,
    }
    for table_name, table_rows in rows_by_table.items():
        shuffled = rng.sample(table_rows, len(table_rows))
        for part in range(3):
            add_file(input_dir, table_name, shuffled[part::3])
    return str(input_dir)
