"""Pure-Python, row-by-row reference implementation of the platform's rules, used to verify the Spark jobs."""

import json
import math
import re
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

from tests.platform_data import HEADER, REQUEST_FIELDS

REQUIRED_COLUMNS = HEADER.split(",")
TEXT_COLUMNS = ["type", "nameOrig", "nameDest"]
FLAG_COLUMNS = ["isFraud", "isFlaggedFraud"]
NUMERIC_COLUMNS = [
    name for name in REQUIRED_COLUMNS if name not in TEXT_COLUMNS + FLAG_COLUMNS
]
NA_VALUES = {
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
}


def group_rows(rows: list[dict], key: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def read_csv(text: str) -> list[list[str] | None]:
    """Parse CSV text into records character by character; a record with an unterminated quote is ``None``."""
    text = text.removeprefix("\ufeff")
    records = []
    cells = [""]
    state = "new line"
    position = 0
    while position < len(text):
        char = text[position]
        lookahead = text[position : position + 2]
        position += 1
        if state == "quoted":
            if char == '"' and lookahead != '""':
                state = "plain"
            else:
                cells[-1] += char
                position += lookahead == '""'
        elif char in "\r\n":
            records += [cells] if state != "new line" else []
            cells, state = [""], "new line"
        elif char == ",":
            cells, state = [*cells, ""], "new cell"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            cells[-1], state = cells[-1] + char, "plain"
    return records + {"new line": [], "quoted": [None]}.get(state, [cells])


def read_required_columns(text: str) -> dict[str, list[str]] | None:
    """Return the values of each required column present in the header, or ``None`` if the CSV is unreadable."""
    records = read_csv(text)
    if not records or None in records or max(map(len, records)) > len(records[0]):
        return None
    header, *rows = records
    padded_rows = [row + [""] * len(header) for row in rows]
    return {
        name: [row[header.index(name)] for row in padded_rows]
        for name in REQUIRED_COLUMNS
        if name in header
    }


def cell_kind(cell: str) -> str:
    if cell in NA_VALUES:
        return "missing"
    if re.fullmatch(
        r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)",
        cell.strip(" "),
        re.ASCII | re.IGNORECASE,
    ):
        return "number"
    return "boolean" if cell.lower() in ("true", "false") else "text"


def infer_column_type(cells: list[str]) -> str:
    cell_types = set(map(cell_kind, cells)) - {"missing"}
    return (
        "empty"
        if not cell_types
        else cell_types.pop() if len(cell_types) == 1 else "text"
    )


def has_type_mismatch(column_name: str, cells: list[str]) -> bool:
    column_type = infer_column_type(cells)
    if column_name in FLAG_COLUMNS and column_type == "number":
        return any(float(cell) not in (0, 1) for cell in cells if cell not in NA_VALUES)
    return (column_type == "text") != (column_name in TEXT_COLUMNS)


def upload_verdict(upload: dict) -> dict:
    def build_result(
        verdict: str, invalid_columns: list[str] | None = None, row_count: int = 0
    ) -> dict:
        joined_columns = invalid_columns and ", ".join(invalid_columns)
        return {
            "upload_id": upload["upload_id"],
            "verdict": verdict,
            "bad_columns": joined_columns,
            "rows_count": row_count,
        }

    columns = read_required_columns(upload["csv_text"])
    if not (upload["file_name"] or "").lower().endswith(".csv"):
        return build_result("not_csv")
    if columns is None:
        return build_result("unreadable")
    if missing_columns := [name for name in REQUIRED_COLUMNS if name not in columns]:
        return build_result("missing_columns", missing_columns)
    if not (row_count := len(columns["step"])):
        return build_result("no_rows")
    if empty_columns := [
        name for name in REQUIRED_COLUMNS if infer_column_type(columns[name]) == "empty"
    ]:
        return build_result("empty_columns", empty_columns, row_count)
    if mistyped_columns := [
        name
        for name in NUMERIC_COLUMNS + TEXT_COLUMNS + FLAG_COLUMNS
        if has_type_mismatch(name, columns[name])
    ]:
        return build_result("bad_types", mistyped_columns, row_count)
    return build_result("valid", None, row_count)


def is_accepted(upload: dict) -> bool:
    has_source_metadata = (upload["client_id"] or "").strip(" ") and upload[
        "dataset_version"
    ]
    return bool(has_source_metadata) and upload_verdict(upload)["verdict"] == "valid"


def json_object(text: str | None) -> dict | None:
    def reject_constant(name: str):
        raise ValueError(name)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_json_number(value) -> float | None:
    return float(value) if type(value) in (int, float) else None


def parse_json_identifier(value) -> int | None:
    if type(value) is int or (isinstance(value, str) and re.fullmatch("[0-9]+", value)):
        return int(value) if -(2**63) <= int(value) < 2**63 else None
    return None


def parse_request_value(field_name: str, value):
    if field_name == "type":
        return value if isinstance(value, str) else None
    is_integer_field = field_name in ("step", "isFlaggedFraud")
    pattern = (
        r"[0-9]+(\.[0-9]+)?"
        if is_integer_field
        else r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    )
    if isinstance(value, str) and re.fullmatch(f" *[+-]?{pattern} *", value):
        value = Fraction(value) if is_integer_field else float(value)
    if not isinstance(value, (int, float, Fraction)) or not math.isfinite(value):
        return None
    if is_integer_field:
        return int(value) if value == int(value) and -(2**63) <= value < 2**63 else None
    return float(value)


def request_verdict(request: dict) -> dict:
    body = json_object(request["body"])
    values = {
        name: parse_request_value(name, (body or {}).get(name))
        for name in REQUEST_FIELDS
    }
    invalid_fields = [name for name, value in values.items() if value is None]
    return {
        "request_id": request["request_id"],
        "verdict": (
            "not_object" if body is None else "invalid" if invalid_fields else "valid"
        ),
        "bad_fields": (
            ", ".join(invalid_fields) if invalid_fields and body is not None else None
        ),
        **{
            name.lower(): None if invalid_fields else value
            for name, value in values.items()
        },
    }


def get_champion_at(models: list[dict], as_of=None) -> dict | None:
    candidates = [
        m
        for m in models
        if not math.isnan(m["primary_metric"])
        and (as_of is None or m["created_at"] <= as_of)
    ]
    return min(
        candidates,
        key=lambda m: (-m["primary_metric"], m["created_at"], m["model_id"]),
        default=None,
    )


def get_latest_batch(catalog: list[dict], version: str | None) -> dict | None:
    candidates = [
        b
        for b in catalog
        if b["status"] == "uploaded" and version in (None, "", b["dataset_version"])
    ]
    return max(candidates, key=lambda b: (b["created_at"], b["batch_id"]), default=None)


def is_ready(rows: list[dict]) -> bool:
    label_counts = Counter(row["isfraud"] for row in rows)
    return set(label_counts) == {0, 1} and min(label_counts.values()) >= 3


def compute_validation_quotas(
    rows: int, fraud_count: int, validation_fraction: Fraction = Fraction(1, 5)
) -> tuple[int, int]:
    """Return the row count and fraud count for the validation split."""
    validation_size = math.ceil(rows * validation_fraction)
    return validation_size, math.floor(
        Fraction(fraud_count * validation_size, rows) + Fraction(1, 2)
    )


def numeric_features(row: dict) -> list[float | None]:
    columns = [
        "step",
        "amount",
        "oldbalanceorg",
        "newbalanceorig",
        "oldbalancedest",
        "newbalancedest",
        "isflaggedfraud",
    ]
    raw_features = _, amount, old_orig, new_orig, old_dest, new_dest, _ = [
        math.nan if row[name] is None else float(row[name]) for name in columns
    ]
    derived_features = [
        old_orig - new_orig,
        new_dest - old_dest,
        old_orig - amount - new_orig,
        old_dest + amount - new_dest,
    ]
    return [
        value if math.isfinite(value) else None
        for value in raw_features + derived_features
    ]


class Encoder:
    def __init__(self, rows: list[dict]):
        columns = [
            [value for value in column if value is not None]
            for column in zip(*map(numeric_features, rows))
        ]
        self.medians = [
            statistics.median(column) if column else None for column in columns
        ]
        type_counts = Counter(row["type"] for row in rows if row["type"] is not None)
        self.types = sorted(type_counts)
        self.frequent_type = max(self.types, key=type_counts.get, default=None)

    def _kept(self, row: dict) -> list[tuple[float | None, float]]:
        return [
            pair
            for pair in zip(numeric_features(row), self.medians)
            if pair[1] is not None
        ]

    def encode(self, row: dict) -> list[float]:
        transaction_type = self.frequent_type if row["type"] is None else row["type"]
        imputed_features = [
            median if value is None else value for value, median in self._kept(row)
        ]
        return imputed_features + [
            float(transaction_type == category) for category in self.types
        ]

    def imputed_count(self, row: dict) -> int:
        return sum(value is None for value, _ in self._kept(row)) + bool(
            row["type"] is None and self.types
        )


def average_precision(scores: list[float], labels: list[int]) -> float:
    precisions = [
        statistics.mean(
            label for score, label in zip(scores, labels) if score >= threshold
        )
        for threshold, is_fraud in zip(scores, labels)
        if is_fraud
    ]
    return statistics.mean(precisions)
