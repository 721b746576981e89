"""Test helpers for reading and comparing results."""

import json
import math
import os
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_input_rows(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def read_deduplicated_rows(input_dir: str, table_name: str) -> list[dict]:
    """Read an input table and deduplicate it on its first column."""
    return list(
        {
            next(iter(row.values())): row
            for row in read_input_rows(input_dir, table_name)
        }.values()
    )


def read_published_events(warehouse: Warehouse, topic: str) -> list[dict]:
    """Return the parsed bodies of the messages that jobs published to a topic."""
    messages = collect_rows(warehouse.written(tables.BROKER_MESSAGES))
    return [
        json.loads(message["body"])
        for message in messages
        if message["queue_name"] == topic
    ]


def index_by_key(rows: DataFrame | Iterable[dict], key: str) -> dict:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_sql(input_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table().to_pylist()


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[name], right[name]) for name in left
        )
    return left == right


def _row_sort_key(row: dict) -> tuple:
    """Build a sort key with exact-valued columns first, so floating-point error cannot misalign rows."""
    values = [row[name] for name in sorted(row)]
    normalized = [
        value.timestamp() if isinstance(value, datetime) else value for value in values
    ]
    return (
        [
            repr(value)
            for value, original in zip(normalized, values)
            if not isinstance(original, (float, list, dict))
        ],
        [f"{value + 0.0:.6g}" for value in values if isinstance(value, float)],
    )


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that rows match in any order, allowing for floating-point error caused by summation order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"\ngot    {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def pairwise_auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Compute ROC-AUC by comparing the scores of every positive-negative pair."""
    scores = np.array(list(scores))
    labels = np.array(list(labels))
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def corrupt_files(directory: str | Path, pattern: str) -> None:
    """Corrupt the matching files, preserving size and mtime, so that any job that reads them fails."""
    paths = list(Path(directory).glob(pattern))
    assert paths
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(b"?" * original_stat.st_size)
        path.with_name(f".{path.name}.crc").write_bytes(
            b"crc\0\0\0\2\0" + bytes(4 * (original_stat.st_size // 512 + 1))
        )
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
