"""Tests for CSV validation and parsing against a character-by-character reference parser.

All files are synthetic, and many are deliberately malformed.
"""

import random
from collections import Counter

import pytest

from riskflow.plans import ingestion
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse
from tests import plain
from tests.platform_data import HEADER, timestamp_at, make_upload, write_platform
from tests.support import assert_same_rows, index_by_key, read_input_rows

ROW = "1,PAYMENT,9.5,C1,10,0.5,M2,0,9.5,0,0"
EDGE_CASE_CELLS = [
    "",
    "NA",
    "n/a",
    "#N/A N/A",
    " NA",
    "na",
    " 2 ",
    "\t2",
    "1e5",
    "+5",
    "1.",
    ".5",
    ".",
    "1e",
    "-0.0",
    "1.0",
    "2",
    "inf",
    "-Infinity",
    "+INF",
    "1e999",
    "12d",
    "1f",
    "0x1F",
    "1_000",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "True",
    "FALSE",
    " true",
    '"1"',
    '""',
    '"NA"',
    '"a,b"',
    '"two\nlines"',
    '"cr\r\nlf"',
    '"say ""hi"""',
    'in"side',
    '"after"ward',
    "back\\",
    '"back\\"',
    "lone\rcr",
    "送金",
]


def make_csv_with_cells(**columns: list[str]) -> str:
    rows = [
        dict(zip(plain.REQUIRED_COLUMNS, ROW.split(","))) | dict(zip(columns, cells))
        for cells in zip(*columns.values())
    ]
    return "\n".join([HEADER, *(",".join(row.values()) for row in rows)])


VERDICT_CASES = [
    ("", "unreadable", None, 0),
    ("\ufeff\r\n\n", "unreadable", None, 0),
    (f"{HEADER}\n{ROW},extra", "unreadable", None, 0),
    (f'{HEADER}\n{ROW}\n"open', "unreadable", None, 0),
    (
        HEADER.replace("step", "Step").replace(",isFraud", ""),
        "missing_columns",
        "step, isFraud",
        0,
    ),
    (HEADER, "no_rows", None, 0),
    (
        f"{HEADER}\n1,PAYMENT,2,C1,3,4,M1,5,6",
        "empty_columns",
        "isFraud, isFlaggedFraud",
        1,
    ),
    (
        make_csv_with_cells(amount=["null", "<NA>"], step=["x", "1"]),
        "empty_columns",
        "amount",
        2,
    ),
    (
        make_csv_with_cells(isFraud=["2", "1"], type=["1", "2"], amount=["1d", "2"]),
        "bad_types",
        "amount, type, isFraud",
        2,
    ),
    (
        make_csv_with_cells(isFraud=["True", "1"], nameDest=["true", "NA"]),
        "bad_types",
        "nameDest, isFraud",
        2,
    ),
    (
        make_csv_with_cells(
            isFraud=["TRUE", "false"], amount=["True", ""], type=["True", "1"]
        ),
        "valid",
        None,
        2,
    ),
    (f"\ufeff\r\n{HEADER},step\r\n\r\n{ROW},x\r\n{ROW}\r\n", "valid", None, 2),
    (f"{HEADER}\r{ROW}\r\r{ROW}", "valid", None, 2),
    (make_csv_with_cells(type=['"' + 'x"",\n' * 50_000 + '"']), "valid", None, 1),
]


def generate_random_csv(rng: random.Random) -> str:
    defaults = dict(zip(plain.REQUIRED_COLUMNS, ROW.split(",")))
    extra_columns = rng.choices(["note", "", "step"], k=rng.randrange(3))
    columns = (
        rng.sample(plain.REQUIRED_COLUMNS, rng.choice([11] * 9 + [9])) + extra_columns
    )
    edge_cases = {
        name: rng.sample(EDGE_CASE_CELLS, 2)
        for name in rng.sample(columns, rng.randrange(4))
    }
    lines = [",".join(f'"{name}"' if rng.random() < 0.05 else name for name in columns)]
    for _ in range(rng.randrange(6)):
        cells = [
            rng.choice(edge_cases.get(name, [defaults.get(name, "x")]))
            for name in columns
        ]
        line = ",".join(cells)
        lines.append(
            rng.choice(
                [line] * 40
                + ["", " ", '""', ",".join(cells[:4]), line + ",", line + '\n"']
            )
        )
    prefix = rng.choice(["", "", "\N{ZERO WIDTH NO-BREAK SPACE}", "\n"])
    line_break = rng.choice(["\n", "\r\n"])
    return prefix + line_break.join(lines) + rng.choice(["", "\n", "\r\n"])


@pytest.fixture(scope="module", params=["random", "sample"])
def folder(request, tmp_path_factory, sample_dir) -> str:
    if request.param == "sample":
        return sample_dir
    rng = random.Random(3)
    fuzz_inputs = [
        "".join(rng.choices(['"', ",", "\n", "\r", "step", "1"], k=rng.randrange(9)))
        for _ in range(300)
    ]
    uploads = [
        make_upload(
            upload_id,
            csv_text,
            file_name=rng.choice(["a.csv"] * 20 + ["A.CSV", "a.csv\n", "a.txt", None]),
            client_id=rng.choice([None, " ", " a b ", "a_b", "A"]),
            received_at=timestamp_at(rng.randrange(24, 32)),
        )
        for upload_id, csv_text in enumerate(
            [generate_random_csv(rng) for _ in range(900)] + fuzz_inputs
        )
    ]
    return write_platform(tmp_path_factory.mktemp("uploads"), csv_uploads=uploads)


def read_upload_columns(input_dir: str) -> list[tuple[int, str, list[str]]]:
    return [
        (upload["upload_id"], name, cells)
        for upload in read_input_rows(input_dir, "csv_uploads")
        for name, cells in (
            plain.read_required_columns(upload["csv_text"]) or {}
        ).items()
    ]


def test_validation_reports_first_failing_check(spark, tmp_path, output_dir):
    input_dir = write_platform(
        tmp_path,
        csv_uploads=[
            make_upload(upload_id, case[0])
            for upload_id, case in enumerate(VERDICT_CASES)
        ],
    )
    for _ in range(2):
        results = index_by_key(
            ingestion.validate_uploads(spark, input_dir, output_dir), "upload_id"
        )
        assert [
            tuple(results[upload_id].values())[1:] for upload_id in sorted(results)
        ] == [case[1:] for case in VERDICT_CASES]
    stored_results = index_by_key(
        Warehouse(spark, input_dir, output_dir).written(tables.UPLOAD_VERDICTS),
        "upload_id",
    )
    assert (
        stored_results[4]["message"]
        == "The header lacks required columns: step, isFraud."
    )


def test_validation_results_match_reference(spark, folder):
    expected = map(plain.upload_verdict, read_input_rows(folder, "csv_uploads"))
    assert_same_rows(ingestion.validate_uploads(spark, folder), expected)


def test_parsed_rows_match_reference(spark, folder):
    def parse_cell(column_name: str, cell: str):
        if cell in plain.NA_VALUES:
            return None
        if column_name in plain.TEXT_COLUMNS:
            return cell
        number = float({"true": 1, "false": 0}.get(cell.lower(), cell))
        return int(number) if column_name in plain.FLAG_COLUMNS else number

    expected = [
        {"upload_id": upload["upload_id"], "row_no": row_no}
        | {
            name.lower(): parse_cell(name, cell)
            for name, cell in zip(plain.REQUIRED_COLUMNS, cells)
        }
        for upload in read_input_rows(folder, "csv_uploads")
        if plain.upload_verdict(upload)["verdict"] == "valid"
        for row_no, cells in enumerate(
            zip(*plain.read_required_columns(upload["csv_text"]).values()), 1
        )
    ]
    assert_same_rows(ingestion.parse_upload_rows(spark, folder), expected)


def test_column_profile_matches_reference(spark, folder):
    expected = [
        {
            "upload_id": upload_id,
            "column_name": name,
            "inferred_kind": plain.infer_column_type(cells),
        }
        | {
            f"{cell_type}_cells": sum(
                plain.cell_kind(cell) == cell_type for cell in cells
            )
            for cell_type in ("missing", "number", "boolean", "text")
        }
        for upload_id, name, cells in read_upload_columns(folder)
    ]
    assert_same_rows(ingestion.upload_column_profile(spark, folder), expected)


def test_invalid_cells_match_reference(spark, folder):
    def get_cell_error(column_name: str, cell: str) -> str | None:
        if plain.cell_kind(cell) == "number":
            return (
                "not_binary"
                if column_name in plain.FLAG_COLUMNS and float(cell) not in (0, 1)
                else None
            )
        return None if cell in plain.NA_VALUES else "not_number"

    expected = [
        {
            "upload_id": upload_id,
            "row_no": row_no,
            "column_name": name,
            "cell_text": cell,
            "problem": error,
        }
        for upload_id, name, cells in read_upload_columns(folder)
        if name not in plain.TEXT_COLUMNS
        and plain.infer_column_type(cells) != "boolean"
        for row_no, cell in enumerate(cells, 1)
        if (error := get_cell_error(name, cell))
    ]
    assert expected
    assert_same_rows(ingestion.upload_bad_cells(spark, folder), expected)


def test_header_check_matches_reference(spark, folder):
    def check_header(upload: dict) -> dict:
        header = next(iter(plain.read_csv(upload["csv_text"])), None) or []
        missing_columns = [
            name for name in plain.REQUIRED_COLUMNS if name not in header
        ]
        return {
            "upload_id": upload["upload_id"],
            "missing_for_ingest": missing_columns,
            "missing_for_training": sorted(
                set(missing_columns) - {"nameOrig", "nameDest"}
            ),
            "missing_for_monitoring": [
                name
                for name in plain.NUMERIC_COLUMNS + plain.FLAG_COLUMNS[::-1]
                if name in missing_columns
            ],
            "extra_columns": [
                name
                for name in dict.fromkeys(header)
                if name not in plain.REQUIRED_COLUMNS
            ],
            "has_repeated_name": len(set(header)) < len(header),
        }

    assert_same_rows(
        ingestion.upload_header_check(spark, folder),
        map(check_header, read_input_rows(folder, "csv_uploads")),
    )


def test_client_report_matches_reference(spark, folder):
    def get_group_key(upload: dict) -> tuple:
        return (upload["client_id"] or "").strip(" ").replace(" ", "_"), upload[
            "received_at"
        ].date().replace(day=1)

    results = [
        plain.upload_verdict(upload) | {"group": get_group_key(upload)}
        for upload in read_input_rows(folder, "csv_uploads")
    ]
    expected = []
    for (client, month), uploads in plain.group_rows(results, "group").items():
        error_counts = Counter(
            upload["verdict"] for upload in uploads if upload["verdict"] != "valid"
        )
        expected.append(
            {
                "client_key": client,
                "month_start": month,
                "uploads": len(uploads),
                "valid_files": len(uploads) - error_counts.total(),
                "valid_rows": sum(
                    upload["rows_count"]
                    for upload in uploads
                    if upload["verdict"] == "valid"
                ),
                "rejected_share": error_counts.total() / len(uploads),
                "top_fault": max(
                    sorted(error_counts), key=error_counts.get, default=None
                ),
            }
        )
    assert_same_rows(ingestion.client_ingest_report(spark, folder), expected)
