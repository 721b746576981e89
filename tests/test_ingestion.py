"""Tests for ingesting uploads as batches. All clients and files are synthetic."""

import json
from pathlib import Path

import pytest

from riskflow.plans import audits, datasets, ingestion
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse
from riskflow.streaming.arrivals import ingest_uploads_stream
from tests import plain
from tests.platform_data import (
    add_file,
    to_csv,
    timestamp_at,
    make_batch,
    catalog_entry,
    make_upload,
    write_platform,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    read_published_events,
    corrupt_files,
)

TEXT = to_csv(make_batch(1, 7, 3))
UPLOADS = [
    make_upload(1, TEXT, client_id=" north bank ", received_at=timestamp_at(5.000001)),
    make_upload(2, TEXT, client_id=" north bank ", received_at=timestamp_at(5.000001)),
    make_upload(
        3,
        "\ufeff" + TEXT.replace("\n", "\r\n"),
        dataset_version="é/../%s",
        received_at=timestamp_at(3.9),
    ),
    make_upload(4, TEXT, client_id="  "),
    make_upload(5, TEXT, dataset_version=""),
    make_upload(6, TEXT, file_name=None),
    make_upload(7, ""),
]
CATALOG = [
    {
        "upload_id": 3,
        "batch_id": 42,
        "storage_path": "s3://raw-data/clients/client/raw/é/../%s/2025-03-30/3.csv",
    },
    {
        "upload_id": 1,
        "batch_id": 43,
        "storage_path": "s3://raw-data/clients/north_bank/raw/v1/2025-03-31/1.csv",
    },
    {
        "upload_id": 2,
        "batch_id": 44,
        "storage_path": "s3://raw-data/clients/north_bank/raw/v1/2025-03-31/2.csv",
    },
]


@pytest.fixture
def folder(tmp_path) -> str:
    return write_platform(
        tmp_path / "input", csv_uploads=UPLOADS, batch_metadata=[catalog_entry(41)]
    )


def write_uploads(landing_dir: Path, uploads: list[dict]) -> str:
    (landing_dir / "files").mkdir(parents=True, exist_ok=True)
    manifest_lines = []
    for upload in uploads:
        size_bytes = (landing_dir / "files" / f"{upload['upload_id']}.csv").write_bytes(
            upload["csv_text"].encode()
        )
        entry = {name: value for name, value in upload.items() if name != "csv_text"}
        manifest_lines.append(
            json.dumps(
                entry
                | {
                    "received_at": upload["received_at"].isoformat(),
                    "size_bytes": size_bytes,
                }
            )
        )
    (landing_dir / "manifest").write_text("\n".join(manifest_lines))
    return str(landing_dir)


def assert_ingested_once(warehouse: Warehouse, new_batches_df) -> None:
    uploads_by_id = index_by_key(UPLOADS, "upload_id")

    def build_expected_entry(entry: dict) -> dict:
        upload = uploads_by_id[entry["upload_id"]]
        metadata = {
            name: upload[name] for name in ("client_id", "dataset_version", "file_name")
        }
        return (
            entry
            | metadata
            | {
                "rows_count": 7,
                "status": "uploaded",
                "created_at": upload["received_at"],
            }
        )

    assert_same_rows(new_batches_df, map(build_expected_entry, CATALOG))
    expected_raw_files = [
        entry | uploads_by_id[entry["upload_id"]] | {"part_no": 0} for entry in CATALOG
    ]
    assert_same_rows(warehouse.written(tables.RAW_FILES), expected_raw_files)
    assert len(index_by_key(warehouse.written(tables.INGESTED_ROWS), "row_id")) == 21
    assert sorted(
        event["batch_id"] for event in read_published_events(warehouse, "data_ingested")
    ) == [42, 43, 44]
    reasons = dict(
        warehouse.written(tables.REJECTED_UPLOADS)
        .select("upload_id", "reason")
        .collect()
    )
    assert warehouse.written(tables.REJECTED_UPLOADS).count() == 4
    assert reasons == {4: "no_client", 5: "no_version", 6: "not_csv", 7: "unreadable"}


def test_writes_one_raw_file_per_partition(spark, tmp_path, output_dir):
    uploads = [
        make_upload(
            upload_id,
            TEXT,
            client_id=f"client{upload_id % 2}",
            received_at=timestamp_at(1),
        )
        for upload_id in range(1, 25)
    ]
    input_dir = write_platform(tmp_path / "many", csv_uploads=uploads)
    ingestion.ingest_uploads(spark, input_dir, output_dir)
    raw_files_df = (
        Warehouse(spark, input_dir, output_dir)
        .written(tables.RAW_FILES)
        .select("upload_id", "csv_text")
    )
    assert sorted(raw_files_df.collect()) == [
        (upload_id, TEXT) for upload_id in range(1, 25)
    ]
    assert len(list(Path(output_dir).glob("raw_files/**/*.parquet"))) == 2


def test_landed_files_are_stored_unchanged_exactly_once(
    spark, folder, tmp_path, output_dir
):
    landing_dir = write_uploads(tmp_path / "landing", UPLOADS)
    for _ in range(2):
        new_batches_df = ingestion.ingest_uploads(
            spark, folder, output_dir, landing_dir=landing_dir
        )
        assert_ingested_once(Warehouse(spark, folder, output_dir), new_batches_df)
    assert list(
        Path(output_dir).glob(
            "raw_files/*/client=north_bank/version=v1/day=2025-03-31/*.parquet"
        )
    )
    findings = index_by_key(
        audits.catalog_reconciliation(spark, folder, output_dir), "batch_id"
    )
    assert [findings[batch_id]["finding"] for batch_id in (42, 43, 44)] == ["ok"] * 3


def test_skips_partially_written_file_until_complete(
    spark, folder, tmp_path, output_dir
):
    landing_dir = write_uploads(tmp_path / "landing", UPLOADS[:2])
    (tmp_path / "landing/files/1.csv").write_text(TEXT[:200])
    catalog = index_by_key(
        ingestion.ingest_uploads(spark, folder, output_dir, landing_dir=landing_dir),
        "upload_id",
    )
    assert list(catalog) == [2]
    write_uploads(tmp_path / "landing", UPLOADS[:2])
    catalog = index_by_key(
        ingestion.ingest_uploads(spark, folder, output_dir, landing_dir=landing_dir),
        "upload_id",
    )
    assert (
        catalog[2]["batch_id"],
        catalog[1]["batch_id"],
        catalog[1]["rows_count"],
    ) == (42, 43, 7)


def test_recovers_from_interrupted_runs(
    spark, folder, output_dir, stopped_before, as_if_large
):
    warehouse = Warehouse(spark, folder, output_dir)
    for table in (tables.RAW_FILES, tables.BATCH_METADATA, tables.BROKER_MESSAGES):
        with stopped_before(table):
            ingestion.ingest_uploads(spark, folder, output_dir)
        assert not read_published_events(warehouse, "data_ingested")
    assert_ingested_once(warehouse, ingestion.ingest_uploads(spark, folder, output_dir))


def test_ingests_client_files_into_empty_warehouse(spark, tmp_path, output_dir):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/good é.csv").write_text(TEXT)
    (tmp_path / "files/binary.csv").write_bytes(TEXT.encode() + b"\xff")
    (tmp_path / "files/no bytes+é.csv").touch()
    ingestion.ingest_files(
        spark,
        None,
        output_dir,
        path=str(tmp_path / "files"),
        client_id="c",
        dataset_version="v",
    )
    entry = datasets.look_up_batch(spark, None, output_dir, batch_id=1).first()
    assert (entry.file_name, entry.client_id, entry.rows_count) == (
        "good é.csv",
        "c",
        7,
    )
    rejected_df = (
        Warehouse(spark, None, output_dir)
        .written(tables.REJECTED_UPLOADS)
        .select("file_name", "reason")
    )
    assert sorted(rejected_df.collect()) == [
        ("binary.csv", "unreadable"),
        ("no bytes+é.csv", "unreadable"),
    ]
    with pytest.raises(LookupError):
        datasets.look_up_batch(spark, None, output_dir, batch_id=2)


def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, output_dir, stopped_before
):
    input_dir = write_platform(
        tmp_path / "input",
        csv_uploads=UPLOADS[1::2],
        batch_metadata=[catalog_entry(41)],
    )
    with stopped_before(tables.BROKER_MESSAGES):
        ingest_uploads_stream(spark, input_dir, output_dir)
    add_file(input_dir, "csv_uploads", UPLOADS[::2])
    report_df = ingest_uploads_stream(spark, input_dir, output_dir)
    expected = [
        (
            {
                "upload_id": upload["upload_id"],
                "outcome": "accepted",
                "stored_rows": 7,
                "announcements": 1,
            }
            if plain.is_accepted(upload)
            else {
                "upload_id": upload["upload_id"],
                "outcome": "rejected",
                "stored_rows": 0,
                "announcements": 0,
            }
        )
        for upload in UPLOADS
    ]
    assert_same_rows(report_df.drop("batch_id"), expected)
    assert sorted(
        row["batch_id"] for row in collect_rows(report_df) if row["batch_id"]
    ) == [42, 43, 44]


def test_incremental_run_skips_processed_files_and_quarantines_bad_manifest_lines(
    spark, folder, tmp_path, output_dir
):
    ingestion.ingest_uploads(
        spark,
        folder,
        output_dir,
        landing_dir=write_uploads(tmp_path / "landing", UPLOADS[:1]),
    )
    landing_dir = write_uploads(tmp_path / "landing", UPLOADS[:2])
    with open(f"{landing_dir}/manifest", "a") as manifest:
        manifest.write('\n{"upload_id": 8, "cli\n\n{"upload_id": 9}')
    corrupt_files(landing_dir, "files/1.csv")
    for table in (tables.RAW_FILES, tables.INGESTED_ROWS, tables.BROKER_MESSAGES):
        corrupt_files(output_dir, f"{table.name}/**/*.parquet")
    assert (
        ingestion.ingest_uploads(
            spark, folder, output_dir, landing_dir=landing_dir
        ).count()
        == 2
    )
    bad_lines_df = Warehouse(spark, folder, output_dir).written(
        tables.BAD_MANIFEST_LINES
    )
    assert sorted(bad_lines_df.collect()) == [
        ('{"upload_id": 8, "cli', "malformed"),
        ('{"upload_id": 9}', "incomplete"),
    ]


def test_large_file_chunking_respects_quoted_line_breaks(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr("riskflow.sources.large_files.PART_BYTES", 211)
    names = [
        "plain",
        '"two\nlines"',
        'in"side',
        '"a""\r\n,""b"ward',
        "送金",
        '"' + 'many,""\n' * 90 + '"',
    ]
    text = to_csv(
        [
            row | {"nameorig": f"<{index % len(names)}>"}
            for index, row in enumerate(make_batch(1, 60, 9))
        ]
    )
    for index, name in enumerate(names):
        text = text.replace(f"<{index}>", name)
    multiline_header_csv = '\ufeff"odd\nname",' + TEXT.replace(
        "\n", "\r,"
    ).removesuffix(",")
    csv_texts = [
        text,
        "\r\n" * 300 + text,
        multiline_header_csv,
        text + '\n"left open' + "\n" * 500,
        text + "\nx",
    ]
    uploads = [
        make_upload(upload_id, csv_text) for upload_id, csv_text in enumerate(csv_texts)
    ]
    chunked, unchunked = (
        Warehouse(spark, folder, str(tmp_path / name)) for name in ("in parts", "whole")
    )
    ingestion.ingest_uploads(
        spark,
        folder,
        chunked.output_dir,
        landing_dir=write_uploads(tmp_path / "land é ing", uploads),
    )
    ingestion.ingest_pending_uploads(
        unchunked, spark.createDataFrame(uploads, tables.CSV_UPLOADS.schema)
    )

    assert_same_rows(
        chunked.written(tables.INGESTED_ROWS), unchunked.written(tables.INGESTED_ROWS)
    )
    assert_same_rows(
        *(
            warehouse.written(tables.UPLOAD_DECISIONS).drop("checksum")
            for warehouse in (chunked, unchunked)
        )
    )
    parts_by_upload = plain.group_rows(
        collect_rows(chunked.written(tables.RAW_FILES).orderBy("part_no")), "upload_id"
    )
    assert {
        upload_id: "".join(part["csv_text"] for part in parts)
        for upload_id, parts in parts_by_upload.items()
    } == dict(enumerate(csv_texts[:3]))
    assert len(parts_by_upload[0]) > 20
