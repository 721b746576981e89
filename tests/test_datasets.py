"""Tests for train/validation splitting, imputation and feature encoding."""

import random
import statistics
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count

from riskflow.operators.joins import GroupSizes
from riskflow.operators.medians import exact_medians
from riskflow.plans import datasets, monitoring
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse
from tests import plain
from tests.platform_data import write_platform
from tests.support import assert_same_rows, index_by_key, read_input_rows, collect_rows


def assert_exact_quotas(rows: list[dict], share: Fraction = Fraction(1, 5)) -> None:
    validation_labels = [row["label"] for row in rows if row["split"] == "validation"]
    assert (
        len(validation_labels),
        sum(validation_labels),
    ) == plain.compute_validation_quotas(
        len(rows), sum(row["label"] for row in rows), share
    )


def test_split_has_exact_quotas_and_ignores_file_order(spark, any_dir):
    splits = index_by_key(datasets.stratified_split(spark, any_dir), "row_id")
    labels = {
        row["row_id"]: row["isfraud"]
        for row in read_input_rows(any_dir, "batch_rows")
        if row["isfraud"] in (0, 1)
    }
    assert {row_id: row["label"] for row_id, row in splits.items()} == labels
    assert_exact_quotas(list(splits.values()))
    validation_mask = [
        splits[row_id]["split"] == "validation" for row_id in sorted(splits)
    ]
    assert all(
        100 <= sum(validation_mask[start : start + 1000]) <= 300
        for start in range(0, len(validation_mask) - 1000, 50)
    )


def test_split_is_deterministic_for_a_given_seed(spark, messy_dir, tmp_path):
    reordered_dir = write_platform(
        tmp_path, batch_rows=read_input_rows(messy_dir, "batch_rows")[::-1]
    )
    splits = index_by_key(datasets.stratified_split(spark, messy_dir), "row_id")
    assert (
        index_by_key(datasets.stratified_split(spark, reordered_dir), "row_id")
        == splits
    )
    assert (
        index_by_key(datasets.stratified_split(spark, messy_dir, seed=7), "row_id")
        != splits
    )


@pytest.mark.parametrize("share", [0.0001, 0.35, 0.9999])
def test_split_respects_custom_validation_share(spark, messy_dir, share):
    splits = collect_rows(
        datasets.stratified_split(spark, messy_dir, validation_share=share)
    )
    assert_exact_quotas(splits, Fraction(str(share)))


@pytest.mark.parametrize("share", [0, 1, -0.2, float("nan")])
def test_split_rejects_invalid_validation_share(spark, messy_dir, share):
    with pytest.raises(ValueError, match="validation share"):
        datasets.stratified_split(spark, messy_dir, validation_share=share)


def check_prepared_rows(prepared_rows: list[dict], input_dir: str) -> None:
    prepared_by_id = index_by_key(prepared_rows, "row_id")
    expected = []
    for rows in filter(
        plain.is_ready,
        plain.group_rows(read_input_rows(input_dir, "batch_rows"), "batch_id").values(),
    ):
        assert_exact_quotas([prepared_by_id[row["row_id"]] for row in rows])
        encoder = plain.Encoder(
            [row for row in rows if prepared_by_id[row["row_id"]]["split"] == "train"]
        )
        expected += [
            prepared_by_id[row["row_id"]]
            | {
                "batch_id": row["batch_id"],
                "label": row["isfraud"],
                "features": encoder.encode(row),
            }
            for row in rows
        ]
    assert_same_rows(prepared_rows, expected)


def test_encoder_is_fitted_on_train_split_only(spark, any_dir):
    check_prepared_rows(
        collect_rows(datasets.prepare_training_dataset(spark, any_dir)), any_dir
    )


def test_dataset_preparation_on_large_data_code_paths(spark, messy_dir, as_if_large):
    check_prepared_rows(
        collect_rows(datasets.prepare_training_dataset(spark, messy_dir)), messy_dir
    )


def test_dataset_preparation_is_idempotent(spark, messy_dir, output_dir):
    prepared_rows = collect_rows(
        datasets.prepare_training_dataset(spark, messy_dir, output_dir)
    )
    assert_same_rows(
        datasets.prepare_training_dataset(spark, messy_dir, output_dir), prepared_rows
    )
    warehouse = Warehouse(spark, messy_dir, output_dir)
    trainable_ids = {row["batch_id"] for row in prepared_rows}
    untrainable_ids = {
        row["batch_id"] for row in read_input_rows(messy_dir, "batch_rows")
    } - trainable_ids
    assert (
        index_by_key(warehouse.written(tables.DATASETS), "batch_id").keys()
        == trainable_ids
    )
    assert (
        index_by_key(
            warehouse.written(tables.TRAINING_PREPROCESSORS), "batch_id"
        ).keys()
        == trainable_ids
    )
    assert (
        index_by_key(
            warehouse.written(tables.UNTRAINABLE_BATCHES).filter("reason != ''"),
            "batch_id",
        ).keys()
        == untrainable_ids
    )
    with pytest.raises(ValueError, match="another validation share or seed"):
        datasets.prepare_training_dataset(spark, messy_dir, output_dir, seed=1)


def test_error_lists_missing_columns(spark, messy_dir, tmp_path):
    table = pq.read_table(f"{messy_dir}/batch_rows.parquet")
    pq.write_table(
        table.drop_columns(["type", "amount", "nameorig"]),
        tmp_path / "batch_rows.parquet",
    )
    with pytest.raises(ValueError, match="training are missing: amount, type$"):
        datasets.prepare_training_dataset(spark, str(tmp_path))
    with pytest.raises(ValueError, match="monitoring are missing: amount$"):
        monitoring.reference_profiles(spark, str(tmp_path))


def test_encodes_all_rows_with_champion_preprocessor(spark, any_dir):
    rows = read_input_rows(any_dir, "batch_rows")
    champion = plain.get_champion_at(read_input_rows(any_dir, "model_registry"))
    encoder = plain.Encoder(
        plain.group_rows(rows, "batch_id")[champion["training_batch_id"]]
    )
    expected = [
        {
            "row_id": row["row_id"],
            "features": encoder.encode(row),
            "imputed_count": encoder.imputed_count(row),
        }
        for row in rows
    ]
    assert_same_rows(datasets.encode_for_champion(spark, any_dir), expected)


def test_medians_of_large_groups_are_exact(spark, monkeypatch):
    monkeypatch.setattr("riskflow.operators.medians.VALUES_PER_GROUP", 16)
    rng = random.Random(5)
    groups = {
        "tight": [1e9 + rng.random() / 1e3 for _ in range(2000)],
        "heavy tails": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(1001)
        ],
        "ties at the middle": [0.0] * 300
        + [-0.0] * 300
        + [rng.gauss() for _ in range(400)],
        "gap at the middle": [-1e308] * 50 + [1.7e308] * 50,
        "neighbours": [1.0] * 50 + [1.0000000000000002] * 51,
        "no values": [None] * 40,
        "small": [1.0, 2.0, 4.0, 10.0, None],
    }
    rows = [
        (name, index, value)
        for name, values in groups.items()
        for index, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "name string, no int, value double").withColumn(
        "negated", -col("value")
    )
    group_sizes = GroupSizes.of(df, "name")
    aggregations = [count("*").alias("size")]
    actual = index_by_key(
        exact_medians(df, group_sizes, ["value", "negated"], "no", aggregations), "name"
    )
    for name, values in groups.items():
        non_null = [value for value in values if value is not None]
        medians = (
            [statistics.median(non_null), -statistics.median(non_null)]
            if non_null
            else [None, None]
        )
        assert actual[name] == {"name": name, "medians": medians, "size": len(values)}
