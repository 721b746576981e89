"""Scalability tests for large, skewed data: physical plan shape and hot key distribution."""

import random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from riskflow.checkpoints import checkpoint
from riskflow.frames import ensure_parallelism
from riskflow.operators import drift, uploads
from riskflow.operators.drift_checks import SortedBatches
from riskflow.operators.joins import Lookup, filter_by_keys
from riskflow.operators.ordered import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    Running,
    with_running_aggregates,
)
from riskflow.plans import (
    datasets,
    evaluation,
    monitoring,
    records,
    registry,
    service_metrics,
)
from riskflow.sources import tables
from riskflow.sources.warehouse import Warehouse
from tests.platform_data import add_file, to_csv, make_batch, make_upload
from tests.support import assert_same_rows


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def compute_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = (
        df.select(spark_partition_id().alias("task")).toPandas().value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def create_skewed_df(spark) -> DataFrame:
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 10 < 8 THEN 0 WHEN id % 10 = 8 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_salts_hot_keys(spark, as_if_large, how):
    skewed_df = create_skewed_df(spark)
    lookup_df = spark.range(0, 3000, 4).selectExpr("id AS key", "string(id) AS name")
    joined_df = Lookup(lookup_df, "key").attach(skewed_df, how, salt_by="id")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert compute_max_partition_share(joined_df) < 0.5


def test_running_aggregates_match_native_window_functions(spark, as_if_large):
    rng = random.Random(4)
    keys = ["hot"] * 8 + [None, "a", "z"]
    rows = [
        (rng.choice(keys), i, rng.choice([None, rng.randrange(i + 1)]))
        for i in range(900)
    ]
    df = spark.createDataFrame(rows, "key string, no int, value int")
    aggregates = {
        "sum_so_far": Running(F.sum, "no", CUMULATIVE_FRAME),
        "max_before": Running(F.max, "value", PRECEDING_FRAME),
        "total": Running(F.sum, "value", UNBOUNDED_FRAME),
    }
    window = Window.partitionBy("key").orderBy("no")
    expected_columns = {
        name: agg.function(agg.value).over(window.rowsBetween(*agg.span))
        for name, agg in aggregates.items()
    }
    assert_same_rows(
        with_running_aggregates(df, ["key"], ["no"], **aggregates),
        df.withColumns(expected_columns),
    )


def test_global_running_aggregate_is_distributed_across_partitions(spark, as_if_large):
    assert (
        compute_max_partition_share(
            with_running_aggregates(
                spark.range(4000), [], ["id"], place=Running.count()
            )
        )
        < 0.4
    )


def test_large_upload_among_small_ones_is_distributed_across_partitions(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(uploads, "LARGE_FILE_BYTES", 10_000)
    monkeypatch.setattr(uploads, "LINES_PER_CHUNK", 50)
    monkeypatch.setattr("riskflow.frames.BYTES_PER_CORE", 1)
    for upload_id, row_count in enumerate([3000] + [10] * 9):
        add_file(
            tmp_path,
            "csv_uploads",
            [make_upload(upload_id, to_csv(make_batch(upload_id, row_count, 3)))],
        )
    transactions_df = uploads.parse_transactions(
        Warehouse(spark, str(tmp_path)).given(tables.CSV_UPLOADS)
    )
    assert (
        transactions_df.distinct().count() == 3090
        and compute_max_partition_share(transactions_df) < 0.5
    )


def test_only_small_sources_are_repartitioned_to_core_count(spark, monkeypatch):
    monkeypatch.setattr("riskflow.frames.BYTES_PER_CORE", 1000)
    small_df, large_df = (
        spark.range(row_count, numPartitions=9) for row_count in (10, 10_000)
    )
    source_dfs = [
        small_df,
        large_df,
        checkpoint(small_df.coalesce(1)),
        checkpoint(large_df),
    ]
    assert [ensure_parallelism(df).rdd.getNumPartitions() for df in source_dfs] == [
        4,
        9,
        4,
        9,
    ]


def test_batch_with_many_references_is_distributed_across_partitions(
    spark, as_if_large
):
    batches = SortedBatches(
        drift.select_monitored_features(
            spark.createDataFrame(make_batch(1, 20, 3), tables.BATCH_ROWS.schema)
        )
    )
    joined_df = batches._meet(
        spark.range(200).selectExpr(
            "1L AS batch_id", "id AS reference_batch_id", "array(0D) AS edges"
        )
    )
    assert joined_df.count() == 200 and compute_max_partition_share(joined_df) < 0.5


def test_small_batch_id_filter_is_pushed_down_to_scan(spark, sample_dir, plan):
    transactions_df = records.read_transactions(Warehouse(spark, sample_dir))
    assert "In(batch_id, [0,1,2])" in plan(
        filter_by_keys(
            transactions_df, spark.range(3).toDF("batch_id"), "batch_id", "row_id"
        )
    )


def test_balance_features_avoid_shuffle_and_prune_account_names(
    spark, sample_dir, plan
):
    plan_text = plan(datasets.balance_features(spark, sample_dir))
    assert "Exchange" not in plan_text and "nameorig" not in plan_text


def test_row_cap_is_applied_before_shuffle(spark, sample_dir, plan):
    assert "100, Partial" in plan(datasets.batch_row_cap(spark, sample_dir))


@pytest.mark.parametrize(
    "job",
    [
        monitoring.drift_verdicts,
        monitoring.approx_drift_screen,
        monitoring.serving_drift,
        evaluation.threshold_sweep,
        datasets.encode_for_champion,
        registry.champion_at_request,
        service_metrics.http_latency_histogram,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_single_scan_and_no_joins_or_python_udfs(spark, sample_dir, plan, job):
    plan_text = plan(job(spark, sample_dir))
    assert plan_text.count(") Scan parquet") == 1
    assert not any(
        keyword in plan_text
        for keyword in (
            "Join",
            "CartesianProduct",
            "Python",
            "Arrow",
            "SinglePartition",
        )
    )
