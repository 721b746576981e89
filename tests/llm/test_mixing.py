import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskflow.llm.mixing import mix_sources, poisson_quantile
from tests.llm.corpus import create_documents_df, with_conflicting_columns


@pytest.fixture
def skewed(spark):
    source_expr = "CASE WHEN id < 16000 THEN 'web' WHEN id < 20000 THEN 'books' WHEN id < 21000 THEN 'code' END AS source"
    return spark.range(22_000).selectExpr(
        "id AS doc_id", "'text' AS text", source_expr, "id DIV 4000 + 1 AS tokens"
    )


def test_poisson_quantile_matches_reference(spark):
    def reference_quantile(mean: float, probability: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = [
        (mean, p)
        for mean in (1e-9, 0.1, 1.0, 7.5, 230.0, 260.0, 5000.0)
        for p in (1e-6, 0.2, 0.5, 0.93, 0.9999)
    ]
    actual_df = spark.createDataFrame(cases, "mean double, at double").select(
        poisson_quantile(col("mean"), col("at"))
    )
    assert [row[0] for row in actual_df.collect()] == [
        reference_quantile(*case) for case in cases
    ]


def test_source_token_totals_are_proportional_to_weights(skewed):
    mixed_df = mix_sources(
        skewed,
        {"web": 1, "code": 2, None: 1, "absent": 9},
        epochs=2,
        size=col("tokens"),
    )
    total_tokens = 2 * skewed.agg(F.sum("tokens")).first()[0]
    expected = {
        "web": total_tokens / 4,
        "code": total_tokens / 2,
        None: total_tokens / 4,
    }
    assert dict(mixed_df.groupBy("source").sum("tokens").collect()) == pytest.approx(
        expected, rel=0.04
    )


def test_copies_are_poisson_distributed_and_shuffled(skewed):
    rows = mix_sources(skewed).collect()
    assert [row.shuffle_key for row in rows] == sorted(
        {row.shuffle_key for row in rows}
    )
    assert (
        sum(row.doc_id == next_row.doc_id for row, next_row in zip(rows, rows[1:])) < 10
    )
    copy_counts = Counter(row.doc_id for row in rows)
    assert {(row.doc_id, row.copy_index) for row in rows} == {
        (doc_id, k) for doc_id in copy_counts for k in range(copy_counts[doc_id])
    }
    rate = 22_000 * (4 / 8) / 16_000
    histogram = Counter(copy_counts[doc_id] for doc_id in range(16_000))
    expected = [
        16_000 * math.exp(-rate) * rate**k / math.factorial(k) for k in range(3)
    ]
    assert [histogram[k] for k in range(3)] == pytest.approx(expected, rel=0.07)


def test_sampling_depends_on_seed_but_not_partitioning(skewed, as_if_large):
    subset_df = skewed.filter("doc_id % 50 = 0")
    assert (
        mix_sources(subset_df).collect()
        == mix_sources(subset_df.repartition(7)).collect()
        != mix_sources(subset_df, seed=1).collect()
    )


def test_edge_case_rows_pass_through_unchanged(spark):
    rows = [
        (1, None, None),
        (2, "", "a"),
        (None, "x " * 500_000, "a"),
        (3, "twice", "b"),
        (3, "twice", "b"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "copy_index", lit("own")
    )
    copy_counts = Counter(mix_sources(docs_df, epochs=12, annotate=False).collect())
    assert set(copy_counts) == set(docs_df.collect())
    assert all(
        num_copies % 2 == 0
        for row, num_copies in copy_counts.items()
        if row.doc_id == 3
    )
    assert mix_sources(docs_df).columns == [
        *docs_df.columns[:-1],
        "repeat_rate",
        "copy_index",
        "shuffle_key",
    ]


def test_empty_input_or_weights_return_no_rows_and_negative_weight_raises(
    spark, skewed
):
    assert (
        mix_sources(create_documents_df(spark, [])).collect()
        == mix_sources(skewed, {}).collect()
        == []
    )
    with pytest.raises(ValueError):
        mix_sources(skewed, {"web": -1})
