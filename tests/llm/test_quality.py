import numpy as np
import pytest
from pyspark.sql.functions import col, when

from riskflow.llm.quality import (
    drop_low_quality,
    fit_pairwise_weights,
    fit_ranker,
    score_quality,
)
from riskflow.llm.queries import is_held_out, quality_scores, read_table
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)

LABELS = "doc_id long, quality int"


def generate_text(doc_id: int) -> str:
    """Generate synthetic text that is low quality for every fourth ``doc_id``."""
    return (" $$$ " if doc_id % 4 == 0 else " ").join(
        generate_words(doc_id, 30 + doc_id % 90)
    )


@pytest.fixture(scope="module")
def ranker(spark):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)] + [
        (None, 1),
        (3, None),
        (5, 7),
        (9999, 0),
        (1, 1),
    ]
    docs_df = create_documents_df(
        spark, ((doc_id, generate_text(doc_id)) for doc_id in range(200))
    )
    return fit_ranker(docs_df, spark.createDataFrame(labels, LABELS), sample_size=150)


def test_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([1.5, -0.7, 0.0])
    differences = rng.normal(size=(50_000, 3))
    first_preferred = rng.random(50_000) < 1 / (1 + np.exp(-differences @ true_weights))
    assert fit_pairwise_weights(
        np.where(first_preferred[:, None], differences, -differences)
    ) == pytest.approx(true_weights, abs=0.05)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores_df = quality_scores(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "labels")
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) >= 0.95
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores_df.collect()
    )

    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )


def test_default_threshold_adapts_to_low_quality_fraction(spark, ranker):
    for doc_ids in (range(1000, 1100), range(1001, 1100, 2), range(1000, 1100, 4)):
        docs_df = with_conflicting_columns(
            create_documents_df(
                spark, ((doc_id, generate_text(doc_id)) for doc_id in doc_ids)
            )
        )
        assert sorted(drop_low_quality(docs_df, ranker).collect()) == sorted(
            docs_df.filter("doc_id % 4 > 0").collect()
        )


@pytest.mark.parametrize("share", [0.0, 0.1, 0.6, 1.0])
def test_rejects_requested_fraction(spark, ranker, share):
    docs_df = create_documents_df(
        spark, ((doc_id, generate_text(doc_id)) for doc_id in range(1000, 1400))
    )
    scored_rows = score_quality(docs_df, ranker, reject_share=share).collect()
    assert share - 0.02 <= np.mean([not row.passes for row in scored_rows]) <= share


def test_scores_edge_case_rows(spark, ranker):
    text_with_noisy_suffix = generate_text(1) + " $$$ x" * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, text_with_noisy_suffix),
        (4, generate_text(1)),
        (4, generate_text(1)),
        (None, generate_text(1)),
    ]
    scored_rows = score_quality(
        with_conflicting_columns(create_documents_df(spark, rows)), ranker
    ).collect()
    assert (
        scored_rows[0].score == scored_rows[1].score and 0 <= scored_rows[0].score <= 1
    )
    assert not scored_rows[2].passes
    assert scored_rows[3].score == scored_rows[4].score == scored_rows[5].score >= 0.3


def test_all_documents_pass_without_training_pairs(spark):
    docs_df = create_documents_df(spark, [(1, "a"), (2, "$$$")])
    ranker = fit_ranker(docs_df, spark.createDataFrame([], LABELS))
    assert [
        row.passes for row in score_quality(docs_df, ranker, reject_share=0.5).collect()
    ] == [True, True]
    assert score_quality(create_documents_df(spark, []), ranker).collect() == []
