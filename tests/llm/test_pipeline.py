from pyspark.sql.functions import crc32

import corpus_pipeline
from riskflow.llm.queries import read_table
from riskflow.llm.token_files import read_token_files
from tests.llm.corpus import create_documents_df, with_conflicting_columns


def test_each_stage_drops_expected_rows_and_preserves_schema(
    spark, sample_dir, tmp_path
):
    sample_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    benchmark_texts = [
        row.text for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    high_quality_rows = (
        sample_df.join(labels_df, "doc_id")
        .filter("quality = 1 AND n_chars > 1500")
        .orderBy("doc_id")
        .take(30)
    )
    clean_texts = list(
        {
            row.text[600:640]: row.text
            for row in high_quality_rows
            if not any(text in row.text for text in benchmark_texts)
        }.values()
    )
    # Inject synthetic low-quality text, exact and near duplicates, a repeated row and benchmark contamination.
    injected_rows = [
        (100, clean_texts[0].replace(" ", " | ")),
        (101, clean_texts[1]),
        (102, f"{clean_texts[2]} More."),
        (3, clean_texts[3]),
    ]
    injected_rows += [
        (103, f"{clean_texts[8]} {benchmark_texts[0]}"),
        (None, clean_texts[9], None),
        (200, None),
        (201, ""),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(clean_texts[:8]), *injected_rows])
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, sample_dir).write.parquet(f"{tmp_path}/{name}")
        input_dtypes, docs_df = docs_df.dtypes, spark.read.parquet(f"{tmp_path}/{name}")
        assert name == "tokens" or docs_df.dtypes == input_dtypes
        ids_by_stage[name] = sorted(
            row.doc_id
            for row in docs_df.fillna(-1, "doc_id").filter("doc_id < 200").collect()
        )
    assert ids_by_stage["quality"] == sorted([*range(-1, 8), 3, 101, 102, 103])
    assert ids_by_stage["near_duplicates"] == [*range(-1, 8), 103]
    assert ids_by_stage["decontamination"] == [*range(-1, 8)]
    assert ids_by_stage["tokens"] == ids_by_stage["mixing"] and set(
        ids_by_stage["mixing"]
    ) <= set(range(-1, 8))


def test_pipeline_output_matches_token_files(spark, sample_dir):
    index_rows = (
        corpus_pipeline.run_pipeline(spark, sample_dir).orderBy("start").collect()
    )
    assert 650 < len(index_rows) < 950
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in zip(index_rows, index_rows[1:])
    )
    assert (
        0.4
        < sum(
            row.doc_id < next_row.doc_id
            for row, next_row in zip(index_rows, index_rows[1:])
        )
        / len(index_rows)
        < 0.6
    )
    stored_rows = (
        read_token_files(spark, index_rows[0].folder)
        .orderBy("start")
        .withColumn("ids", crc32("ids"))
        .collect()
    )
    assert list(map(tuple, stored_rows)) == [row[:4] for row in index_rows]


def test_empty_tables_return_no_rows(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
