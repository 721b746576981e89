"""Test full-table queries on edge-case data, and the query plans of operators that do not shuffle text."""

import pytest

from riskflow.llm import queries
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)

PER_DOCUMENT_QUERIES = [
    queries.quality_scores,
    queries.secret_report,
    queries.personal_data_report,
    queries.contamination_report,
    queries.near_duplicate_groups,
    queries.token_index,
    queries.document_shards,
]


@pytest.fixture(scope="module")
def odd_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write a corpus with nulls, a duplicate row, deliberately invalid UTF-8 and output column name collisions."""
    corpus_dir = tmp_path_factory.mktemp("odd corpus")
    rows = [
        (None, None, None),
        (1, ""),
        (2, "same"),
        (2, "same"),
        (3, " ".join(generate_words(1, 50))),
        (4, "broken"),
    ]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "* EXCEPT (text)", "IF(doc_id = 4, string(X'61FF4062C3'), text) AS text"
    )
    conflicting_columns = (
        f"0 AS {name}"
        for name in (
            "score",
            "spans",
            "start",
            "shard",
            "quality",
            "contamination",
            "secrets",
        )
    )
    with_conflicting_columns(docs_df).selectExpr(
        "*", *conflicting_columns
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    for name in ("labels", "benchmark"):
        with_conflicting_columns(
            queries.read_table(spark, sample_dir, name)
        ).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", PER_DOCUMENT_QUERIES, ids=lambda query: query.__name__
)
def test_returns_one_result_per_edge_case_row(spark, odd_dir, query):
    assert [
        row.doc_id for row in query(spark, odd_dir).orderBy("doc_id").collect()
    ] == [None, 1, 2, 2, 3, 4]


@pytest.mark.parametrize(
    "query", [queries.personal_data_report, queries.contamination_report]
)
def test_scans_run_in_single_pass_without_shuffle(spark, sample_dir, capsys, query):
    query(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
