"""All credentials in these tests are synthetic."""

import hashlib
import random
import re

from riskflow.llm.queries import secret_report
from riskflow.llm.secret_scan import scan_secrets
from tests.llm.corpus import create_documents_df, with_conflicting_columns

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def plain_report(text: str | None) -> tuple:
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}"
        for start, kind, end in sorted(spans, key=lambda span: span[0])
    )
    counts = [sum(span[1] == kind for span in spans) for kind in REFERENCE_RULES]
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_base_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        ":",
        "=",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "Z9" * 4,
    ]
    fragments += ["token:", "secret='", "0123456789ab", "deadbeef", "f"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(600)]
    texts += [None, "", "é " * 500_000 + "a" * 100_000, "token=abcdefg " * 20_000]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(secret_report(spark, str(tmp_path)).collect())
    assert [row[1:6] for row in actual] == list(map(plain_report, texts))
    assert (
        min(sum(row[column_index] for row in actual) for column_index in (1, 2, 3)) > 3
    )


def test_owner_count_distinguishes_examples_from_live_secrets(spark, as_if_large):
    example_token = "ghp_" + "Zx81Qw7" * 4
    live_token = "ghp_" + "Lm52Rt9" * 4
    shared_credential = "password=k2Jd83hx"
    rows = [
        *(
            (doc_id, f"{example_token} secret: tutorial123", f"owner{doc_id % 5}")
            for doc_id in range(60)
        ),
        *((doc_id, f"use {live_token}", "acme") for doc_id in range(100, 140)),
        *[
            (200, shared_credential, "acme"),
            (200, shared_credential, "acme"),
            (201, "db://admin:k2Jd83hx@host", None),
        ],
        *[(300, "token = your_token_here", "acme"), (None, "token = q8Zr1vTm", None)],
        (400, f"{'abcd' * 6} {'abcde' * 6}", "acme"),
    ]
    actual = scan_secrets(
        with_conflicting_columns(create_documents_df(spark, rows)),
        repository="doc_id",
        owner="source",
    ).collect()
    verdicts = {
        row.doc_id: [(s.kind, s.owners, s.repositories, s.verdict) for s in row.secrets]
        for row in actual
    }
    assert len(actual) == len(rows)
    assert verdicts[0] == [("assign", 5, 60, "example")]
    assert verdicts[100] == [("vendor", 1, 40, "live")]
    assert verdicts[200] + verdicts[201] == [
        ("assign", 2, 2, "shared"),
        ("login", 2, 2, "shared"),
    ]
    assert verdicts[300] + verdicts[None] == [
        ("assign", 1, 1, "placeholder"),
        ("assign", 1, 1, "live"),
    ]
    assert verdicts[400] == [("hex", 1, 1, "placeholder"), ("hex", 1, 1, "live")]


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(
            create_documents_df(spark, []), repository="doc_id", owner="source"
        ).collect()
        == []
    )
