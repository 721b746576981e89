"""All personal data in these tests is synthetic or a published test number."""

import hashlib
import random
import re

from riskflow.llm.personal_data import find_personal_data
from riskflow.llm.queries import personal_data_report
from tests.llm.corpus import create_documents_df, with_conflicting_columns


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_digits = "".join(
        str(digit * (1 + i % 2)) for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        14 <= len(extract_digits(value)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_report(text: str | None) -> tuple:
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, validator) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if validator(match[0])
    ]
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}"
        for start, kind, end in sorted(spans, key=lambda span: span[0])
    )
    counts = [sum(span[1] == kind for span in spans) for kind in REFERENCE_RULES]
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def collect_pii_spans(spark, *texts: str) -> list[list[tuple]]:
    rows = find_personal_data(
        with_conflicting_columns(
            create_documents_df(spark, ((None, text) for text in texts))
        )
    ).collect()
    return [
        [
            (span.kind, row.text[span.start : span.end], span.score)
            for span in row.personal_data
        ]
        for row in rows
    ]


def test_base_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        "-",
        " ",
        "+",
        "+1 (",
        ")",
        "😀",
        "0",
        "1.",
        "25",
        "255.",
        "256",
        "555-0100",
    ]
    fragments += ["4111 1111 1111 1111", "10.0.0.1", "\n"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2000)),
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(personal_data_report(spark, str(tmp_path)).collect())
    assert [row[1:6] for row in actual] == list(map(plain_report, texts))
    assert (
        min(sum(row[column_index] for row in actual) for column_index in (1, 2, 3, 4))
        > 50
    )


def test_candidate_matches_must_pass_validation(spark):
    texts = [
        "GB82 WEST 1234 5698 7654 32",
        "GB82 WEST 1234 5698 7654 33",
        "BE68 5390 0754 7034 NOW",
        "666-12-3456",
    ]
    assert collect_pii_spans(spark, *texts, "4111111111111112") == [
        [("iban", texts[0], 0.85)],
        [],
        [("iban", "BE68 5390 0754 7034", 0.85)],
        [],
        [],
    ]


def test_context_keywords_adjust_score(spark):
    distant_keyword_text = "phone" + " filler" * 10 + " 212-555-0100"
    texts = [
        "Call 212-555-0100",
        distant_keyword_text,
        "order 123-45-6789",
        "SSN 123-45-6789",
        "version 1.2.3.4",
        "tel +1 212-555-0100",
    ]
    assert collect_pii_spans(spark, *texts) == [
        [("local_phone", "212-555-0100", 0.7)],
        [],
        [],
        [("ssn", "123-45-6789", 0.85)],
        [("ip", "1.2.3.4", 0.2)],
        [("phone", "+1 212-555-0100", 0.95)],
    ]


def test_scans_long_character_runs_in_linear_time(spark):
    text = f"{'a' * 1_000_000} {'7' * 1_000_000} {'9' * 9000}.1.1.1 @ me@host.test"
    assert (
        collect_pii_spans(spark, text, text) == [[("email", "me@host.test", 0.8)]] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_pii_spans(spark) == []
