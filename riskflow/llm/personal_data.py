"""PII detection: match candidate spans with regexes, validate them, and adjust their scores using context words."""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from riskflow.llm.rows import text_or_empty

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "score": pa.float64(),
        }
    )
)
CONTEXT_CHARACTERS = 48
CONTEXT_WEIGHT = 0.35
# Context words that suggest a matched number or address is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "version release build order invoice serial isbn sku tracking example sample dummy".split()
)
PHONE_CONTEXT_WORDS = (
    "phone telephone tel call mobile cell fax telefon téléphone teléfono"
)
EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
WORD_PATTERN = re.compile(r"[^\W\d_]+")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate an IBAN's length and ISO 13616 mod-97 checksum."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_card(value: str) -> bool:
    return 14 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Find emails by scanning back from each domain; matching the local part first is quadratic on long letter runs."""
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, min_start


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Find IBAN candidates. A match can include the next word, so drop trailing groups until the checksum passes."""
    for match in re.finditer(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", text
    ):
        account = match[0]
        while " " in account and not passes_mod_97(account):
            account = account.rpartition(" ")[0]
        yield match.start(), match.start() + len(account)


def _make_regex_finder(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of PII. ``trace`` is a regex every candidate contains, used to prefilter Arrow batches."""

    trace: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context_words: str

    def find(self, text: str) -> Iterator[tuple[int, int, float]]:
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                context = f"{text[max(start - CONTEXT_CHARACTERS, 0) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
                words = set(WORD_PATTERN.findall(context.lower()))
                evidence = bool(words.intersection(self.context_words.split())) - bool(
                    words & NEGATIVE_CONTEXT_WORDS
                )
                yield start, end, round(
                    min(max(self.score + CONTEXT_WEIGHT * evidence, 0.0), 1.0), 2
                )


# Validated spans of these kinds are reported regardless of score.
BASE_RECOGNIZERS = {
    "email": Recognizer(
        "@", _find_emails, bool, 0.8, "email mail contact write courriel correo"
    ),
    "ip": Recognizer(
        r"\.[0-9]+\.[0-9]",
        _make_regex_finder(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ip,
        0.55,
        "ip address host client login",
    ),
    "card": Recognizer(
        "[0-9](?:[ -]?[0-9]){13}",
        _make_regex_finder("[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.65,
        "card credit debit visa mastercard amex karte kreditkarte carte tarjeta",
    ),
    "phone": Recognizer(
        r"\+[0-9]",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.6,
        PHONE_CONTEXT_WORDS,
    ),
}
RECOGNIZERS = BASE_RECOGNIZERS | {
    "iban": Recognizer(
        "[A-Z]{2}[0-9]{2}",
        _find_ibans,
        passes_mod_97,
        0.85,
        "iban bank account konto compte cuenta",
    ),
    "ssn": Recognizer(
        "-[0-9]{2}-[0-9]{4}",
        _make_regex_finder(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.5,
        "ssn social security taxpayer",
    ),
    "local_phone": Recognizer(
        "[0-9]{3}[ .-][0-9]{4}",
        _make_regex_finder(
            r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
        ),
        lambda value: _extract_digits(value)[0] not in "01",
        0.35,
        PHONE_CONTEXT_WORDS,
    ),
    "ipv6": Recognizer(
        ":[0-9A-Fa-f]{0,4}:",
        _make_regex_finder(
            r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        _is_ipv6,
        0.55,
        "ip ipv address host client login",
    ),
}


def find_personal_data(docs: DataFrame, *, min_score: float = 0.5) -> DataFrame:
    """Add ``personal_data``: the PII spans in ``text``, in order, with ``start``, ``end``, ``kind`` and ``score``.

    Offsets are in code points and ``end`` is exclusive. Validated emails, IPv4 addresses, card numbers and
    international phone numbers are always reported. Other kinds are reported only if they score at least ``min_score``
    and are not contained in one of those spans.

    Rows are scanned independently, in linear time and without a shuffle, so long texts are not truncated and duplicate
    rows get identical results. Null or empty text has no spans. Empty input produces empty output.
    """

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        for kind, recognizer in RECOGNIZERS.items():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, recognizer.trace)
            ).to_pylist():
                spans[row] += [
                    (start, end, kind, score)
                    for start, end, score in recognizer.find(texts[row].as_py())
                ]
        return pa.array(
            [_select_spans(row_spans, min_score) for row_spans in spans], SPANS_TYPE
        )

    return docs.withColumn("personal_data", detect_spans(text_or_empty()))


def _select_spans(spans: list[tuple], min_score: float) -> list[tuple]:
    selected, max_base_end = [], 0
    for start, end, kind, score in sorted(spans, key=lambda span: span[0]):
        if kind in BASE_RECOGNIZERS:
            max_base_end = max(max_base_end, end)
        elif score < min_score or end <= max_base_end:
            continue
        selected.append((start, end, kind, score))
    return selected
