"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_by_id,
    read_docs,
    make_texts_df,
    with_conflicting_columns,
)
from tillsift.llm.pii import CORE_KINDS, detect_pii, redact_pii
from tillsift.llm.queries import pii_spans

CARD = "4111 1111 1111 1111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTIONS = {
    "\U0001f600 Write to ann@example.org.": "\U0001f600 Write to [EMAIL].",
    "a@example.org_b@example.org": "[EMAIL][EMAIL]",
    "192.0.2.1 and 192.0.2.256, version 1.2.3.4": "[IP] and 192.0.2.256, version [IP]",
    f"{CARD}, not 4111 1111 1111 1112": "[CARD], not 4111 1111 1111 1112",
    f"card {CARD} 12/30": "card [EMBEDDED_CARD] 12/30",
    f"card 5001 {CARD}": "card 5001 [EMBEDDED_CARD]",
    "amex 3782 822463 10005 12/30": "amex [EMBEDDED_CARD] 12/30",
    "card 2223 0031 2200 3222 12/30": "card [EMBEDDED_CARD] 12/30",
    "+1 (202) 555-0143 or +1 23": "[PHONE] or +1 23",
    "+1 202.55.50.143 x": "[PHONE] x",
    "GB82 WEST 1234 5698 7654 32 or GB82WEST12345698765433": "[IBAN] or GB82WEST12345698765433",
    "pay BE68 5390 0754 7034 250 EUR": "pay [IBAN] 250 EUR",
    "ES91 2100 0418 4502 0005 1332 BANK": "[IBAN] BANK",
    "MU17 BOMM 0101 1010 3030 0200 000M UR.": "[IBAN].",
    "routing 123456780": "routing [ROUTING_NUMBER]",
    "routing 123456781": "routing 123456781",
    "just 123456780": "just 123456780",
    "123-45-6789 or 666-45-6789": "[SSN] or 666-45-6789",
    "invoice 123-45-6789": "invoice 123-45-6789",
    "Call (202) 555-0143": "Call [NATIONAL_PHONE]",
    "about 202 555 0143": "about 202 555 0143",
    "2001:db8::1 at 12:30:45": "[IPV6] at 12:30:45",
}


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_core_spans_match_reference_regexes(spark):
    rng = Random(4)
    parts = [
        *"a@.+-_ (01\xe9٣",
        "0255",
        "256",
        "1.2",
        "b.c",
        "+49 ",
        "4111",
        CARD,
        "order ",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(4000)]
    actual = collect_by_id(detect_pii(make_texts_df(spark, *texts)), "pii_spans")
    core_spans = [
        [span[:3] for span in actual[n] if span.kind in CORE_KINDS]
        for n in sorted(actual)
    ]
    assert core_spans == list(map(plain_spans, texts))
    assert {kind for spans in core_spans for kind, *_ in spans} == set(CORE_KINDS)


def test_redaction_applies_validators_and_context(spark):
    actual = collect_by_id(redact_pii(make_texts_df(spark, *REDACTIONS)), "text")
    assert actual == dict(enumerate(REDACTIONS.values()))


def test_only_nearby_context_words_affect_score(spark):
    texts = [CARD, f"VISA: {CARD}", f"{CARD} is the order", f"visa {'x' * 50} {CARD}"]
    actual = collect_by_id(detect_pii(make_texts_df(spark, *texts)), "pii_spans")
    assert [span.score for n in sorted(actual) for span in actual[n]] == [
        0.85,
        1,
        0.5,
        0.85,
    ]


@pytest.mark.parametrize(
    "run", ["a", "7", "7 ", "7.", "a.", "a@", "+1 (", "a:", "4000 ", "BE68 "]
)
def test_redacts_pii_after_long_repetitive_prefix(spark, run):
    text = f"{run * 300_000}, ann@example.org 192.0.2.1"
    (row,) = redact_pii(make_texts_df(spark, text)).collect()
    assert row.text.endswith(", [EMAIL] [IP]")


def test_edge_case_rows(odd_docs):
    docs = with_conflicting_columns(odd_docs, "pii_spans")
    assert [row.pii_spans for row in detect_pii(docs).collect()] == [[]] * len(
        EDGE_CASE_DOCS
    )
    assert redact_pii(docs).collect() == docs.collect()


def test_empty_table(no_docs):
    assert detect_pii(no_docs).count() == redact_pii(no_docs).count() == 0


def test_query_counts_and_hashes_core_spans(spark, larger_sample):
    expected = []
    for doc in read_docs(larger_sample):
        spans = plain_spans(doc.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted(pii_spans(spark, larger_sample).collect()) == sorted(expected)
