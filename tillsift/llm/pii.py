"""PII detection and redaction using regex patterns, validators and context-word scoring."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillsift.llm.tasks import with_text_results
from tillsift.llm.texts import make_struct_array
from tillsift.operators.frames import get_unused_column_name

CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.35

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)
_SPANS_SCHEMA = (
    "pii_spans array<struct<kind: string, start: int, end: int, score: double>>"
)
_CONTEXT_WORD = regex.compile(r"\p{L}+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Recognizer for one kind of PII.

    Leftmost non-overlapping matches of `pattern` that pass `confirm` get the base `score`. A nearby
    `supporting` word adds `CONTEXT_WEIGHT`, and a nearby `opposing` word subtracts it.
    `trigger` is a simple RE2 prefilter that every match must contain; texts without it are skipped.
    With `overlapped`, a rejected match does not hide another that starts inside it.
    """

    kind: str
    pattern: str
    trigger: str
    score: float
    confirm: Callable[[str], bool] = bool
    supporting: str = ""
    opposing: str = ""
    overlapped: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text, overlapped=self.overlapped):
            if self.confirm(match[0]):
                yield Span(
                    self.kind, *match.span(), self._score_at(text, *match.span())
                )

    def _score_at(self, text: str, start: int, end: int) -> float:
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        context_words = set(_CONTEXT_WORD.findall(f"{before} {after}".lower()))
        supported = not context_words.isdisjoint(self.supporting.split())
        opposed = not context_words.isdisjoint(self.opposing.split())
        return round(
            min(max(self.score + CONTEXT_WEIGHT * (supported - opposed), 0), 1), 6
        )


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def is_card_number(text: str) -> bool:
    """Check for 12 to 19 digits with a valid Luhn checksum."""
    digits = _digits(text)
    checksum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def is_iban(text: str) -> bool:
    """Check for 15 to 34 characters, ignoring spaces, with a valid IBAN mod-97 checksum."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(text: str) -> bool:
    """Validate the checksum of a US bank routing number (weights 3, 7, 1, modulo 10)."""
    return (
        sum(digit * weight for digit, weight in zip(_digits(text), cycle((3, 7, 1))))
        % 10
        == 0
    )


def is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone_number(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


# Context words that raise or lower a match's score, in English, German, French and Spanish.
_EMAIL_WORDS = "email mail contact write kontakt courriel correo contacto"
_NETWORK_WORDS = "ip ipv host client server address adresse serveur dirección servidor"
_CARD_WORDS = "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
_PHONE_WORDS = "phone tel call mobile fax telefon handy téléphone tél teléfono móvil"
_BANK_WORDS = "iban bank account routing aba transfer konto banque compte banco cuenta"
_IDENTITY_WORDS = "ssn social security taxpayer"
_VERSION_WORDS = "version release build firmware section versión"
_ORDER_WORDS = "order invoice isbn sku serial tracking bestellung commande pedido"

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}
# Exact lengths avoid capturing a trailing amount or code. Other countries use a generic pattern.
_IBAN_FORMS = (
    *(
        f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}"
        for n, codes in _IBAN_COUNTRIES.items()
    ),
    "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)",
)
# Printed card number formats: 16 digits (4-4-4-4) or 15 digits (4-6-5).
_CARD_FORMS = (
    r"(?:2[2-7]|[3-6][0-9])[0-9]{2}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
    r"3[47][0-9]{2}([ -]?)[0-9]{6}\2[0-9]{5}",
)

# These base scores are high enough that context cannot push them below the default threshold.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        # The leading group does not affect matches; it keeps the search linear on very long words.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        trigger="@",
        score=0.9,
        supporting=_EMAIL_WORDS,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        trigger=r"[0-9]\.[0-9]+\.[0-9]",
        score=0.85,
        confirm=is_ipv4,
        supporting=_NETWORK_WORDS,
        opposing=_VERSION_WORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        trigger=r"([0-9][ -]?){12}",
        score=0.85,
        confirm=is_card_number,
        supporting=_CARD_WORDS,
        opposing=_ORDER_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=r"\+[0-9]",
        score=0.85,
        confirm=is_phone_number,
        supporting=_PHONE_WORDS,
        opposing=_ORDER_WORDS,
    ),
)
CORE_KINDS = tuple(recognizer.kind for recognizer in CORE_RECOGNIZERS)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"\b(?:{'|'.join(_IBAN_FORMS)})\b",
        trigger="[A-Z]{2}[0-9]{2}",
        score=0.85,
        confirm=is_iban,
        supporting=_BANK_WORDS,
    ),
    # A card number adjacent to other digits, such as its expiry date.
    Recognizer(
        "embedded_card",
        rf"(?<![0-9])(?:{'|'.join(_CARD_FORMS)})(?![0-9])",
        trigger=r"([0-9][ -]?){12}",
        score=0.4,
        confirm=is_card_number,
        supporting=_CARD_WORDS,
        opposing=_ORDER_WORDS,
        overlapped=True,
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        trigger="[0-9]{9}",
        score=0.25,
        confirm=is_routing_number,
        supporting=_BANK_WORDS,
        opposing=_ORDER_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trigger="[0-9]-[0-9]{2}-[0-9]",
        score=0.55,
        confirm=is_social_security_number,
        supporting=_IDENTITY_WORDS,
        opposing=_ORDER_WORDS,
    ),
    Recognizer(
        "national_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
        trigger="[0-9]{2}[ )./-]+[0-9]{2}",
        score=0.3,
        confirm=is_phone_number,
        supporting=_PHONE_WORDS,
        opposing=_ORDER_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
        trigger=":[0-9A-Fa-f]{0,4}:",
        score=0.6,
        confirm=is_ipv6,
        supporting=_NETWORK_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `pii_spans`: the `kind`, `start`, `end` and `score` of matches at or above `threshold`.

    Positions are zero-based code point offsets, and `end` is exclusive. Spans are sorted by start,
    then by `recognizers` order. Spans of different kinds may overlap, but a non-core span is
    dropped if an earlier span covers it. Null or empty texts have no spans. Rows are processed
    independently, without a shuffle.
    """

    def detect_batch(texts: pa.StringArray) -> pa.StructArray:
        spans_by_row = _find_spans(texts, recognizers, threshold)
        spans = [spans_by_row.get(row, []) for row in range(len(texts))]
        return make_struct_array(pii_spans=pa.array(spans, pa.list_(_SPAN_TYPE)))

    return with_text_results(docs, detect_batch, _SPANS_SCHEMA)


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each `detect_pii` span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder, named after the first. Null texts, texts
    without spans and all other columns are unchanged.
    """
    temp_col = get_unused_column_name(docs, "_redacted")

    def redact_batch(texts: pa.StringArray) -> pa.StructArray:
        redacted_texts = [None] * len(texts)
        for row, spans in _find_spans(texts, recognizers, threshold).items():
            redacted_texts[row] = _mask_spans(texts[row].as_py(), spans)
        return make_struct_array(**{temp_col: pa.array(redacted_texts, pa.string())})

    redacted = with_text_results(docs, redact_batch, f"{temp_col} string")
    return redacted.withColumn("text", coalesce(temp_col, "text")).drop(temp_col)


def _find_spans(
    texts: pa.StringArray, recognizers: Sequence[Recognizer], threshold: float
) -> dict[int, list[Span]]:
    """Return sorted spans keyed by row index, omitting texts with no spans."""

    def matching_indices(trigger: str, values: pa.StringArray) -> np.ndarray:
        return pc.indices_nonzero(pc.match_substring_regex(values, trigger)).to_numpy()

    rows = matching_indices(
        "|".join(recognizer.trigger for recognizer in recognizers), texts
    )
    candidates = texts.take(rows)
    spans_by_row: dict[int, list[Span]] = {}
    for recognizer in recognizers:
        for row in rows[matching_indices(recognizer.trigger, candidates)].tolist():
            for span in recognizer.spans(texts[row].as_py()):
                if span.score >= threshold:
                    spans_by_row.setdefault(row, []).append(span)
    return {
        row: list(_drop_covered_spans(spans)) for row, spans in spans_by_row.items()
    }


def _drop_covered_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind in CORE_KINDS or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts += [text[max_end : span.start], f"[{span.kind.upper()}]"]
        max_end = max(max_end, span.end)
    return "".join([*parts, text[max_end:]])
