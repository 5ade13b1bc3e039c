"""Detect and mask personally identifiable information (PII).

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words raise or
lower their score. Every pattern runs in linear time, even on long runs of digits or letters.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from vouchlens.llm.corpus import with_text_features

SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint, score: double>>, masked_text string"

# Context window size in characters on each side of a span, and the score adjustment for a context match.
CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.3

# Context words that suggest a number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = frozenset(
    "build dummy invoice isbn order release serial sku tracking version".split()
)

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
IBAN_LENGTHS = {
    country: length
    for length, countries in IBAN_COUNTRIES.items()
    for country in countries.split()
}

# Check letters for Spanish national ID (DNI) numbers, indexed by the number modulo 23.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IBAN_START = re.compile(r"[A-Z](?<!\w.)[A-Z][0-9]{2}")
_WORD = re.compile(r"[^\W\d_]+")

CandidateFinder = Callable[[str], Iterator[tuple[int, int]]]


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    A validated span gets the base `score`, and is reported if its context-adjusted score is at least `min_score`.
    """

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    context_words: str
    min_score: float = 0.0


def passes_luhn(digits: Sequence[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _digits(text: str) -> list[int]:
    return [int(char) for char in text if char in string.digits]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(text: str) -> bool:
    return (
        sum(weight * digit for weight, digit in zip((3, 7, 1) * 3, _digits(text))) % 10
        == 0
    )


def _regex_finder(pattern: str) -> CandidateFinder:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match the domain first and scan backwards, since trying every word as the local part takes quadratic time."""
    search_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    for prefix in _IBAN_START.finditer(text):
        length = IBAN_LENGTHS.get(prefix.group()[:2])
        quantifier = length - 4 if length else "11,30"
        if bban := re.compile(rf"(?: ?[A-Z0-9]){{{quantifier}}}\b").match(
            text, prefix.end()
        ):
            yield prefix.start(), bban.end()


RECOGNIZERS = (
    Recognizer(
        "email",
        _find_emails,
        lambda _: True,
        0.7,
        "contact correo courriel email kontakt mail write",
    ),
    Recognizer(
        "ip",
        _regex_finder(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
        _is_ip,
        0.5,
        "address adresse client host ip login server serveur servidor",
    ),
    Recognizer(
        "card",
        _regex_finder(r"[0-9](?:[ -]?[0-9])+"),
        _is_card,
        0.6,
        "amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa",
    ),
    Recognizer(
        "phone",
        _regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_digits(text)) <= 15,
        0.6,
        "call fax mobile phone tel telefon telephone teléfono téléphone",
    ),
    Recognizer(
        "iban",
        _find_ibans,
        passes_mod_97,
        0.8,
        "account bank compte cuenta iban konto transfer",
        0.5,
    ),
    Recognizer(
        "ssn",
        _regex_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.5,
        "security social ssn taxpayer",
        0.5,
    ),
    Recognizer(
        "dni",
        _regex_finder(r"[0-9](?<!\w.)[0-9]{7}-?[A-Z]\b"),
        lambda text: DNI_LETTERS[int(text[:8]) % 23] == text[-1],
        0.5,
        "dni documento identidad nif",
        0.5,
    ),
    Recognizer(
        "routing",
        _regex_finder(r"[0-9](?<![\w+].)[0-9]{8}\b"),
        _is_routing_number,
        0.3,
        "aba bank routing",
        0.5,
    ),
)


def find_personal_data(
    documents: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Add the PII `spans` found in each text, and a `masked_text` with those spans replaced by `[KIND]`.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `score` from 0 to 1. Spans are sorted
    by start, then by recognizer order. Spans of the same kind never overlap; overlapping spans of different kinds
    share one mask. A candidate that fails validation is dropped, and its substrings are not retried.

    Validated emails, IP addresses, card numbers and phone numbers are reported regardless of score. The other kinds
    depend on their context. Rows are processed independently, and a null or empty text has no spans.
    """

    def detect_and_mask(text: str) -> tuple[list[Span], str]:
        spans = sorted(
            (span for rec in recognizers for span in _recognize(rec, text)),
            key=lambda span: span.start,
        )
        return spans, _mask_spans(text, spans)

    return with_text_features(documents, detect_and_mask, SCHEMA)


def _recognize(recognizer: Recognizer, text: str) -> Iterator[Span]:
    for start, end in recognizer.propose(text):
        if recognizer.confirm(text[start:end]):
            context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
            words = set(_WORD.findall(context.lower()))
            evidence = bool(
                words.intersection(recognizer.context_words.split())
            ) - bool(words & NON_PII_CONTEXT_WORDS)
            score = round(
                min(max(recognizer.score + CONTEXT_WEIGHT * evidence, 0.0), 1.0), 2
            )
            if score >= recognizer.min_score:
                yield Span(recognizer.kind, start, end, score)


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
