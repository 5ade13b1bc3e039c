"""Tests for PII detection and masking. All addresses, cards, accounts and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from vouchlens.llm.personal_data import find_personal_data
from vouchlens.llm.queries import personal_data_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(char) for char in re.findall("[0-9]", candidate)]
        luhn = sum(
            int(char)
            for index, digit in enumerate(digits[::-1])
            for char in str(digit << index % 2)
        )
        return {
            "email": lambda: True,
            "ip": lambda: max(map(int, candidate.split("."))) <= 255,
            "card": lambda: 12 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": lambda: 9 <= len(digits) <= 15,
        }[kind]()

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])],
        key=lambda span: span[1],
    )


def collect_pii_results(spark, texts):
    return (
        find_personal_data(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )


def test_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "a",
        "b.c",
        "@",
        "@d.e",
        ".",
        "-",
        "+",
        "_",
        " ",
        "1",
        "25",
        "256",
        "007",
        "4111 1111 ",
        "(0)",
        "é",
        "🙂",
        ".9",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(2000)]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = personal_data_spans(spark, str(tmp_path)).collect()
    for row in rows:
        expected = reference_spans(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            serialized.count(kind) for kind in REFERENCE_PATTERNS
        ]
    assert all(any(row[f"n_{kind}"] for row in rows) for kind in REFERENCE_PATTERNS)


def test_checksum_validation_drops_invalid_candidates(spark):
    cases = {
        "4111 1111 1111 1111": ["card"],
        "4111 1111 1111 1112": [],
        "GB82 WEST 1234 5698 7654 32 PAID": ["iban"],
        "GB83 WEST 1234 5698 7654 32": [],
        "12345678Z": ["dni"],
        "12345678A": [],
        "123-45-6789": ["ssn"],
        "666-45-6789": [],
        "routing 123456780": ["routing"],
        "routing 123456781": [],
    }
    assert [
        [span.kind for span in row.spans] for row in collect_pii_results(spark, cases)
    ] == list(cases.values())


def test_context_adjusts_scores_and_filters_low_confidence_matches(spark):
    cases = {
        "Server 10.0.0.1": [0.8],
        "10.0.0.1": [0.5],
        "version 10.0.0.1": [0.2],
        "server" + " " * 60 + "10.0.0.1": [0.5],
        "123456780": [],
        "invoice 123-45-6789": [],
    }
    assert [
        [span.score for span in row.spans] for row in collect_pii_results(spark, cases)
    ] == list(cases.values())


def test_masking_merges_overlapping_spans(spark):
    [row] = collect_pii_results(spark, ["🙂 ann@10.0.0.1 or +1 (555) 010-0199."])
    assert [tuple(span)[:3] for span in row.spans] == [
        ("email", 2, 14),
        ("ip", 6, 14),
        ("phone", 18, 35),
    ]
    assert row.masked_text == "🙂 [EMAIL] or [PHONE]."


def test_long_repetitive_input_is_scanned_in_linear_time(spark):
    start_time = time.monotonic()
    rows = collect_pii_results(
        spark,
        [
            unit * 500_000 + " ann@example.org"
            for unit in ("a", "7", "1.", "@", "+1", "AB12")
        ],
    )
    assert all(row.spans[-1].kind == "email" for row in rows)
    assert time.monotonic() - start_time < 120


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_have_no_spans(spark, rows):
    results = find_personal_data(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert [(row.spans, row.masked_text, row.doc) for row in results] == [
        ([], row.text or "", "mine") for row in results
    ]
    assert len(results) == len(rows)
