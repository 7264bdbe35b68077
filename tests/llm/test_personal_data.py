"""All names, numbers and addresses in these tests are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.llm.anchors import find_pii_spans
from martkit.llm.personal_data import (
    PATTERN_KINDS,
    find_personal_data,
    redact_personal_data,
)
from martkit.llm.queries import personal_data_findings
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    load_sample_documents,
)
from tests.support import assert_same_rows, get_sample_data_dir


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        13 <= len(extract_digits(text)) <= 19
        and sum(n // 10 + n % 10 for n in weighted_digits) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@@..--++  ()0129é٣😀\n",
    "a",
    "a.b",
    "x@y.z",
    "1.2",
    ".255",
    ".256",
    ".0007",
]
FRAGMENTS += ["4111 1111 1111 1111", "+44 20 7946 0000", "555", "10.0.0.1"]


def brute_force_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_anchor_expansion_matches_regex_scan(text):
    assert [
        span for span in find_pii_spans(text) if span[0] in PATTERN_KINDS
    ] == brute_force_pii_spans(text)


@pytest.mark.parametrize(
    ("kind", "before", "item", "after"),
    [
        ("mailbox", "Write to ", "jo.doe [at] example [dot] org", " today"),
        ("handle", "Follow ", "@jo_doe", "."),
        ("login", "See ftp://", "jo:s3same", "@localhost/files"),
        ("telephone", "Phone no.: ", "(020) 7946-0000", ", mornings"),
        ("iban", "Pay to ", "GB82 WEST 1234 5698 7654 32", " NOW"),
        ("account", "My account number is ", "0012-345678", "."),
        ("ssn", "SSN: ", "123-45-6789", ""),
        ("address", "At ", "42 Old Mill Road, Fairview, OR 97024", " we met"),
        ("address", "At ", "7b West 3rd Street", " we met"),
    ],
)
def test_context_cues_yield_exact_span_boundaries(kind, before, item, after):
    assert find_pii_spans(before + item + after) == [
        (kind, len(before), len(before + item))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "GB83 WEST 1234 5698 7654 32",
        "hotel 1234567 on account of 12 guests",
        "SSN: 000-45-6789",
        "12 Angry Strangers drive down the road",
        "https://example.org/a@b and 3 @ 5",
    ],
)
def test_ignores_pii_lookalikes(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize("piece", ["1", "a", "@", "a@", "+1", " st", "1.x", "tel "])
def test_scans_repeated_anchors_in_linear_time(piece):
    assert find_pii_spans(piece * 100_000 + "@") == []


def test_detection_and_redaction_handle_edge_case_rows(spark):
    rows = [
        *make_edge_case_documents(),
        (30, "😀 jo@example.org, ssh://jo@10.0.0.1 or +1 (555) 010-0199."),
    ]
    span_counts_df = find_personal_data(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert_same_rows(
        span_counts_df, [(doc_id, 5 * (doc_id == 30)) for doc_id, _ in rows]
    )
    redacted_rows = [
        *make_edge_case_documents(),
        (30, "😀 [EMAIL], ssh://[LOGIN] or [PHONE]."),
    ]
    assert_same_rows(
        redact_personal_data(create_documents_df(spark, rows)),
        create_documents_df(spark, redacted_rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []


def test_sample_findings_match_brute_force(spark):
    expected = []
    for doc_id, text in load_sample_documents():
        spans = brute_force_pii_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(
        personal_data_findings(spark, get_sample_data_dir("sf0.01")), expected
    )
