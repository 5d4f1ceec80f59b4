"""Personal data. All addresses, numbers and credentials here are made up for the tests."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import to_tuples
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from varve.llm.pii import BASE_KINDS, find_spans, detect_pii, redact, redact_pii

FRAGMENTS = [
    *"@@..  --+()a0é\U0001f600١_:\n",
    *[
        "a@b.c",
        "1.2",
        "255",
        "256",
        "007",
        "+1",
        "4111",
        "1111",
        "4111111111111111",
        "123456789",
        "x.y",
        "10.0.0.1",
    ],
    *["tel ", "iban ", "token=", "account ", "://", "[at]", "no "],
]


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_base_spans_match_reference_patterns(text):
    spans = find_spans(text)
    assert [
        span for span in spans if span.kind in BASE_KINDS
    ] == brute_force.base_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end in spans)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("write to ann.b@mail.example.org.", "write to [EMAIL]."),
        ("write to zoë@exämple.org", "write to [EMAIL]"),
        ("ann [at] example [dot] org, or so", "[EMAIL], or so"),
        ("pay 4111-1111-1111-1111 now", "pay [CARD] now"),
        ("4111111111111111 5555555555554444", "[CARD] [CARD]"),
        ("192.0.2.173 4111 1111 1111 1111", "[IP] [CARD]"),
        ("+1 (202) 555-0143 4111111111111111", "[PHONE] [CARD]"),
        ("Tel: (202) 555-0143.", "Tel: [PHONE]."),
        ("from 2001:db8::8a2e:7334 and 00:00:5e:00:53:af", "from [IPV6] and [MAC]"),
        ("ftp://ann:pw@localhost/x", "ftp://[LOGIN]@localhost/x"),
        ("IBAN GB82 WEST 1234 5698 7654 32 is mine", "IBAN [IBAN] is mine"),
        (
            "Account no. 0012-3456, SSN: 000-12-3456",
            "Account no. [ACCOUNT], SSN: [ACCOUNT]",
        ),
        ('TOKEN = "0f1e2d3c4b5a"', 'TOKEN = "[SECRET]"'),
        ("use AKIA" + "EXAMPLE0" * 2 + ".", "use [SECRET]."),
    ],
)
def test_redacts_identifiers_at_exact_boundaries(text, expected):
    assert redact(text, find_spans(text)) == expected


@pytest.mark.parametrize(
    "text",
    [
        "version 1.2.3 of 2024-01-05 at 10:30:15, 999.1.1.1",
        "4111 1111 1111 1112 and +12 34",
        "see https://example.org/a@b and std::add::face",
        "the hotel 1234567 takes account of 12 guests",
        "IBAN GB00 WEST 1234 5698 7654 32",
        "the secret: patience; @home",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "a@",
        "1",
        "1.",
        "1 ",
        "+",
        "+1",
        ":",
        "g:",
        "://",
        "token=",
        "iban ",
        "[at] ",
    ],
)
def test_runs_in_linear_time_on_adversarial_input(unit):
    start_time = time.process_time()
    find_spans(unit * (100_000 // len(unit)) + "@")
    assert time.process_time() - start_time < 5


def test_pii_columns_use_code_point_offsets_and_find_no_pii_in_edge_case_texts(spark):
    docs = documents(spark, ["\U0001f600 a@b.cd", *EDGE_CASE_TEXTS])
    pii_row, *edge_case_rows = to_tuples(
        docs.orderBy("doc_id").select(
            detect_pii("text").alias("spans"), redact_pii("text")
        )
    )
    assert pii_row == ([{"kind": "email", "start": 2, "end": 8}], "\U0001f600 [EMAIL]")
    assert edge_case_rows == [([], None)] * len(EDGE_CASE_TEXTS)
