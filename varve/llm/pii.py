"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds candidate positions (anchors): at-signs, digits, URL schemes and keywords such as
``IBAN``. The parsers in ``pii_parsers`` run only at those anchors to find the identifier's boundaries. A parser never
rescans text it has consumed, so runtime is linear in the text length, even on inputs that would cause catastrophic
backtracking in a regex.
"""

from collections import defaultdict
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column

from varve.llm import pii_parsers as parsers
from varve.llm.batches import Columns, per_text
from varve.llm.pii_parsers import Span

BASE_KINDS = ("email", "ip", "card", "phone")
EXTENDED_KINDS = (
    "other_email",
    "other_card",
    "other_phone",
    "ipv6",
    "mac",
    "login",
    "iban",
    "account",
    "secret",
)
KINDS = BASE_KINDS + EXTENDED_KINDS

_CASE_TRANSFORMS = (str.lower, str.upper, str.title, str.capitalize)
# Anchor strings that trigger each parser, matched in any of the case variants above.
_ANCHORS = {
    parsers.email: ("@",),
    parsers.international_email: ("@",),
    parsers.spelled_email: ("[at]", "(at)"),
    parsers.ipv4: tuple(parsers.DIGITS),
    parsers.card: tuple(parsers.DIGITS),
    parsers.phone: ("+",),
    parsers.cued_phone: ("tel", "telephone", "phone", "mobile", "fax"),
    parsers.colon_address: (":",),
    parsers.url_login: ("://",),
    parsers.iban: ("iban",),
    parsers.account: (
        "account",
        "acct",
        "ssn",
        "social security",
        "passport",
        "customer id",
    ),
    parsers.secret: (
        "password",
        "passwd",
        "secret",
        "token",
        "api_key",
        "api key",
        "apikey",
    ),
    parsers.access_key: (
        "akia",
        "ghp_",
        "github_pat_",
        "glpat-",
        "xoxb-",
        "xoxp-",
        "sk_live_",
    ),
}


def detect_pii(text: Column | str) -> Column:
    """Return the PII spans in ``text`` as an array of ``(kind, start, end)``, in code points, end exclusive.

    Spans are ordered by ``KINDS``, then by start. Spans of the same base kind are leftmost, non-overlapping matches;
    spans of different kinds may overlap. Null or empty text yields an empty array.
    """

    def detect_batch(texts: pa.Array) -> Columns:
        return {"spans": [find_spans(text) for text in texts.to_pylist()]}

    return per_text(
        text,
        detect_batch,
        "spans array<struct<kind: string, start: bigint, end: bigint>>",
    )["spans"]


def redact_pii(text: Column | str) -> Column:
    """Replace PII spans with tags such as ``[EMAIL]``, merging overlaps. Return null if there is nothing to redact."""

    def redact_batch(texts: pa.Array) -> Columns:
        return {
            "text": [
                redact(text, spans) if (spans := find_spans(text)) else None
                for text in texts.to_pylist()
            ]
        }

    return per_text(text, redact_batch, "text string")["text"]


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a single string, in the same order as ``detect_pii``."""
    spans: list[Span] = []
    consumed = dict.fromkeys(_ANCHORS, 0)
    for last_pos, (length, anchor_parsers) in _get_anchor_automaton().iter(text):
        start = last_pos + 1 - length
        for parser in anchor_parsers:
            if start >= consumed[parser]:
                consumed[parser], matches = parser(
                    parsers.Anchor(text, start, last_pos + 1, consumed[parser])
                )
                spans += matches
    return sorted(
        set(spans), key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span with a tag. Overlapping spans are merged under the first span's tag."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.removeprefix('other_').upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@cache
def _get_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for parser, anchors in _ANCHORS.items():
        for variant in {
            transform(anchor) for anchor in anchors for transform in _CASE_TRANSFORMS
        }:
            parsers_by_anchor[variant].append(parser)
    automaton = ahocorasick.Automaton()
    for variant, anchor_parsers in parsers_by_anchor.items():
        automaton.add_word(variant, (len(variant), anchor_parsers))
    automaton.make_automaton()
    return automaton
