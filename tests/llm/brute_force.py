"""Brute-force reference implementations of the exact operators."""

import base64
import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import combinations

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words(text)
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
        if tokens
        else set()
    )


def meets_jaccard_threshold(left: set, right: set, threshold_pct: int = 80) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def near_duplicates(
    texts: Mapping[int, str | None], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if meets_jaccard_threshold(sets[a], sets[b], threshold_pct)
    ]
    component_ids = components(sets, edges)
    degree = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (doc_id, len(sets[doc_id]), component_ids[doc_id], degree[doc_id])
        for doc_id in sets
    ]


def contamination(
    text: str | None, items: Iterable[tuple[int | None, str | None]], window_size: int
) -> tuple:
    """Return the total word count, the matched word count and the IDs of the matched benchmark items."""
    word_pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    tokens = words(text, word_pattern)
    matched_positions = set()
    matched_items = set()
    for item_id, item_text in items:
        item_tokens = words(item_text, word_pattern)
        size = min(window_size, len(item_tokens))
        windows = {
            tuple(item_tokens[start : start + size])
            for start in range(len(item_tokens) - size + 1)
        } - {()}
        for start in range(len(tokens)):
            if tuple(tokens[start : start + size]) in windows:
                matched_positions.update(range(start, start + size))
                matched_items.add("" if item_id is None else str(item_id))
    return len(tokens), len(matched_positions), sorted(matched_items)


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        if pii_type != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if _is_valid(pii_type, match[0])
    ]


def unigram_scores(
    train_texts: Iterable[str | None], texts: Iterable[str | None]
) -> list[tuple[int, int, float]]:
    """Return the token count, in-vocabulary token count and smoothed log probability of each text."""
    counts = Counter(token for text in train_texts for token in [*words(text), None])
    total = counts.total() + len(counts) + 1
    text_freqs = ([counts[token] for token in [*words(text), None]] for text in texts)
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 1) / total) for count in freqs),
        )
        for freqs in text_freqs
    ]


def top_k(queries: Iterable[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query_vector in queries:
        neighbours = (candidate for candidate in candidates if candidate[0] != query_id)
        scored = [
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in neighbours
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def expected_archive_records(
    pages: Mapping[int, str | None], min_revisit_bytes: int = 0
) -> list[tuple]:
    """Return each page's ID, payload size, digest, record type and, for revisits, the original page's ID."""
    first_ids, records = {}, []
    for page_id, html in sorted(pages.items()):
        payload = (html or "").encode()
        original_id = (
            first_ids.setdefault(payload, page_id)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return records


def _is_valid(pii_type: str, text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in text.split("."))
    if pii_type == "card":
        luhn_terms = (
            digit * (1 + index % 2) for index, digit in enumerate(reversed(digits))
        )
        return (
            13 <= len(digits) <= 19
            and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
        )
    return pii_type == "email" or 9 <= len(digits) <= 15
