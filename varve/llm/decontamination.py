"""Detect and remove benchmark passages in training documents.

Benchmark items are compiled into a suffix automaton, which is broadcast and used to scan each document's words.
A benchmark too large for one automaton is sharded, and a Bloom filter selects the few documents every shard must scan.
Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from varve.execution import with_column_once
from varve.llm.batches import Columns, per_text, sanitize_text, materialize_to_parquet
from varve.llm.ragged import RaggedArray
from varve.llm.suffix_automaton import SuffixAutomaton
from varve.llm.window_filter import WindowFilter
from varve.llm.words import ALPHANUMERIC, TokenizedTexts, vocabulary_indices
from varve.operators.joins import lookup_join
from varve.sources.locations import get_shared_folder

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_REPORT_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match bigint, items array<string>, "
    f"spans {_SPANS_SCHEMA}, contaminated boolean, cleaned_text string"
)
_FINDINGS_SCHEMA = f"array<struct<spans: {_SPANS_SCHEMA}, items: array<string>, longest_match: bigint>>"


@dataclass(frozen=True)
class ContaminationLimits:
    """Thresholds and memory limits for detecting and removing benchmark overlap.

    Attributes:
        window: Number of consecutive words from an item that count as a match. Shorter items must match in full.
        coverage_percent: Minimum percentage of matched words to flag a document as contaminated and remove all spans.
        span_words: Matched spans longer than this many words are removed from any document.
        automaton_bytes: Approximate size of the item text per automaton. Larger benchmarks are sharded, with
            identical results. The full corpus is then scanned twice, regardless of the number of shards.
        filter_bytes: Maximum Bloom filter size for a sharded benchmark. Too low a value affects speed, not results.
    """

    window: int = 13
    coverage_percent: int = 5
    span_words: int = 50
    automaton_bytes: int = 1024**2
    filter_bytes: int = 64 * 1024**2


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """Report the overlap of each row in ``docs_df`` with a benchmark that has ``item_id`` and ``text`` columns.

    Null document text, item text and item IDs are treated as empty strings. Items with the same ID count as one
    item. Duplicate documents are each reported, and an empty benchmark produces no matches.

    Returns:
        ``doc_id``; ``n_words``; ``n_hit``; ``longest_match``, the most consecutive words a match shares with one item;
        ``items``, the IDs of the matched items, sorted as strings; ``spans`` of matched words, end exclusive;
        ``contaminated``; and ``cleaned_text``, the text without the spans that exceed the limits, or null if none do.
    """
    return _build_reports(
        docs_df.select("doc_id", "text"), benchmark_df, limits
    ).select("doc.doc_id", "report.*")


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """Drop contaminated documents and remove overlong spans from ``text`` in the rest. Other columns are unchanged."""
    uncontaminated_df = _build_reports(docs_df, benchmark_df, limits).where(
        ~col("report.contaminated")
    )
    cleaned_doc = col("doc").withField(
        "text", coalesce("report.cleaned_text", "doc.text")
    )
    return uncontaminated_df.select(cleaned_doc.alias("doc")).select("doc.*")


def _build_reports(
    docs_df: DataFrame, benchmark_df: DataFrame, limits: ContaminationLimits
) -> DataFrame:
    """Return each row as a ``doc`` struct with its ``report``. The last shard merges in the other shards' matches."""
    items_df = benchmark_df.select(
        sanitize_text(col("item_id").cast("string")).alias("item_id"),
        sanitize_text().alias("text"),
    )
    items_df = items_df.distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length("item_id") + octet_length("text"))).first()[0]
        or 0
    )
    num_shards = 1 + total_bytes // limits.automaton_bytes
    *other_shards, last_shard = (
        items_df.where(pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    )

    keyed_df = docs_df.select(
        struct("*").alias("doc"), sha2("text", 256).alias("text_key")
    )
    prior_findings = empty_findings = array().cast(_FINDINGS_SCHEMA)
    if other_shards:
        matches_df = _find_matches_by_text(keyed_df, other_shards, limits)
        keyed_df = lookup_join(keyed_df, matches_df, ["text_key"], "left")
        prior_findings = coalesce("earlier", empty_findings)
    return with_column_once(
        keyed_df, "report", _build_report_column(last_shard, limits, prior_findings)
    )


def _find_matches_by_text(
    keyed_df: DataFrame, shards: Sequence[DataFrame], limits: ContaminationLimits
) -> DataFrame:
    """Collect matches per ``text_key``. Each shard scans only the distinct texts that pass the Bloom filter."""
    spark = keyed_df.sparkSession
    bloom_filter = WindowFilter(
        limits.window, min(len(shards) * limits.automaton_bytes, limits.filter_bytes)
    )
    for shard in shards:
        bloom_filter.add(shard.toArrow()["text"].combine_chunks())
    broadcast_filter = spark.sparkContext.broadcast(bloom_filter)
    filter_result = per_text(
        "doc.text",
        lambda texts: {"passed": broadcast_filter.value.may_hold_window(texts)},
        "passed boolean",
    )
    filtered_df = with_column_once(keyed_df, "passed", filter_result["passed"]).where(
        "passed"
    )
    with get_shared_folder(spark).scratch_folder() as scratch_dir:
        candidates_df = materialize_to_parquet(
            filtered_df.select("text_key", struct("doc.text").alias("doc")).distinct(),
            scratch_dir,
        )
        matches_df = reduce(
            DataFrame.union,
            (
                materialize_to_parquet(
                    _find_matches(candidates_df, shard, limits), scratch_dir
                )
                for shard in shards
            ),
        )
        return materialize_to_parquet(
            matches_df.groupBy("text_key").agg(collect_set("finding").alias("earlier"))
        )


def _find_matches(
    keyed_df: DataFrame, items_df: DataFrame, limits: ContaminationLimits
) -> DataFrame:
    matched_df = with_column_once(
        keyed_df,
        "report",
        _build_report_column(items_df, limits, array().cast(_FINDINGS_SCHEMA)),
    ).where("report.n_hit > 0")
    return matched_df.select(
        "text_key",
        struct("report.spans", "report.items", "report.longest_match").alias("finding"),
    )


def _build_report_column(
    items_df: DataFrame, limits: ContaminationLimits, prior_findings: Column
) -> Column:
    broadcast_matcher = items_df.sparkSession.sparkContext.broadcast(
        _BenchmarkMatcher(items_df.toArrow(), limits)
    )
    return per_text(
        "doc.text",
        lambda texts, findings: broadcast_matcher.value.report(texts, findings),
        _REPORT_SCHEMA,
        prior_findings,
    )


@dataclass
class _DocumentMatches:
    """Benchmark matches found in a single document."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    windows: set[int] = field(default_factory=set)
    items: set[str] = field(default_factory=set)
    longest_match: int = 0

    def merged_spans(self) -> list[tuple[int, int]]:
        merged: list[tuple[int, int]] = []
        for start, end in sorted(self.spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged


class _BenchmarkMatcher:
    """A suffix automaton over benchmark items, with the vocabulary that maps words to its token IDs."""

    def __init__(self, items: pa.Table, limits: ContaminationLimits) -> None:
        words = TokenizedTexts.of(items["text"].combine_chunks(), ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        tokens = RaggedArray(encoded.indices.to_numpy(), words.bounds)
        tokenized_items = (
            (item_id, tokens.row(row).tolist())
            for row, item_id in enumerate(items["item_id"].to_pylist())
        )
        self._automaton = SuffixAutomaton(tokenized_items, limits.window)
        self._vocabulary = encoded.dictionary
        self._limits = limits

    def report(self, texts: pa.Array, prior_findings: pa.Array) -> Columns:
        words = TokenizedTexts.of(texts, ALPHANUMERIC)
        columns = defaultdict(list, n_words=np.diff(words.bounds).tolist())
        for doc_idx, (matches, n_words) in enumerate(
            zip(self._hits(words, prior_findings), columns["n_words"])
        ):
            spans = matches.merged_spans()
            n_hit = sum(end - start for start, end in spans)
            contaminated = (
                n_hit > 0 and 100 * n_hit >= self._limits.coverage_percent * n_words
            )
            spans_to_remove = [
                (start, end)
                for start, end in spans
                if contaminated or end - start > self._limits.span_words
            ]
            columns["n_hit"].append(n_hit)
            columns["longest_match"].append(matches.longest_match)
            columns["items"].append(
                sorted(matches.items | self._automaton.items_with(matches.windows))
            )
            columns["spans"].append(spans)
            columns["contaminated"].append(contaminated)
            columns["cleaned_text"].append(
                _remove_spans(words, doc_idx, spans_to_remove)
                if spans_to_remove
                else None
            )
        return columns

    def _hits(
        self, words: TokenizedTexts, prior_findings: pa.Array
    ) -> list[_DocumentMatches]:
        matches_by_doc = [_DocumentMatches() for _ in range(len(prior_findings))]
        for matches, findings in zip(matches_by_doc, prior_findings.to_pylist()):
            for finding in findings:
                matches.spans += [
                    (span["start"], span["end"]) for span in finding["spans"]
                ]
                matches.items.update(finding["items"])
                matches.longest_match = max(
                    matches.longest_match, finding["longest_match"]
                )
        for doc_idx, offset, tokens in self._stretches(words):
            matches = matches_by_doc[doc_idx]
            for start, end, window, match_length in self._automaton.windows_in(tokens):
                matches.spans.append((offset + start, offset + end))
                matches.windows.add(window)
                matches.longest_match = max(matches.longest_match, match_length)
        return matches_by_doc

    def _stretches(self, words: TokenizedTexts) -> Iterator[tuple[int, int, list[int]]]:
        """Yield ``(document index, word offset, tokens)`` for in-vocabulary runs long enough to contain a window.

        An out-of-vocabulary word resets the automaton to its root, so the runs between such words are independent.
        """
        tokens = np.insert(
            vocabulary_indices(words.strings(), self._vocabulary), words.bounds, -1
        )
        doc_starts = words.bounds + np.arange(len(words.bounds)) + 1
        reset_positions = np.flatnonzero(tokens < 0)
        candidate_runs = np.flatnonzero(
            np.diff(reset_positions) > self._automaton.shortest_window
        )
        starts = reset_positions[candidate_runs] + 1
        ends = reset_positions[candidate_runs + 1]
        doc_indices = np.searchsorted(doc_starts, starts, side="right") - 1
        for doc_idx, offset, start, end in np.column_stack(
            [doc_indices, starts - doc_starts[doc_indices], starts, ends]
        ).tolist():
            yield doc_idx, offset, tokens[start:end].tolist()


def _remove_spans(
    words: TokenizedTexts, doc_idx: int, spans: list[tuple[int, int]]
) -> str:
    word_offset = words.bounds[doc_idx]
    starts = [
        words.text_bounds[doc_idx] + 1,
        *(words.ends[word_offset + end - 1] for _, end in spans),
    ]
    ends = [
        *(words.starts[word_offset + start] for start, _ in spans),
        words.text_bounds[doc_idx + 1] - 1,
    ]
    return b"".join(words.raw[start:end] for start, end in zip(starts, ends)).decode()
