"""Learn which words indicate toxic documents, and which harmless words have similar spellings."""

import math
import string
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    length,
    sort_array,
)

from varve.execution import with_column_once
from varve.llm.batches import (
    Columns,
    map_partition_batches,
    per_text,
    sanitize_text,
    iter_text_blocks,
)
from varve.llm.fuzzy_lexicon import MASK_CHARS, MAX_EDITS, MAX_TERM_LENGTH, Lexicon
from varve.llm.ragged import RaggedArray
from varve.llm.shingles import shingles
from varve.llm.words import TokenizedTexts, ascii_except, build_translation_table

MAX_FUZZY_MATCHES = 100_000

_WORD_RULE = build_translation_table(
    ascii_except(string.ascii_letters + string.digits + MASK_CHARS)
)
_QUOTATION_MARKS = "[“”„«»「」]"
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_MIN_PRECISION = 0.8
_VARIANTS_PER_TERM = 50
# The significance threshold is this many times stricter for a word that only co-occurs with known terms.
_CAUTION = 1000
_SKETCH_WIDTH = 3
_SKETCH_SIZE = 16
_NEAR_DUPLICATE_THRESHOLD = 0.25
_CANDIDATES_PER_BATCH = 256


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of a block of texts: word ``i`` is ``distinct[indices[i]]``."""

    words: TokenizedTexts
    distinct: pa.Array
    indices: np.ndarray

    def per_text(self) -> RaggedArray:
        """Return the deduplicated dictionary indices of each text."""
        keys = np.sort(self.words.owners * len(self.distinct) + self.indices)
        return RaggedArray(keys % max(len(self.distinct), 1), self.words.bounds).where(
            np.diff(keys, prepend=-1) > 0
        )


class CandidateTerm(NamedTuple):
    """A word, with the indices of the toxic documents and the count of clean documents that contain it."""

    word: str
    holders: Sequence[int]
    clean: int


def extract_normalized_words(texts: pa.Array) -> EncodedWords:
    """Extract lowercased alphanumeric words. Symbols commonly used to mask a letter are kept inside a word."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _QUOTATION_MARKS, '"')
    words = TokenizedTexts.of(
        pc.replace_substring_regex(normalized, _UNICODE_PUNCTUATION, " "), _WORD_RULE
    )
    encoded = pc.ascii_trim(words.strings(), MASK_CHARS).dictionary_encode()
    return EncodedWords(words, encoded.dictionary, encoded.indices.to_numpy())


def compute_word_statistics(sample_df: DataFrame) -> DataFrame:
    """Compute the ``toxic`` and ``clean`` document frequencies of each ``word`` in a labelled sample."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            encoded = extract_normalized_words(block["text"])
            doc_words = encoded.per_text()
            is_toxic = np.repeat(block["label"].to_numpy() > 0, doc_words.sizes)
            toxic_counts = np.bincount(
                doc_words.values[is_toxic], minlength=len(encoded.distinct)
            )
            clean_counts = np.bincount(
                doc_words.values[~is_toxic], minlength=len(encoded.distinct)
            )
            yield {
                "word": encoded.distinct,
                "toxic": toxic_counts,
                "clean": clean_counts,
            }

    texts_df = sample_df.select(sanitize_text().alias("text"), "label")
    partial_counts_df = map_partition_batches(
        texts_df, count_doc_frequencies, "word string, toxic bigint, clean bigint"
    )
    return partial_counts_df.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def learn_terms(sample_df: DataFrame, stats_df: DataFrame) -> list[str]:
    """Return the terms that ``select_terms`` accepts among the words occurring mostly in toxic documents."""
    toxic_df = sample_df.where(col("label") > 0)
    size = per_text(
        "text",
        lambda texts: {"size": extract_normalized_words(texts).per_text().sizes},
        "size bigint",
    )["size"]
    sketch = F.slice(shingles("text", _SKETCH_WIDTH), 1, _SKETCH_SIZE)
    rows = sorted(toxic_df.select("doc_id", size, sketch).collect())
    if not rows:
        return []
    doc_ids, doc_sizes, sketches = zip(*rows)
    cluster_ids = cluster_near_duplicates(sketches)
    doc_frequency = col("toxic") + col("clean")
    num_repeated_words, total_size = stats_df.agg(
        count_if(doc_frequency >= 2), F.sum(doc_frequency)
    ).first()
    ranked_df = _rank_candidates(toxic_df, stats_df, doc_ids, cluster_ids)
    return (
        select_terms(
            ranked_df.toLocalIterator,
            doc_sizes,
            num_repeated_words,
            total_size,
            cluster_ids,
        )
        if num_repeated_words
        else []
    )


def _rank_candidates(
    toxic_df: DataFrame,
    stats_df: DataFrame,
    doc_ids: Sequence,
    cluster_ids: Sequence[int],
) -> DataFrame:
    """Return ``CandidateTerm`` rows, most discriminative first. Near-duplicate toxic texts count once for ranking."""

    def extract_distinct_words(texts: pa.Array) -> Columns:
        encoded = extract_normalized_words(texts)
        doc_words = encoded.per_text().to_arrow()
        return {
            "words": pa.ListArray.from_arrays(
                doc_words.offsets, encoded.distinct.take(doc_words.values)
            )
        }

    doc_lookup = pa.table(
        {
            "doc_id": pa.array(doc_ids),
            "doc": np.arange(len(doc_ids)),
            "origin": cluster_ids,
        }
    )
    indexed_df = toxic_df.join(
        broadcast(toxic_df.sparkSession.createDataFrame(doc_lookup)), "doc_id"
    )
    word = explode(
        per_text("text", extract_distinct_words, "words array<string>")["words"]
    ).alias("word")
    toxic, clean = col("toxic"), col("clean")
    is_candidate = (
        (toxic >= 2)
        & (toxic >= _MIN_PRECISION * (toxic + clean))
        & length("word").between(1, MAX_TERM_LENGTH)
    )
    postings_df = indexed_df.select("doc", "origin", word).join(
        stats_df.where(is_candidate), "word"
    )
    candidates_df = postings_df.groupBy("word", "clean").agg(
        sort_array(collect_list("doc")).alias("holders"),
        F.size(collect_set("origin")).alias("origins"),
    )
    return candidates_df.orderBy(clean - col("origins"), "word").select(
        *CandidateTerm._fields
    )


def cluster_near_duplicates(sketches: Iterable[Sequence[int]]) -> list[int]:
    """Assign each document a cluster id shared by its near-duplicates, based on their smallest shingle hashes."""
    cluster_by_hash: dict[int, int] = {}
    cluster_ids = []
    for doc, sketch in enumerate(sketches):
        overlap_counts = Counter(
            cluster_by_hash[value] for value in sketch if value in cluster_by_hash
        )
        cluster_id, overlap = (
            overlap_counts.most_common(1)[0] if overlap_counts else (doc, 0)
        )
        cluster_ids.append(
            cluster_id if overlap >= _NEAR_DUPLICATE_THRESHOLD * len(sketch) else doc
        )
        for value in sketch:
            cluster_by_hash.setdefault(value, cluster_ids[-1])
    return cluster_ids


def select_terms(
    iter_candidates: Callable[[], Iterable[CandidateTerm]],
    doc_sizes: Sequence[int],
    num_repeated_words: int,
    total_size: int,
    cluster_ids: Sequence[int] = (),
) -> list[str]:
    """Greedily select the candidates that occur in more toxic documents than any corpus word would by chance.

    Documents not yet covered by a term are stronger evidence. Documents that a candidate shares with its most
    frequently co-occurring term are excluded, or every word of a heavily duplicated toxic text would qualify. Toxic
    terms do co-occur, though, so a word is also accepted if it appears in very many distinct toxic document clusters.
    Spelling variants of accepted terms are then retested with a weaker multiple-testing correction, as there are few.

    Args:
        iter_candidates: Returns a new iterable of candidates, most discriminative first. They need not fit in memory.
        doc_sizes: The number of distinct words in each toxic document.
        num_repeated_words: The number of words that occur in more than one document.
        total_size: The sum of the distinct word counts of all documents.
        cluster_ids: The toxic documents' ids from ``cluster_near_duplicates``. If omitted, assumes no duplicates.
    """
    cluster_ids = cluster_ids or range(len(doc_sizes))
    shares = _corpus_shares(doc_sizes, total_size, cluster_ids)
    toxic_share = uncovered_share = sum(shares)
    terms_by_doc: list[set[str]] = [set() for _ in doc_sizes]
    terms: list[str] = []
    candidates = iter_candidates()
    num_tests = num_repeated_words
    while True:
        previous_term_count = len(terms)
        for word, toxic_docs, clean_count in candidates:
            cooccurrences = Counter(
                term for doc in toxic_docs for term in terms_by_doc[doc]
            )
            top_term = max(
                cooccurrences,
                key=lambda term: (cooccurrences[term], term),
                default=None,
            )
            independent_docs = (
                doc for doc in toxic_docs if top_term not in terms_by_doc[doc]
            )
            doc_probs = [
                toxic_share if terms_by_doc[doc] else uncovered_share
                for doc in independent_docs
            ]
            cluster_probs = [toxic_share] * len(
                {cluster_ids[doc] for doc in toxic_docs}
            )
            if _is_significant(doc_probs, clean_count, num_tests) or _is_significant(
                cluster_probs, clean_count, _CAUTION * num_tests
            ):
                terms.append(word)
                for doc in toxic_docs:
                    uncovered_share -= 0 if terms_by_doc[doc] else shares[doc]
                    terms_by_doc[doc].add(word)
        if len(terms) == previous_term_count:
            return terms
        candidates = _find_term_variants(iter_candidates(), Lexicon(terms))
        num_tests = _VARIANTS_PER_TERM


def _corpus_shares(
    doc_sizes: Sequence[int], total_size: int, cluster_ids: Sequence[int]
) -> list[float]:
    """Return each toxic document's share of the corpus, weighting each near-duplicate cluster as one document."""
    cluster_sizes = Counter(cluster_ids)
    weights = [
        size / cluster_sizes[cluster_id]
        for size, cluster_id in zip(doc_sizes, cluster_ids)
    ]
    total_weight = total_size - sum(doc_sizes) + sum(weights)
    return [weight / total_weight for weight in weights]


def _find_term_variants(
    candidates: Iterable[CandidateTerm], lexicon: Lexicon
) -> Iterator[CandidateTerm]:
    """Yield the candidates that fuzzy-match a lexicon term, excluding exact matches."""
    for batch in batched(candidates, _CANDIDATES_PER_BATCH):
        edits = lexicon.nearest(pa.array([candidate.word for candidate in batch]))[0]
        yield from compress(batch, (edits > 0) & (edits <= MAX_EDITS))


def learn_look_alikes(stats_df: DataFrame, lexicon: Lexicon) -> list[str]:
    """Return words that fuzzy-match a term but occur in multiple clean documents, so are not misspellings of it."""
    harmless_df = stats_df.where((col("clean") >= 2) & (col("clean") > col("toxic")))
    edits = per_text(
        "word", lambda words: {"edits": lexicon.nearest(words)[0]}, "edits bigint"
    )["edits"]
    matches_df = with_column_once(harmless_df, "edits", edits).where(
        col("edits").between(1, MAX_EDITS)
    )
    return [
        row.word
        for row in matches_df.orderBy(desc("clean"), "word").take(MAX_FUZZY_MATCHES)
    ]


def _is_significant(probs: list[float], clean_count: int, num_tests: int) -> bool:
    """Check whether fewer than one of ``num_tests`` harmless words is expected to have these occurrences by chance.

    ``probs`` holds the probability of each occurrence in a toxic document under the null hypothesis.
    By Zipf's law, about 1 / (n * (n - 1)) of the repeated words occur in exactly n documents.
    """
    num_docs = len(probs) + clean_count
    if len(probs) < max(2, _MIN_PRECISION * num_docs):
        return False
    return sum(map(math.log, probs)) + math.log(
        num_tests * math.comb(num_docs, clean_count)
    ) < math.log(num_docs * (num_docs - 1))
