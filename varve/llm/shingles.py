"""Represent a text as a set of shingles: 64-bit hashes of its word n-grams.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the shingle width
has a single shingle covering all of its words, and a text with no words has none.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from varve.llm.batches import Columns, per_text
from varve.llm.ragged import RaggedArray
from varve.llm.words import WHITESPACE_DELIMITED, TokenizedTexts, mix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: Column | str, width: int, fraction: float = 1.0) -> Column:
    """Return a text's sorted shingle hashes, optionally sampled to a fixed ``fraction`` of the hash space."""

    def compute_shingles(texts: pa.Array) -> Columns:
        return {"shingles": shingle_sets(texts, width, fraction).to_arrow()}

    return per_text(text, compute_shingles, "shingles array<bigint>")["shingles"]


def shingle_summary(text: Column | str, width: int) -> Column:
    """Return a struct with the ``size`` and 128-bit ``digest`` of a text's shingle set. Equal sets share a digest."""

    def compute_summary(texts: pa.Array) -> Columns:
        sets = shingle_sets(texts, width)
        return {
            "size": sets.sizes,
            "digest": [
                xxhash.xxh3_128_digest(sets.row(row)) for row in range(len(texts))
            ],
        }

    return per_text(text, compute_summary, "size bigint, digest binary")


def shingle_sets(texts: pa.Array, width: int, fraction: float = 1.0) -> RaggedArray:
    """Compute the sorted, deduplicated shingle hashes of each text in a block. See ``shingles``."""
    words = TokenizedTexts.of(texts, WHITESPACE_DELIMITED)
    word_hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    words_left = np.repeat(words.bounds[1:], word_counts) - np.arange(len(word_hashes))
    shingle_hashes = word_hashes
    for offset in range(1, width):
        shingle_hashes = shingle_hashes * _HASH_MULTIPLIER + np.roll(
            word_hashes, -offset
        ) * (words_left > offset)
    shingle_hashes = mix64(shingle_hashes).view(np.int64)
    is_complete = words_left >= np.repeat(np.minimum(word_counts, width), word_counts)
    sets = RaggedArray(shingle_hashes, words.bounds).where(
        is_complete & (shingle_hashes & 255 < round(256 * fraction))
    )

    for row in range(len(texts)):
        sets.row(row).sort()
    is_first_occurrence = np.append(True, sets.values[1:] != sets.values[:-1])[
        : len(sets.values)
    ]
    is_first_occurrence[sets.bounds[:-1][sets.sizes > 0]] = True
    return sets.where(is_first_occurrence)
