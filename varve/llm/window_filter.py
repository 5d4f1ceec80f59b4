"""A Bloom filter of benchmark n-grams that rules out contamination for most documents in a single pass."""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa

from varve.llm.words import ALPHANUMERIC, TokenizedTexts, mix64

_PROBES = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowFilter:
    """An n-gram Bloom filter of ``size`` bytes. It has no false negatives; false positives increase as it fills."""

    def __init__(self, ngram_size: int, size: int) -> None:
        self._window = ngram_size
        self._widths: set[int] = set()
        self._bytes = np.zeros(size, np.uint8)

    def add(self, texts: pa.Array) -> None:
        """Add every n-gram of ``ngram_size`` words in the texts. A shorter text is added as a single n-gram."""
        tokens = TokenizedTexts.of(texts, ALPHANUMERIC)
        ngram_sizes = np.minimum(np.diff(tokens.bounds), self._window)
        text_indices = tokens.owners
        self._widths.update(ngram_sizes.tolist())
        for n, starts, hashes in _ngram_hashes(tokens, self._widths):
            hashes = hashes[ngram_sizes[text_indices[starts]] == n]
            for _ in range(_PROBES):
                hashes = mix64(hashes)
                np.bitwise_or.at(self._bytes, *self._places(hashes))

    def may_hold_window(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts with at least one n-gram that may be in the filter."""
        tokens = TokenizedTexts.of(texts, ALPHANUMERIC)
        may_match = np.zeros(len(texts), bool)
        for _, starts, hashes in _ngram_hashes(tokens, self._widths):
            for _ in range(_PROBES):
                hashes = mix64(hashes)
                byte_indices, bit_masks = self._places(hashes)
                hits = np.flatnonzero(self._bytes[byte_indices] & bit_masks)
                starts, hashes = starts[hits], hashes[hits]
            may_match[np.searchsorted(tokens.bounds, starts, side="right") - 1] = True
        return may_match

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 3) % len(self._bytes), (1 << (hashes & 7)).astype(np.uint8)


def _ngram_hashes(
    tokens: TokenizedTexts, ngram_sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram size with the start word indices and hashes of its n-grams, which never span texts."""
    word_hashes = tokens.hashes()
    words_remaining = tokens.bounds[tokens.owners + 1] - np.arange(len(word_hashes))
    combined_hashes = np.zeros_like(word_hashes)
    for n in range(1, max(ngram_sizes, default=0) + 1):
        combined_hashes = combined_hashes * _MULTIPLIER + np.roll(word_hashes, 1 - n)
        if n in ngram_sizes:
            starts = np.flatnonzero(words_remaining >= n)
            yield n, starts, combined_hashes[starts]
