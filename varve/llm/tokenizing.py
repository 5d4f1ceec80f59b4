"""Encode blocks of texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

import os
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from varve.llm.ragged import RaggedArray, sizes_to_bounds
from varve.llm.words import TokenizedTexts

_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_REMEMBERED_BYTES = 8 * 1024**2
_TEXTS_PER_CALL = 256
_WORDS_PER_BATCH = 2**16
_WORDS_PER_TEXT = 32
_MARKER = "\x01"
_PROBE_TEXT = " It's 42,\ta \n\nRésumé\r(two)\x0bb\x0cc  . ! "


class BlockTokenizer:
    """Produces the same token ids as encoding each full text with the library, without adding special tokens.

    If the tokenizer splits on whitespace and discards it, a text's ids are the concatenated ids of its words. Each
    word is then tokenized once and cached, up to a fixed cache size, which is several times faster.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, word_ids = (
            self._tokenize(pa.array(texts)).values
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._by_word = np.array_equal(text_ids, word_ids)
        self._marker_ids = self._tokenize(pa.array([_MARKER])).values
        self._words = pa.array([], pa.string())
        self._word_ids = self._tokenize(self._words)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if not self._by_word:
            return self._tokenize(texts)
        words = TokenizedTexts.of(texts, _WHITESPACE_TO_SPACE)
        encoded = words.strings().dictionary_encode()
        word_ids, word_to_row = self._look_up(encoded.dictionary)
        rows = word_to_row[encoded.indices.to_numpy()]
        id_batches = [
            word_ids.take(batch).values
            for batch in np.array_split(rows, 1 + len(rows) // _WORDS_PER_BATCH)
        ]
        return RaggedArray(
            np.concatenate(id_batches),
            sizes_to_bounds(word_ids.sizes[rows])[words.bounds],
        )

    def _look_up(self, distinct_words: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the token ids of the distinct words, cache hits first, and each word's row index in that result."""
        block_indices = pc.index_in(self._words, value_set=distinct_words)
        cache_hits = block_indices.drop_null().to_numpy()
        cache_misses = np.setdiff1d(
            np.arange(len(distinct_words)), cache_hits, assume_unique=True
        )
        new_words = distinct_words.take(cache_misses)
        new_ids = self._tokenize_words(new_words)
        word_ids = self._word_ids.take(
            np.flatnonzero(block_indices.is_valid())
        ).extended(new_ids)
        if self._words.nbytes + new_words.nbytes <= _REMEMBERED_BYTES:
            self._words, self._word_ids = pa.concat_arrays(
                [self._words, new_words]
            ), self._word_ids.extended(new_ids)
        return word_ids, np.argsort(np.append(cache_hits, cache_misses))

    def _tokenize_words(self, words: pa.Array) -> RaggedArray:
        """Tokenize words in marker-delimited chunks to reduce the library's per-text overhead.

        Falls back to one text per word if a word contains the marker or the marker is not a single token.
        """
        chunk_bounds = np.append(
            np.arange(0, len(words), _WORDS_PER_TEXT), len(words)
        ).astype(np.int32)
        delimited_words = pc.binary_join_element_wise(words, _MARKER, " ")
        ids = self._tokenize(
            pc.binary_join(pa.ListArray.from_arrays(chunk_bounds, delimited_words), " ")
        ).values
        is_marker = np.isin(ids, self._marker_ids)
        if len(self._marker_ids) != 1 or is_marker.sum() != len(words):
            return self._tokenize(words)
        return RaggedArray(ids, np.append(0, np.flatnonzero(is_marker) + 1)).where(
            ~is_marker
        )

    def _tokenize(self, texts: pa.Array) -> RaggedArray:
        ids, bounds = array("I"), array("q", [0])
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts[start : start + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                bounds.append(len(ids))
        return RaggedArray(np.array(ids, "<u4"), np.array(bounds))


@lru_cache(maxsize=1)
def block_tokenizer(path: str) -> BlockTokenizer:
    """Return the tokenizer for ``path``, cached per process. The file must exist at that path on every executor."""
    return BlockTokenizer(path)
