"""Vectorized word tokenization and hashing on UTF-8 bytes, without creating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from varve.llm.ragged import bounds_to_row_ids

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_SHORT_WORD_BYTES = 32


def build_translation_table(separators: str) -> bytes:
    """Build a ``bytes.translate`` table that maps the given ASCII separators to spaces and lowercases A-Z."""
    return bytes(
        _SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


def ascii_except(word_characters: str) -> str:
    """Return all ASCII characters except the given ones."""
    return "".join(
        character
        for character in map(chr, range(128))
        if character not in word_characters
    )


WHITESPACE_DELIMITED = build_translation_table(string.whitespace)
ALPHANUMERIC = build_translation_table(
    ascii_except(string.ascii_letters + string.digits)
)


def concat_padded_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated bytes and the padded texts' offsets."""
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    _, offsets, data = padded.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(padded) + 1).astype(np.int64)
    return data[: bounds[-1]].to_pybytes(), bounds


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch: word ``i`` is ``folded[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``.

    ``raw`` and ``text_bounds`` come from ``concat_padded_texts``; ``folded`` is ``raw`` after ``bytes.translate``.
    """

    raw: bytes
    text_bounds: np.ndarray
    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        """Tokenize ``texts``, which must not contain nulls."""
        raw, text_bounds = concat_padded_texts(texts)
        normalized = raw.translate(translation_table)
        is_space = np.frombuffer(normalized, np.uint8) == _SPACE
        starts, ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            raw,
            text_bounds,
            normalized,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return bounds_to_row_ids(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(0, np.column_stack([self.starts, self.ends])).astype(
            np.int32
        )
        gaps_and_words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.folded)
        )
        return gaps_and_words.take(np.arange(1, len(offsets), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word. Hashing of short words is vectorized, eight bytes at a time."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(
            len(self.folded), "<u8", self.folded + bytes(8), strides=(1,)
        )
        hashes = mix64(lengths.astype(np.uint64))
        pending = np.flatnonzero(lengths <= _SHORT_WORD_BYTES)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for word_idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.folded[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1. The hash table is rebuilt per call, so it uses the smaller side."""
    if 4 * len(vocabulary) <= len(words):
        return (
            pc.index_in(words, value_set=vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
    encoded = words.dictionary_encode()
    dictionary_indices = pc.index_in(vocabulary, value_set=encoded.dictionary)
    positions = np.full(len(encoded.dictionary), -1)
    positions[dictionary_indices.drop_null().to_numpy()] = np.flatnonzero(
        dictionary_indices.is_valid()
    )
    return positions[encoded.indices.to_numpy()]
