"""A k-nearest-neighbours document quality classifier over latent semantic analysis (LSA) vectors.

The features are words and word shapes, so the vectors capture all-caps text, symbol noise and repetition as well as
topic. The labelled vectors are small enough to broadcast, so scoring needs no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from varve.llm.batches import per_text
from varve.llm.training import (
    bucket_counts,
    collect_features,
    sample_labelled_docs,
    normalize_rows,
)
from varve.llm.words import WHITESPACE_DELIMITED, TokenizedTexts, mix64

_WORD_BUCKETS = 1536
_SHAPE_BUCKETS = 512
_DOCUMENTS_PER_MATMUL = 256
_POWER_ITERATIONS = 3
_PRIOR_WEIGHT = 1e-3
# Word shapes map letters and digits to their character class and leave other bytes unchanged.
_BYTE_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding labelled unit ``vectors`` and the ``projection`` from term weights to the latent space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 8192,
        dimensions: int = 64,
        neighbours: int = 7,
    ) -> QualityModel:
        """Fit on at most ``max_rows`` documents that have a ``label`` of 0 or 1 in ``labels``.

        The model uses about ``4 * dimensions * max_rows`` bytes regardless of corpus size.
        """
        sample = sample_labelled_docs(docs, labels, max_rows)
        term_matrix, sample_labels = collect_features(
            sample, term_weights, _WORD_BUCKETS + _SHAPE_BUCKETS
        )
        return cls.from_terms(term_matrix, sample_labels, dimensions, neighbours)

    @classmethod
    def from_terms(
        cls,
        term_matrix: np.ndarray,
        labels: list[int],
        dimensions: int,
        neighbours: int,
    ) -> QualityModel:
        """Build a model by applying IDF weights to ``term_matrix`` in place and taking its truncated SVD."""
        doc_freq = np.count_nonzero(term_matrix, axis=0)
        idf = (1 + np.log((1 + len(term_matrix)) / (1 + doc_freq))).astype(np.float32)
        term_matrix *= idf
        components = _top_singular_vectors(normalize_rows(term_matrix), dimensions)
        return cls(
            idf[:, None] * components,
            normalize_rows(term_matrix @ components),
            np.array(labels) > 0,
            neighbours,
        )

    def score(self, text: Column | str) -> Column:
        """Return the similarity-weighted fraction of the text's nearest neighbours that have label 1.

        Ties with the k-th neighbour are included. Null or empty text has no neighbours and falls back to the
        positive rate of the training sample, or 0.5 if the sample was empty.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return per_text(
            text,
            lambda texts: {"score": broadcast_model.value.vote(texts)},
            "score double",
        )["score"]

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts using exact cosine similarity against every labelled vector."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        latent = normalize_rows(term_weights(texts) @ self.projection)
        blocks = np.split(
            latent, range(_DOCUMENTS_PER_MATMUL, len(latent), _DOCUMENTS_PER_MATMUL)
        )
        return np.concatenate([self._tally(block @ self.vectors.T) for block in blocks])

    def _tally(self, similarities: np.ndarray) -> np.ndarray:
        kth = max(len(self.labels) - self.neighbours, 0)
        cutoff = np.partition(similarities, kth, axis=1)[:, kth, None]
        doc_idx, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= np.maximum(cutoff, 1e-6)), len(self.labels)
        )
        # Raise to the fourth power so that a few close neighbours outweigh a larger number of weak matches.
        weights = similarities[doc_idx, neighbour_idx].astype(np.float64) ** 4
        positive_weight = np.bincount(
            doc_idx, weights * self.labels[neighbour_idx], len(similarities)
        )
        total_weight = np.bincount(doc_idx, weights, len(similarities))
        return (positive_weight + _PRIOR_WEIGHT * self.labels.mean()) / (
            total_weight + _PRIOR_WEIGHT
        )


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return one unit vector per text, built from the square roots of its hashed word and word-shape counts.

    A word's shape consists of the character classes of its first byte and last two bytes, whether it ends a line,
    and whether it repeats the previous word.
    """
    words = TokenizedTexts.of(texts, WHITESPACE_DELIMITED)
    hashes, doc_idx = words.hashes(), words.owners
    classes = np.frombuffer(words.raw.translate(_BYTE_SHAPE_TABLE), np.uint8)
    shapes = np.zeros((len(hashes), 8), np.uint8)
    shapes[:, 0], shapes[:, 1], shapes[:, 2] = (
        classes[words.starts],
        classes[words.ends - 2],
        classes[words.ends - 1],
    )
    shapes[:, 3] = classes[words.ends] == ord("\n")
    shapes[1:, 4] = (hashes[1:] == hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1])
    counts = [
        bucket_counts(doc_idx, hashes % _WORD_BUCKETS, len(texts), _WORD_BUCKETS),
        bucket_counts(
            doc_idx,
            mix64(shapes.view(np.uint64)[:, 0]) % _SHAPE_BUCKETS,
            len(texts),
            _SHAPE_BUCKETS,
        ),
    ]
    return normalize_rows(
        np.sqrt(np.hstack(counts, dtype=np.float32, casting="unsafe"))
    )


def _top_singular_vectors(matrix: np.ndarray, num_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomized subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], num_components + 16), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    projected = matrix @ basis
    return (
        basis
        @ np.linalg.eigh(projected.T @ projected).eigenvectors[:, ::-1][
            :, :num_components
        ]
    )
