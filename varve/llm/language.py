"""Language identification using error-correcting output codes.

Every language has a codeword, and a linear classifier over hashed byte n-grams predicts each of its bits.
Loss-weighted decoding (Escalera, Pujol and Radeva, 2008) picks the nearest codeword, weighting each bit by its
training accuracy for that language, so a few misclassified bits do not change the prediction.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from varve.execution import with_column_once
from varve.llm.batches import Columns, per_text
from varve.llm.ragged import bounds_to_row_ids
from varve.llm.training import (
    bucket_counts,
    collect_features,
    sample_labelled_docs,
    normalize_rows,
)
from varve.llm.words import ascii_except, concat_padded_texts, build_translation_table

UNDETERMINED = "und"

_LETTER_WORD_RULE = build_translation_table(ascii_except(string.ascii_letters))
_MAX_NGRAM_LENGTH = 3
_BYTES_PER_BATCH = 2**16
_BUCKET_BITS = 12
_NUM_BUCKETS = 2**_BUCKET_BITS
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_RIDGE_PENALTY = 2.0
_SOLVER_STEPS = 40
# The classifiers are trained to a target margin of 1; this factor converts margins to log odds.
_LOG_ODDS_PER_MARGIN = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codewords`` (values 1 and -1) and ``trust`` (decoding weights) have one row per language. ``weights`` has one
    column per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_rows: int = 4000) -> LanguageModel:
        """Train on the ``text`` and non-null ``lang`` of a class-balanced sample of at most ``max_rows`` documents."""
        sample = sample_labelled_docs(
            docs,
            docs.select("doc_id", col("lang").alias("label")),
            max_rows,
            balanced=True,
        )
        return cls.from_ngrams(*collect_features(sample, ngram_weights, _NUM_BUCKETS))

    @classmethod
    def from_ngrams(cls, ngrams: np.ndarray, labels: list[str]) -> LanguageModel:
        """Fit one least-squares classifier per bit and derive decoding weights from its per-language accuracy."""
        languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
        codewords = make_codewords(len(languages))
        weights = _ridge_regression(ngrams, codewords[class_ids])
        correct_counts = np.zeros(codewords.shape)
        np.add.at(
            correct_counts, class_ids, codewords[class_ids] * (ngrams @ weights) > 0
        )
        decoding_weights = (
            codewords.shape[1]
            * (correct_counts + 1)
            / (correct_counts + 1).sum(axis=1, keepdims=True)
        )
        return cls(languages.tolist(), codewords, weights, decoding_weights)

    def identify(self, text: Column | str, min_odds: float = 1.25) -> Column:
        """Return a struct column with ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag.

        A prediction is ambiguous unless it is more than ``min_odds`` times as likely as the runner-up. Exact ties
        resolve to the first language by name. Texts that are null or have no letters get ``und`` with score 0 and are
        flagged as ambiguous. The same applies to every text if the model has no languages.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        schema = "lang_pred string, score double, ambiguous boolean"
        return per_text(
            text, lambda texts: broadcast_model.value.predict(texts, min_odds), schema
        )

    def keep_identified(self, docs: DataFrame) -> DataFrame:
        """Keep the rows whose ``text`` is unambiguously in a known language. Columns are unchanged."""
        predictions = with_column_once(
            docs.select(struct("*").alias("doc")), "language", self.identify("doc.text")
        )
        return predictions.where(~col("language.ambiguous")).select("doc.*")

    def predict(self, texts: pa.Array, min_odds: float) -> Columns:
        """Compute the output fields of ``identify`` for a batch of texts."""
        probabilities = np.zeros((len(texts), 2 + len(self.languages)))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probabilities[has_letter, 2:] = self.decode(
                ngram_weights(texts) @ self.weights
            )[has_letter]
        runner_up, best = np.sort(probabilities, axis=1)[:, -2:].T
        labels = np.array([UNDETERMINED, UNDETERMINED, *self.languages], object)
        return {
            "lang_pred": labels[probabilities.argmax(axis=1)],
            "score": best,
            "ambiguous": best <= min_odds * runner_up,
        }

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return language probabilities as a softmax over the codewords' negated, ``trust``-weighted logistic losses."""
        log_odds = _LOG_ODDS_PER_MARGIN * margins.astype(np.float64)
        losses = sum(
            np.logaddexp(0, -bit * log_odds) @ (self.trust * (self.codewords == bit)).T
            for bit in (1, -1)
        )
        likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def make_codewords(num_languages: int) -> np.ndarray:
    """Build codewords that differ pairwise in more than half of their bits.

    Uses an exhaustive code (one bit per binary split) for a small number of languages, and a Hadamard code otherwise.
    """
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        rows = (1 << np.arange(num_languages)) >> 1
        size = 1 << max(num_languages - 1, 1)
    else:
        rows = np.arange(num_languages)
        size = 1 << (num_languages - 1).bit_length()
    return np.where(
        np.bitwise_count(rows[:, None] & np.arange(1, size)) % 2, -1, 1
    ).astype(np.float32)


def ngram_weights(texts: pa.Array) -> np.ndarray:
    """Return the L2-normalized square roots of the hashed byte n-gram counts of each text's lowercased letters."""
    padded, bounds = concat_padded_texts(pc.utf8_lower(texts))
    letters = np.frombuffer(
        padded.translate(_LETTER_WORD_RULE) + b" " * _MAX_NGRAM_LENGTH, np.uint8
    )
    counts = np.zeros((len(texts), _NUM_BUCKETS), np.float32)
    for start in range(0, len(padded), _BYTES_PER_BATCH):
        row_ids = bounds_to_row_ids(np.clip(bounds, start, start + _BYTES_PER_BATCH))
        chunk = letters[start : start + len(row_ids) + _MAX_NGRAM_LENGTH]
        counts[row_ids[0] : row_ids[-1] + 1] += _ngram_counts(
            chunk, row_ids - row_ids[0]
        )
    return normalize_rows(np.sqrt(counts))


def _ngram_counts(letters: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Count hashed n-grams per row, assigning each n-gram to the row in which it starts."""
    is_space = letters == ord(" ")
    # Skip n-grams with two consecutive spaces. They carry no language signal and include all that span two texts.
    is_gap = is_space[1:] & is_space[:-1]
    ngrams = np.zeros(len(row_ids), np.uint32)
    has_gap = np.zeros(len(row_ids), bool)
    counts = 0
    for offset in range(_MAX_NGRAM_LENGTH):
        ngrams = (ngrams << 8) | letters[offset : offset + len(row_ids)]
        buckets = (ngrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
        buckets[has_gap if offset else is_space[: len(row_ids)]] = _NUM_BUCKETS
        counts += bucket_counts(row_ids, buckets, row_ids[-1] + 1, _NUM_BUCKETS + 1)
        has_gap |= is_gap[offset : offset + len(row_ids)]
    return counts[:, :_NUM_BUCKETS]


def _ridge_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit ridge regression weights for all target columns at once using the conjugate gradient method."""
    residual = direction = features.T @ targets
    weights = np.zeros_like(residual)
    error = (residual**2).sum(axis=0)
    for _ in range(_SOLVER_STEPS):
        hessian_product = (
            features.T @ (features @ direction) + _RIDGE_PENALTY * direction
        )
        step_size = error / ((direction * hessian_product).sum(axis=0) + 1e-20)
        weights = weights + step_size * direction
        residual = residual - step_size * hessian_product
        error, prev_error = (residual**2).sum(axis=0), error
        direction = residual + error / (prev_error + 1e-20) * direction
    return weights
