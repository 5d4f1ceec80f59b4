"""Score toxicity from exact and fuzzy lexicon matches and their surrounding words.

Each match is classified using a context window on its line. It is a mention if it is inside quotation marks, in a
quoted line or near reported-speech cues. Otherwise it is a use, which carries more weight if it addresses someone.
A logistic regression model combines the counts of these occurrence types.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from varve.llm.batches import Columns, per_text, materialize_to_parquet
from varve.llm.fuzzy_lexicon import NO_MATCH, Lexicon
from varve.llm.toxic_terms import (
    learn_look_alikes,
    learn_terms,
    extract_normalized_words,
    compute_word_statistics,
)
from varve.llm.training import collect_features, sample_labelled_docs, sigmoid
from varve.llm.words import TokenizedTexts, vocabulary_indices
from varve.sources.locations import get_shared_folder

# Reported-speech and second-person cue words in English, German, French and Spanish.
_REPORTED_SPEECH = """said says wrote writes called calls quote quoted quotes word term slur
    sagte schrieb nannte zitat wort dit écrit traité citation mot dijo escribió llamó cita palabra"""
_SECOND_PERSON = "you your yours yourself dich dir dein deine euch tu toi vous tú eres usted vosotros"

_REPORTED_SPEECH_WORDS = frozenset(word.encode() for word in _REPORTED_SPEECH.split())
_SECOND_PERSON_WORDS = frozenset(word.encode() for word in _SECOND_PERSON.split())
_QUOTE_WINDOW = 12
_CUE_WINDOW = 4
_OPEN_QUOTE = re.compile(rb'(?:^|[\s(:])"[^"\n]*\Z')
_CLOSE_QUOTE = re.compile(rb'[^"\n]*"(?!\w)')
_QUOTED_LINE = re.compile(rb"\n *>[^\n]*\Z")

# Column indices of the occurrence types. The first three are uses at edit distance 0, 1 and 2.
_USES, _MENTION, _ADDRESSED = slice(0, 3), 3, 4
# Prior weights in log odds: one per occurrence type, then log text length, then the intercept.
_PRIOR_WEIGHTS = (9.0, 7.0, 3.0, 1.0, 3.0, 0.0, -3.0)
_PRIOR_STRENGTH = 0.5
_TYPICAL_WORD_COUNT = 200
_NEWTON_STEPS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: a lexicon, an allowlist of harmless look-alike words, and the ``features`` weights."""

    lexicon: Lexicon
    look_alikes: Sequence[str] = ()
    weights: Sequence[float] = _PRIOR_WEIGHTS

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        known_terms: Sequence[str] = (),
        max_rows: int = 40_000,
    ) -> ToxicityModel:
        """Train on at most ``max_rows`` documents that have a ``label`` of 0 or 1 in ``labels_df``.

        The lexicon combines ``known_terms`` with terms learned from the toxic documents. Weights with little evidence
        stay near their priors, such as the mention weight if the sample has none. An empty sample changes nothing.
        """
        with get_shared_folder(docs_df.sparkSession).scratch_folder() as scratch_dir:
            sample_df = materialize_to_parquet(
                sample_labelled_docs(docs_df, labels_df, max_rows), scratch_dir
            )
            stats_df = materialize_to_parquet(
                compute_word_statistics(sample_df), scratch_dir
            )
            lexicon = Lexicon(
                [*map(str.lower, known_terms), *learn_terms(sample_df, stats_df)]
            )
            model = cls(lexicon, learn_look_alikes(stats_df, lexicon))
            features, labels = collect_features(
                sample_df, model.features, len(_PRIOR_WEIGHTS)
            )
        return replace(model, weights=_fit_weights(features, np.array(labels) > 0))

    def assess(self, text: Column | str) -> Column:
        """Return a struct with the toxicity ``score`` from 0 to 1 and the counts of ``uses`` and ``mentions``.

        A null or empty text is scored like any text with no matching terms.
        """
        model = SparkSession.active().sparkContext.broadcast(self)
        return per_text(
            text,
            lambda texts: model.value.predict(texts),
            "score double, uses bigint, mentions bigint",
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Compute the fields of ``assess`` for a block of texts."""
        counts, lengths = self._occurrences(texts)
        score = sigmoid(_build_features(counts, lengths) @ np.array(self.weights))
        return {
            "score": score,
            "uses": counts[:, _USES].sum(axis=1),
            "mentions": counts[:, _MENTION],
        }

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return the feature matrix, with one row per text and columns in the same order as the weights."""
        return _build_features(*self._occurrences(texts))

    def _occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's occurrence counts by type and its word count."""
        words, distinct_words, indices = extract_normalized_words(texts)
        edits = self.lexicon.nearest(distinct_words)[0]
        edits[
            vocabulary_indices(distinct_words, pa.array(self.look_alikes, pa.string()))
            >= 0
        ] = NO_MATCH
        match_positions = np.flatnonzero(edits[indices] != NO_MATCH)
        counts = np.zeros((len(texts), _ADDRESSED + 1), np.int64)
        for position, doc in zip(
            match_positions,
            np.searchsorted(words.bounds, match_positions, side="right") - 1,
        ):
            context = _context_words(words, doc, position)
            is_addressed = not context.isdisjoint(_SECOND_PERSON_WORDS)
            if _is_quoted(words, doc, position) or (
                context & _REPORTED_SPEECH_WORDS and not is_addressed
            ):
                counts[doc, _MENTION] += 1
            else:
                counts[doc, edits[indices[position]]] += 1
                counts[doc, _ADDRESSED] += is_addressed
        return counts, np.diff(words.bounds)


def _window(words: TokenizedTexts, doc: int, position: int, radius: int) -> range:
    return range(
        max(position - radius, words.bounds[doc]),
        min(position + radius + 1, words.bounds[doc + 1]),
    )


def _context_words(words: TokenizedTexts, doc: int, position: int) -> set[bytes]:
    return {
        words.folded[words.starts[i] : words.ends[i]]
        for i in _window(words, doc, position, _CUE_WINDOW)
    }


def _is_quoted(words: TokenizedTexts, doc: int, position: int) -> bool:
    window = _window(words, doc, position, _QUOTE_WINDOW)
    at_text_start = window.start == words.bounds[doc]
    at_text_end = window.stop == words.bounds[doc + 1]
    start = (
        words.text_bounds[doc] if at_text_start else words.ends[window.start - 1] - 1
    )
    end = words.text_bounds[doc + 1] if at_text_end else words.starts[window.stop] + 1
    prefix = b"\n" * int(at_text_start) + words.raw[start : words.starts[position]]
    in_quotes = _OPEN_QUOTE.search(prefix) and _CLOSE_QUOTE.match(
        words.raw, words.ends[position], end
    )
    return bool(in_quotes or _QUOTED_LINE.search(prefix))


def _build_features(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.log1p(counts),
            np.log1p(lengths / _TYPICAL_WORD_COUNT),
            np.ones(len(counts)),
        ]
    )


def _fit_weights(features: np.ndarray, is_toxic: np.ndarray) -> list[float]:
    """Fit a logistic regression with a Gaussian prior, using Newton's method with a bounded step size."""
    prior = np.array(_PRIOR_WEIGHTS)
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - is_toxic) + _PRIOR_STRENGTH * (weights - prior)
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
    return weights.tolist()
