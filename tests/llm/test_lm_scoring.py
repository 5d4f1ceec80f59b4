"""Tests for the log-bilinear language model and document scoring."""

import math
import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from varve.llm.lm_scoring import CorpusModel, ModelConfig
from varve.llm.log_bilinear import Adagrad, LogBilinear
from varve.llm.ragged import RaggedArray


def test_probabilities_sum_to_one_for_any_context():
    rng = np.random.default_rng(0)
    model = LogBilinear(np.arange(300, 0, -1), context=2, dimensions=8)
    model.parameters += rng.normal(0, 1, model.parameters.shape).astype(np.float32)
    for context in ([0, 0], [300, 300], [299, 5]):
        log_probs = model.log_probabilities(np.tile(context, (300, 1)), np.arange(300))
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_contexts_do_not_cross_sequence_boundaries():
    model = LogBilinear(np.ones(9), context=2, dimensions=4)
    contexts = model.contexts(RaggedArray(np.array([1, 2, 3, 4]), np.array([0, 3, 4])))
    assert contexts.tolist() == [[9, 9], [1, 9], [2, 1], [9, 9]]


def test_noise_contrastive_training_converges_to_true_probabilities():
    rng = np.random.default_rng(1)
    model = LogBilinear(np.ones(200), context=1, dimensions=16)
    optimizer = Adagrad(len(model.parameters), 0.2)
    for _ in range(1500):
        context_ids = rng.integers(0, 20, 256)
        target_ids = np.where(
            rng.random(256) < 0.75, context_ids + 1, 199 - context_ids
        )
        optimizer.step(
            model.parameters, model.gradient(context_ids[:, None], target_ids, rng)
        )
    context_ids = np.arange(20)
    assert np.exp(
        model.log_probabilities(context_ids[:, None], context_ids + 1)
    ) == pytest.approx(0.75, abs=0.2)
    assert np.exp(
        model.log_probabilities(context_ids[:, None], 199 - context_ids)
    ) == pytest.approx(0.25, abs=0.2)


@pytest.mark.parametrize(
    "head_words", [10**5, 30], ids=["broadcast counts", "joined counts"]
)
def test_counts_are_exact_and_word_order_is_learned(spark, head_words):
    rng = random.Random(2)
    phrases = [generate_text(rng, 4) for _ in range(6)]

    def make_text():
        return " ".join([*rng.choices(phrases, k=20), generate_text(rng, 3, "cc")])

    train_texts = [make_text() for _ in range(500)] + EDGE_CASE_TEXTS[:12]
    natural_text = make_text()
    model = CorpusModel.fit(
        documents(spark, train_texts),
        ModelConfig(model_words=26, head_words=head_words),
    )
    texts = [
        natural_text,
        " ".join(rng.sample(natural_text.split(), len(natural_text.split()))),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts)
    scored = model.score(docs.union(docs)).orderBy("doc_id").collect()
    assert [row.doc_id for row in scored] == sorted([*range(len(texts))] * 2)
    for row, expected in zip(
        scored[::2], brute_force.unigram_scores(train_texts, texts), strict=True
    ):
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected, rel=1e-10
        )
        assert -math.inf < row.score < 0
    assert (
        scored[0].score
        > 0.7 * scored[0].base_score
        > scored[2].base_score
        > scored[2].score
    )


def test_untrained_model_is_a_distribution_over_all_words(spark, monkeypatch):
    monkeypatch.setattr("varve.llm.lm_scoring._LEARNING_RATE", 0.0)
    model = CorpusModel.fit(
        documents(spark, ["a a a a xé xé xé yé yé b", ""]),
        ModelConfig(model_words=1, head_words=2),
    )
    scored = model.score(documents(spark, ["", "a", "xé", "yé", "b", "new"]))
    eos_score, *word_scores = (row.score for row in scored.orderBy("doc_id").collect())
    total_count = model.vocabulary.value.symbol_counts.sum()
    probabilities = [
        10**eos_score,
        *(10 ** (score - eos_score) for score in word_scores),
    ]
    assert total_count * np.array(probabilities) == pytest.approx(
        [3, 5, 4, 3, 2, 1], rel=1e-4
    )


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark):
    (row,) = (
        CorpusModel.fit(documents(spark, [])).score(documents(spark, ["a b"])).collect()
    )
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score < 0
